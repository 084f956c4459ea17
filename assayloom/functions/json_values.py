"""Parse a single JSON response with an unknown schema.

Neither Spark parser preserves everything the jobs need. ``variant`` sorts object fields and
rejects duplicate keys. ``from_json`` reduces numbers to double precision and cannot distinguish
``12.0`` from ``"12.0"``. Both accept trailing content after the end of the document.

This module is shipped to the executors with each task, so it imports only the standard library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from itertools import chain, repeat
from json.encoder import encode_basestring
from typing import Any

_JSON_TYPE_NAMES = {str: "string", bool: "boolean", list: "array", type(None): "null"}
# Numbers outside the range of a double stay in scientific notation.
_MAX_EXPONENT = 330
_encode_plain = json.JSONEncoder(
    ensure_ascii=False, check_circular=False, separators=(",", ":")
).encode
_SPACE = re.compile(r"[ \t\n\r]*")
_SURROGATE_ESCAPE = re.compile(r"\\ud[89a-f][\da-f]{2}", re.IGNORECASE)
_ESCAPE = re.compile(
    rf"(\\\\|\\ud[89ab]..\\ud[c-f]..)|{_SURROGATE_ESCAPE.pattern}", re.IGNORECASE
)


@dataclass(frozen=True)
class _OutOfRangeNumber:
    """The original text of a number whose exponent is out of range for ``Decimal``."""

    text: str

    def __str__(self) -> str:
        return self.text


def parse_body(
    body: str | None, array_keys: tuple[str, ...], convert: Callable[[dict], Any]
) -> tuple[str, list]:
    """Parse a response body and return its shape and converted records.

    For an object, records come from the first of ``array_keys`` whose value is an array. If there is
    none, the object itself is the record. Valid JSON is parsed regardless of nesting depth or number size.
    """
    try:
        document = _parse(_replace_unpaired_surrogates(body or ""))
    except json.JSONDecodeError:
        return "malformed", []
    if isinstance(document, list):
        shape, items = "array", document
    elif isinstance(document, dict):
        array_fields = (
            (key, document[key])
            for key in array_keys
            if isinstance(document.get(key), list)
        )
        shape, items = next(array_fields, ("object", [document]))
    else:
        shape, items = "scalar", []
    return shape, [convert(item) for item in items if isinstance(item, dict)]


def field_text(value: Any) -> str | None:
    """Return strings and nulls unchanged, and serialize other values as compact JSON."""
    if value is None or isinstance(value, str):
        return value
    return (
        compact_json(value)
        if isinstance(value, (dict, list))
        else _encode_literal(value)
    )


def compact_json(value: Any) -> str:
    """Serialize to compact JSON, preserving field order and using plain decimal notation (12.0 becomes ``12``)."""
    try:
        return _encode_plain(value)
    except (TypeError, RecursionError):
        return _encode_any(value)


def _encode_any(value: Any) -> str:
    """Iteratively encode a value that contains decimals or is too deeply nested for the standard encoder."""
    parts, stack = [], [(iter([("", value)]), "")]
    while stack:
        for prefix, item in stack[-1][0]:
            if isinstance(item, str):
                parts.append(prefix + encode_basestring(item))
            elif item and isinstance(item, dict):
                parts.append(prefix)
                prefixes = [f",{encode_basestring(key)}:" for key in item]
                stack.append(
                    (zip(["{" + prefixes[0][1:], *prefixes[1:]], item.values()), "}")
                )
                break
            elif item and isinstance(item, list):
                parts.append(prefix)
                stack.append((zip(chain("[", repeat(",")), item), "]"))
                break
            else:
                parts.append(prefix + _encode_literal(item))
        else:
            parts.append(stack.pop()[1])
    return "".join(parts)


def leaves(record: dict) -> list[tuple[str, str, str | None, int | None]]:
    """Flatten a nested record into (dotted path, JSON type, text, array length) tuples, in field order.

    Arrays are not flattened. If several leaves have the same path, the first is kept.
    """
    leaves_by_path = {}
    stack = list(reversed(record.items()))
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", item) for key, item in reversed(value.items())]
        elif path not in leaves_by_path:
            length = len(value) if isinstance(value, list) else None
            leaves_by_path[path] = (
                path,
                _JSON_TYPE_NAMES.get(type(value), "number"),
                field_text(value),
                length,
            )
    return list(leaves_by_path.values())


def _encode_literal(value: Any) -> str:
    if isinstance(value, Decimal) and abs(value.adjusted()) <= _MAX_EXPONENT:
        digits = format(value, "f")
        return digits.rstrip("0").rstrip(".") if "." in digits else digits
    return "null" if value is None else str(value).lower()


def _parse(text: str) -> Any:
    try:
        return json.loads(
            text, parse_float=_parse_float, parse_constant=_reject_constant
        )
    except json.JSONDecodeError:
        raise
    except (ValueError, InvalidOperation, RecursionError):
        return parse_without_limits(text)


def parse_without_limits(text: str) -> Any:
    """Parse JSON that exceeds Python's recursion or numeric limits.

    This rarely needed fallback tracks containers on an explicit stack and uses the standard decoder only for scalars.
    """
    read_scalar = json.JSONDecoder(
        parse_float=_parse_decimal,
        parse_int=_parse_decimal,
        parse_constant=_reject_constant,
    ).raw_decode
    root, pos = [], 0
    stack = [root]

    def consume(char: str) -> bool:
        nonlocal pos
        pos = _SPACE.match(text, pos).end()
        matched = text.startswith(char, pos)
        pos += matched
        return matched

    def require(condition: bool) -> None:
        if not condition:
            raise json.JSONDecodeError("Unexpected text", text, pos)

    def read_value() -> Any:
        nonlocal pos
        if consume("[") or consume("{"):
            return [] if text[pos - 1] == "[" else {}
        value, pos = read_scalar(text, pos)
        return value

    while not root or len(stack) > 1:
        parent = stack[-1]
        if parent is not root and consume("]" if isinstance(parent, list) else "}"):
            stack.pop()
            continue
        require(not parent or consume(","))
        if isinstance(parent, list):
            parent.append(value := read_value())
        else:
            require(isinstance(key := read_value(), str) and consume(":"))
            parent[key] = value = read_value()
        if isinstance(value, (dict, list)):
            stack.append(value)
    require(_SPACE.match(text, pos).end() == len(text))
    return root[0]


def _parse_float(text: str) -> int | float | Decimal:
    """Parse as ``int`` or ``float`` if the text round-trips, ignoring trailing zeros; otherwise as ``Decimal``."""
    digits, number = text.rstrip("0"), float(text)
    if digits[-1] == "." and number:
        return int(digits[:-1])
    return number if "e" not in text and repr(number) == digits else Decimal(text)


def _parse_decimal(text: str) -> Decimal | _OutOfRangeNumber:
    try:
        return Decimal(text)
    except InvalidOperation:
        return _OutOfRangeNumber(text)


def _reject_constant(constant: str) -> None:
    raise json.JSONDecodeError("Not a JSON number", constant, 0)


def _replace_unpaired_surrogates(body: str) -> str:
    """Replace unpaired surrogate escapes with U+FFFD. JSON allows them, but UTF-8 cannot encode them."""
    return (
        _ESCAPE.sub(lambda match: match[1] or r"\ufffd", body)
        if _SURROGATE_ESCAPE.search(body)
        else body
    )
