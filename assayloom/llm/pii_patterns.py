"""Rule-based PII detection using regular expressions and validators."""

from __future__ import annotations

import re
from collections.abc import Iterator


def is_ipv4(text: str) -> bool:
    """Return whether every octet of a dotted-decimal string is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def is_card(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])) % 10
        == 0
    )


def is_phone(text: str) -> bool:
    """Return whether the text has 10 to 15 digits."""
    return 10 <= len(_extract_digits(text)) <= 15


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


# The second alternative in the email and IP patterns consumes runs in which no match can start.
# Retrying at every position of such a run would take quadratic time.
_PATTERNS = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (re.compile(r"([0-9]+(?:\.[0-9]+){3})|[0-9]+"), is_ipv4),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])+)"), is_card),
    "phone": (re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), is_phone),
}
# Every match contains at least one of these characters, so they can be used to prefilter texts.
TRIGGERS = "@0123456789"


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each kind's leftmost non-overlapping matches that pass validation. Invalid matches are not rescanned."""
    for kind, (pattern, is_valid) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if match[1] and is_valid(match[1]):
                yield kind, *match.span()
