"""Pure-Python reference implementations of the library's rules, used to compute expected test results."""

import json
import math
import statistics
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path

import pyarrow.parquet as pq

SPACES = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)
KEY_FIELDS = ["id", "order_id", "result_id", "invoice_id", "uuid", "_id"]
CLOCK_FORMS = [
    "99:99",
    "99:99:99",
    *("99:99:99." + "9" * digits for digits in range(1, 7)),
]


def listing(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def trim(text):
    return None if text is None else text.strip(SPACES)


def normalize_text(text):
    return None if text is None else trim(text).lower()


def number(text):
    if text is None or set(trim(text)) - set("0123456789+-.eE"):
        return None
    try:
        value = float(trim(text))
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def decimal(text, precision=38, scale=9):
    if number(text) is None or abs(number(text)) > 10**precision:
        return None
    exact = Decimal(trim(text)) if number(text) else Decimal(0)
    rounded = exact.quantize(Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=99))
    return rounded if rounded.adjusted() < precision - scale else None


def time(text):
    text = trim(text) or ""
    pattern = "".join("9" if char in "0123456789" else char for char in text)
    tz_suffix = next(
        (
            suffix
            for suffix in ("Z", "+99:99", "-99:99")
            if len(pattern) > 10 and pattern.endswith(suffix)
        ),
        "",
    )
    local_pattern = pattern.removesuffix(tz_suffix)
    if pattern != "9999-99-99" and not (
        local_pattern[:11] in ("9999-99-99T", "9999-99-99 ")
        and local_pattern[11:] in CLOCK_FORMS
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text[: len(local_pattern)])
        offset = (
            datetime.strptime(text[-5:], "%H:%M")
            if len(tz_suffix) > 1
            else datetime.min
        )
    except ValueError:
        return None
    return timestamp + (1 if tz_suffix.startswith("-") else -1) * timedelta(
        hours=offset.hour, minutes=offset.minute
    )


def field_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, float):
        return format(Decimal(repr(value)).normalize(), "f")
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def records(payloads):
    """Yield each record as (payload, position, fields), ordered by payload ID and position."""
    for _, payload in sorted(
        {payload["payload_id"]: payload for payload in payloads}.items()
    ):
        try:
            document = (
                json.loads(payload["body"] or "")
                if payload["http_status"] == 200
                else None
            )
        except ValueError:
            continue
        if isinstance(document, dict):
            wrapper_keys = (
                ["results", "data"]
                if payload["dataset"].endswith("_feed")
                else ["data"]
            )
            document = next(
                (
                    document[key]
                    for key in wrapper_keys
                    if isinstance(document.get(key), list)
                ),
                [document],
            )
        if isinstance(document, list):
            for position, fields in enumerate(
                item for item in document if isinstance(item, dict)
            ):
                yield payload, position, fields


def leaves(fields, prefix=""):
    flattened = {}
    for name, value in fields.items():
        child_leaves = (
            leaves(value, f"{prefix}{name}.")
            if isinstance(value, dict)
            else {prefix + name: value}
        )
        flattened |= {
            path: leaf for path, leaf in child_leaves.items() if path not in flattened
        }
    return flattened


def flatten_feeds(payloads):
    """Group records by feed, as (payload ID, position, flattened fields) tuples."""
    by_feed = {}
    for payload, position, fields in records(payloads):
        if payload["dataset"].endswith("_feed"):
            by_feed.setdefault(payload["dataset"], []).append(
                (payload["payload_id"], position, leaves(fields))
            )
    return by_feed


def infer_roles(feed):
    """Return a feed's inferred time, value and series field paths, and its count of numeric values."""
    paths = list(dict.fromkeys(path for *_, fields in feed for path in fields))
    numeric_counts = {
        path: sum(
            number(field_text(fields.get(path))) is not None for *_, fields in feed
        )
        for path in paths
    }

    def find_paths(*names):
        return [path for path in paths if path.lower() in names]

    time_paths = find_paths(
        "date", "created_at", "createdat", "result_date", "timestamp"
    )
    time_paths += [
        path for path in paths if "date" in path.lower() or "time" in path.lower()
    ]
    value_paths = find_paths("value", "result", "measured_value", "lab_value")
    value_paths += sorted(
        (path for path in paths if "id" not in path.lower() and numeric_counts[path]),
        key=lambda p: -numeric_counts[p],
    )
    series_paths = find_paths(
        "test_type", "testtype", "test_name", "testname", "analyte"
    )
    selected_paths = [
        candidates[0] if candidates else None
        for candidates in (time_paths, value_paths, series_paths)
    ]
    return *selected_paths, numeric_counts.get(selected_paths[1], 0)


def curated_batch(payloads, dataset, run_no):
    """Return a batch's deduplicated records by key, with fields as strings, or None if it fails validation."""
    batch = [
        payload
        for payload in payloads
        if (payload["dataset"], payload["run_no"]) == (dataset, run_no)
    ]
    rows = [
        {normalize_text(name): field_text(value) for name, value in fields.items()}
        for *_, fields in records(batch)
    ]
    for key in KEY_FIELDS:
        valid_rows = [
            row
            for row in rows
            if trim(row.get(key)) not in (None, "", "nan", "None", "null")
        ]
        if rows_by_key := {trim(row[key]): row for row in reversed(valid_rows)}:
            amounts = [
                row.get("amount")
                for row in rows_by_key.values()
                if dataset == "invoices"
            ]
            return (
                rows_by_key
                if all(text is None or decimal(text) is not None for text in amounts)
                else None
            )
    return None


def sigma_clip(values):
    """Iteratively drop 3-sigma outliers. Return the remaining values and the number of passes that dropped any."""
    passes = 0
    while len(set(values)) > 1:
        mean, stddev = statistics.fmean(values), statistics.stdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(values):
            break
        values, passes = inliers, passes + 1
    return values, passes
