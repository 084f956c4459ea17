"""Parse timestamps and compute durations independently of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayloom.functions.columns import ColumnOrName, to_column, is_true
from assayloom.functions.text import PADDING, blank_to_null, trimmed

DEFAULT_AS_OF = date(2026, 7, 1)
DAYS_PER_YEAR = 365.25

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
# Fast path: nearly all timestamps have no padding or offset and need only one match and one cast.
_PLAIN_TIME = rf"\A{_DATE}(?:{_TIME_OF_DAY})?\z"
# Group 1 is the local timestamp and group 2 its UTC offset. A zone is only valid after a time of day.
_ANY_TIME = rf"\A{PADDING}({_DATE}(?:{_TIME_OF_DAY})?)(?:(?<!-\d\d)(?:Z|({_OFFSET})))?{PADDING}\z"


def as_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime as ``timestamp_ntz``. Values with an offset are converted to UTC."""
    text = to_column(text)
    local_ts = F.regexp_extract(text, _ANY_TIME, 1).try_cast("timestamp_ntz")
    offset = F.coalesce(
        blank_to_null(F.regexp_extract(text, _ANY_TIME, 2)), F.lit("00:00")
    )
    return F.when(text.rlike(_PLAIN_TIME), text.try_cast("timestamp_ntz")).when(
        text.rlike(_ANY_TIME), local_ts - offset.try_cast("interval hour to minute")
    )


def is_invalid_timestamp(text: ColumnOrName) -> Column:
    """Check whether a non-blank string fails to parse as a timestamp.

    Strict loads reject these values instead of reading them as null.
    """
    return is_true(trimmed(text) != "") & as_time(text).isNull()


def as_day(text: ColumnOrName) -> Column:
    """Parse a timestamp string and return its UTC date."""
    return as_time(text).cast("date")


def time_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC. Dates map to midnight, and naive datetimes are used as is."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal that stays constant across actions and task retries."""
    return time_literal(datetime.now(timezone.utc))


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring_index(to_column(timestamp).cast("date").cast("string"), "-", 2)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return signed seconds from ``start`` to ``end``, with microsecond precision."""
    # timestamp_diff would use the session time zone and be off by an hour across DST transitions.
    return (to_column(end) - to_column(start)).cast("decimal(18,6)").cast("double")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return signed, fractional minutes from ``start`` to ``end``."""
    return seconds_between(start, end) / 60


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return signed, fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / 3600


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return signed, fractional 24-hour days from ``start`` to ``end``."""
    return seconds_between(start, end) / 86400


def days_until(start_date: ColumnOrName, as_of: date) -> Column:
    """Return the number of calendar days from ``start_date`` to ``as_of``."""
    return F.datediff(time_literal(as_of).cast("date"), start_date)


def age_in_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return the age in 365.25-day years, truncated toward zero. Future birth dates can give a negative age."""
    return (days_until(birth_date, as_of) / DAYS_PER_YEAR).cast("int")
