"""Parse numbers, amounts and IDs from strings, and round values for reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayloom.functions.columns import ColumnOrName, to_column
from assayloom.functions.text import PADDING, trimmed

MONEY = "decimal(38,9)"
MEASUREMENT = "decimal(10,2)"

# Spark's casts also accept nan, inf, 3d and hexadecimal, so validate strings with a regex before casting.
_NUMBER = rf"\A{PADDING}[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?{PADDING}\z"
# Fast path: nearly all values match one of these patterns and need no trimming or range check.
_PLAIN_NUMBER = r"\A-?\d{1,18}+(?:\.\d{1,18}+)?\z"
_PLAIN_ID = r"\A\d{1,18}+\z"
_NUMBER_PARTS = r"(?=[\d.])(\d*+)\.?+(\d*+)(?:[eE]([+-]?\d++))?"
# Every double at or above this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52
# Values below this magnitude round to zero in every decimal type, regardless of exponent.
_UNDERFLOW_THRESHOLD = 1e-39


def _number_text(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), trimmed(text))


def as_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    text = to_column(text)
    number = _number_text(text).try_cast("double")
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double")).when(
        F.abs(number) < math.inf, number
    )


def as_decimal(text: ColumnOrName, decimal_type: str) -> Column:
    """Parse a number as ``decimal_type``, rounding half away from zero. Return null on overflow."""
    text = to_column(text)
    numeric_text = _number_text(text)
    return (
        F.when(text.rlike(_PLAIN_NUMBER), text)
        .when(F.abs(numeric_text.try_cast("double")) < _UNDERFLOW_THRESHOLD, "0")
        .otherwise(numeric_text)
        .try_cast(decimal_type)
    )


def as_id(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer ID: ``7``, ``7.0`` and ``" 7"`` return 7, while ``7.5`` returns null."""
    text = to_column(text)
    # Inspect the digits directly, since a decimal cast would round away a very small fractional part.
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS, group) for group in (1, 2, 3)
    )
    significant_length = F.length(F.rtrim(F.concat(integer_part, fraction), F.lit("0")))
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0.0))
    is_integer = (significant_length == 0) | (
        significant_length <= F.length(integer_part) + shift
    )
    decimal_value = as_decimal(text, "decimal(38,0)")
    return F.when(text.rlike(_PLAIN_ID), text.try_cast("bigint")).when(
        is_integer, decimal_value.try_cast("bigint")
    )


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than every number."""
    return F.nanvl(number, F.lit(None).cast("double"))


def two_decimals(number: ColumnOrName) -> Column:
    """Round a double to two decimal places by scaling it and rounding half to even."""
    number = to_column(number)
    # Small negative values round to -0.0; adding zero normalizes that to 0.0.
    return F.when(
        F.abs(number) < _INTEGRAL_DOUBLE_THRESHOLD, F.rint(number * 100) / 100 + 0.0
    ).otherwise(number)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null if ``total`` is zero."""
    return two_decimals(F.try_divide(part, total) * 100)


def steady_sum(number: ColumnOrName) -> Column:
    """Sum decimal values across rows, independently of row order. Return 0 if there are no values.

    Values are accumulated as integer millionths, which is exact while the sum stays under nine billion,
    so results on a rounding boundary are stable across runs. Beyond that it is an ordinary sum of doubles.
    """
    number = to_column(number)
    millionths = F.rint(number * 1e6)
    return F.coalesce(
        F.nanvl(
            F.sum(millionths) / 1e6 + F.sum(number - millionths / 1e6), F.sum(number)
        ),
        F.lit(0.0),
    )


def rounded_sum(amount: ColumnOrName) -> Column:
    """Return the sum across rows to two decimal places, or 0 if there are no values."""
    return two_decimals(steady_sum(amount))


def rounded_mean(number: ColumnOrName) -> Column:
    """Return the mean of decimal values across rows to two decimal places, or null if there are no values."""
    return two_decimals(F.try_divide(steady_sum(number), F.count(number)))
