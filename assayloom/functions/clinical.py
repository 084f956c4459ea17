"""Column expressions for critical result detection and turnaround time.

The expressions expect the result listing's original column names and raw string values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayloom.functions.columns import first_matching_label
from assayloom.functions.numbers import as_number, nan_to_null
from assayloom.functions.text import folded, lower_in
from assayloom.functions.times import as_time, minutes_between

# Source flag values that reports count as abnormal.
ABNORMAL_FLAGS = ("abnormal", "high")


def critical_reason(numeric_tests_only: bool = True) -> Column:
    """Return the reason a result is critical (``below``, ``above`` or ``flagged``), or null if it is not.

    Missing bounds are ignored, and a value equal to a bound is in range. With ``numeric_tests_only``,
    bounds apply only where the result type is numeric.
    """
    value = as_number("value")
    if numeric_tests_only:
        value = F.when(lower_in("result_type", "numeric"), value)
    return first_matching_label(
        {
            "below": value < nan_to_null("critical_min"),
            "above": value > nan_to_null("critical_max"),
            "flagged": folded("flag") == "critical",
        }
    )


def critical_label(numeric_tests_only: bool = True) -> Column:
    """Label a result as ``critical`` or ``not_critical``."""
    return first_matching_label(
        {"critical": critical_reason(numeric_tests_only).isNotNull()}, "not_critical"
    )


def turnaround_minutes() -> Column:
    """Return the signed number of minutes from ``ordered_at`` to ``performed_at``."""
    return minutes_between(as_time("ordered_at"), as_time("performed_at"))
