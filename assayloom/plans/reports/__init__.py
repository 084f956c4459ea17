"""Joins, counts and comparisons over orders, results and the archive."""

from assayloom.plans.reports.archive import (
    archive_reconcile,
    diff_changed_values,
    diff_missing_keys,
    result_name_union,
)
from assayloom.plans.reports.listings import (
    newest_records,
    result_counts_by_test,
    review_split,
)
from assayloom.plans.reports.orders import (
    orders_with_optional_results,
    orders_with_results,
    orders_without_results,
)

__all__ = [
    "archive_reconcile",
    "diff_changed_values",
    "diff_missing_keys",
    "newest_records",
    "orders_with_optional_results",
    "orders_with_results",
    "orders_without_results",
    "result_counts_by_test",
    "result_name_union",
    "review_split",
]
