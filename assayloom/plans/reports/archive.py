"""Reconciliation of current and archived results. Test names are matched exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.operators.combine import (
    compare_by_key,
    count_mismatched_pairs,
    find_unmatched_keys,
    union_by_name,
    union_with_labels,
)
from assayloom.operators.dedupe import get_latest_records
from assayloom.plans.store.tables import to_store_results
from assayloom.sources.listings import Source, read_listings

COMPARED_COLUMNS = ("order_id", "test_name", "value", "unit", "flag", "performed_at")
_TABLES = ("lab_results", "archived_results")
_UNMATCHED_STATUSES = ("current_only", "archived_only")


def result_name_union(spark: SparkSession, source: Source) -> DataFrame:
    """Union current and archived test names, both deduplicated (``union``) and with duplicates (``union_all``)."""
    test_names = union_by_name(
        df.select("test_name") for df in read_listings(spark, source, *_TABLES)
    )
    return union_with_labels(
        "variant", {"union": test_names.distinct(), "union_all": test_names}
    )


def diff_missing_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return test names that occur only in current results or only in the archive."""
    current, archive = read_listings(spark, source, *_TABLES)
    return find_unmatched_keys(current, archive, "test_name", _UNMATCHED_STATUSES)


def diff_changed_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count row pairs for each mismatched combination of current and archived values, per test."""
    current, archive = read_listings(spark, source, *_TABLES)
    return count_mismatched_pairs(
        to_store_results(current).select(
            "test_name", F.col("value").alias("current_value")
        ),
        archive.select("test_name", F.col("value").alias("archived_value")),
        "test_name",
        "current_value",
        "archived_value",
    )


def archive_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each result ID is current, archived or both, and which columns differ between the two."""
    results, archive = read_listings(spark, source, *_TABLES)
    current = get_latest_records(to_store_results(results), "result_id")
    return compare_by_key(
        current, archive, "result_id", COMPARED_COLUMNS, _UNMATCHED_STATUSES
    )
