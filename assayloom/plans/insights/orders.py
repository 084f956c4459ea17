"""Order backlog aging, stage durations and outstanding tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.columns import first_matching_label, is_true
from assayloom.functions.numbers import steady_sum
from assayloom.functions.text import folded
from assayloom.functions.times import (
    DEFAULT_AS_OF,
    as_time,
    days_between,
    seconds_between,
    time_literal,
)
from assayloom.operators.combine import union_by_name
from assayloom.operators.dedupe import get_latest_records
from assayloom.operators.mutations import compact_patches
from assayloom.operators.numbering import number_rows_within_groups
from assayloom.sources.listings import Source, read_listing, read_listings

CLOSED_STATUSES = ("published", "cancelled")
# Exclusive upper bound of each aging bucket, in days.
BACKLOG_AGING_BUCKETS = {"under_1_day": 1, "under_7_days": 7, "under_30_days": 30}


def backlog_aging(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Apply status updates, then count open orders by current status, priority and age at the start of ``as_of``."""
    orders, patches = read_listings(spark, source, "lab_orders", "record_patches")
    updates = compact_patches(
        patches.filter("entity = 'order'"), "order_id", ["status"], "patch_id"
    )
    current_orders = (
        get_latest_records(orders, "order_id")
        .join(
            updates.select("order_id", F.col("status").alias("updated_status")),
            "order_id",
            "left",
        )
        .select(
            folded(F.coalesce("updated_status", "status")).alias("status"),
            folded("priority").alias("priority"),
            as_time("ordered_at").alias("ordered_at"),
        )
    )
    age = days_between("ordered_at", time_literal(as_of))
    bucket = first_matching_label(
        {"undated": age.isNull()}
        | {name: age < days for name, days in BACKLOG_AGING_BUCKETS.items()},
        "older",
    )
    return (
        current_orders.filter(~is_true(F.col("status").isin(*CLOSED_STATUSES)))
        .groupBy("status", "priority", bucket.alias("age_band"))
        .agg(
            F.count("*").alias("order_count"),
            F.min("ordered_at").alias("oldest_ordered_at"),
        )
    )


def order_stage_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency of each order status transition and its mean and maximum duration in hours."""
    updates = (
        read_listing(spark, source, "record_patches")
        .filter("entity = 'order' AND order_id IS NOT NULL")
        .select("order_id", "patch_id", "sent_at", folded("status").alias("to_status"))
        .filter("to_status != ''")
        .distinct()
    )
    transitions = number_rows_within_groups(
        updates,
        ["order_id"],
        ["patch_id"],
        "update_no",
        previous={"from_status": "to_status", "began_at": "sent_at"},
    )
    seconds = F.col("seconds")
    return (
        transitions.filter("update_no > 1")
        .withColumn("seconds", seconds_between("began_at", "sent_at"))
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("order_id").alias("order_count"),
            (steady_sum(seconds) / F.count("*") / 3600).alias("avg_hours"),
            (F.max(seconds) / 3600).alias("max_hours"),
        )
    )


def outstanding_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Find ``missing`` tests and ``unrequested`` results for orders that have a request form."""
    requests, results = read_listings(spark, source, "order_requests", "lab_results")
    requested_test_id = F.explode("test_type_ids").alias("test_type_id")
    requested = requests.select(
        "order_id", requested_test_id, F.lit(True).alias("asked")
    )
    performed = results.select("order_id", "test_type_id", F.lit(False).alias("asked"))
    finding = first_matching_label(
        {"missing": F.every("asked"), "unrequested": ~F.some("asked")}
    )
    return (
        union_by_name([requested, performed])
        .dropna()
        .groupBy("order_id", "test_type_id")
        .agg(finding.alias("finding"))
        .filter(F.col("finding").isNotNull())
        .join(requests.select("order_id").distinct(), "order_id")
    )
