"""Clinical risk dashboards and reports: critical results and their turnaround times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.clinical import (
    critical_label,
    critical_reason,
    turnaround_minutes,
)
from assayloom.functions.numbers import as_number
from assayloom.functions.text import folded, coalesce_or_unknown, trimmed
from assayloom.functions.times import as_time
from assayloom.operators.dedupe import keep_first
from assayloom.operators.validation import require_non_empty
from assayloom.plans.boards.panels import (
    build_backlog_panels,
    build_histogram_panel,
    build_count_panel,
    publish_board,
)
from assayloom.sources.listings import Source, read_listing, read_listings
from assayloom.sources.scratch import stage


def critical_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return every critical result with its reason and turnaround time, for clinical follow-up."""
    return (
        read_listing(spark, source, "lab_results")
        .select(
            "arrival_no",
            "result_id",
            "order_id",
            "patient_user_id",
            trimmed("test_name").alias("test_name"),
            coalesce_or_unknown(trimmed("doctor_name")).alias("doctor_name"),
            as_number("value").alias("value_num"),
            critical_reason().alias("reason"),
            turnaround_minutes().alias("turnaround_minutes"),
        )
        .filter(F.col("reason").isNotNull())
    )


def latest_published_result(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most recently published result for each order."""
    return _get_latest_published(read_listing(spark, source, "lab_results")).select(
        "order_id",
        "result_id",
        "arrival_no",
        "published_at",
        "test_name",
        "value",
        folded("flag").alias("flag"),
    )


def clinical_risk_board(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    bins: int = 10,
) -> DataFrame:
    """Publish critical result counts and turnaround times, along with backlog, staff and billing panels."""
    results, orders, invoices = read_listings(
        spark, source, "lab_results", "lab_orders", "invoices"
    )
    panels = {
        "critical_split": build_count_panel(results, critical_label()),
        "critical_turnaround": build_histogram_panel(
            results.filter(critical_reason().isNotNull()), turnaround_minutes(), bins
        ),
        "staff_productivity": build_count_panel(
            results, coalesce_or_unknown(trimmed("performed_by_name"))
        ),
        **build_backlog_panels(orders),
        "paid_unpaid": build_count_panel(invoices, folded("status")),
    }
    return publish_board(output_dir, "clinical_risk_board", panels)


def order_level_board(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    bins: int = 20,
) -> DataFrame:
    """Publish risk, turnaround, staff and status panels from each order's latest published result.

    Range checks apply to any numeric value, regardless of result type. Fails before writing if
    there are no published results.
    """
    latest_results = stage(
        _get_latest_published(read_listing(spark, source, "lab_results")).select(
            "order_id",
            critical_label(numeric_tests_only=False).alias("risk"),
            turnaround_minutes().alias("minutes"),
            folded("publish_status").alias("publish_status"),
            folded("order_status").alias("order_status"),
            coalesce_or_unknown(trimmed("performed_by_name")).alias("performer"),
        )
    )
    require_non_empty(latest_results, "lab_results has no published result")
    panels = {
        "critical_split": build_count_panel(latest_results, "risk"),
        "turnaround": build_histogram_panel(latest_results, "minutes", bins),
        "publish_status": build_count_panel(latest_results, "publish_status"),
        "order_status": build_count_panel(latest_results, "order_status"),
        "orders_per_staff": latest_results.groupBy(
            F.col("performer").alias("label")
        ).agg(F.count("order_id").alias("figure")),
    }
    return publish_board(output_dir, "order_level_board", panels, "total")


def _get_latest_published(results: DataFrame) -> DataFrame:
    """Keep each order's latest result with published status. Null timestamps sort last; ties go to the lowest id."""
    parsed = results.withColumn("published_at", as_time("published_at"))
    published = parsed.filter(folded("publish_status") == "published")
    newest_first = [
        F.desc_nulls_last("published_at"),
        F.asc_nulls_last("result_id"),
        "arrival_no",
    ]
    return keep_first(published, ["order_id"], newest_first)
