"""Operational dashboards: backlog, workload, staff and revenue."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.numbers import as_number, steady_sum
from assayloom.functions.text import folded, coalesce_or_unknown
from assayloom.functions.times import as_day
from assayloom.operators.combine import union_with_labels
from assayloom.operators.dedupe import get_earliest_records
from assayloom.operators.validation import require_non_empty
from assayloom.plans.boards.panels import (
    build_backlog_panels,
    build_histogram_panel,
    build_count_panel,
    build_non_null_count_panel,
    publish_board,
)
from assayloom.plans.model.names import UserDirectory
from assayloom.sources.listings import Source, read_listing, read_listings
from assayloom.sources.scratch import stage

logger = logging.getLogger(__name__)


def operations_board(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish backlog, priority mix, staff productivity, flag, invoice status and daily revenue panels over all rows.

    The row count of each listing is logged and stored in the dashboard's ``listing_rows`` metadata.
    """
    listing_names = ("lab_orders", "lab_results", "invoices", "lab_users")
    orders, results, invoices, users = listings = read_listings(
        spark, source, *listing_names
    )
    row_counts = dict(_row_counts(dict(zip(listing_names, listings))).collect())
    logger.info("Rows per listing: %s", row_counts)
    panels = {
        **build_backlog_panels(orders),
        "staff_productivity": _results_per_performer(results, UserDirectory(users)),
        "flag_distribution": build_count_panel(results, folded("flag")),
        "paid_unpaid": build_count_panel(invoices, folded("status")),
        "daily_revenue": _revenue_per_day(invoices),
    }
    return publish_board(
        output_dir, "operations_board", panels, "value", listing_rows=row_counts
    )


def orders_trend_board(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish backlog, priority mix and daily trend panels, deduplicating orders by earliest arrival.

    Fails before writing if no order has an id, including when the id column is missing.
    """
    raw_df = read_listing(spark, source, "lab_orders")
    orders = stage(
        get_earliest_records(raw_df, "order_id").select(
            "status", "priority", as_day("ordered_at").alias("day")
        )
    )
    require_non_empty(orders, "lab_orders has no row with an order_id")
    panels = {
        **build_backlog_panels(orders),
        "daily_orders": build_non_null_count_panel(orders, "day"),
        "cleanup": _row_counts({"rows_before": raw_df, "rows_after": orders}),
    }
    return publish_board(output_dir, "orders_trend_board", panels)


def order_workload_board(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    bins: int = 10,
) -> DataFrame:
    """Publish order row counts by raw status, raw priority and doctor, and a histogram of patient ids."""
    orders = read_listing(spark, source, "lab_orders")
    panels = {
        "by_status": build_non_null_count_panel(orders, "status"),
        "by_priority": build_non_null_count_panel(orders, "priority"),
        "by_doctor": build_non_null_count_panel(orders, "ordered_by_doctor_id"),
        "patient_id_histogram": build_histogram_panel(orders, "patient_user_id", bins),
    }
    return publish_board(output_dir, "order_workload_board", panels)


def _row_counts(dfs: dict[str, DataFrame]) -> DataFrame:
    return union_with_labels(
        "label",
        {label: df.agg(F.count("*").alias("figure")) for label, df in dfs.items()},
    )


def _results_per_performer(
    results: DataFrame, user_directory: UserDirectory
) -> DataFrame:
    """Count results by performer name, falling back to account name. Pre-aggregating keeps the join small."""
    return (
        results.groupBy("performed_by_name", "performed_by")
        .count()
        .join(
            user_directory.names("performed_by", "account_name"), "performed_by", "left"
        )
        .groupBy(
            coalesce_or_unknown("performed_by_name", "account_name").alias("label")
        )
        .agg(F.sum("count").alias("figure"))
    )


def _revenue_per_day(invoices: DataFrame) -> DataFrame:
    return (
        invoices.select(
            as_day("created_at").cast("string").alias("label"),
            as_number("total").alias("total"),
        )
        .groupBy("label")
        .agg(steady_sum("total").alias("figure"))
        .dropna(subset=["label"])
    )
