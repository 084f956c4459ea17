"""Streaming jobs for order status and urgent order turnaround time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayloom.functions.text import folded
from assayloom.functions.times import as_time, minutes_between
from assayloom.operators.combine import union_by_name
from assayloom.operators.lookup import find_hot_keys, salted_join
from assayloom.sources.listings import Source
from assayloom.sources.scratch import resolve_output_folder
from assayloom.sources.stored_table import StoredTable, output_table
from assayloom.streaming.inputs import DEFAULT_BATCHES, stream_listing
from assayloom.streaming.runner import MicroBatch, start_job, start_stateful_job

STATUSES = "order_status"
MATCHES = "urgent_turnaround"
EVENTS = "turnaround_events"
MATCH_SCHEMA = """
    order_id bigint, result_id bigint, ordered_at timestamp_ntz, performed_at timestamp_ntz,
    turnaround_minutes double"""

_PATCH_COLUMNS = ("patch_id", "sent_at", "entity", "order_id", "status")
_ORDER_COLUMNS = ("order_id", "priority", "ordered_at")
_RESULT_COLUMNS = ("order_id", "result_id", "performed_at")


def stream_order_status(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream record patches to update each order's current status, and return the status table."""
    output_dir = resolve_output_folder(spark, output_dir)
    patches_df = stream_listing(
        spark, source, "record_patches", output_dir, batches, _PATCH_COLUMNS
    )
    start_order_status(patches_df, output_dir).awaitTermination()
    return output_table(spark, output_dir, STATUSES).read()


def start_order_status(
    patches_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start upserting into ``order_status``. Its min/max aggregates tolerate duplicate and out-of-order patches."""
    status_df = (
        patches_df.filter(
            "entity = 'order' AND order_id IS NOT NULL AND status IS NOT NULL"
        )
        .withColumn("status", folded("status"))
        .groupBy("order_id")
        .agg(
            F.max_by("status", "patch_id").alias("status"),
            F.max("patch_id").alias("last_patch_id"),
            F.max_by("sent_at", "patch_id").alias("status_sent_at"),
            F.min("sent_at").alias("first_sent_at"),
            F.min(F.when(F.col("status") == "published", F.col("sent_at"))).alias(
                "first_published_at"
            ),
        )
    )
    table = output_table(patches_df.sparkSession, output_dir, STATUSES)
    table.create_if_missing(status_df.schema, ["order_id"], ranged_by="order_id")
    return start_stateful_job(
        status_df, StoredTable.upsert, output_dir, STATUSES, interval
    )


def stream_order_turnaround(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join the urgent order and result streams, and return each match with its turnaround time."""
    output_dir = resolve_output_folder(spark, output_dir)
    orders_df = stream_listing(
        spark, source, "lab_orders", output_dir, batches, _ORDER_COLUMNS
    )
    results_df = stream_listing(
        spark, source, "lab_results", output_dir, batches, _RESULT_COLUMNS
    )
    start_order_turnaround(orders_df, results_df, output_dir).awaitTermination()
    return output_table(spark, output_dir, MATCHES).read()


def start_order_turnaround(
    orders_df: DataFrame,
    results_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a row to ``urgent_turnaround`` as soon as both an urgent order and a matching result have arrived.

    Either side can arrive arbitrarily late, so there is no watermark. Past events are stored in a
    narrow table instead of stream-stream join state, where a skewed order would overload a single task.
    """
    urgent_df = orders_df.filter(folded("priority") == "urgent").select(
        "order_id", as_time("ordered_at").alias("ordered_at")
    )
    performed_df = results_df.select(
        "order_id", "result_id", as_time("performed_at").alias("performed_at")
    )
    events_df = union_by_name([urgent_df.dropna(), performed_df.dropna()])
    output_table(orders_df.sparkSession, output_dir, EVENTS).create_if_missing(
        events_df.schema, ranged_by="order_id"
    )
    output_table(orders_df.sparkSession, output_dir, MATCHES).create_if_missing(
        MATCH_SCHEMA
    )
    return start_job(events_df, _match_orders_to_results, output_dir, MATCHES, interval)


def _match_orders_to_results(batch: MicroBatch) -> None:
    events_table = batch.table(EVENTS)
    events_df = batch.cached(batch.with_history(events_table, "order_id"))
    is_order = F.col("result_id").isNull()
    orders_df = events_df.filter(is_order).select(
        "order_id", "ordered_at", F.col("is_new").alias("order_is_new")
    )
    results_df = events_df.filter(~is_order).drop("ordered_at")
    hot_keys = find_hot_keys(results_df, ["order_id"])["order_id"]
    matches_df = (
        salted_join(
            results_df,
            orders_df,
            "order_id",
            hot_keys,
            ["result_id", "performed_at"],
            "inner",
        )
        .filter("is_new OR order_is_new")
        .withColumn("turnaround_minutes", minutes_between("ordered_at", "performed_at"))
    )
    # Write the events last: until they are committed, a retried batch produces the same matches.
    batch.once(batch.table(MATCHES), StoredTable.append, matches_df)
    batch.once(events_table, StoredTable.append, events_df.filter("is_new"))
