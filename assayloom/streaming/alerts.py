"""Streaming alerts for critical lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayloom.functions.clinical import critical_reason
from assayloom.sources.listings import Source
from assayloom.sources.scratch import resolve_output_folder
from assayloom.sources.stored_table import StoredTable, output_table
from assayloom.streaming.inputs import DEFAULT_BATCHES, stream_listing
from assayloom.streaming.runner import MicroBatch, start_job

ALERTS_TABLE = "critical_alerts"
_ALERT_COLUMNS = ("result_id", "patient_user_id", "test_type_id", "value")
_CRITICALITY_COLUMNS = ("flag", "result_type", "critical_min", "critical_max")


def stream_critical_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the result listing through the alert rules, and return all alerts raised."""
    output_dir = resolve_output_folder(spark, output_dir)
    results_df = stream_listing(
        spark,
        source,
        "lab_results",
        output_dir,
        batches,
        _ALERT_COLUMNS + _CRITICALITY_COLUMNS,
    )
    start_critical_alerts(results_df, output_dir).awaitTermination()
    return output_table(spark, output_dir, ALERTS_TABLE).read()


def start_critical_alerts(
    results_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each critical result to ``critical_alerts`` in the micro-batch where it first appears.

    Duplicates are ignored, a corrected critical value raises a new alert, and alerts are never retracted.
    """
    critical_df = results_df.select(
        *_ALERT_COLUMNS, critical_reason().alias("reason")
    ).filter(F.col("reason").isNotNull())
    output_table(results_df.sparkSession, output_dir, ALERTS_TABLE).create_if_missing(
        critical_df.schema, ranged_by="result_id"
    )
    return start_job(
        critical_df, _append_new_alerts, output_dir, ALERTS_TABLE, interval
    )


def _append_new_alerts(batch: MicroBatch) -> None:
    """Append new alerts, deduplicating against the alerts table, which is the job's only state."""
    alerts_table = batch.table(ALERTS_TABLE)
    batch.once(
        alerts_table,
        StoredTable.append,
        batch.with_history(alerts_table, "result_id").filter("is_new"),
    )
