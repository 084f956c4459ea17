"""The typed billing table, loaded from the invoice listing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.numbers import MONEY, as_decimal
from assayloom.functions.text import folded
from assayloom.functions.times import as_time
from assayloom.operators.conform import create_literal_df
from assayloom.operators.dedupe import keep_first
from assayloom.plans.etl.runs import PreparedRuns, is_pending, open_run_table
from assayloom.sources.listings import Source, read_listing
from assayloom.sources.stored_table import output_table

logger = logging.getLogger(__name__)

BILLING_SCHEMA = f"id string, status string, total {MONEY}, created_at timestamp_ntz, updated_at timestamp_ntz"
RUN_REPORT_SCHEMA = (
    "run_no int, rows_before bigint, rows_after bigint, error_message string"
)


def to_billing_records(invoices: DataFrame) -> DataFrame:
    """Cast invoices to the billing schema, dropping null ids. A missing or unparseable total defaults to 0."""
    return invoices.filter(F.col("invoice_id").isNotNull()).select(
        F.col("invoice_id").cast("string").alias("id"),
        folded("status").alias("status"),
        F.coalesce(as_decimal("total", MONEY), F.lit(0).cast(MONEY)).alias("total"),
        as_time("created_at").alias("created_at"),
        as_time("updated_at").alias("updated_at"),
        "run_no",
        "arrival_no",
    )


def invoice_typed_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    reload_from: int | None = None,
) -> DataFrame:
    """Upsert pending runs into ``invoices_typed``, deduplicating invoices by earliest arrival within each run.

    Returns the table. Each run's row counts before and after cleanup are written to ``invoices_typed_runs``.
    """
    target_table = open_run_table(spark, output_dir, "invoices_typed", BILLING_SCHEMA)
    pending_df = read_listing(spark, source, "invoices").filter(
        is_pending(target_table, reload_from)
    )
    input_counts = dict(pending_df.groupBy("run_no").count().collect())
    deduped_df = keep_first(
        to_billing_records(pending_df), ["run_no", "id"], ["arrival_no"]
    ).drop("arrival_no")
    runs = PreparedRuns.write(
        deduped_df, refused=dict.fromkeys(input_counts, "no row has an invoice_id")
    )

    report_rows = [
        {
            "run_no": run_no,
            "rows_before": input_counts[run_no],
            "rows_after": run_result.row_count,
            "error_message": run_result.error,
        }
        for run_no, run_result in sorted(runs.verdicts.items())
    ]
    logger.info("Invoice runs: %s", report_rows)
    audit_table = output_table(
        spark, output_dir, "invoices_typed_runs"
    ).create_if_missing(RUN_REPORT_SCHEMA, ["run_no"])
    audit_table.upsert(create_literal_df(spark, report_rows, RUN_REPORT_SCHEMA))
    runs.merge_into(target_table)
    return target_table.read().drop("run_no")
