"""Streaming jobs that incrementally update billing tables from invoices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayloom.functions.numbers import MONEY, as_decimal, as_number
from assayloom.functions.text import folded
from assayloom.functions.times import as_day
from assayloom.operators.combine import union_by_name
from assayloom.operators.dedupe import get_latest_records
from assayloom.plans.etl.billing import BILLING_SCHEMA, to_billing_records
from assayloom.session import run_concurrently
from assayloom.sources.listings import Source
from assayloom.sources.schemas import LISTING_SCHEMAS
from assayloom.sources.scratch import resolve_output_folder
from assayloom.sources.stored_table import StoredTable, output_table
from assayloom.streaming.inputs import DEFAULT_BATCHES, stream_listing
from assayloom.streaming.runner import MicroBatch, start_job

INVOICES = "invoices_current"
UNIDENTIFIED = "invoices_without_id"
DAILY = "daily_revenue"
SUMS = "revenue_sums"
LEDGER = "revenue_ledger"
DAILY_SCHEMA = "day date, invoice_count bigint, billed double, paid double"
SUMS_SCHEMA = (
    f"day date, unit double, invoice_count bigint, billed {MONEY}, paid {MONEY}"
)
LEDGER_SCHEMA = f"invoice_id bigint, arrival_no bigint, day date, unit double, billed {MONEY}, paid {MONEY}"
# Up to 10^14 amounts below this threshold can be summed without decimal overflow.
_OVERSIZED_AMOUNT_THRESHOLD = 1e15

# The latest run takes precedence, with ties broken by the earliest arrival.
_PRECEDENCE_COLUMNS = ["run_no", "earliness"]


def stream_invoice_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the invoice listing into the typed billing table, and return that table."""
    output_dir = resolve_output_folder(spark, output_dir)
    start_invoice_upsert(
        stream_listing(spark, source, "invoices", output_dir, batches), output_dir
    ).awaitTermination()
    return output_table(spark, output_dir, INVOICES).read().drop("earliness")


def start_invoice_upsert(
    invoices_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming invoices into ``invoices_current``, quarantining those without an id.

    Each row stores its run number and arrival order, so the query is stateless and late data from an
    earlier run cannot overwrite a newer row.
    """
    spark = invoices_df.sparkSession
    schema = f"{BILLING_SCHEMA}, run_no int, earliness bigint"
    output_table(spark, output_dir, INVOICES).create_if_missing(
        schema, ["id"], _PRECEDENCE_COLUMNS, ranged_by="id"
    )
    quarantine_table = output_table(spark, output_dir, UNIDENTIFIED)
    quarantine_table.create_if_missing(
        LISTING_SCHEMAS["invoices"], ["arrival_no"], ranged_by="arrival_no"
    )

    def upsert_batch(batch: MicroBatch) -> None:
        billing_df = to_billing_records(batch.rows).withColumn(
            "earliness", F.bitwise_not("arrival_no")
        )
        updates = {
            UNIDENTIFIED: batch.rows.filter(F.col("invoice_id").isNull()),
            INVOICES: billing_df,
        }
        upserts = (
            partial(batch.once, batch.table(name), StoredTable.upsert, df)
            for name, df in updates.items()
        )
        run_concurrently(spark, upserts)

    return start_job(invoices_df, upsert_batch, output_dir, INVOICES, interval)


def stream_daily_revenue(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the invoice listing and return daily billed and paid revenue, rounded to the cent."""
    output_dir = resolve_output_folder(spark, output_dir)
    start_daily_revenue(
        stream_listing(spark, source, "invoices", output_dir, batches), output_dir
    ).awaitTermination()
    return output_table(spark, output_dir, DAILY).read()


def start_daily_revenue(
    invoices_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``daily_revenue``, counting only the latest arrival of each invoice.

    A ledger tracks each invoice's contribution. A correction retracts the previous contribution, even
    from a different day, and adds the new amounts. Sums use exact decimals to avoid rounding drift. An
    amount that could overflow them is stored as 1 with the amount as its ``unit`` multiplier, and is
    aggregated separately until the final daily total is computed.
    """
    get_table = partial(output_table, invoices_df.sparkSession, output_dir)
    get_table(DAILY).create_if_missing(DAILY_SCHEMA)
    get_table(SUMS).create_if_missing(SUMS_SCHEMA)
    get_table(LEDGER).create_if_missing(
        LEDGER_SCHEMA, ["invoice_id"], ranged_by="invoice_id"
    )

    zero = F.lit(0).cast(MONEY)
    is_oversized = F.abs("number") >= _OVERSIZED_AMOUNT_THRESHOLD
    billed = F.when(is_oversized, F.lit(1).cast(MONEY)).otherwise(
        F.coalesce(as_decimal("total", MONEY), zero)
    )
    entries_df = invoices_df.withColumn("number", as_number("total")).withColumn(
        "billed", billed
    )
    entries_df = entries_df.select(
        "invoice_id",
        "arrival_no",
        as_day("created_at").alias("day"),
        F.when(is_oversized, F.col("number")).otherwise(1.0).alias("unit"),
        "billed",
        F.when(folded("status") == "paid", F.col("billed"))
        .otherwise(zero)
        .alias("paid"),
    )
    return start_job(entries_df, _update_daily_revenue, output_dir, DAILY, interval)


def _update_daily_revenue(batch: MicroBatch) -> None:
    sums_table = batch.table(SUMS)
    ledger_table = batch.table(LEDGER)
    existing_df = ledger_table.read_near(batch.rows).select(
        "invoice_id", F.struct("*").alias("old")
    )
    changes_df = batch.cached(
        get_latest_records(batch.rows, "invoice_id")
        .join(existing_df, "invoice_id", "left")
        .filter(F.col("old").isNull() | (F.col("arrival_no") > F.col("old.arrival_no")))
    )
    additions_df = changes_df.select(
        "day", "unit", F.lit(1).alias("invoice_count"), "billed", "paid"
    )
    retractions_df = changes_df.select(
        "old.day",
        "old.unit",
        F.lit(-1).alias("invoice_count"),
        _negate_old_value("billed"),
        _negate_old_value("paid"),
    )
    totals_df = (
        union_by_name([sums_table.read(), additions_df, retractions_df])
        .groupBy("day", "unit")
        .agg(*(F.sum(name).alias(name) for name in ("invoice_count", "billed", "paid")))
        .filter("day IS NOT NULL AND invoice_count > 0")
    )
    # Commit the ledger last, so that a batch retried before that commit recomputes the same changes.
    batch.once(sums_table, StoredTable.replace, totals_df)
    aggregations = (
        F.sum("invoice_count").alias("invoice_count"),
        _sum_money("billed"),
        _sum_money("paid"),
    )
    batch.once(
        batch.table(DAILY),
        StoredTable.replace,
        sums_table.read().groupBy("day").agg(*aggregations),
    )
    batch.once(ledger_table, StoredTable.upsert, changes_df)


def _sum_money(column_name: str) -> Column:
    amount, unit = F.col(column_name), F.col("unit")
    regular_total = F.round(F.sum(F.when(unit == 1, amount).otherwise(0)), 2).cast(
        "double"
    )
    return (regular_total + F.sum(F.when(unit != 1, amount * unit).otherwise(0))).alias(
        column_name
    )


def _negate_old_value(column_name: str) -> Column:
    return (-F.col("old")[column_name]).alias(column_name)
