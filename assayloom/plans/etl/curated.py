"""Curated load: transform raw API responses into one current row per order, invoice and result.

A batch contains the records of one dataset for one run. Its key field is inferred, records with a
null key are dropped, and duplicates are removed by keeping the first record per key. A batch fails
without modifying the table if it has no records, no key field or an invalid amount. Otherwise it is
upserted, overwriting every column of matching rows, even with nulls.

All jobs in this module can be safely restarted on the same output location after an interruption.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.columns import first_matching_label
from assayloom.functions.numbers import MONEY, as_decimal
from assayloom.functions.text import usable_key
from assayloom.functions.times import utc_now
from assayloom.operators.conform import create_literal_df
from assayloom.operators.dedupe import keep_first
from assayloom.plans.etl.datasets import DATASETS, Dataset
from assayloom.plans.etl.keys import KEY_FIELDS, key_field
from assayloom.plans.etl.runs import (
    PreparedRuns,
    ValidationResult,
    is_pending,
    open_run_table,
)
from assayloom.session import run_concurrently
from assayloom.sources import responses
from assayloom.sources.listings import Source, read_listing
from assayloom.sources.scratch import stage
from assayloom.sources.stored_table import StoredTable, output_table

AUDIT_SCHEMA = """
    run_id bigint, run_no int, dataset_name string, row_count bigint, load_status string,
    error_message string, created_at timestamp_ntz"""


@dataclass(frozen=True)
class AuditStep:
    """A batch and its sequential ID in the audit table."""

    run_id: int
    run_no: int
    dataset_name: str


def curated_orders_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    reload_from: int | None = None,
) -> DataFrame:
    """Load pending runs into ``orders_curated`` and return the table."""
    return load_dataset(
        read_listing(spark, source, "api_payloads"),
        DATASETS["orders"],
        output_dir,
        reload_from,
    )


def curated_invoices_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    reload_from: int | None = None,
) -> DataFrame:
    """Load pending runs into ``invoices_curated`` and return the table. An invalid amount fails its entire run."""
    return load_dataset(
        read_listing(spark, source, "api_payloads"),
        DATASETS["invoices"],
        output_dir,
        reload_from,
    )


def curated_results_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    reload_from: int | None = None,
) -> DataFrame:
    """Load pending runs into ``results_curated`` and return the table.

    A run keyed by ``order_id`` keeps one result per order.
    """
    return load_dataset(
        read_listing(spark, source, "api_payloads"),
        DATASETS["results"],
        output_dir,
        reload_from,
    )


def load_dataset(
    payloads: DataFrame,
    dataset: Dataset,
    output_dir: str | None,
    reload_from: int | None = None,
) -> DataFrame:
    """Load a dataset's pending runs, reprocess runs from ``reload_from`` onward, and return the curated table."""
    table = open_curated_table(payloads.sparkSession, output_dir, dataset)
    prepare_runs(
        payloads.filter(is_pending(table, reload_from)), [dataset], output_dir
    )[dataset.name].merge_into(table)
    return table.read().drop("run_no")


def curated_etl_run(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load orders, invoices and results for every pending run, and return the full audit table.

    Each batch gets one audit row, whether it succeeds or fails, and a failure does not stop later batches.
    """
    tables = {
        name: open_curated_table(spark, output_dir, dataset)
        for name, dataset in DATASETS.items()
    }
    audit_table = output_table(spark, output_dir, "etl_run_audit").create_if_missing(
        AUDIT_SCHEMA
    )
    payloads = read_listing(spark, source, "api_payloads")
    if steps := _get_unaudited_steps(payloads, audit_table):
        runs = prepare_runs(
            payloads.filter(F.col("run_no") >= steps[0].run_no),
            DATASETS.values(),
            output_dir,
        )
        # The audit is written last, so an interrupted job may have loaded runs that are not yet audited.
        merges = (
            partial(runs[name].merge_into, table, table.marks.get("last_run"))
            for name, table in tables.items()
        )
        run_concurrently(spark, merges)
        entries = [
            _build_audit_entry(step, runs[step.dataset_name].verdict(step.run_no))
            for step in steps
        ]
        audit_df = create_literal_df(spark, entries, AUDIT_SCHEMA).withColumn(
            "created_at", utc_now()
        )
        audit_table.append(audit_df, last_step=asdict(steps[-1]))
    return audit_table.read().orderBy("run_id")


def prepare_runs(
    payloads: DataFrame, datasets: Collection[Dataset], output_dir: str | None
) -> dict[str, PreparedRuns]:
    """Return the deduplicated, validated batches in ``payloads`` by dataset, quarantining invalid responses."""
    records, batches = _extract_records(payloads, datasets, output_dir)
    tasks = {
        dataset.name: partial(_prepare_dataset_runs, dataset, records, batches)
        for dataset in datasets
    }
    return dict(zip(tasks, run_concurrently(payloads.sparkSession, tasks.values())))


def _get_unaudited_steps(
    payloads: DataFrame, audit_table: StoredTable
) -> list[AuditStep]:
    """Return the batches after the last audited one, which may be mid-run if the job was interrupted."""
    names, last_id, last_batch = list(DATASETS), 0, ()
    if "last_step" in audit_table.marks:
        last_step = AuditStep(**audit_table.marks["last_step"])
        last_id, last_batch = last_step.run_id, (
            last_step.run_no,
            names.index(last_step.dataset_name),
        )
        payloads = payloads.filter(F.col("run_no") >= last_step.run_no)
    run_numbers = sorted(
        row.run_no for row in payloads.select("run_no").distinct().collect()
    )
    pending = [
        (run, name)
        for run, name in product(run_numbers, names)
        if (run, names.index(name)) > last_batch
    ]
    return [
        AuditStep(run_id, *batch)
        for run_id, batch in enumerate(pending, start=last_id + 1)
    ]


def open_curated_table(
    spark: SparkSession, output_dir: str | None, dataset: Dataset
) -> StoredTable:
    """Open the dataset's curated table, creating it if it does not exist."""
    return open_run_table(spark, output_dir, dataset.table_name, dataset.schema)


def _extract_records(
    payloads: DataFrame, datasets: Collection[Dataset], output_dir: str | None
) -> tuple[DataFrame, list[Row]]:
    """Parse the responses once and quarantine invalid ones.

    Returns the records, along with each batch's record count and key field.
    """
    fields = dict.fromkeys(
        [*KEY_FIELDS, *(name for dataset in datasets for name in dataset.fields)]
    )
    dataset_payloads = payloads.filter(
        F.col("dataset").isin([dataset.name for dataset in datasets])
    )
    # Skip response deduplication to avoid shuffling the bodies; records are deduplicated by key later.
    unwrapped = stage(responses.unwrap_to_fields(dataset_payloads, fields))
    responses.quarantine(unwrapped, output_dir)
    batches = unwrapped.groupBy("dataset", "run_no").agg(
        F.count("position").alias("records"), key_field().alias("key")
    )
    return responses.select_records(unwrapped), batches.collect()


def _prepare_dataset_runs(
    dataset: Dataset, records: DataFrame, batches: Sequence[Row]
) -> PreparedRuns:
    batches = [batch for batch in batches if batch.dataset == dataset.name]
    keyed = records.filter(F.col("dataset") == dataset.name).withColumn(
        "id", _record_key_column(batches)
    )
    deduped = keep_first(
        keyed.filter(F.col("id").isNotNull()),
        ["run_no", "id"],
        ["payload_id", "position"],
    )
    run_errors = {
        batch.run_no: (
            f"none of {', '.join(KEY_FIELDS)} holds a key"
            if batch.records
            else "the batch has no records"
        )
        for batch in batches
        if not batch.key
    }
    return PreparedRuns.write(
        _parse_and_validate_amounts(
            deduped.select("run_no", "id", *dataset.fields), dataset
        ),
        run_errors,
    )


def _record_key_column(batches: Sequence[Row]) -> Column:
    """Return an expression for each record's key, read from the key field inferred for its run."""
    runs_by_field = defaultdict(list)
    for batch in batches:
        runs_by_field[batch.key].append(batch.run_no)
    key_exprs = (
        F.when(F.col("run_no").isin(runs_by_field[name]), F.col(name))
        for name in KEY_FIELDS
    )
    return usable_key(F.coalesce(*key_exprs))


def _parse_and_validate_amounts(df: DataFrame, dataset: Dataset) -> DataFrame:
    if not dataset.amounts:
        return df
    amounts = {name: as_decimal(name, MONEY) for name in dataset.amounts}
    error_conditions = {
        f"a record's {name} is no number that fits {MONEY}": F.col(name).isNotNull()
        & amount.isNull()
        for name, amount in amounts.items()
    }
    return df.withColumns({"fault": first_matching_label(error_conditions), **amounts})


def _build_audit_entry(step: AuditStep, result: ValidationResult) -> dict[str, object]:
    status = "FAILED" if result.error else "SUCCESS"
    return asdict(step) | {
        "row_count": result.row_count,
        "load_status": status,
        "error_message": result.error,
    }
