"""Load API records with schema evolution and report schema drift between runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayloom.errors import ValidationError
from assayloom.functions.columns import first_matching_label
from assayloom.functions.times import is_invalid_timestamp
from assayloom.operators.combine import union_by_name
from assayloom.operators.conform import create_literal_df
from assayloom.operators.lookup import lookup
from assayloom.session import run_concurrently
from assayloom.sources import responses
from assayloom.sources.listings import Source, read_listing
from assayloom.sources.scratch import stage
from assayloom.sources.stored_table import output_table

TIME_FIELDS = ("created_at", "updated_at")
EXPECTED_FIELDS = {
    dataset: ("id", "order_id", *TIME_FIELDS, *dataset_fields)
    for dataset, dataset_fields in {
        "orders": (
            "patient_id",
            "doctor_id",
            "test_type",
            "status",
            "performed_by_name",
        ),
        "invoices": ("invoice_id", "amount", "status"),
        "results": (
            "result_id",
            "result_value",
            "result_status",
            "critical_flag",
            "performed_by_name",
        ),
    }.items()
}
_RECORD_KEY_COLUMNS = ("run_no", "payload_id", "position")


def schema_drift_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load all records with schema evolution, and report the fields added or removed in each run.

    Each dataset is written to a table such as ``orders_records``, with a string column for every expected or
    observed field. Previously loaded responses are skipped. With ``strict``, the load fails before writing
    any records if a non-blank ``created_at`` or ``updated_at`` is not a valid timestamp.
    """
    payloads = read_listing(spark, source, "api_payloads").filter(
        F.col("dataset").isin(*EXPECTED_FIELDS)
    )
    unwrapped = stage(
        responses.unwrap_to_map(responses.deduplicate_responses(payloads)),
        partition_by="dataset",
    )
    responses.quarantine(unwrapped, output_dir)
    records = responses.select_records(unwrapped)
    if strict:
        _validate_timestamps(records)

    entries = records.select(
        "dataset",
        "run_no",
        F.posexplode_outer("fields").alias("place", "field_name", "text"),
    )
    counts = stage(
        entries.groupBy("dataset", "run_no", "field_name").agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("records_begun"),
            F.count("field_name").alias("present_count"),
            F.count("text").alias("filled_count"),
        )
    )
    seen_fields = dict(
        counts.groupBy("dataset").agg(F.collect_set("field_name")).collect()
    )
    run_concurrently(
        spark,
        (
            partial(
                _append_records, records, name, seen_fields.get(name, ()), output_dir
            )
            for name in EXPECTED_FIELDS
        ),
    )
    return _build_drift_report(counts)


def _validate_timestamps(records: DataFrame) -> None:
    invalid_counts = records.agg(
        *(
            F.count_if(is_invalid_timestamp(F.col("fields")[name]))
            for name in TIME_FIELDS
        )
    ).first()
    if errors := [
        f"{name} in {count} records"
        for name, count in zip(TIME_FIELDS, invalid_counts)
        if count
    ]:
        raise ValidationError(f"Unreadable times: {', '.join(errors)}")


def _append_records(
    records: DataFrame, dataset: str, seen: Sequence[str], output_dir: str | None
) -> None:
    fields = dict.fromkeys([*EXPECTED_FIELDS[dataset], *sorted(seen)])
    # Append an underscore to names that are empty or collide with a record key column, ignoring trailing underscores.
    columns = [
        F.col("fields")[name].alias(
            name + "_" * (name.rstrip("_") in ("", *_RECORD_KEY_COLUMNS))
        )
        for name in fields
    ]
    table = output_table(records.sparkSession, output_dir, f"{dataset}_records")
    records = records.filter(F.col("dataset") == dataset)
    if table.folders:
        loaded_payload_ids = table.read().select("payload_id").distinct()
        records = lookup(
            records, {"payload_id": loaded_payload_ids}, "left_anti", ["position"]
        )
    new_records = records.select(*_RECORD_KEY_COLUMNS, *columns)
    table.create_if_missing(new_records.schema).add_columns(new_records.schema)
    table.append(new_records)


def _build_drift_report(counts: DataFrame) -> DataFrame:
    """Build the schema drift report from ``counts``, which has one row per dataset, run and field."""
    runs = counts.groupBy("dataset", "run_no").agg(
        F.sum("records_begun").alias("record_count")
    )
    runs = runs.withColumn(
        "is_later",
        F.row_number().over(Window.partitionBy("dataset").orderBy("run_no")) > 1,
    )
    expected_fields = [
        {"dataset": dataset, "field_name": name}
        for dataset, names in EXPECTED_FIELDS.items()
        for name in names
    ]
    expected_fields = create_literal_df(
        counts.sparkSession, expected_fields, "dataset string, field_name string"
    )
    fields = union_by_name([expected_fields, counts.dropna()]).groupBy(
        "dataset", "field_name"
    )
    fields = fields.agg(
        F.some(F.col("run_no").isNull()).alias("expected"),
        F.min("run_no").alias("first_run"),
    )

    run_fields = runs.join(fields, "dataset").filter("expected OR run_no >= first_run")
    run_fields = run_fields.join(
        counts, ["dataset", "run_no", "field_name"], "left"
    ).fillna(0, ["present_count", "filled_count"])
    is_present = F.col("present_count") > 0
    was_present = F.lag(is_present, default=False).over(
        Window.partitionBy("dataset", "field_name").orderBy("run_no")
    )
    drift = first_matching_label(
        {
            "appeared": is_present & ~was_present & F.col("is_later"),
            "vanished": was_present & ~is_present,
        }
    )
    count_cols = "record_count", "present_count", "filled_count"
    return run_fields.select(
        "dataset", "run_no", "field_name", "expected", *count_cols, drift.alias("drift")
    )
