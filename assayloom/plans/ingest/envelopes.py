"""Unwrap landed API responses into raw records, and parse order responses into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.columns import first_matching_label
from assayloom.functions.numbers import as_id
from assayloom.functions.text import folded
from assayloom.functions.times import as_time
from assayloom.sources import responses
from assayloom.sources.listings import Source, read_listing
from assayloom.sources.schemas import LISTING_SCHEMAS
from assayloom.sources.scratch import stage
from assayloom.sources.stored_table import output_table

_ORDER_FIELDS = (
    "id",
    "order_id",
    "patient_id",
    "doctor_id",
    "priority",
    "status",
    "created_at",
)


def json_envelope_unwrap(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store response records as JSON, quarantine invalid responses, and return the shape of each response."""
    payloads = responses.deduplicate_responses(
        read_listing(spark, source, "api_payloads")
    )
    batch_label = first_matching_label(
        {"records": F.col("position").isNotNull()}, otherwise="recordless"
    )
    records_table = output_table(spark, output_dir, "raw_records").create_if_missing(
        responses.RECORD_SCHEMA
    )
    batches = records_table.prepare_batches(
        responses.unwrap_to_json(payloads).withColumn("part", batch_label), "part"
    )
    responses.quarantine(batches.rows, output_dir)
    records_table.commit_batch(batches, "records", replace=True)
    return responses.select_responses(batches.rows).select(
        "payload_id", "dataset", "shape", "record_count"
    )


def json_records_scan(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write order responses to a JSON landing table, then read them back and parse them into typed rows."""
    landing_table = output_table(spark, output_dir, "landed_orders")
    landing_table.create_if_missing(LISTING_SCHEMAS["api_payloads"], file_format="json")
    orders = read_listing(spark, source, "api_payloads").filter("dataset = 'orders'")
    landing_table.replace(responses.deduplicate_responses(orders))
    return parse_order_records(landing_table.read(), output_dir)


def parse_order_records(payloads: DataFrame, output_dir: str | None) -> DataFrame:
    """Parse order responses into records with a fixed schema. A malformed field nulls only its own column."""
    typed_columns = {
        "order_id": F.coalesce(as_id("id"), as_id("order_id")),
        "patient_id": as_id("patient_id"),
        "doctor_id": as_id("doctor_id"),
        "priority": folded("priority"),
        "status": folded("status"),
        "created_at": as_time("created_at"),
    }
    unwrapped = stage(responses.unwrap_to_fields(payloads, _ORDER_FIELDS))
    responses.quarantine(unwrapped, output_dir)
    return (
        responses.select_records(unwrapped)
        .withColumns(typed_columns)
        .select("payload_id", "position", *typed_columns)
    )
