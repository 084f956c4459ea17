"""Parse raw laboratory API responses into individual records.

A response is usable if its status is 200 and its body is a JSON array or object. For an array, the
records are the objects it contains. For an object, they come from its ``results`` array (measurement
feeds only), falling back to its ``data`` array and then to the object itself.

An *unwrapped* DataFrame has one row per record, with its zero-based ``position`` and the response's
``shape`` and ``record_count``. A response without records yields one row with a null position, so it
can be counted or quarantined in the same pass. Only unusable responses retain their ``body``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from assayloom.functions import json_values
from assayloom.functions.text import WHITE_SPACE
from assayloom.operators.lookup import fits_broadcast
from assayloom.sources.stored_table import output_table

# Pickle by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(json_values)

FEED_SUFFIX = "_feed"
_DUPLICATE_HASH_BUCKETS = 1 << 22
UNUSABLE_SHAPES = ("refused", "malformed", "scalar")
RECORD_SCHEMA = (
    "dataset string, run_no int, payload_id bigint, position int, record string"
)
QUARANTINE_SCHEMA = """
    payload_id bigint, run_no int, dataset string, fetched_at timestamp_ntz, http_status int,
    shape string, body string"""


def is_feed() -> Column:
    """Return whether a response belongs to a measurement feed."""
    return F.col("dataset").endswith(FEED_SUFFIX)


def is_unusable() -> Column:
    """Return whether an unwrapped response should be quarantined."""
    return F.col("shape").isin(*UNUSABLE_SHAPES)


def deduplicate_responses(
    payloads_df: DataFrame, duplicate_ids_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate responses by ``payload_id``, shuffling only the bodies of potential duplicates.

    Broadcasts the hash buckets of the duplicate ids instead of the ids, which bounds the broadcast size.
    Callers that have already counted the ids can pass ``duplicate_ids_df``.
    """
    if fits_broadcast(payloads_df):
        # Input this small is read by a single task, so the shuffle also parallelizes parsing.
        return payloads_df.dropDuplicates(["payload_id"])
    if duplicate_ids_df is None:
        duplicate_ids_df = payloads_df.groupBy("payload_id").count().where("count > 1")
    bucket = F.xxhash64("payload_id").bitwiseAND(_DUPLICATE_HASH_BUCKETS - 1)
    buckets_df = duplicate_ids_df.select(bucket.alias("_bucket")).distinct()
    unique_df, candidates_df = (
        payloads_df.join(F.broadcast(buckets_df), bucket == F.col("_bucket"), how)
        for how in ("anti", "semi")
    )
    return unique_df.union(candidates_df.dropDuplicates(["payload_id"]))


def unwrap_to_json(payloads_df: DataFrame) -> DataFrame:
    """Unwrap responses, serializing each ``record`` as compact JSON."""
    return _unwrap(payloads_df, json_values.compact_json, "string")


def unwrap_to_leaves(payloads_df: DataFrame) -> DataFrame:
    """Unwrap responses, flattening each record into ``leaves``, an ordered array of leaf paths, kinds and values."""
    leaves_type = "array<struct<path: string, kind: string, text: string, length: int>>"
    return _unwrap(payloads_df, json_values.leaves, leaves_type).withColumnRenamed(
        "record", "leaves"
    )


def unwrap_to_fields(payloads_df: DataFrame, field_names: Collection[str]) -> DataFrame:
    """Unwrap responses into one string column per requested field, ignoring case and padding in JSON keys."""
    cached_keys, source_keys = None, ()

    def extract_fields(record: dict) -> list[str | None]:
        nonlocal cached_keys, source_keys
        # Consecutive records usually have the same keys, so rebuild the mapping only when they change.
        if record.keys() != cached_keys:
            cached_keys, key_mapping = record.keys(), {
                name.strip(WHITE_SPACE).lower(): name for name in record
            }
            source_keys = [key_mapping.get(name) for name in field_names]
        return [json_values.field_text(value) for value in map(record.get, source_keys)]

    columns = {name: F.col("record")[index] for index, name in enumerate(field_names)}
    return (
        _unwrap(payloads_df, extract_fields, "array<string>")
        .withColumns(columns)
        .drop("record")
    )


def unwrap_to_map(payloads_df: DataFrame) -> DataFrame:
    """Unwrap responses into a ``fields`` map per record, with trimmed, lowercased keys and string values."""

    def to_field_map(record: dict) -> dict[str, str | None]:
        return {
            name.strip(WHITE_SPACE).lower(): json_values.field_text(value)
            for name, value in record.items()
        }

    return _unwrap(payloads_df, to_field_map, "map<string, string>").withColumnRenamed(
        "record", "fields"
    )


def select_records(unwrapped_df: DataFrame) -> DataFrame:
    """Filter an unwrapped DataFrame to the rows that contain a record."""
    return unwrapped_df.where(F.col("position").isNotNull())


def select_responses(unwrapped_df: DataFrame) -> DataFrame:
    """Filter an unwrapped DataFrame to one row per response."""
    return unwrapped_df.where(F.col("position").isNull() | (F.col("position") == 0))


def quarantine(unwrapped_df: DataFrame, output_dir: str | None) -> None:
    """Upsert unusable responses, including their bodies, into ``unusable_responses`` by ``payload_id``."""
    table = output_table(unwrapped_df.sparkSession, output_dir, "unusable_responses")
    table.create_if_missing(QUARANTINE_SCHEMA, key=["payload_id"])
    table.upsert(unwrapped_df.where(is_unusable()))


def _unwrap(
    payloads_df: DataFrame, convert_record: Callable[[dict], Any], record_type: str
) -> DataFrame:
    """Parse each body once with an Arrow UDF, then explode the converted records into rows."""
    parsed_schema = StructType.fromDDL(f"shape string, records array<{record_type}>")
    arrow_type = to_arrow_type(parsed_schema)

    @F.arrow_udf(parsed_schema)
    def parse_bodies(bodies: pa.Array, feed_flags: pa.Array) -> pa.Array:
        parsed_bodies = [
            json_values.parse_body(
                body, ("results", "data") if feed_flag else ("data",), convert_record
            )
            for body, feed_flag in zip(bodies.to_pylist(), feed_flags.to_pylist())
        ]
        return pa.array(parsed_bodies, arrow_type)

    is_http_ok = F.col("http_status") == 200
    return (
        payloads_df.withColumn(
            "opened", parse_bodies(F.when(is_http_ok, F.col("body")), is_feed())
        )
        .withColumn(
            "shape", F.when(is_http_ok, F.col("opened.shape")).otherwise("refused")
        )
        .withColumns(
            {
                "record_count": F.size("opened.records"),
                "body": F.when(is_unusable(), F.col("body")),
            }
        )
        .select("*", F.posexplode_outer("opened.records").alias("position", "record"))
        .drop("opened")
    )
