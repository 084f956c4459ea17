"""Flatten measurement feeds: API responses with nested records and no declared schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.columns import first_matching_label
from assayloom.session import run_concurrently
from assayloom.sources import responses
from assayloom.sources.listings import Source, read_listing
from assayloom.sources.scratch import stage
from assayloom.sources.stored_table import output_table

_RECORD_KEY_COLUMNS = ("payload_id", "position")


def read_flattened_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """Read and deduplicate feed responses, then unwrap them into records with a ``leaves`` column."""
    payloads = read_listing(spark, source, "api_payloads").filter(responses.is_feed())
    return responses.unwrap_to_leaves(responses.deduplicate_responses(payloads))


def leaves_to_map() -> Column:
    """Convert a flattened record's leaves to a map from path to text value."""
    return F.map_from_arrays("leaves.path", "leaves.text")


def first_path_occurrence() -> Column:
    """Aggregate exploded leaves to find a path's first occurrence, ordered by record key and then ``place``."""
    return F.min(F.struct(*_RECORD_KEY_COLUMNS, "place"))


def json_flatten(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write one flat table per feed, with a column per dotted path, and return one row per leaf."""
    records = stage(
        responses.select_records(read_flattened_feeds(spark, source)).select(
            *_RECORD_KEY_COLUMNS, "leaves", "dataset"
        ),
        partition_by="dataset",
    )
    leaf_rows = records.select(
        "dataset",
        *_RECORD_KEY_COLUMNS,
        F.posexplode_outer("leaves").alias("place", "leaf"),
    )
    leaf_rows = leaf_rows.select("dataset", *_RECORD_KEY_COLUMNS, "place", "leaf.*")

    def write_feed(feed: Row) -> None:
        flat_df = _build_flat_table(
            records.filter(F.col("dataset") == feed.dataset), feed.layout
        )
        output_table(
            spark, output_dir, f"flat/{quote(feed.dataset, safe='')}"
        ).recreate(flat_df)

    run_concurrently(
        spark,
        (
            partial(write_feed, feed)
            for feed in _infer_feed_schemas(leaf_rows).toLocalIterator()
        ),
    )

    kind, text = F.col("kind"), F.col("text")
    return leaf_rows.filter(F.col("place").isNotNull()).select(
        "dataset",
        *_RECORD_KEY_COLUMNS,
        "path",
        "kind",
        F.when(kind.isin("string", "boolean"), text).alias("text_value"),
        F.when(kind == "number", text.try_cast("double")).alias("number_value"),
        F.col("length").alias("array_length"),
    )


def _infer_feed_schemas(leaf_rows: DataFrame) -> DataFrame:
    """Infer each feed's schema as ``layout``: its paths in first-seen order, each with the narrowest type that fits."""
    kind = F.nullif(F.col("kind"), F.lit("null"))
    column_type = first_matching_label(
        {
            "bigint": F.every(
                (kind == "number") & F.col("text").rlike(r"\A-?\d{1,18}\z")
            ),
            "double": F.every(kind == "number"),
            "boolean": F.every(kind == "boolean"),
        },
        otherwise="string",
    )
    paths = leaf_rows.groupBy("dataset", "path").agg(
        first_path_occurrence().alias("first"), column_type.alias("type")
    )
    field = F.when(F.col("path").isNotNull(), F.struct("first", "path", "type"))
    return paths.groupBy("dataset").agg(
        F.sort_array(F.collect_list(field)).alias("layout")
    )


def _build_flat_table(records: DataFrame, fields: Sequence[Row]) -> DataFrame:
    """Project records into one typed column per field. Arrays are kept as JSON strings rather than exploded."""
    leaf_map = F.col("texts")
    names = _deduplicate_column_names(
        [*_RECORD_KEY_COLUMNS, *(field.path for field in fields)]
    )
    values = [leaf_map[field.path].try_cast(field.type) for field in fields]
    return (
        records.withColumn("texts", leaves_to_map())
        .select(*_RECORD_KEY_COLUMNS, *values)
        .toDF(*names)
    )


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Add a suffix to duplicate column names, ignoring case as Spark does: ``Value``, ``value#2``."""
    name_counts, unique_names = Counter([""]), []
    for name in names:
        candidate = name
        while name_counts[candidate.lower()]:
            name_counts[name.lower()] += 1
            candidate = f"{name}#{name_counts[name.lower()]}"
        name_counts[candidate.lower()] += 1
        unique_names.append(candidate)
    return unique_names
