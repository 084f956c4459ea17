"""Infer the time, value and test name columns of feeds with unknown schemas, and build time series from them."""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.numbers import as_number
from assayloom.functions.times import as_time
from assayloom.operators.lookup import lookup
from assayloom.operators.numbering import number_rows
from assayloom.plans.ingest.feeds import (
    first_path_occurrence,
    read_flattened_feeds,
    leaves_to_map,
)
from assayloom.sources import responses
from assayloom.sources.listings import Source
from assayloom.sources.scratch import stage
from assayloom.sources.stored_table import output_table

logger = logging.getLogger(__name__)

# Known lowercase field names for each role. An exact match takes precedence over the heuristics.
TIME_FIELD_CANDIDATES = ("date", "created_at", "createdat", "result_date", "timestamp")
VALUE_FIELD_CANDIDATES = ("value", "result", "measured_value", "lab_value")
SERIES_FIELD_CANDIDATES = ("test_type", "testtype", "test_name", "testname", "analyte")


def infer_column_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each feed's time, value and test name columns, and count its numeric values."""
    return column_roles(responses.select_records(read_flattened_feeds(spark, source)))


def lab_series(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write and return each feed's numeric measurements, numbered in chronological order.

    The inferred columns are written to ``feed_roles``, with an error for any feed that has no value column.
    """
    unwrapped = stage(read_flattened_feeds(spark, source))
    responses.quarantine(unwrapped, output_dir)
    records = responses.select_records(unwrapped)

    error = F.when(F.col("value_column").isNull(), "no field holds a numeric value")
    report = column_roles(records).withColumn("error", error)
    roles = output_table(spark, output_dir, "feed_roles").replace(report).read()
    for feed in roles.toLocalIterator():
        logger.log(
            logging.ERROR if feed.error else logging.INFO,
            "Feed roles: %s",
            feed.asDict(),
        )

    leaf_map = leaves_to_map()
    points = (
        lookup(
            records,
            {"dataset": roles.drop("record_count")},
            "inner",
            ["payload_id", "position"],
        )
        .select(
            "dataset",
            "payload_id",
            "position",
            F.try_element_at(leaf_map, "series_column").alias("series"),
            F.try_element_at(leaf_map, "time_column").alias("measured_at"),
            F.try_element_at(leaf_map, "value_column").alias("value"),
        )
        .withColumns(
            {"measured_at": as_time("measured_at"), "value": as_number("value")}
        )
        .filter(F.col("value").isNotNull())
    )
    ranked = number_rows(
        points,
        ["dataset", F.asc_nulls_last("measured_at"), "payload_id", "position"],
        "rank",
    )
    # Safe to collect: there is one row per feed, and the driver already iterated over every feed to log it.
    min_rank_by_feed = dict(ranked.groupBy("dataset").agg(F.min("rank")).collect())
    min_rank = F.from_json(F.lit(json.dumps(min_rank_by_feed)), "map<string, bigint>")[
        F.col("dataset")
    ]
    series = ranked.withColumn("point_no", F.col("rank") - min_rank).drop("rank")
    return output_table(spark, output_dir, "lab_series").replace(series).read()


def column_roles(records: DataFrame) -> DataFrame:
    """Infer each feed's column roles from its flattened records.

    Known field names take precedence. Otherwise, the time column is a field whose name contains "date"
    or "time", and the value column is the field with the most numeric values whose name does not
    contain "id". Ties are broken by first occurrence.
    """
    leaf_index = F.col("place")
    field_name = F.lower("path")
    numeric_count = F.col("numbers")
    path_stats = (
        records.select(
            "dataset",
            "payload_id",
            "position",
            F.posexplode_outer("leaves").alias("place", "leaf"),
        )
        .groupBy("dataset", "leaf.path")
        .agg(
            first_path_occurrence().alias("first"),
            F.count(as_number("leaf.text")).alias("numbers"),
            F.count_if(leaf_index.isNull() | (leaf_index == 0)).alias("records_begun"),
        )
    )
    time_rank = F.when(field_name.isin(*TIME_FIELD_CANDIDATES), 0).when(
        field_name.contains("date") | field_name.contains("time"), 1
    )
    value_rank = F.when(
        field_name.isin(*VALUE_FIELD_CANDIDATES), F.array(F.lit(0))
    ).when(
        ~field_name.contains("id") & (numeric_count > 0),
        F.array(F.lit(1), -numeric_count),
    )
    series_rank = F.when(field_name.isin(*SERIES_FIELD_CANDIDATES), 0)

    def get_top_ranked(column_name: str, rank: Column) -> Column:
        return F.min_by(column_name, F.when(rank.isNotNull(), F.struct(rank, "first")))

    return path_stats.groupBy("dataset").agg(
        get_top_ranked("path", time_rank).alias("time_column"),
        get_top_ranked("path", value_rank).alias("value_column"),
        get_top_ranked("path", series_rank).alias("series_column"),
        F.sum("records_begun").alias("record_count"),
        F.coalesce(get_top_ranked("numbers", value_rank), F.lit(0)).alias(
            "numeric_count"
        ),
    )
