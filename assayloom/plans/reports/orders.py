"""Joins between orders and results, both deduplicated to the earliest-arriving record per ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.operators.dedupe import get_earliest_records, exclude_keys
from assayloom.operators.lookup import lookup, left_join_children
from assayloom.sources.listings import Source, read_listings


def orders_with_results(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join orders to their results."""
    orders, results = read_listings(spark, source, "lab_orders", "lab_results")
    dimensions = {"order_id": _map_orders_to_patients(orders)}
    result_columns = ("result_id", "test_name", "value", "flag")
    deduped_results = get_earliest_records(results, "result_id").select(
        "order_id", *result_columns
    )
    joined = lookup(
        deduped_results,
        dimensions,
        "inner",
        ["result_id"],
        skew_like=results,
        order_by=["order_id", "result_id"],
    )
    return joined.select("order_id", "patient_id", *result_columns)


def orders_with_optional_results(spark: SparkSession, source: Source) -> DataFrame:
    """Left join orders to their results, keeping orders that have none."""
    orders, results = read_listings(spark, source, "lab_orders", "lab_results")
    deduped_results = get_earliest_records(results, "result_id").select(
        "order_id", "result_id", "test_name"
    )
    joined = left_join_children(
        _map_orders_to_patients(orders), deduped_results, "order_id", "result_id"
    )
    return joined.select("order_id", "patient_id", "result_id", "test_name").orderBy(
        "order_id", "result_id"
    )


def orders_without_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with no matching results."""
    orders, results = read_listings(spark, source, "lab_orders", "lab_results")
    order_ids_with_results = (
        get_earliest_records(results, "result_id").select("order_id").distinct()
    )
    return exclude_keys(
        _map_orders_to_patients(orders), order_ids_with_results, "order_id"
    )


def _map_orders_to_patients(orders: DataFrame) -> DataFrame:
    return get_earliest_records(orders, "order_id").select(
        "order_id", F.col("patient_user_id").alias("patient_id")
    )
