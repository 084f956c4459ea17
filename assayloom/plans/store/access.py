"""Publish results as a named SQL table, or as a table clustered for lookups by order."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.columns import all_matching_labels
from assayloom.operators.conform import with_defaults
from assayloom.plans.model.cleaning import typed_results
from assayloom.sources.catalog import publish_table
from assayloom.sources.jdbc import JdbcDatabase
from assayloom.sources.listings import Source, read_listing
from assayloom.sources.stored_table import StoredTable, output_table

TYPED_RESULTS_SCHEMA = """
    arrival_no bigint, result_id bigint, order_id bigint, test_name string, unit string, value string,
    performed_at timestamp_ntz, critical_min double, critical_max double"""
_LOOKUP_COLUMNS = (
    "order_id",
    "arrival_no",
    "result_id",
    "test_name",
    "value",
    "unit",
    "flag",
    "performed_at",
)


def results_table_round_trip(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    table: str = "typed_results",
    jdbc_url: str | None = None,
) -> DataFrame:
    """Overwrite a SQL ``table`` with all results, storing NaN as null, and read it back.

    The table is in the session's catalog, or in the database at ``jdbc_url`` if one is given.
    The write is always persistent: without an ``output_dir``, the files go to the catalog's warehouse.
    """
    results = with_defaults(
        typed_results(read_listing(spark, source, "lab_results")), TYPED_RESULTS_SCHEMA
    )
    if jdbc_url is None:
        return publish_table(
            results,
            table,
            TYPED_RESULTS_SCHEMA,
            f"{output_dir}/{table}" if output_dir else None,
        )
    database = JdbcDatabase(jdbc_url)
    database.replace(results, table)
    return database.read(spark, table, split_by="arrival_no")


def clustered_lookup(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write all results clustered by order, then look up the lowest, highest and most frequent order ids."""
    table = output_table(spark, output_dir, "results_by_order")
    cluster_by_order(read_listing(spark, source, "lab_results"), table)

    order_id = F.col("order_id")
    result_counts = table.read().filter(order_id.isNotNull()).groupBy(order_id).count()
    target_ids = result_counts.agg(
        F.min(order_id).alias("lowest"),
        F.max(order_id).alias("highest"),
        F.min_by(order_id, F.struct(-F.col("count"), order_id)).alias("busiest"),
    ).first()
    lookup_label = F.explode(
        all_matching_labels(
            {
                label: order_id == target_id
                for label, target_id in target_ids.asDict().items()
            }
        )
    )
    return read_results_for_orders(table, set(target_ids) - {None}).select(
        lookup_label.alias("lookup"), *_LOOKUP_COLUMNS
    )


def cluster_by_order(results: DataFrame, table: StoredTable) -> None:
    """Write results sorted by order, so that each file and page covers a narrow range of order ids.

    Including ``arrival_no`` in the sort key lets a very large order span several files.
    """
    table.replace(
        results.repartitionByRange("order_id", "arrival_no").sortWithinPartitions(
            "order_id", "arrival_no"
        )
    )


def read_results_for_orders(
    table: StoredTable, order_ids: Collection[int]
) -> DataFrame:
    """Read the results of a few orders. Predicate pushdown uses Parquet statistics to skip most other data."""
    return table.read().filter(F.col("order_id").isin(list(order_ids)))
