"""Inventory of an arbitrary SQL schema: tables, duplicate rows and candidate keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, VariantType

from assayloom.functions.columns import quote_identifier
from assayloom.operators.conform import create_literal_df
from assayloom.session import run_concurrently
from assayloom.sources.catalog import get_catalog_tables, register_listings
from assayloom.sources.listings import Source

INVENTORY_SCHEMA = (
    "table_name string, row_count bigint, distinct_rows bigint, key_columns string"
)
_DIGEST_LENGTH = 64


def schema_inventory(
    spark: SparkSession, source: Source, *, schema: str | None = None
) -> DataFrame:
    """Return the row count, distinct row count and candidate key columns of each table in a SQL ``schema``.

    A candidate key column has no nulls and is unique across distinct rows. If ``schema`` is omitted,
    the source listings are first registered in a dedicated schema.
    """
    tables = get_catalog_tables(spark, schema or register_listings(spark, source))
    profiles = run_concurrently(
        spark, (partial(_profile_table, name, table) for name, table in tables.items())
    )
    return create_literal_df(spark, profiles, INVENTORY_SCHEMA)


def _profile_table(name: str, table: DataFrame) -> dict[str, object]:
    df = table.select(*map(_hash_if_long, table.schema)).toDF(
        *(f"c{i}" for i in range(len(table.columns)))
    )
    distinct_df = df.groupBy(*df.columns).count()
    row_count, distinct_rows, *non_null_counts = distinct_df.agg(
        F.sum("count"), F.count("*"), *map(F.count, df.columns)
    ).first()
    # Only columns without nulls can be keys, so skip the exact distinct count for the rest.
    non_null_indices = [
        i for i, count in enumerate(non_null_counts) if count == distinct_rows > 0
    ]
    distinct_counts = (
        df.agg(*(F.count_distinct(df.columns[i]) for i in non_null_indices)).first()
        if non_null_indices
        else ()
    )
    candidate_keys = [
        table.columns[i]
        for i, count in zip(non_null_indices, distinct_counts)
        if count == distinct_rows
    ]
    counts = {"row_count": row_count or 0, "distinct_rows": distinct_rows}
    return {
        "table_name": name,
        **counts,
        "key_columns": ",".join(candidate_keys) or None,
    }


def _hash_if_long(field: StructField) -> Column:
    """Hash long strings with SHA-256 to reduce shuffle size. Unhashed strings are too short to equal a digest."""
    column = F.col(quote_identifier(field.name))
    if isinstance(field.dataType, StringType):
        return (
            F.when(F.octet_length(column) < _DIGEST_LENGTH, column)
            .otherwise(F.sha2(column, 256))
            .cast("binary")
        )
    return F.to_json(column) if isinstance(field.dataType, VariantType) else column
