"""Readers for the laboratory listings, the named input tables of the jobs.

A source is a folder with one table per listing (``lab_orders.parquet``, ``lab_orders.json``,
``lab_orders.csv`` or a stored table ``lab_orders``), or a mapping from names to DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from assayloom.errors import MissingTableError
from assayloom.operators.conform import (
    to_struct_type,
    canonical_name,
    conform_to_schema,
)
from assayloom.session import run_concurrently
from assayloom.sources.files import Folder
from assayloom.sources.formats import READ_OPTIONS, read_options
from assayloom.sources.schemas import LISTING_SCHEMAS
from assayloom.sources.stored_table import StoredTable

Source = str | Mapping[str, DataFrame]


def read_as_stored(
    spark: SparkSession, source: Source, name: str, expected: Iterable[StructField] = ()
) -> DataFrame:
    """Read a listing with its source schema.

    Spark infers a Parquet schema from a single file, so any missing ``expected`` fields are added to
    the read schema in case other files contain them.
    """
    if isinstance(source, Mapping):
        if name not in source:
            raise MissingTableError(f"No {name} listing was given")
        return source[name]
    folder = Folder(spark, source)
    for file_format in READ_OPTIONS:
        if folder.has(file_name := f"{name}.{file_format}"):
            path = folder.child(file_name)
            df = spark.read.load(
                path, file_format, **read_options(spark, path, file_format)
            )
            inferred_columns = set(map(canonical_name, df.columns))
            missing_fields = [
                field for field in expected if field.name not in inferred_columns
            ]
            if missing_fields and file_format == "parquet":
                return spark.read.schema(
                    StructType([*df.schema, *missing_fields])
                ).parquet(path)
            return df
    return StoredTable(spark, folder.child(name)).read()


def read_listing(
    spark: SparkSession, source: Source, name: str, keep_extra: bool = False
) -> DataFrame:
    """Read a listing and conform it to its declared schema, appending undeclared columns if ``keep_extra``.

    Column names are trimmed and lowercased, missing columns are filled with null, and mismatched
    types are cast, so exports from other tools need no preprocessing.
    """
    schema = to_struct_type(LISTING_SCHEMAS[name])
    return conform_to_schema(
        read_as_stored(spark, source, name, expected=schema), schema, keep_extra
    )


def read_listings(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several listings concurrently with their declared schemas, and return them in ``names`` order."""
    return run_concurrently(
        spark, (partial(read_listing, spark, source, name) for name in names)
    )
