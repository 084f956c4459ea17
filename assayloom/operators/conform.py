"""Helpers for conforming DataFrames to a target schema."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from assayloom.errors import ValidationError
from assayloom.functions.columns import quote_identifier
from assayloom.functions.numbers import as_decimal, as_id, as_number, nan_to_null
from assayloom.functions.times import as_time

_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return with_defaults(spark.range(1).limit(0).select(), schema)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from JSON-serializable rows, such as a job report, without needing a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(
            F.from_json(F.lit(json.dumps(rows)), ArrayType(to_struct_type(schema)))
        )
    )


def canonical_name(name: str) -> str:
    """Trim and lowercase a column name."""
    return name.strip().lower()


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase all column names, raising ``ValidationError`` if any collide."""
    names = list(map(canonical_name, df.columns))
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValidationError(
            f"Columns differ only in case or padding: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def conform_to_schema(
    df: DataFrame, schema: StructType | str, keep_extra: bool = False
) -> DataFrame:
    """Normalize column names and cast to ``schema``. Missing columns and unparseable values become null.

    Columns not in ``schema`` are dropped or, with ``keep_extra``, appended with their original types.
    """
    df, schema = normalize_column_names(df), to_struct_type(schema)
    if keep_extra:
        schema = StructType(
            [*schema, *(field for field in df.schema if field.name not in schema.names)]
        )
    casts = {
        field.name: _cast_field(df.schema[field.name], field.dataType)
        for field in schema
        if field.name in df.columns
        and not _same_type(df.schema[field.name].dataType, field.dataType)
    }
    return with_defaults(df.withColumns(casts) if casts else df, schema)


def with_defaults(
    df: DataFrame,
    schema: StructType | str,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select and cast the columns of ``schema``. As in a SQL INSERT, missing columns get their default or null."""
    schema = to_struct_type(schema)
    if _same_type(df.schema, schema):
        return df
    input_cols = set(df.columns)

    def resolve_column(field: StructField) -> Column | str:
        if field.name not in input_cols:
            return (
                (defaults or {})
                .get(field.name, F.lit(None))
                .cast(field.dataType)
                .alias(field.name)
            )
        if _same_type(df.schema[field.name].dataType, field.dataType):
            return quote_identifier(field.name)
        return (
            F.col(quote_identifier(field.name)).cast(field.dataType).alias(field.name)
        )

    return df.select(*map(resolve_column, schema))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, since relational tables use only null for missing values."""
    float_cols = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    return df.withColumns(
        {
            name: nan_to_null(quote_identifier(name)).cast(dtype)
            for name, dtype in float_cols.items()
        }
    )


def _same_type(left: DataType, right: DataType) -> bool:
    return left.simpleString() == right.simpleString()


def _cast_field(field: StructField, target_type: DataType) -> Column:
    value = F.col(quote_identifier(field.name))
    # Include the UTC offset so that the timestamp denotes the same instant in any session time zone.
    text = (
        F.date_format(value, _INSTANT_FORMAT)
        if isinstance(field.dataType, TimestampType)
        else value.cast("string")
    )
    if isinstance(target_type, StringType):
        return text
    if isinstance(target_type, TimestampNTZType):
        return as_time(text)
    if isinstance(target_type, DoubleType):
        return as_number(text)
    if isinstance(target_type, DecimalType):
        return as_decimal(text, target_type.simpleString())
    if isinstance(target_type, IntegralType) and not isinstance(
        field.dataType, IntegralType
    ):
        return as_id(text).try_cast(target_type)
    if isinstance(target_type, ArrayType) and isinstance(field.dataType, StringType):
        return F.from_json(value, target_type)
    return value.try_cast(target_type)
