"""Single-pass profiling of every column in a table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayloom.functions.columns import quote_identifier


def profile_columns(
    df: DataFrame, metrics: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Return each column's name, 1-based position and type, the table's ``row_count`` and the given ``metrics``."""
    column_profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            *(
                agg_func(F.col(quote_identifier(field.name))).alias(name)
                for name, agg_func in metrics.items()
            ),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline_outer("columns")
    )
