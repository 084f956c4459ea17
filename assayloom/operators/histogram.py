"""Equal-width histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayloom.functions.columns import ColumnOrName, to_column
from assayloom.sources.scratch import freeze


def histogram(df: DataFrame, column: ColumnOrName, bins: int) -> DataFrame:
    """Count the non-null values in ``bins`` equal-width bins between the minimum and the maximum.

    Returns ``bin`` (zero-based), ``bin_low``, ``bin_high`` and ``count`` for each non-empty bin.
    The last bin includes its upper edge, and if all values are equal there is only bin 0.
    """
    # Materialize the counts so that the two passes do not each recompute the input.
    value_counts = freeze(df.groupBy(to_column(column).alias("x")).count()).dropna()
    min_value, max_value = value_counts.agg(F.min("x"), F.max("x")).first()
    if min_value is None:
        min_value = max_value = 0
    span = float(max_value - min_value)

    # Use exact integer subtraction where possible, since doubles lose precision on large ids.
    offset = F.coalesce(
        F.try_subtract("x", F.lit(min_value)).cast("double"),
        F.col("x") - float(min_value),
    )
    bin_index = (
        F.least(F.floor(bins * offset / span), F.lit(bins - 1)) if span else F.lit(0)
    )

    def bin_edge(index: Column) -> Column:
        return float(min_value) + index * span / bins

    return (
        value_counts.groupBy(bin_index.cast("int").alias("bin"))
        .agg(F.sum("count").alias("count"))
        .select(
            "bin",
            bin_edge(F.col("bin")).alias("bin_low"),
            bin_edge(F.col("bin") + 1).alias("bin_high"),
            "count",
        )
    )
