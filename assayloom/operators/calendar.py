"""Gap-filled daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one ``day`` row per date in ``[start, end]``, or no rows if either is null or ``end < start``."""
    return F.explode(F.when(start <= end, F.sequence(start, end))).alias("day")


def daily_balance(
    df: DataFrame, calendar: DataFrame, keys: Sequence[str], inflow: str, outflow: str
) -> DataFrame:
    """Sum the measure columns of ``df`` for each key and day in ``calendar``, and add a running ``balance``.

    Aggregating first limits the window to one row per key and day, regardless of the number of transactions.
    """
    group_cols = [*keys, "day"]
    measure_cols = [name for name in df.columns if name not in group_cols]
    daily_df = df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    running_window = Window.partitionBy(*keys).orderBy("day")
    filled_df = calendar.join(daily_df, group_cols, "left").fillna(0, measure_cols)
    return filled_df.withColumn(
        "balance", F.sum(F.col(inflow) - F.col(outflow)).over(running_window)
    )
