"""Helpers for deduplicating records to one row per key.

Spark optimizes a ``row_number() = 1`` filter with a window group limit before the shuffle. Each task
deduplicates its own rows first, so even a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayloom.functions.columns import ColumnOrName

ARRIVAL_COLUMN = "arrival_no"


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, which should have no ties. Null keys form one group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key."""
    return keep_first(df, keys, [F.desc(name) for name in order_by])


def get_earliest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the earliest record for each key by arrival order, dropping rows with a null key."""
    return keep_first(df.filter(F.col(key).isNotNull()), [key], [ARRIVAL_COLUMN])


def get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each key by arrival order, dropping rows with a null key."""
    return keep_last(df.filter(F.col(key).isNotNull()), [key], [ARRIVAL_COLUMN])


def exclude_keys(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other_df``. Both must already be deduplicated by key.

    Spark may push an anti join below the deduplication, which shuffles every row of a hot key to one
    task. A left outer join is used instead because it is not pushed down.
    """
    excluded_keys = other_df.select(key, F.lit(True).alias("_known"))
    return (
        df.join(excluded_keys, key, "left")
        .filter(F.col("_known").isNull())
        .select(*df.columns)
    )
