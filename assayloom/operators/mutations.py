"""Updates, deletes and patches as DataFrame transformations that return a table's new state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayloom.functions.columns import is_true
from assayloom.operators.dedupe import ARRIVAL_COLUMN
from assayloom.operators.lookup import lookup


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Assign new values where the condition is true. All expressions are evaluated against the original row."""
    return df.withColumns(
        {
            name: F.when(condition, expr).otherwise(F.col(name))
            for name, expr in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where the condition is true; a null condition keeps the row."""
    return df.filter(~is_true(condition))


def delete_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    only_where: Column | None = None,
    spread_by: Sequence[str] = (ARRIVAL_COLUMN,),
) -> DataFrame:
    """Remove the rows whose key is in the single-column ``keys_df`` and that satisfy ``only_where``, if given."""
    (key,) = keys_df.columns
    if only_where is None:
        return lookup(df, {key: keys_df}, "left_anti", spread_by).select(*df.columns)
    # Rows that cannot be deleted bypass the join to avoid shuffling them.
    return delete_where(df, only_where).unionByName(
        delete_by_keys(df.filter(only_where), keys_df, None, spread_by)
    )


def compact_patches(
    patches: DataFrame, key: str, fields: Sequence[str], order_col: str
) -> DataFrame:
    """Return the latest non-null value of each field per key, and the ``patch_count`` of distinct patches."""
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order_col))).alias(name)
        for name in fields
    ]
    keyed_patches = patches.filter(F.col(key).isNotNull())
    return keyed_patches.groupBy(key).agg(
        *latest_values, F.count_distinct(order_col).alias("patch_count")
    )


def apply_patches(df: DataFrame, patches: DataFrame, key: str) -> DataFrame:
    """Apply compacted ``patches``, returning all rows with ``found`` true and unmatched patches with ``found`` false.

    A null in ``patches`` keeps the existing value.
    """
    changes = patches.select(key, F.struct(*patches.columns).alias("_change"))
    fields = [name for name in patches.columns if name != key and name in df.columns]
    merged_cols = {name: F.coalesce(f"_change.{name}", name) for name in fields} | {
        "found": is_true(F.col("found"))
    }
    return (
        df.withColumn("found", F.lit(True))
        .join(changes, key, "full")
        .withColumns(merged_cols)
        .drop("_change")
    )
