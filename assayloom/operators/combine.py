"""Helpers for combining and comparing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayloom.functions.columns import all_matching_labels, first_matching_label
from assayloom.operators.lookup import lookup
from assayloom.session import get_shuffle_partitions
from assayloom.sources.scratch import stage

# Target number of distinct values per side in each tile of a key's cross product.
TILE_SIDE = 256


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a ``label_col`` column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def cross_join_single_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_by_name(dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def find_unmatched_keys(
    left: DataFrame, right: DataFrame, key: str, labels: tuple[str, str]
) -> DataFrame:
    """Return the distinct keys found in only one table, with that table's label as ``side``. Null keys never match."""
    keys_df = union_with_labels(
        "side", {labels[0]: left.select(key), labels[1]: right.select(key)}
    )
    return (
        keys_df.groupBy(key)
        .agg(F.array_distinct(F.array(F.min("side"), F.max("side"))).alias("sides"))
        .filter((F.size("sides") == 1) | F.col(key).isNull())
        .select(F.explode("sides").alias("side"), key)
    )


def compare_by_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    columns: Sequence[str],
    labels: tuple[str, str],
) -> DataFrame:
    """Diff two tables on a unique key, returning a ``verdict`` and ``changed_columns``. Value comparison is null-safe.

    The verdict is ``same``, ``changed``, or the label of the only table that contains the key.
    """
    before, after = F.col("_left"), F.col("_right")
    changed_cols = all_matching_labels(
        {name: ~before[name].eqNullSafe(after[name]) for name in columns}
    )
    verdict = first_matching_label(
        {
            labels[0]: after.isNull(),
            labels[1]: before.isNull(),
            "same": before == after,
        },
        "changed",
    )
    return (
        left.select(key, F.struct(*columns).alias("_left"))
        .join(right.select(key, F.struct(*columns).alias("_right")), key, "full")
        .withColumn("verdict", verdict)
        .withColumn(
            "changed_columns",
            F.when(F.col("verdict") == "changed", F.array_join(changed_cols, ",")),
        )
        .drop("_left", "_right")
    )


def count_mismatched_pairs(
    left: DataFrame, right: DataFrame, key: str, left_col: str, right_col: str
) -> DataFrame:
    """Count the row pairs for each key and combination of mismatched values, as ``pair_count``.

    Row pairs are never materialized: each side is pre-aggregated by distinct value, and the counts
    are multiplied. Each key's cross product of distinct values is split into tiles of bounded size,
    so that a key with many values is distributed across tasks.
    """
    counts = stage(
        union_with_labels(
            "_side",
            {
                "left": left.select(key, F.col(left_col).alias("_value")),
                "right": right.select(key, F.col(right_col).alias("_value")),
            },
        )
        .filter(F.col(key).isNotNull())
        .groupBy("_side", key, "_value")
        .count()
    )
    band_counts = counts.groupBy(key).agg(
        *(
            F.ceil(F.count_if(F.col("_side") == side) / TILE_SIDE).alias(
                f"_{side}_bands"
            )
            for side in ("left", "right")
        )
    )
    counts = lookup(
        counts,
        {key: band_counts.filter("_left_bands > 0 AND _right_bands > 0")},
        "inner",
        ["_value"],
    )
    join_keys = [key, "_left_band", "_right_band"]

    def partition_by_tile(side: str, other_side: str, value_col: str) -> DataFrame:
        tiled_df = counts.filter(F.col("_side") == side).select(
            key,
            F.col("_value").alias(value_col),
            F.col("count").alias(f"_{side}_count"),
            F.pmod(F.xxhash64("_value"), F.col(f"_{side}_bands")).alias(
                f"_{side}_band"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_bands") - 1)).alias(
                f"_{other_side}_band"
            ),
        )
        # Repartition explicitly: the output is far larger than the inputs, so input size must not drive parallelism.
        return tiled_df.repartition(
            get_shuffle_partitions(left.sparkSession), *join_keys
        )

    return (
        partition_by_tile("left", "right", left_col)
        .join(partition_by_tile("right", "left", right_col).hint("merge"), join_keys)
        .filter(~F.col(left_col).eqNullSafe(F.col(right_col)))
        .select(
            key,
            left_col,
            right_col,
            (F.col("_left_count") * F.col("_right_count")).alias("pair_count"),
        )
    )
