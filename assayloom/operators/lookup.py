"""Many-to-one joins that handle skewed join keys.

One control account holds a tenth of all results, and a few doctors and tests most of the rest. A
plain shuffle join would send each of these keys to a single task. Here the small side is broadcast if
its measured size allows. Otherwise hot keys are salted across the cluster, and adaptive query
execution handles any remaining skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayloom.functions.columns import is_true
from assayloom.operators.dedupe import ARRIVAL_COLUMN
from assayloom.session import get_shuffle_partitions
from assayloom.sources.scratch import stage

# A key is salted if it exceeds this fraction of the rows or half an average partition, whichever is smaller.
HOT_KEY_FRACTION = 0.01
# The minimum support that Spark's freqItems accepts. It bounds the number of hot keys.
MIN_HOT_KEY_FRACTION = 1e-4
SALTS_PER_PARTITION = 4
# Rows in the combined join and sort have the columns of both sides, so each task gets fewer rows than in a join.
RANGES_PER_PARTITION = 2


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of the inputs to ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return (
        sum(
            int(str(leaves.apply(i).stats().sizeInBytes()))
            for i in range(leaves.size())
        )
        <= threshold
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, list[Any]]:
    """Return a bounded list of values to salt per key column. One pass finds candidates, and a second counts them."""
    if not keys:
        return {}
    num_partitions = get_shuffle_partitions(df.sparkSession)
    support = max(min(HOT_KEY_FRACTION, 0.5 / num_partitions), MIN_HOT_KEY_FRACTION)
    hot_keys = {}
    for key, candidates in zip(keys, df.freqItems(list(keys), support).first()):
        counts = (
            dict(
                df.groupBy(F.when(_is_in(key, candidates), F.col(key)))
                .count()
                .collect()
            )
            if candidates
            else {}
        )
        # Salting a key with fewer rows than salts would replicate more rows than it redistributes.
        threshold = max(
            support * sum(counts.values()), SALTS_PER_PARTITION * num_partitions
        )
        hot_keys[key] = [
            value
            for value, count in counts.items()
            if value is not None and count > threshold
        ]
    return hot_keys


def lookup(
    df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "left",
    spread_by: Sequence[str] = (ARRIVAL_COLUMN,),
    skew_like: DataFrame | None = None,
    sparse: bool = False,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to each table in ``dimensions``, a mapping from join key to dimension table.

    A dimension has at most one row per key, and null keys never match. ``how`` is ``left``, ``inner``,
    ``left_semi`` or ``left_anti``. ``spread_by`` names the salt columns, which should distinguish rows with
    the same key. ``skew_like`` is an optional DataFrame with the same hot keys that is cheaper to scan.
    Use ``sparse`` when keys are mostly null: the input is read twice, but rows with no key to any large
    dimension skip the shuffle. ``order_by`` sorts the result by columns of ``df``. If it starts with
    the key of an inner lookup's only dimension, the join and the sort share one shuffle.
    """
    # A dimension with large inputs may still be small, so stage it to measure its actual size.
    sized_dims = {
        key: dim if dim.is_cached or fits_broadcast(dim) else stage(dim)
        for key, dim in dimensions.items()
    }
    shuffle_keys = [key for key, dim in sized_dims.items() if not fits_broadcast(dim)]
    null_key_df = None
    if sparse and shuffle_keys:
        has_key = reduce(or_, (F.col(key).isNotNull() for key in shuffle_keys))
        df, null_key_df = df.filter(has_key), df.filter(~has_key)
    hot_keys = find_hot_keys(df if skew_like is None else skew_like, shuffle_keys)
    if (
        how == "inner"
        and order_by
        and shuffle_keys == list(sized_dims) == [order_by[0]]
    ):
        return _join_and_sort(
            df, sized_dims[order_by[0]], order_by, hot_keys[order_by[0]], spread_by
        )
    # Run the shuffle joins first, while the rows are still narrow.
    for key in shuffle_keys:
        df = salted_join(df, sized_dims.pop(key), key, hot_keys[key], spread_by, how)
    if null_key_df is not None and how in ("left", "left_anti"):
        df = df.unionByName(null_key_df, allowMissingColumns=True)
    for key, dim in sized_dims.items():
        df = df.join(F.broadcast(dim), key, how)
    return df.orderBy(*order_by) if order_by else df


def prefilter_lookup(
    dim: DataFrame, key: str, references: Sequence[DataFrame], spread_by: Sequence[str]
) -> DataFrame:
    """Filter a large ``dim`` to the rows whose ``key`` appears in any column of the ``references``.

    Lookups from those references are unaffected, and the filtered dimension can often be broadcast.
    A dimension that is already small enough to broadcast is returned unchanged.
    """
    if fits_broadcast(dim):
        return dim
    keys_df = reduce(
        DataFrame.union,
        (df.select(F.explode(F.array(*df.columns)).alias(key)) for df in references),
    )
    return lookup(dim, {key: keys_df.dropna().distinct()}, "left_semi", spread_by)


def left_join_children(
    parents: DataFrame, children: DataFrame, key: str, child_id: str
) -> DataFrame:
    """Left join unique ``parents`` to their ``children``, handling skew in the number of children per parent.

    ``child_id`` must uniquely identify a child and must not be null.
    """
    if fits_broadcast(children):
        return parents.join(F.broadcast(children), key, "left")
    children = stage(children.filter(F.col(key).isNotNull()))
    hot_keys = find_hot_keys(children, [key])[key]
    joined = salted_join(children, parents, key, hot_keys, [child_id], "right")
    # A parent with a hot key always has children, so its unmatched replicas are salting artifacts. Drop them.
    return joined.filter(F.col(child_id).isNotNull() | ~_is_in(key, hot_keys))


def salted_join(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    hot_keys: Sequence[Any],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Shuffle join ``df`` to ``dim``, salting ``hot_keys`` and null keys to distribute them across tasks.

    The matching rows of ``dim`` are replicated once per salt. Salts are deterministic hashes, so a
    retried task sends every row to the same partition as the first attempt.
    """
    n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    is_hot = _is_in(key, hot_keys)
    salt = F.when(
        is_hot | F.col(key).isNull(),
        F.pmod(F.xxhash64(*spread_by), F.lit(n_salts)).cast("int"),
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    return (
        df.withColumn("_salt", salt)
        .join(dim.withColumn("_salt", all_salts), [key, "_salt"], how)
        .drop("_salt")
    )


def _join_and_sort(
    df: DataFrame,
    dim: DataFrame,
    order_by: Sequence[str],
    hot_keys: Sequence[Any],
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner join on the first column of ``order_by`` and sort the result, sharing one shuffle.

    Each ``dim`` row sorts just before the rows with its key, and its columns are forward-filled into them. This
    needs one task per key, so rows with ``hot_keys`` are joined beforehand and can be sorted by many tasks.
    """
    key, *sort_cols = order_by
    is_hot = _is_in(key, hot_keys)
    # Stage the input: range partitioning samples it before shuffling, which would repeat any upstream shuffle.
    df = stage(df.filter(F.col(key).isNotNull())).withColumn("_is_row", F.lit(True))
    dim = dim.withColumn("_found", F.lit(True))
    combined = (
        salted_join(
            df.filter(is_hot), dim.filter(is_hot), key, hot_keys, spread_by, "inner"
        )
        .unionByName(df.filter(~is_hot), allowMissingColumns=True)
        .unionByName(dim.filter(~is_hot), allowMissingColumns=True)
        .withColumn("_piece", F.when(is_hot, F.struct(*order_by)))
        .repartitionByRange(
            RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
            key,
            "_piece",
        )
    )
    window = (
        Window.partitionBy(key, "_piece")
        .orderBy("_is_row", *sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The window output is already in the requested order, so Spark plans no additional sort.
    return (
        combined.withColumns(
            {name: F.first(name).over(window) for name in dim.columns if name != key}
        )
        .filter("_is_row AND _found")
        .orderBy(key, "_piece", "_is_row", *sort_cols)
        .drop("_piece", "_is_row", "_found")
    )


def _is_in(key: str, values: Sequence[Any]) -> Column:
    return is_true(F.col(key).isin([value for value in values if value is not None]))
