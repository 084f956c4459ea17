"""Consecutive row numbers and lag values, without sorting a whole table or a large group in a single task."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayloom.functions.columns import ColumnOrName
from assayloom.session import get_shuffle_partitions
from assayloom.sources.scratch import freeze

MIN_CHUNK_ROWS = 5000
# Groups are counted by hash bucket. With this many, a bucket of small groups stays far below half a partition.
BUCKETS_PER_PARTITION = 16


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], name: str, start: int = 1
) -> DataFrame:
    """Sort by ``order``, which should have no ties, and add consecutive row numbers from ``start``."""
    return number_and_count(df, order, name, start)[0]


def number_and_count(
    df: DataFrame, order: Sequence[ColumnOrName], name: str, start: int
) -> tuple[DataFrame, int]:
    """Return the result of ``number_rows`` and the total row count.

    The rows are range-partitioned and sorted. A row's number is its position in its partition plus
    the size of all earlier partitions. The sorted data is checkpointed first: partition boundaries
    come from a sample, and must not change between counting and numbering.
    """
    sorted_df = freeze(
        df.orderBy(*order).withColumns(
            {"_block": F.spark_partition_id(), "_tick": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_block").agg(F.min("_tick"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total_rows = 0
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = start + total_rows - min_id
        total_rows += row_count
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col("_block")
    )
    return (
        sorted_df.withColumn(name, F.col("_tick") + offset).drop("_block", "_tick"),
        total_rows,
    )


def number_rows_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    start: int = 1,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Number the rows of each group from ``start``, like ``row_number`` but for groups of any size.

    ``previous`` maps new columns to source columns. Each new column holds the source value from the
    previous row in the group, like ``lag``.

    Most groups use a plain window, which needs one shuffle. Only those too large for a single task are
    sorted and numbered in chunks, which needs two.
    """
    previous = previous or {}
    df = freeze(df)
    is_large = _in_large_group(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    small_groups = df.filter(~is_large).select(
        "*",
        (F.row_number().over(window).cast("bigint") - 1 + start).alias(name),
        *(
            F.lag(source).over(window).alias(target)
            for target, source in previous.items()
        ),
    )
    return small_groups.union(
        _number_in_chunks(df.filter(is_large), keys, order, name, start, previous)
    )


def _in_large_group(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for rows whose group hashes to a bucket larger than half an average partition."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS_PER_PARTITION * num_partitions))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(sum(bucket_sizes.values()) / num_partitions / 2, MIN_CHUNK_ROWS)
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def _number_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    start: int,
    previous: Mapping[str, str],
) -> DataFrame:
    """Number rows like ``number_rows_within_groups``, splitting each group across multiple tasks.

    The sorted rows are split into equal chunks, at most one per shuffle partition, and the window runs per
    chunk and group. Only a chunk's last group can continue into the next chunk, so one carry-over row per
    chunk is enough to continue its numbering and lag values.
    """
    ranked, total_rows = number_and_count(df, [*keys, *order], "_rank", start=0)
    num_chunks = max(
        1, min(total_rows // MIN_CHUNK_ROWS, get_shuffle_partitions(df.sparkSession))
    )
    chunk_size = max(1, math.ceil(total_rows / num_chunks))
    ranked = ranked.withColumns(
        {"_chunk": F.expr(f"int(_rank div {chunk_size})"), "_group": F.struct(*keys)}
    )

    is_chunk_end = (
        (F.col("_rank") + 1) % chunk_size == 0 if num_chunks > 1 else F.lit(False)
    )
    chunk_ends = ranked.filter(is_chunk_end).select(
        "_group",
        (F.col("_chunk") + 1).alias("_chunk"),
        *(
            F.col(source).alias(f"_carried_{target}")
            for target, source in previous.items()
        ),
    )
    group_starts = (
        ranked.join(F.broadcast(chunk_ends.select("_group")), "_group", "left_semi")
        .groupBy("_group")
        .agg(F.min("_rank").alias("_group_start"))
    )
    carryover = chunk_ends.join(F.broadcast(group_starts), "_group")

    chunk_window = Window.partitionBy("_chunk", *keys).orderBy("_rank")
    index = F.row_number().over(chunk_window) - 1
    joined = ranked.repartitionById(num_chunks, "_chunk").join(
        F.broadcast(carryover), ["_chunk", "_group"], "left"
    )
    return joined.select(
        *df.columns,
        (F.coalesce(F.col("_rank") - F.col("_group_start"), index) + start).alias(name),
        *(
            F.when(index == 0, F.col(f"_carried_{target}"))
            .otherwise(F.lag(source).over(chunk_window))
            .alias(target)
            for target, source in previous.items()
        ),
    )
