"""Random sampling from a pool of ids that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayloom.functions.draws import RowRandomGenerator
from assayloom.operators.lookup import lookup
from assayloom.operators.numbering import number_and_count


class SamplingPool:
    """An indexed single-column DataFrame, sampled by hashing each row to an index and joining on it."""

    def __init__(self, members: DataFrame) -> None:
        self._slots, self.size = number_and_count(
            members, members.columns, "_slot", start=0
        )

    def draw_one(
        self,
        df: DataFrame,
        output_col: str,
        rng: RowRandomGenerator,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Add ``output_col`` with a uniformly sampled member. The pool must not be empty."""
        indexed_df = df.withColumn("_slot", rng.below(output_col, self.size))
        return lookup(
            indexed_df,
            {"_slot": self._slots.toDF(output_col, "_slot")},
            "inner",
            spread_by,
        ).drop("_slot")

    def draw_several(
        self,
        df: DataFrame,
        output_col: str,
        rng: RowRandomGenerator,
        spread_by: Sequence[str],
        count: Column,
        max_count: int,
    ) -> DataFrame:
        """Add an array ``output_col`` of ``count`` members sampled without replacement, capped at the pool size."""
        positions = range(min(max_count, self.size))
        index_cols = {f"_slot{i}": F.col("_slots")[i] for i in positions}
        member_cols = [f"_member{i}" for i in positions]
        indexed_df = df.withColumn(
            "_slots", rng.distinct_below(output_col, self.size, len(positions))
        ).withColumns(index_cols)
        lookup_tables = {
            index_col: self._slots.toDF(member_col, index_col)
            for index_col, member_col in zip(index_cols, member_cols)
        }
        joined_df = lookup(indexed_df, lookup_tables, "left", spread_by)
        return joined_df.select(
            *df.columns,
            F.slice(F.array(*member_cols).cast("array<bigint>"), 1, count).alias(
                output_col
            ),
        )
