"""Deterministic pseudorandom values computed by hashing a seed, a salt and a row's key columns.

Unlike ``rand()``, they do not depend on partitioning or row order, so task retries and
reruns on another cluster produce the same values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayloom.functions.columns import ColumnOrName

DEFAULT_SEED = 42
_UNIFORM_RESOLUTION = 2**52


class RowRandomGenerator:
    """Per-row random value generator keyed by ``key_cols``. Different salts produce independent values."""

    def __init__(self, seed: int, *key_cols: ColumnOrName) -> None:
        self._seed = seed
        self._identity = key_cols

    def below(self, salt: str, bound: Column | int) -> Column:
        """Sample an integer uniformly from 0 to ``bound - 1``."""
        return F.pmod(
            F.xxhash64(F.lit(f"{self._seed}:{salt}"), *self._identity), F.lit(bound)
        )

    def between(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return (self.below(salt, high - low + 1) + low).cast("int")

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Select one of ``options`` with equal probability."""
        return F.get(F.lit(list(options)), self.between(salt, 0, len(options) - 1))

    def uniform(self, salt: str) -> Column:
        """Sample a double uniformly from the open interval (0, 1)."""
        return (self.below(salt, _UNIFORM_RESOLUTION) + 0.5) / _UNIFORM_RESOLUTION

    def standard_normal(self, salt: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.uniform(f"{salt} radius")))
        return radius * F.cos(2 * math.pi * self.uniform(f"{salt} angle"))

    def distinct_below(self, salt: str, bound: int, count: int) -> Column:
        """Sample an array of ``count`` integers from 0 to ``bound - 1`` without replacement."""
        ranks = F.array(*(self.below(f"{salt} {i}", bound - i) for i in range(count)))

        def append_sample(samples: Column, rank: Column) -> Column:
            # The rank indexes unused values only, so increment it to skip those already sampled.
            sample = F.aggregate(
                F.sort_array(samples),
                rank,
                lambda acc, used: acc + (acc >= used).cast("bigint"),
            )
            return F.array_append(samples, sample)

        return F.aggregate(
            ranks.cast("array<bigint>"), F.array().cast("array<bigint>"), append_sample
        )
