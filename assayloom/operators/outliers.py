"""Sigma clipping: iteratively removing outliers that lie far from their group's mean."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayloom.functions.columns import is_true
from assayloom.operators.combine import union_by_name
from assayloom.operators.lookup import lookup
from assayloom.sources.scratch import stage


def sigma_clipped_stats(
    df: DataFrame, key: str, value_col: str, max_deviations: float
) -> DataFrame:
    """Per key, remove values more than ``max_deviations`` standard deviations from the mean until convergence.

    Returns ``value_count``, the number of ``passes`` that removed values, and the ``kept_count``, ``mean``
    and sample standard ``deviation`` of the remaining values. Keys and values must not be null.

    Each pass works on counts per distinct value, and only on the groups that have not converged.
    """
    df = stage(df.select(key, value_col))
    # Compute moments around the median to avoid catastrophic cancellation for large values.
    group_stats = df.groupBy(key).agg(
        F.count("*").alias("value_count"),
        F.percentile_approx(value_col, 0.5, 100).alias("_centre"),
    )
    counts = stage(
        lookup(
            df.groupBy(key, value_col).count(),
            {key: group_stats},
            "inner",
            [value_col],
            skew_like=df,
        )
    )
    remaining, converged = counts, []
    for iteration in count():
        moments = stage(_compute_moments(remaining, key, value_col, max_deviations))
        converged.append(
            moments.filter("NOT _has_outliers").withColumn("passes", F.lit(iteration))
        )
        bounds = moments.filter("_has_outliers").select(key, "_low", "_high")
        if bounds.isEmpty():
            break
        in_bounds = F.col(value_col).between(F.col("_low"), F.col("_high"))
        remaining = (
            lookup(counts, {key: bounds}, "inner", [value_col])
            .filter(in_bounds)
            .drop("_low", "_high")
        )
    return union_by_name(converged).select(
        key, "value_count", "passes", "kept_count", "mean", "deviation"
    )


def _compute_moments(
    counts: DataFrame, key: str, value_col: str, max_deviations: float
) -> DataFrame:
    weight = F.col("count")
    n = F.sum("count")
    max_abs = F.max(F.abs(value_col))

    def scaled_moments(scale: float) -> Column:
        offset = F.col(value_col) * scale - F.col("_centre") * scale
        total = F.sum(weight * offset)
        sum_squares = F.sum(weight * offset * offset)
        stddev = F.sqrt(
            F.try_divide(F.greatest(sum_squares - total * total / n, F.lit(0.0)), n - 1)
        )
        return F.array((F.col("_centre") * scale + total / n) / scale, stddev / scale)

    # Squares of extreme values would overflow or underflow. Scaling by a power of two is exact.
    moments = F.when(max_abs > 1e100, scaled_moments(2.0**-600)).when(
        max_abs < 1e-100, scaled_moments(2.0**600)
    )
    moments = moments.otherwise(scaled_moments(1.0))
    delta = max_deviations * F.col("deviation")
    # The bounds never widen, so a later pass cannot reintroduce a removed value.
    bounds = {
        "_low": F.greatest(F.col("mean") - delta, "_least"),
        "_high": F.least(F.col("mean") + delta, "_greatest"),
    }
    out_of_bounds = (F.col("_least") < F.col("_low")) | (
        F.col("_greatest") > F.col("_high")
    )
    return (
        counts.groupBy(key, "value_count", "_centre")
        .agg(
            n.alias("kept_count"),
            moments[0].alias("mean"),
            moments[1].alias("deviation"),
            F.min(value_col).alias("_least"),
            F.max(value_col).alias("_greatest"),
        )
        .withColumns(bounds)
        .withColumn(
            "_has_outliers", is_true(out_of_bounds & (delta > 0) & (delta < math.inf))
        )
    )
