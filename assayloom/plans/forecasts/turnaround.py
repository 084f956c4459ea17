"""Predict a test's turnaround time in minutes at the time it is ordered.

Turnaround times are skewed and their factors are multiplicative: a slow test is even slower at night.
The model is therefore additive in log minutes, with one effect per factor and level. It is stored as
a small table, fitted with aggregations and applied with joins. Unseen levels have zero effect.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.text import folded
from assayloom.functions.times import minutes_between, time_literal
from assayloom.operators.combine import union_with_labels
from assayloom.operators.dedupe import get_latest_records
from assayloom.operators.lookup import lookup
from assayloom.plans.forecasts.reporting import (
    compute_mean_absolute_errors,
    report_quality,
)
from assayloom.plans.model.cleaning import typed_orders, typed_results
from assayloom.sources.listings import Source, read_listings
from assayloom.sources.scratch import stage
from assayloom.sources.stored_table import output_table

# Factors in fitting order, each with a pseudo-count that shrinks the effects of rare levels
# toward zero.
FACTOR_SHRINKAGE = {"overall": 0, "test": 1, "urgency": 5, "shift": 20}
HOURS_PER_SHIFT = 6


def predict_turnaround(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    train_before: date = date(2026, 4, 1),
) -> DataFrame:
    """Train on results ordered before ``train_before`` and predict turnaround for those ordered on or after it.

    The model is saved as ``turnaround_model``. Mean absolute error is reported against a baseline
    that always predicts the training median.
    """
    results = stage(
        get_results_with_turnaround(
            *read_listings(spark, source, "lab_results", "lab_orders")
        )
    )
    is_train = F.col("ordered_at") < time_literal(train_before)
    model = output_table(spark, output_dir, "turnaround_model").replace(
        fit_turnaround(results.filter(is_train))
    )

    scored = score_turnaround(results.filter(~is_train), model.read())
    predictions_df = scored.select("result_id", "actual_minutes", "predicted_minutes")
    predictions_table = output_table(
        spark, output_dir, "turnaround_predictions"
    ).replace(predictions_df)
    (median,) = (
        results.filter(is_train).agg(F.percentile_approx("actual_minutes", 0.5)).first()
    )
    eval_df = predictions_table.read().withColumn(
        "median", F.lit(median).cast("double")
    )
    errors = compute_mean_absolute_errors(
        eval_df, "actual_minutes", "predicted_minutes", "median"
    )
    report_quality(predictions_table, "mean absolute error in minutes", *errors)
    return predictions_table.read()


def get_results_with_turnaround(results: DataFrame, orders: DataFrame) -> DataFrame:
    """Join the latest record for each result to its order, keeping rows with positive ``actual_minutes``."""
    latest_results = get_latest_records(typed_results(results), "result_id").drop(
        "ordered_at"
    )
    latest_orders = get_latest_records(typed_orders(orders), "order_id").select(
        "order_id", "priority", "ordered_at"
    )
    return (
        lookup(latest_results, {"order_id": latest_orders}, "inner", skew_like=results)
        .select(
            "result_id",
            "test_type_id",
            "priority",
            "ordered_at",
            minutes_between("ordered_at", "performed_at").alias("actual_minutes"),
        )
        .filter("actual_minutes > 0")
    )


def fit_turnaround(train_df: DataFrame) -> DataFrame:
    """Estimate the ``effect`` of each ``factor`` and ``level``, fitting factors sequentially on the residuals."""
    # Pre-aggregate to one row per combination of levels, so the training data is scanned only once.
    group_stats = stage(
        train_df.groupBy(
            *(level.alias(factor) for factor, level in _factor_level_columns().items())
        ).agg(
            F.count("*").alias("results"),
            F.sum(F.log("actual_minutes")).alias("unexplained"),
        )
    )
    effects = {}
    for factor, pseudo_count in FACTOR_SHRINKAGE.items():
        smoothed_mean = F.sum("unexplained") / (F.sum("results") + pseudo_count)
        effect = stage(group_stats.groupBy(factor).agg(smoothed_mean.alias("effect")))
        effects[factor] = effect.toDF("level", "effect")
        residual = F.col("unexplained") - F.col("results") * F.col("effect")
        with_effect = lookup(
            group_stats, {factor: effect}, "inner", spread_by=list(FACTOR_SHRINKAGE)
        )
        group_stats = with_effect.withColumn("unexplained", residual).drop("effect")
    return union_with_labels("factor", effects)


def score_turnaround(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` from ``test_type_id``, ``priority`` and ``ordered_at``; null if the model is empty."""
    effects = {
        factor: model.filter(F.col("factor") == factor)
        .select("level", "effect")
        .toDF(factor, f"{factor}_effect")
        for factor in FACTOR_SHRINKAGE
    }
    intercept, *effect_cols = (F.col(f"{factor}_effect") for factor in FACTOR_SHRINKAGE)
    log_minutes = sum(
        (F.coalesce(effect, F.lit(0.0)) for effect in effect_cols), intercept
    )
    with_effects = lookup(
        df.withColumns(_factor_level_columns()), effects, spread_by=["result_id"]
    )
    return with_effects.select(
        *df.columns, F.exp(log_minutes).alias("predicted_minutes")
    )


def _factor_level_columns() -> dict[str, Column]:
    ordered_at = F.col("ordered_at")
    shift = F.concat_ws(
        " ",
        F.dayname(ordered_at.cast("date")),
        F.floor(F.hour(ordered_at) / HOURS_PER_SHIFT),
    )
    return {
        "overall": F.lit("all"),
        "test": F.coalesce(F.col("test_type_id").cast("string"), F.lit("")),
        "urgency": F.coalesce(folded("priority"), F.lit("")),
        "shift": shift,
    }
