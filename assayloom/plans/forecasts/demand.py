"""Forecast daily orders for capacity planning.

Demand has day-of-week seasonality and a trend. The model fits a linear trend to weekly totals, which
removes the seasonality, then allocates each forecast week to days by their historical shares.
It is trained on the full history, with exponential weighting that favors recent weeks.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from assayloom.functions.text import folded
from assayloom.functions.times import as_day, days_until, time_literal
from assayloom.operators.calendar import explode_date_range
from assayloom.operators.combine import union_by_name
from assayloom.operators.dedupe import get_latest_records
from assayloom.plans.forecasts.reporting import (
    compute_mean_absolute_errors,
    report_quality,
)
from assayloom.sources.listings import Source, read_listing
from assayloom.sources.scratch import stage
from assayloom.sources.stored_table import output_table

PRIORITIES = ("routine", "urgent")
BASELINE_DAYS = 28
HALF_LIFE_WEEKS = 26
# A slope fitted on a few weeks is mostly noise. This ridge penalty halves it with eight weeks of
# history and has little effect with a full year.
SLOPE_RIDGE_PENALTY = 5.0


def forecast_daily_orders(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    start: date = date(2026, 6, 3),
    days: int = 28,
) -> DataFrame:
    """Forecast routine and urgent orders for ``days`` days from ``start``, training only on earlier weeks.

    Returns the forecast with the actual counts. Mean absolute error is reported against a baseline
    that predicts the mean of the last four weeks.
    """
    orders = read_listing(spark, source, "lab_orders")
    counts = count_daily_orders(
        orders, start - timedelta(days=BASELINE_DAYS), start + timedelta(days=days)
    )
    forecast = output_table(spark, output_dir, "order_forecast").replace(
        extrapolate(counts, start)
    )
    errors = compute_mean_absolute_errors(
        forecast.read(), "actual_orders", "forecast_orders", "baseline_orders"
    )
    report_quality(forecast, "mean absolute error in orders per day", *errors)
    return forecast.read().drop("baseline_orders")


def count_daily_orders(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Count ``actual_orders`` per priority and day before ``end``, filling days without orders with 0.

    The date range begins at ``start`` or the first order date, whichever is earlier.
    """
    start, end = (time_literal(day).cast("date") for day in (start, end))
    cleaned = orders.withColumns(
        {"priority": folded("priority"), "day": as_day("ordered_at")}
    )
    filtered = get_latest_records(cleaned, "order_id").filter(
        F.col("priority").isin(*PRIORITIES) & (F.col("day") < end)
    )
    counts = stage(filtered.groupBy("priority", "day").count())
    days = counts.agg(F.least(F.min("day"), start).alias("first")).select(
        explode_date_range(F.col("first"), end - 1)
    )
    date_spine = days.select(
        "day",
        F.explode(F.lit(list(PRIORITIES))).alias("priority"),
        F.lit(0).alias("count"),
    )
    return (
        union_by_name([counts, date_spine])
        .groupBy("priority", "day")
        .agg(F.sum("count").alias("actual_orders"))
    )


def extrapolate(counts: DataFrame, start: date) -> DataFrame:
    """Return the days from ``start`` onward, with ``forecast_orders`` and ``baseline_orders`` based on earlier days.

    Window partitions contain one row per calendar day, regardless of order volume.
    """
    offset = F.col("offset")
    week = F.col("week")
    history = F.col("past")
    series_window = Window.partitionBy("priority")
    weekday_window = Window.partitionBy("priority", F.pmod(offset, F.lit(7)))
    counts = counts.withColumn("offset", -days_until("day", start)).withColumns(
        {
            "week": F.floor(offset / 7),
            "past": F.when(offset < 0, F.col("actual_orders")),
        }
    )
    # Exclude the weeks before the laboratory opened and its partial first week; they do not reflect demand.
    first_order_offset = F.min(F.when(history > 0, offset)).over(series_window)
    counts = counts.withColumn(
        "known",
        F.when(week >= F.least(F.ceil(first_order_offset / 7), F.lit(-1)), history),
    )

    observed = F.col("known")
    weight = F.when(observed.isNotNull(), F.pow(2.0, week / HALF_LIFE_WEEKS))

    def mean(value: Column, window: WindowSpec = series_window) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    slope = (mean(observed * week) - mean(observed) * mean(week)) / (
        mean(week * week) - mean(week) ** 2 + SLOPE_RIDGE_PENALTY
    )
    trend = mean(observed) + slope * (week - mean(week))
    weekday_factor = F.try_divide(mean(observed, weekday_window), mean(observed))
    return (
        counts.withColumns(
            {
                "forecast_orders": F.greatest(trend * weekday_factor, F.lit(0.0)),
                "baseline_orders": F.avg(
                    F.when(offset >= -BASELINE_DAYS, history)
                ).over(series_window),
            }
        )
        .filter(offset >= 0)
        .select(
            "priority", "day", "actual_orders", "forecast_orders", "baseline_orders"
        )
    )
