"""Critical result metrics per test and time series per patient, based on the latest record for each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayloom.functions.clinical import ABNORMAL_FLAGS, critical_reason
from assayloom.functions.numbers import as_number
from assayloom.functions.text import folded
from assayloom.functions.times import as_day, as_time, hours_between
from assayloom.operators.dedupe import get_latest_records
from assayloom.operators.numbering import number_rows_within_groups
from assayloom.plans.model.cleaning import typed_results
from assayloom.sources.listings import Source, read_listing


def critical_rate_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count critical and abnormal results per test and day, and compute their rolling seven-day rates."""
    raw_results = read_listing(spark, source, "lab_results")
    results = raw_results.withColumns(
        {"day": as_day("performed_at"), "flag": folded("flag")}
    )
    daily_counts = (
        get_latest_records(results, "result_id")
        .filter(F.col("day").isNotNull())
        .groupBy("test_type_id", "day")
        .agg(
            F.count("*").alias("result_count"),
            F.count_if(F.col("flag") == "critical").alias("critical_count"),
            F.count_if(F.col("flag").isin(*ABNORMAL_FLAGS)).alias("abnormal_count"),
        )
    )
    # Each window partition has at most one row per day, regardless of the test's volume.
    window_7d = (
        Window.partitionBy("test_type_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    results_7d = F.sum("result_count").over(window_7d)
    return daily_counts.withColumns(
        {
            "results_7d": results_7d,
            "critical_rate_7d": F.sum("critical_count").over(window_7d) / results_7d,
            "abnormal_rate_7d": F.sum("abnormal_count").over(window_7d) / results_7d,
        }
    )


def critical_review_delays(
    spark: SparkSession, source: Source, *, target_hours: float = 4.0
) -> DataFrame:
    """Count, per test, the critical results a doctor reviewed within ``target_hours``, late, or not at all.

    Reviews with missing or unparseable timestamps count as neither on time nor late.
    """
    results = read_listing(spark, source, "lab_results").withColumn(
        "is_critical", critical_reason().isNotNull()
    )
    is_unreviewed = F.col("doctor_reviewed_by").isNull()
    review_hours = F.when(~is_unreviewed, F.col("hours_to_review"))
    return (
        typed_results(get_latest_records(results, "result_id").filter("is_critical"))
        .groupBy("test_type_id")
        .agg(
            F.count("*").alias("critical_count"),
            F.count_if(review_hours <= target_hours).alias("in_time_count"),
            F.count_if(review_hours > target_hours).alias("late_count"),
            F.count_if(is_unreviewed).alias("unreviewed_count"),
            F.max(review_hours).alias("max_review_hours"),
            F.min(F.when(is_unreviewed, F.col("performed_at"))).alias(
                "oldest_unreviewed_at"
            ),
        )
    )


def patient_result_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each numeric result with its sequence number per patient and test, and its change from the prior one."""
    results = read_listing(spark, source, "lab_results").select(
        "arrival_no",
        "result_id",
        "patient_user_id",
        "test_type_id",
        as_time("performed_at").alias("performed_at"),
        as_number("value").alias("value"),
    )
    series = number_rows_within_groups(
        get_latest_records(results, "result_id").drop("arrival_no").dropna(),
        keys=["patient_user_id", "test_type_id"],
        order=["performed_at", "result_id"],
        name="series_no",
        previous={"previous_value": "value", "previous_at": "performed_at"},
    )
    return series.select(
        "result_id",
        "patient_user_id",
        "test_type_id",
        "performed_at",
        "series_no",
        "value",
        "previous_value",
        (F.col("value") - F.col("previous_value")).alias("value_change"),
        hours_between("previous_at", "performed_at").alias("hours_since_previous"),
    )
