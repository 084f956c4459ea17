"""Audits of entered result flags and the test catalogue's reference ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayloom.functions.analytes import rule_flag, match_rule_number
from assayloom.functions.columns import first_matching_label
from assayloom.functions.numbers import as_number
from assayloom.functions.text import folded
from assayloom.operators.dedupe import get_latest_records
from assayloom.operators.lookup import lookup
from assayloom.operators.outliers import sigma_clipped_stats
from assayloom.plans.model.cleaning import BOUND_COLUMNS, typed_catalogue
from assayloom.sources.listings import Source, read_listing, read_listings

# Z-score covering the central 95% of a normal distribution.
RANGE_Z_SCORE = 1.96


def classify_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each result as normal, abnormal or critical using the first rule that matches its test name."""
    results = read_listing(spark, source, "lab_results")
    return results.withColumns(
        {"rule_no": match_rule_number("test_name"), "number": as_number("value")}
    ).select(
        "arrival_no",
        "rule_no",
        rule_flag("rule_no", "value", "number").alias("rule_flag"),
    )


def flag_bounds_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare entered flags with flags derived from catalogue bounds, per test, to find missed critical results."""
    results, tests = read_listings(spark, source, "lab_results", "test_types")
    bounds = typed_catalogue(tests).select("test_type_id", *BOUND_COLUMNS)
    value = F.col("value")
    bounds_flag = first_matching_label(
        {
            "critical": (value < F.col("critical_min"))
            | (value > F.col("critical_max")),
            "abnormal": (value < F.col("normal_min")) | (value > F.col("normal_max")),
        },
        otherwise="normal",
    )
    test_total = F.sum("result_count").over(Window.partitionBy("test_type_id"))
    return (
        lookup(
            _get_numeric_results(results),
            {"test_type_id": bounds},
            "inner",
            skew_like=results,
        )
        .groupBy(
            "test_type_id",
            folded("flag").alias("entered_flag"),
            bounds_flag.alias("bounds_flag"),
        )
        .agg(F.count("*").alias("result_count"))
        .withColumn("share_of_test", F.col("result_count") / test_total)
    )


def trimmed_normal_ranges(
    spark: SparkSession, source: Source, *, max_deviations: float = 3.0
) -> DataFrame:
    """Estimate each test's reference range from its results, removing outliers by iterative sigma clipping."""
    numeric_results = _get_numeric_results(read_listing(spark, source, "lab_results"))
    margin = RANGE_Z_SCORE * F.col("deviation")
    return sigma_clipped_stats(
        numeric_results, "test_type_id", "value", max_deviations
    ).select(
        "test_type_id",
        "value_count",
        "kept_count",
        F.col("passes").alias("rounds"),
        F.col("mean").alias("mean_value"),
        F.col("deviation").alias("sd_value"),
        (F.col("mean") - margin).alias("range_low"),
        (F.col("mean") + margin).alias("range_high"),
    )


def _get_numeric_results(results: DataFrame) -> DataFrame:
    """Return the latest record per result, dropping those without a test type or a numeric value."""
    parsed_results = results.select(
        "arrival_no",
        "result_id",
        "test_type_id",
        "flag",
        as_number("value").alias("value"),
    )
    return get_latest_records(parsed_results, "result_id").dropna(
        subset=["test_type_id", "value"]
    )
