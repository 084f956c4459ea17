"""Approximate metrics computed from bounded-size sketches to avoid shuffling every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.clinical import turnaround_minutes
from assayloom.plans.model.cleaning import typed_orders
from assayloom.sources.listings import Source, read_listing
from assayloom.sources.stored_table import output_table

PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def approx_turnaround_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate order-to-result turnaround percentiles in minutes, per test and overall, for SLA checks."""
    turnarounds = read_listing(spark, source, "lab_results").select(
        "test_type_id", turnaround_minutes().alias("minutes")
    )
    return (
        turnarounds.rollup("test_type_id")
        .agg(
            F.lit(["test", "all"])[F.grouping_id().cast("int")].alias("scope"),
            F.count("minutes").alias("result_count"),
            F.percentile_approx(
                "minutes", list(PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
        .filter("result_count > 0")
        .select(
            "scope",
            "test_type_id",
            "result_count",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def approx_unique_patients(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patient counts per doctor and month, per doctor, per month and overall.

    One HyperLogLog sketch per doctor and month is stored in ``patient_sketches``, and every
    aggregation level is computed from those sketches.
    """
    sketches = (
        typed_orders(read_listing(spark, source, "lab_orders"))
        .select(
            F.col("ordered_by_doctor_id").alias("doctor_id"),
            "order_month",
            "patient_user_id",
        )
        .dropna()
        .groupBy("doctor_id", "order_month")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("patient_user_id", SKETCH_PRECISION).alias("patients"),
        )
    )
    table = output_table(spark, output_dir, "patient_sketches")
    return estimate_unique_patients(table.replace(sketches).read())


def estimate_unique_patients(sketches: DataFrame) -> DataFrame:
    """Merge any subset of stored sketches into distinct patient estimates at all four aggregation levels."""
    return (
        sketches.cube("doctor_id", "order_month")
        .agg(
            F.lit(["doctor_month", "doctor", "month", "all"])[
                F.grouping_id().cast("int")
            ].alias("scope"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("unique_patients"),
        )
        .select("scope", "doctor_id", "order_month", "row_count", "unique_patients")
    )
