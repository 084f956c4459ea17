"""Datasets for the order and admission timeline charts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.times import DEFAULT_AS_OF, age_in_years, as_time
from assayloom.operators.conform import with_defaults
from assayloom.operators.numbering import number_rows
from assayloom.plans.model.cleaning import typed_patients
from assayloom.sources.exports import export
from assayloom.sources.listings import Source, read_listing

TIMELINE_SCHEMA = """
    position bigint, arrival_no bigint, ordered_at timestamp_ntz, order_id bigint, status string,
    patient_user_id bigint, ordered_by_doctor_id bigint, priority string, notes string"""


def orders_timeline(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Number all order rows chronologically, with null timestamps last, and export them in that order."""
    orders = read_listing(spark, source, "lab_orders").withColumn(
        "ordered_at", as_time("ordered_at")
    )
    sort_cols = [
        F.asc_nulls_last("ordered_at"),
        F.asc_nulls_last("order_id"),
        "arrival_no",
    ]
    timeline = with_defaults(
        number_rows(orders, sort_cols, "position"), TIMELINE_SCHEMA
    )
    return export(timeline, output_dir, "orders_timeline", "parquet")


def admissions_timeline(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return every patient profile that has an admission time, with its current status and age on ``as_of``."""
    patients = typed_patients(read_listing(spark, source, "patients"))
    return patients.filter(F.col("admission_date").isNotNull()).select(
        "admission_date",
        "patient_key",
        "current_status",
        "first_name",
        "last_name",
        "gender",
        age_in_years("date_of_birth", as_of).alias("age"),
    )
