"""Type casting for the source listings. All rows are preserved, and unparseable values become null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.columns import first_matching_label
from assayloom.functions.numbers import as_number
from assayloom.functions.text import display_name, folded, full_name, lower_in, trimmed
from assayloom.functions.times import (
    as_day,
    as_time,
    days_between,
    hours_between,
    month_label,
)
from assayloom.sources.listings import Source, read_listing

# Username prefix for each user group.
USERNAME_PREFIXES = {"doctor": "doc", "nurse": "nurse", "patient": "patient"}
BOUND_COLUMNS = ("normal_min", "normal_max", "critical_min", "critical_max")


def typed_users(users: DataFrame) -> DataFrame:
    """Add name columns and the user groups inferred from username prefix and role, which may conflict."""
    username = F.col("username")
    role = F.upper("role")
    return users.withColumns(
        {
            "full_name": full_name("first_name", "last_name"),
            "display_name": display_name("first_name", "last_name", username),
            "prefix_group": first_matching_label(
                {
                    group: username.startswith(prefix)
                    for group, prefix in USERNAME_PREFIXES.items()
                }
            ),
            "role_group": first_matching_label(
                {group: role == group.upper() for group in USERNAME_PREFIXES}
            ),
        }
    )


def typed_patients(patients: DataFrame) -> DataFrame:
    """Add ``patient_key`` and parse the admission, discharge and birth dates."""
    return _parse_timestamps(patients, "admission_date", "discharge_date").withColumns(
        {
            "patient_key": F.coalesce("patient_id", "user_id"),
            "date_of_birth": as_day("date_of_birth"),
        }
    )


def typed_orders(orders: DataFrame) -> DataFrame:
    """Parse ``ordered_at`` and add ``order_month``."""
    return _parse_timestamps(orders, "ordered_at").withColumn(
        "order_month", month_label("ordered_at")
    )


def typed_results(results: DataFrame) -> DataFrame:
    """Parse result-level timestamps and add ``numeric_value``, both turnaround times and ``is_published``."""
    return _parse_timestamps(
        results, "performed_at", "doctor_reviewed_at", "published_at"
    ).withColumns(
        {
            "numeric_value": as_number("value"),
            "hours_to_review": hours_between("performed_at", "doctor_reviewed_at"),
            "hours_to_publish": hours_between("performed_at", "published_at"),
            "is_published": lower_in("publish_status", "published")
            | F.col("published_at").isNotNull(),
        }
    )


def typed_invoices(invoices: DataFrame) -> DataFrame:
    """Parse ``total``, ``created_at`` and ``paid_at``, and add ``patient_key`` and ``days_to_pay``."""
    return _parse_timestamps(invoices, "created_at", "paid_at").withColumns(
        {
            "patient_key": F.coalesce("patient_user_id", "patient_id"),
            "total": as_number("total"),
            "days_to_pay": days_between("created_at", "paid_at"),
        }
    )


def typed_catalogue(test_types: DataFrame) -> DataFrame:
    """Parse each test's normal and critical bounds as numbers."""
    return test_types.withColumns(
        {col_name: as_number(col_name) for col_name in BOUND_COLUMNS}
    )


def clean_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the user dimension with names, parsed timestamps and groups inferred from username and role."""
    users = _parse_timestamps(
        typed_users(read_listing(spark, source, "lab_users")),
        "created_at",
        "updated_at",
    )
    return users.select(
        "user_id",
        "username",
        "full_name",
        "display_name",
        "prefix_group",
        "role_group",
        "created_at",
        "updated_at",
    )


def clean_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Return patient profiles with a coalesced key, an uppercase status and parsed dates."""
    return typed_patients(read_listing(spark, source, "patients")).select(
        "patient_key",
        "first_name",
        "last_name",
        "email",
        "date_of_birth",
        "gender",
        F.upper(trimmed("current_status")).alias("current_status"),
        "admission_date",
        "discharge_date",
        "allergies",
    )


def clean_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with a parsed timestamp, order month, normalized priority and status, and trimmed notes."""
    return typed_orders(read_listing(spark, source, "lab_orders")).withColumns(
        {
            "priority": folded("priority"),
            "status": folded("status"),
            "notes": trimmed("notes"),
        }
    )


def clean_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return results with parsed timestamps and values, hours to review and publish, and ``is_published``."""
    return typed_results(read_listing(spark, source, "lab_results")).select(
        "arrival_no",
        "result_id",
        "performed_at",
        "doctor_reviewed_at",
        "published_at",
        "numeric_value",
        folded("flag").alias("flag"),
        "hours_to_review",
        "hours_to_publish",
        "is_published",
    )


def clean_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices with a coalesced patient key, a normalized status and 0 for null or unparseable totals."""
    return typed_invoices(read_listing(spark, source, "invoices")).select(
        "arrival_no",
        "invoice_id",
        "order_id",
        "patient_key",
        F.coalesce("total", F.lit(0.0)).alias("total"),
        folded("status").alias("status"),
        "created_at",
        "paid_at",
        "days_to_pay",
    )


def clean_test_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return the test catalogue with trimmed names and numeric bounds."""
    return typed_catalogue(read_listing(spark, source, "test_types")).withColumn(
        "name", trimmed("name")
    )


def _parse_timestamps(df: DataFrame, *col_names: str) -> DataFrame:
    return df.withColumns({col_name: as_time(col_name) for col_name in col_names})
