"""The five KPI tables.

ID counts are exact distinct counts, while means and rates use every row, including duplicates. Null
IDs form their own group. Names are joined after aggregation, when each ID is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.clinical import ABNORMAL_FLAGS
from assayloom.functions.numbers import (
    rounded_mean,
    percentage,
    rounded_sum,
    two_decimals,
)
from assayloom.functions.text import lower_in
from assayloom.operators.combine import cross_join_single_rows
from assayloom.operators.lookup import lookup
from assayloom.plans.model.cleaning import typed_invoices, typed_results
from assayloom.plans.model.names import UserDirectory
from assayloom.sources.listings import Source, read_listings


def kpi_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row of lab-wide KPIs for orders, results, turnaround times and billing."""
    orders, results, invoices = read_listings(
        spark, source, "lab_orders", "lab_results", "invoices"
    )
    return compute_summary_kpis(
        orders, typed_results(results), typed_invoices(invoices)
    )


def doctor_kpis(
    spark: SparkSession, source: Source, *, by_role: bool = False
) -> DataFrame:
    """Return orders created, distinct patients, results reviewed, and mean hours to review and publish per doctor."""
    orders, results, users = read_listings(
        spark, source, "lab_orders", "lab_results", "lab_users"
    )
    return compute_doctor_kpis(
        orders, typed_results(results), UserDirectory(users, by_role)
    )


def nurse_kpis(
    spark: SparkSession, source: Source, *, by_role: bool = False
) -> DataFrame:
    """Return results performed, mean hours to publish, and critical and abnormal counts per lab staff member."""
    results, users = read_listings(spark, source, "lab_results", "lab_users")
    return compute_nurse_kpis(typed_results(results), UserDirectory(users, by_role))


def per_test_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the result count, publish rate, mean value and critical rate per test name in the catalogue."""
    results, test_types = read_listings(spark, source, "lab_results", "test_types")
    return compute_test_kpis(typed_results(results), test_types)


def billing_kpis(
    spark: SparkSession, source: Source, *, by_role: bool = False
) -> DataFrame:
    """Return the invoice count, total billed, mean days to pay and paid invoice count per patient."""
    invoices, users = read_listings(spark, source, "invoices", "lab_users")
    return compute_patient_kpis(typed_invoices(invoices), UserDirectory(users, by_role))


def compute_summary_kpis(
    orders: DataFrame, results: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compute the summary row from orders and typed results and invoices. An empty input yields 0 for its metrics."""
    # Pre-aggregate by result ID so both distinct counts share one shuffle.
    per_result = results.groupBy("result_id").agg(
        F.count("*").alias("rows"),
        F.count_if("is_published").alias("published"),
        *(
            F.sum(name).alias(f"{name}_sum")
            for name in ("hours_to_review", "hours_to_publish")
        ),
        *(
            F.count(name).alias(f"{name}_count")
            for name in ("hours_to_review", "hours_to_publish")
        ),
    )

    def mean_hours(name: str) -> Column:
        return _zero_if_empty(
            two_decimals(F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")))
        )

    return cross_join_single_rows(
        [
            orders.agg(F.count_distinct("order_id").alias("total_orders")),
            per_result.agg(
                F.count("result_id").alias("total_results"),
                F.count_if(
                    F.col("result_id").isNotNull() & (F.col("published") > 0)
                ).alias("published_results"),
                _zero_if_empty(percentage(F.sum("published"), F.sum("rows"))).alias(
                    "publish_rate_pct"
                ),
                mean_hours("hours_to_review").alias("avg_hours_to_review"),
                mean_hours("hours_to_publish").alias("avg_hours_to_publish"),
            ),
            invoices.agg(
                F.count_distinct("invoice_id").alias("invoice_count"),
                rounded_sum("total").alias("total_billed"),
                _zero_if_empty(rounded_mean("total")).alias("avg_invoice_amount"),
                _zero_if_empty(_rate(lower_in("status", "paid"))).alias(
                    "paid_invoice_rate_pct"
                ),
            ),
        ]
    )


def compute_doctor_kpis(
    orders: DataFrame, results: DataFrame, directory: UserDirectory
) -> DataFrame:
    """Compute doctor KPIs, most orders first. Orders without a doctor and unreviewed results share the null-ID row."""
    order_metrics = orders.groupBy("ordered_by_doctor_id").agg(
        F.count_distinct("order_id").alias("orders_created"),
        F.count_distinct("patient_user_id").alias("unique_patients"),
    )
    review_metrics = results.groupBy("doctor_reviewed_by").agg(
        F.count_distinct("result_id").alias("results_reviewed"),
        F.count_if("is_published").alias("published_results"),
        _mean_duration("hours_to_review").alias("avg_review_hours"),
        _mean_duration("hours_to_publish").alias("avg_publish_hours"),
    )
    count_columns = [
        "orders_created",
        "unique_patients",
        "results_reviewed",
        "published_results",
    ]
    return (
        order_metrics.join(
            review_metrics,
            F.col("ordered_by_doctor_id").eqNullSafe(F.col("doctor_reviewed_by")),
            "full",
        )
        .withColumn(
            "doctor_id", F.coalesce("ordered_by_doctor_id", "doctor_reviewed_by")
        )
        .fillna(0, count_columns)
        .join(
            directory.names("doctor_id", "doctor_name", "doctor"), "doctor_id", "left"
        )
        .select(
            "doctor_id",
            "doctor_name",
            *count_columns,
            "avg_review_hours",
            "avg_publish_hours",
        )
        .orderBy(
            F.desc("orders_created"),
            F.desc("results_reviewed"),
            F.asc_nulls_last("doctor_id"),
        )
    )


def compute_nurse_kpis(results: DataFrame, directory: UserDirectory) -> DataFrame:
    """Compute KPIs per lab staff member, sorted by results performed in descending order."""
    metrics = results.groupBy("performed_by").agg(
        F.count_distinct("result_id").alias("results_performed"),
        _mean_duration("hours_to_publish").alias("avg_publish_hours"),
        F.count_if(lower_in("flag", "critical")).alias("critical_results"),
        F.count_if(lower_in("flag", *ABNORMAL_FLAGS)).alias("abnormal_results"),
    )
    with_names = directory.name_groups(metrics, "staff_name", "nurse")
    return with_names.orderBy(
        F.desc("results_performed"), F.asc_nulls_last("performed_by")
    )


def compute_test_kpis(results: DataFrame, test_types: DataFrame) -> DataFrame:
    """Compute KPIs grouped by test name, most results first. Unknown tests are grouped under a null name."""
    test_names = test_types.select("test_type_id", F.col("name").alias("test_name"))
    return (
        lookup(results.drop("test_name"), {"test_type_id": test_names})
        .groupBy("test_name")
        .agg(
            F.count_distinct("result_id").alias("result_count"),
            _rate(F.col("is_published")).alias("published_rate_pct"),
            rounded_mean("numeric_value").alias("avg_numeric_value"),
            _rate(lower_in("flag", "critical")).alias("critical_rate_pct"),
        )
        .orderBy(F.desc("result_count"), F.asc_nulls_last("test_name"))
    )


def compute_patient_kpis(invoices: DataFrame, directory: UserDirectory) -> DataFrame:
    """Compute billing KPIs per patient, sorted by total billed in descending order."""
    metrics = invoices.groupBy("patient_key").agg(
        F.count_distinct("invoice_id").alias("invoice_count"),
        rounded_sum("total").alias("total_billed"),
        _mean_duration("days_to_pay").alias("avg_days_to_pay"),
        F.count_if(lower_in("status", "paid")).alias("paid_invoices"),
    )
    with_names = directory.name_groups(metrics, "patient_name", "patient")
    return with_names.orderBy(F.desc("total_billed"), F.asc_nulls_last("patient_key"))


def _mean_duration(column_name: str) -> Column:
    return two_decimals(F.avg(column_name))


def _rate(condition: Column) -> Column:
    return percentage(F.count_if(condition), F.count("*"))


def _zero_if_empty(metric: Column) -> Column:
    return F.when(F.count("*") == 0, 0.0).otherwise(metric)
