"""The KPI dashboard's data: five CSV exports and six chart tables, built from one model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayloom.functions.text import title_case
from assayloom.operators.combine import union_by_name, union_with_labels
from assayloom.operators.conform import with_defaults
from assayloom.plans.kpis import tables
from assayloom.plans.model.cleaning import typed_invoices, typed_orders, typed_results
from assayloom.plans.model.names import UserDirectory
from assayloom.session import step_starter
from assayloom.sources.exports import export
from assayloom.sources.listings import Source, read_listings
from assayloom.sources.scratch import resolve_output_folder, stage

CHART_SCHEMA = "chart string, position int, label string, value double"
_ORDER_COLUMNS = ("order_id", "patient_user_id", "ordered_by_doctor_id", "order_month")
_INVOICE_COLUMNS = ("invoice_id", "patient_key", "status", "total", "days_to_pay")
_RESULT_COLUMNS = (
    "arrival_no",
    "result_id",
    "test_type_id",
    "performed_by",
    "doctor_reviewed_by",
    "flag",
    "numeric_value",
    "hours_to_review",
    "hours_to_publish",
    "is_published",
)


def kpi_dashboard_export(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    top: int = 15,
    by_role: bool = False,
) -> DataFrame:
    """Export the five KPI tables as CSV, then write and return the data points for the dashboard's six charts.

    The tables are written to ``doctor_kpis.csv`` and so on, and the points to ``charts.parquet``, overwriting
    any previous output. The three ranked charts are limited to ``top`` rows.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    users, orders, results, invoices, test_types = read_listings(
        spark,
        source,
        "lab_users",
        "lab_orders",
        "lab_results",
        "invoices",
        "test_types",
    )
    directory = UserDirectory(users, by_role)
    with step_starter(spark) as submit:

        def submit_export(
            name: str, compute_kpis: Callable[[], DataFrame]
        ) -> Callable[[], DataFrame]:
            return submit(
                lambda: export(compute_kpis(), output_dir, name, "csv")
            ).result

        # Stage these shared listings so they are parsed only once. Each output blocks only on its own inputs.
        get_results = submit(
            lambda: stage(typed_results(results).select(*_RESULT_COLUMNS))
        ).result
        get_orders = submit(
            lambda: stage(typed_orders(orders).select(*_ORDER_COLUMNS))
        ).result
        get_invoices = submit(
            lambda: stage(typed_invoices(invoices).select(*_INVOICE_COLUMNS))
        ).result
        export_getters = [
            submit_export(
                "billing_kpis",
                lambda: tables.compute_patient_kpis(get_invoices(), directory),
            ),
            submit_export(
                "kpi_summary",
                lambda: tables.compute_summary_kpis(
                    get_orders(), get_results(), get_invoices()
                ),
            ),
            submit_export(
                "doctor_kpis",
                lambda: tables.compute_doctor_kpis(
                    get_orders(), get_results(), directory
                ),
            ),
            submit_export(
                "nurse_kpis",
                lambda: tables.compute_nurse_kpis(get_results(), directory),
            ),
            submit_export(
                "test_type_kpis",
                lambda: tables.compute_test_kpis(get_results(), test_types),
            ),
        ]
        charts = {
            "orders_by_month": _count_distinct_by_label(
                get_orders(), F.col("order_month"), "order_id"
            ),
            "invoice_status_split": _count_distinct_by_label(
                get_invoices(), title_case("status"), "invoice_id"
            ),
        }
        staged_points = stage(union_with_labels("chart", charts))
    _, _, doctor_kpis, nurse_kpis, test_kpis = (
        get_export() for get_export in export_getters
    )

    charts = {
        "publish_status_split": _count_by_publish_status(get_results()),
        "top_doctors_by_orders": _top_n_points(
            doctor_kpis,
            top,
            label="doctor_name",
            rank_by=["orders_created", "results_reviewed"],
            key="doctor_id",
        ),
        "top_nurses_by_results": _top_n_points(
            nurse_kpis,
            top,
            label="staff_name",
            rank_by=["results_performed"],
            key="performed_by",
        ),
        "critical_rate_by_test_type": _top_n_points(
            test_kpis,
            top,
            label="test_name",
            rank_by=["result_count"],
            value="critical_rate_pct",
        ),
    }
    # Each chart has one point per month, status or top-N entry, so its window partition fits in a single task.
    position = F.row_number().over(
        Window.partitionBy("chart").orderBy(*_point_sort_keys())
    )
    points = union_by_name(
        [staged_points, union_with_labels("chart", charts)]
    ).withColumn("position", position)
    return export(
        with_defaults(points, CHART_SCHEMA),
        output_dir,
        "charts",
        "parquet",
        partition_by="chart",
    )


def _point_sort_keys() -> list[Column]:
    """Return the sort keys for chart points: weight descending, then ID, then label. Charts leave unused keys null."""
    return [F.desc("weight"), F.asc_nulls_last("id"), F.asc_nulls_last("label")]


def _count_distinct_by_label(df: DataFrame, label: Column, key: str) -> DataFrame:
    return df.groupBy(label.alias("label")).agg(
        F.count_distinct(key).cast("double").alias("value")
    )


def _count_by_publish_status(results: DataFrame) -> DataFrame:
    is_published = F.col("is_published")
    counts = results.agg(
        F.count_if(is_published).alias("Published"),
        F.count_if(~is_published).alias("Not Published"),
    )
    return (
        counts.filter("Published + `Not Published` > 0")
        .unpivot([], counts.columns, "label", "value")
        .withColumn("weight", F.array((F.col("label") == "Published").cast("bigint")))
    )


def _top_n_points(
    kpis: DataFrame,
    n: int,
    *,
    label: str,
    rank_by: list[str],
    value: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows as chart points. ``value`` defaults to the first ``rank_by`` column."""
    points = kpis.select(
        F.col(label).alias("label"),
        F.col(value or rank_by[0]).cast("double").alias("value"),
        F.array(*rank_by).alias("weight"),
        (F.col(key) if key else F.lit(None)).cast("bigint").alias("id"),
    )
    return points.orderBy(*_point_sort_keys()).limit(n)
