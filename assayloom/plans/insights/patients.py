"""Patient summaries and billing reports, based on the latest record for each order, result and invoice."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.columns import first_matching_label
from assayloom.functions.numbers import rounded_sum
from assayloom.functions.text import folded
from assayloom.functions.times import DEFAULT_AS_OF, days_until
from assayloom.operators.combine import union_by_name
from assayloom.operators.dedupe import get_latest_records
from assayloom.plans.model.cleaning import typed_invoices, typed_orders
from assayloom.plans.model.names import UserDirectory
from assayloom.sources.listings import Source, read_listing, read_listings

OPEN_STATUSES = ("unpaid", "partially_paid")
# Inclusive upper bound of each aging bucket, in days.
RECEIVABLE_AGING_BUCKETS = {"up_to_30": 30, "up_to_60": 60, "up_to_90": 90}


def patient_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per patient summarizing orders, results, critical results, billing and active doctors."""
    orders, results, invoices, assignments, users = read_listings(
        spark,
        source,
        "lab_orders",
        "lab_results",
        "invoices",
        "care_assignments",
        "lab_users",
    )
    patient_col = "patient_user_id"
    invoices = typed_invoices(invoices).withColumn(patient_col, F.col("patient_key"))
    # Union the four sources so they share one aggregation and avoid join fan-out.
    events = union_by_name(
        [
            get_latest_records(typed_orders(orders), "order_id").select(
                patient_col, "order_id", "ordered_at"
            ),
            get_latest_records(results, "result_id").select(
                patient_col, "result_id", folded("flag").alias("flag")
            ),
            get_latest_records(invoices, "invoice_id").select(
                patient_col, "invoice_id", "total"
            ),
            assignments.filter("active")
            .select(patient_col, "doctor_user_id")
            .distinct(),
        ]
    )
    metrics = (
        events.filter(F.col(patient_col).isNotNull())
        .groupBy(patient_col)
        .agg(
            F.count("order_id").alias("order_count"),
            F.max("ordered_at").alias("last_ordered_at"),
            F.count("result_id").alias("result_count"),
            F.count_if(F.col("flag") == "critical").alias("critical_results"),
            F.count("invoice_id").alias("invoice_count"),
            rounded_sum("total").alias("total_billed"),
            F.count("doctor_user_id").alias("active_doctors"),
        )
    )
    return UserDirectory(users).name_groups(metrics, "patient_name")


def billing_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile orders against invoices and return the discrepancies. Void invoices are excluded.

    The ``finding`` is the first that applies: ``unknown_order``, ``billed_though_cancelled``,
    ``billed_repeatedly``, or ``unbilled`` for a published order without an invoice.
    """
    orders, invoices = read_listings(spark, source, "lab_orders", "invoices")
    status = F.col("order_status")
    invoice_count = F.col("invoice_count")
    latest_orders = get_latest_records(orders, "order_id").select(
        "order_id", "arrival_no", folded("status").alias("order_status")
    )
    invoice_totals = (
        get_latest_records(typed_invoices(invoices), "invoice_id")
        .filter(F.col("order_id").isNotNull() & ~folded("status").eqNullSafe("void"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("invoice_count"),
            rounded_sum("total").alias("total_billed"),
        )
    )
    finding_rules = {
        "unknown_order": F.col("arrival_no").isNull(),
        "billed_though_cancelled": (status == "cancelled") & (invoice_count > 0),
        "billed_repeatedly": invoice_count > 1,
        "unbilled": (status == "published") & (invoice_count == 0),
    }
    return (
        latest_orders.join(invoice_totals, "order_id", "full")
        .fillna(0, ["invoice_count", "total_billed"])
        .select(
            "order_id",
            first_matching_label(finding_rules).alias("finding"),
            status,
            invoice_count,
            "total_billed",
        )
        .filter(F.col("finding").isNotNull())
    )


def receivables_aging(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate unpaid and partially paid invoices by status and age on ``as_of``, without deducting payments."""
    invoices = typed_invoices(read_listing(spark, source, "invoices")).withColumn(
        "status", folded("status")
    )
    age = days_until(F.col("created_at").cast("date"), as_of)
    bucket_rules = {"undated": age.isNull()} | {
        name: age <= days for name, days in RECEIVABLE_AGING_BUCKETS.items()
    }
    bucket = first_matching_label(bucket_rules, otherwise="over_90")
    return (
        get_latest_records(invoices, "invoice_id")
        .filter(F.col("status").isin(*OPEN_STATUSES))
        .groupBy("status", bucket.alias("age_band"))
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_distinct("patient_key").alias("patient_count"),
            rounded_sum("total").alias("open_total"),
        )
    )
