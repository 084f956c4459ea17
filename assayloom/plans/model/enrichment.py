"""Star schema joins that enrich orders, results and invoices with user and test dimensions.

Each input row produces exactly one output row. Null or unmatched join keys yield null attributes.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.text import folded, coalesce_or_unknown, trimmed
from assayloom.functions.times import as_time
from assayloom.operators.dedupe import ARRIVAL_COLUMN, get_earliest_records
from assayloom.operators.lookup import fits_broadcast, lookup, prefilter_lookup
from assayloom.plans.model.cleaning import typed_invoices, typed_orders
from assayloom.plans.model.names import UserDirectory
from assayloom.sources.listings import Source, read_listings
from assayloom.sources.scratch import stage

# Columns denormalized onto each result from the test, order and user tables.
DENORMALIZED_DETAIL_COLUMNS = (
    "test_name",
    "unit",
    "patient_user_id",
    "ordered_at",
    "order_status",
)
DENORMALIZED_NAME_COLUMNS = ("performed_by_name", "reviewed_by_name", "doctor_name")
# Denormalized columns that can be looked up through each join key of a result.
_COLUMNS_BY_JOIN_KEY = {
    "performed_by": ("performed_by_name",),
    "doctor_reviewed_by": ("reviewed_by_name",),
    "order_id": ("patient_user_id", "order_status", "doctor_name", "ordered_at"),
    "test_type_id": ("test_name", "unit"),
}


def enrich_orders(
    spark: SparkSession, source: Source, *, by_role: bool = False
) -> DataFrame:
    """Return orders with a parsed timestamp, order month, and doctor and patient names."""
    orders, users = read_listings(spark, source, "lab_orders", "lab_users")
    return _join_user_names(
        typed_orders(orders), UserDirectory(users, by_role), orders
    ).select(
        "arrival_no",
        "order_id",
        "patient_user_id",
        "ordered_by_doctor_id",
        "ordered_at",
        "order_month",
        "priority",
        "status",
        "ordering_doctor_name",
        "ordering_doctor_username",
        "patient_name",
        "patient_username",
    )


def enrich_results(
    spark: SparkSession, source: Source, *, by_role: bool = False
) -> DataFrame:
    """Join results to their test, nurse, reviewing doctor and order.

    The denormalized columns in the results listing are ignored because they may be stale.
    """
    results, tests, orders, users = read_listings(
        spark, source, "lab_results", "test_types", "lab_orders", "lab_users"
    )
    directory = UserDirectory(users, by_role)
    order_columns = [
        "patient_user_id",
        "ordered_by_doctor_id",
        "ordering_doctor_name",
        "patient_name",
        "ordered_at",
        "priority",
        "status",
    ]
    enriched_orders = _join_user_names(
        typed_orders(get_earliest_records(orders, "order_id")), directory, orders
    )
    dimensions = {
        "performed_by": directory.names(
            "performed_by", "nurse_name", "nurse", "nurse_username"
        ),
        "doctor_reviewed_by": directory.names(
            "doctor_reviewed_by",
            "reviewing_doctor_name",
            "doctor",
            "reviewing_doctor_username",
        ),
        "order_id": enriched_orders.select("order_id", *order_columns),
        "test_type_id": tests.select(
            "test_type_id", F.col("name").alias("test_name"), "unit", "result_type"
        ),
    }
    return lookup(
        results.select("arrival_no", "result_id", *dimensions), dimensions
    ).select(
        "arrival_no",
        "result_id",
        "order_id",
        "test_name",
        "unit",
        "result_type",
        "nurse_name",
        "nurse_username",
        "reviewing_doctor_name",
        "reviewing_doctor_username",
        *order_columns,
    )


def enrich_invoices(
    spark: SparkSession, source: Source, *, by_role: bool = False
) -> DataFrame:
    """Return invoices with a coalesced patient key, numeric total, days to pay and patient name."""
    invoices, users = read_listings(spark, source, "invoices", "lab_users")
    patients = UserDirectory(users, by_role).names(
        "patient_key", "patient_name", "patient", "patient_username"
    )
    return lookup(typed_invoices(invoices), {"patient_key": patients}).select(
        "arrival_no",
        "invoice_id",
        "patient_key",
        "total",
        "status",
        "created_at",
        "paid_at",
        "days_to_pay",
        "patient_name",
        "patient_username",
    )


def enrich_results_named(spark: SparkSession, source: Source) -> DataFrame:
    """Fill null denormalized result columns by lookup, defaulting unresolved staff names to ``Unknown``."""
    listings = read_listings(
        spark, source, "lab_results", "test_types", "lab_orders", "lab_users"
    )
    return with_lookup_details(*listings, gaps_only=True).select(
        "arrival_no",
        "result_id",
        *(
            F.coalesce(col_name, f"found_{col_name}").alias(col_name)
            for col_name in DENORMALIZED_DETAIL_COLUMNS
        ),
        *(
            coalesce_or_unknown(col_name, f"found_{col_name}").alias(col_name)
            for col_name in DENORMALIZED_NAME_COLUMNS
        ),
    )


def with_lookup_details(
    results: DataFrame,
    tests: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    *,
    gaps_only: bool = False,
) -> DataFrame:
    """Add each denormalized column's lookup value as ``found_<name>``, and parse ``ordered_at`` as a timestamp.

    With ``gaps_only``, a join key is set to null when all of its denormalized columns are populated.
    It then matches nothing, so complete rows skip the shuffle.
    """
    # Prefilter to users referenced as staff. Joining all users would shuffle the wide rows once per name column.
    staff_ids = [
        results.select("performed_by", "doctor_reviewed_by"),
        orders.select("ordered_by_doctor_id"),
    ]
    staff = prefilter_lookup(
        UserDirectory(users).names("user_id", "name"), "user_id", staff_ids, ["user_id"]
    )
    staff = staff if fits_broadcast(staff) else stage(staff)
    parsed_results = results.withColumn("ordered_at", as_time("ordered_at"))
    lookup_orders = orders
    if gaps_only:
        null_checks = {
            key: reduce(or_, map(F.isnull, columns))
            for key, columns in _COLUMNS_BY_JOIN_KEY.items()
        }
        parsed_results = parsed_results.withColumns(
            {key: F.when(has_null, F.col(key)) for key, has_null in null_checks.items()}
        )
        lookup_orders = prefilter_lookup(
            orders, "order_id", [parsed_results.select("order_id")], [ARRIVAL_COLUMN]
        )
    enriched_orders = lookup(
        get_earliest_records(lookup_orders, "order_id"),
        {
            "ordered_by_doctor_id": staff.toDF(
                "ordered_by_doctor_id", "found_doctor_name"
            )
        },
        skew_like=orders,
    )
    dimensions = {
        "performed_by": staff.toDF("performed_by", "found_performed_by_name"),
        "doctor_reviewed_by": staff.toDF(
            "doctor_reviewed_by", "found_reviewed_by_name"
        ),
        "order_id": enriched_orders.select(
            "order_id",
            F.col("patient_user_id").alias("found_patient_user_id"),
            as_time("ordered_at").alias("found_ordered_at"),
            folded("status").alias("found_order_status"),
            "found_doctor_name",
        ),
        "test_type_id": tests.select(
            "test_type_id",
            trimmed("name").alias("found_test_name"),
            F.col("unit").alias("found_unit"),
        ),
    }
    return lookup(parsed_results, dimensions, skew_like=results, sparse=gaps_only)


def _join_user_names(
    orders: DataFrame, directory: UserDirectory, raw_orders: DataFrame
) -> DataFrame:
    dimensions = {
        "ordered_by_doctor_id": directory.names(
            "ordered_by_doctor_id",
            "ordering_doctor_name",
            "doctor",
            "ordering_doctor_username",
        ),
        "patient_user_id": directory.names(
            "patient_user_id", "patient_name", "patient", "patient_username"
        ),
    }
    return lookup(orders, dimensions, skew_like=raw_orders)
