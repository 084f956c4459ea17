"""Consistency checks on the source listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.text import folded, trimmed
from assayloom.operators.profile import profile_columns
from assayloom.plans.model.cleaning import typed_users
from assayloom.plans.model.enrichment import (
    DENORMALIZED_DETAIL_COLUMNS,
    DENORMALIZED_NAME_COLUMNS,
    with_lookup_details,
)
from assayloom.sources.listings import Source, read_listing, read_listings


def account_role_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts whose username prefix and role imply different user groups.

    Whether the KPI tables resolve these users' names depends on ``by_role``.
    """
    users = typed_users(read_listing(spark, source, "lab_users"))
    return users.filter(~F.col("prefix_group").eqNullSafe(F.col("role_group"))).select(
        "user_id", "username", "display_name", "role", "prefix_group", "role_group"
    )


def stale_result_details(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing, confirmed and stale values in each denormalized result column.

    A value only counts as ``confirmed`` or ``stale`` if its lookup table has a non-null value to compare against.
    """
    listings = read_listings(
        spark, source, "lab_results", "test_types", "lab_orders", "lab_users"
    )
    normalizers = {
        "test_name": trimmed,
        "order_status": folded,
        **dict.fromkeys(DENORMALIZED_NAME_COLUMNS, trimmed),
    }

    def compare_to_lookup(col_name: str) -> Column:
        is_match = normalizers.get(col_name, F.col)(col_name) == F.col(
            f"found_{col_name}"
        )
        return F.struct(
            F.col(col_name).isNull().alias("missing"), is_match.alias("agrees")
        ).alias(col_name)

    measures = {
        "missing_count": lambda comparison: F.count_if(comparison["missing"]),
        "confirmed_count": lambda comparison: F.count_if(comparison["agrees"]),
        "stale_count": lambda comparison: F.count_if(~comparison["agrees"]),
    }
    comparisons = with_lookup_details(*listings).select(
        *map(
            compare_to_lookup,
            (*DENORMALIZED_DETAIL_COLUMNS, *DENORMALIZED_NAME_COLUMNS),
        )
    )
    return profile_columns(comparisons, measures).select(
        "column_name", "row_count", *measures
    )
