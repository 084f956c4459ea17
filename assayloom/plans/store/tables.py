"""Table schemas and type conversions for the relational lab store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayloom.functions.numbers import MEASUREMENT, as_decimal
from assayloom.functions.times import as_time
from assayloom.sources.schemas import LISTING_SCHEMAS

ORDERS_SCHEMA = (
    "order_id bigint, patient_id bigint, ordered_at timestamp_ntz, status string"
)
# Current and archived results share a schema.
RESULTS_SCHEMA = LISTING_SCHEMAS["archived_results"]


def to_store_orders(orders: DataFrame) -> DataFrame:
    """Convert the order listing to the store's schema, keeping ``arrival_no``."""
    return orders.select(
        "arrival_no",
        "order_id",
        F.col("patient_user_id").alias("patient_id"),
        as_time("ordered_at").alias("ordered_at"),
        "status",
    )


def to_store_results(results: DataFrame) -> DataFrame:
    """Convert the result listing to the store's schema, keeping ``arrival_no``."""
    return results.select(
        "arrival_no",
        "result_id",
        "order_id",
        "test_name",
        as_decimal("value", MEASUREMENT).alias("value"),
        "unit",
        "flag",
        as_time("performed_at").alias("performed_at"),
        F.col("reviewed_by_name").alias("doctor_reviewed_by"),
    )
