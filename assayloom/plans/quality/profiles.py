"""Table profiling and type coercion loss reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.errors import MissingTableError
from assayloom.functions.columns import first_matching_label
from assayloom.functions.numbers import as_number
from assayloom.functions.text import trimmed
from assayloom.functions.times import as_time
from assayloom.operators.combine import union_with_labels
from assayloom.operators.profile import profile_columns
from assayloom.plans.model.cleaning import BOUND_COLUMNS
from assayloom.session import run_concurrently
from assayloom.sources.catalog import get_catalog_tables
from assayloom.sources.listings import Source, read_as_stored, read_listings
from assayloom.sources.schemas import LISTING_SCHEMAS

# String columns converted during cleaning, mapped to their parsers.
CONVERTED_COLUMNS = {
    "lab_orders": {"ordered_at": as_time},
    "lab_results": {
        "performed_at": as_time,
        "doctor_reviewed_at": as_time,
        "published_at": as_time,
        "ordered_at": as_time,
        "value": as_number,
    },
    "invoices": {
        "created_at": as_time,
        "updated_at": as_time,
        "paid_at": as_time,
        "total": as_number,
    },
    "patients": {
        "date_of_birth": as_time,
        "admission_date": as_time,
        "discharge_date": as_time,
    },
    "test_types": dict.fromkeys(BOUND_COLUMNS, as_number),
}


def table_profile(
    spark: SparkSession, source: Source, *, schema: str | None = None
) -> DataFrame:
    """Return the data type, row count and null count of every column in the raw listings.

    If a SQL ``schema`` is given, profile its tables instead.
    """
    source = get_catalog_tables(spark, schema) if schema else source
    if not source:
        raise MissingTableError("There is no table to profile")
    table_names = source if isinstance(source, Mapping) else LISTING_SCHEMAS
    measures = {"null_count": lambda column: F.count("*") - F.count(column)}
    tables = run_concurrently(
        spark, (partial(read_as_stored, spark, source, name) for name in table_names)
    )
    return union_with_labels(
        "table_name",
        {name: profile_columns(df, measures) for name, df in zip(table_names, tables)},
    )


def coercion_loss_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count null, blank, parseable and unparseable values per timestamp or numeric column, with a sample failure."""
    listings = dict(
        zip(CONVERTED_COLUMNS, read_listings(spark, source, *CONVERTED_COLUMNS))
    )
    losses = {
        name: _profile_coercion_losses(listings[name], parsers)
        for name, parsers in CONVERTED_COLUMNS.items()
    }
    return union_with_labels("table_name", losses)


def _profile_coercion_losses(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    def tag_parse_state(col_name: str) -> Column:
        parsed = parsers[col_name](col_name)
        states = {
            "null": F.col(col_name).isNull(),
            "readable": parsed.isNotNull(),
            "blank": trimmed(col_name) == "",
        }
        return F.struct(
            F.col(col_name).alias("text"),
            first_matching_label(states, "unreadable").alias("state"),
        ).alias(col_name)

    def make_state_counter(state: str) -> Callable[[Column], Column]:
        return lambda column: F.count_if(column["state"] == state)

    measures = {
        f"{state}_count": make_state_counter(state)
        for state in ("null", "blank", "readable", "unreadable")
    }
    measures["example"] = lambda column: F.min(
        F.when(column["state"] == "unreadable", column["text"])
    )
    return profile_columns(df.select(*map(tag_parse_state, parsers)), measures).select(
        "column_name", *measures
    )
