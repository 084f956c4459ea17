"""Rebuild the relational lab store from the listings, enforcing its constraints."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.columns import first_matching_label
from assayloom.functions.times import time_literal
from assayloom.operators.combine import union_by_name, union_with_labels
from assayloom.operators.validation import Constraints, with_key_violations
from assayloom.plans.store.tables import (
    ORDERS_SCHEMA,
    RESULTS_SCHEMA,
    to_store_orders,
    to_store_results,
)
from assayloom.session import run_concurrently
from assayloom.sources.listings import Source, read_listings
from assayloom.sources.stored_table import StoredTable, output_table

STORE_SCHEMAS = {
    "orders": ORDERS_SCHEMA,
    "results": RESULTS_SCHEMA,
    "archived_results": RESULTS_SCHEMA,
}
LOADED = "loaded"


def lab_store_rebuild(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    load_time: datetime | None = None,
) -> DataFrame:
    """Recreate and load ``orders``, ``results`` and ``archived_results``, accounting for every source row.

    Rows that violate a constraint are quarantined in ``refused_rows`` with the reason. Missing or unparseable
    timestamps are set to ``load_time``, which defaults to the previous build's load time (or the current time
    on the first build) so that reruns are reproducible. Returns the row count per table and outcome.
    """
    orders, results, archived_results = read_listings(
        spark, source, "lab_orders", "lab_results", "archived_results"
    )
    quarantine = output_table(spark, output_dir, "refused_rows")
    if load_time is None:
        load_time = datetime.fromisoformat(
            quarantine.marks.get("load_time", datetime.now(timezone.utc).isoformat())
        )
    store = {
        name: output_table(spark, output_dir, name).drop().create_if_missing(schema)
        for name, schema in STORE_SCHEMAS.items()
    }
    rejected_df, _ = run_concurrently(
        spark,
        [
            partial(
                _load_current,
                store,
                to_store_orders(orders),
                to_store_results(results),
                load_time,
            ),
            partial(_restore_archive, store["archived_results"], archived_results),
        ],
    )
    quarantine.replace(rejected_df, load_time=load_time.isoformat())

    loaded_df = union_with_labels(
        "table_name", {name: table.read() for name, table in store.items()}
    )
    outcomes = union_by_name(
        [
            loaded_df.withColumn("outcome", F.lit(LOADED)),
            quarantine.read().select("table_name", "outcome"),
        ]
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count"),
        F.sum(F.col("value").cast("decimal(28,2)")).alias("value_sum"),
    )


def _load_current(
    store: dict[str, StoredTable], orders: DataFrame, results: DataFrame, at: datetime
) -> DataFrame:
    """Load the orders, then the results that reference them. Returns the rejected rows of both tables."""
    rejected_orders = _load_valid_rows(
        store["orders"],
        orders.withColumn("ordered_at", F.coalesce("ordered_at", time_literal(at))),
        Constraints("order_id", required=["patient_id", "status"]),
    )
    rejected_results = _load_valid_rows(
        store["results"],
        results.withColumn(
            "performed_at", F.coalesce("performed_at", time_literal(at))
        ),
        Constraints(
            "result_id",
            required=["order_id", "test_name"],
            foreign_keys={"order_id": store["orders"].read()},
        ),
    )
    return union_with_labels(
        "table_name", {"orders": rejected_orders, "results": rejected_results}
    )


def _load_valid_rows(
    table: StoredTable, rows: DataFrame, constraints: Constraints
) -> DataFrame:
    """Append the rows that satisfy the constraints. Returns the rest, with their first violation as ``outcome``."""
    violations = {
        "null_key": F.col(constraints.primary_key).isNull(),
        "duplicate_key": F.col("repeats_key"),
        "null_required": reduce(
            or_, (F.col(name).isNull() for name in constraints.required)
        ),
        "no_parent": reduce(
            or_,
            (F.col(f"unknown_{name}") for name in constraints.foreign_keys),
            F.lit(False),
        ),
    }
    outcome = first_matching_label(violations, otherwise=LOADED).alias("outcome")
    validated_df = with_key_violations(rows, "arrival_no", constraints).select(
        *rows.columns, outcome
    )
    batches = table.prepare_batches(validated_df, "outcome")
    table.commit_batch(batches, LOADED)
    return batches.rows.filter(F.col("outcome") != LOADED).select(*validated_df.columns)


def _restore_archive(table: StoredTable, rows: DataFrame) -> None:
    """Load the archive, then exercise both restore paths: truncate and reload, and drop and recreate."""
    table.append(rows)
    table.truncate()
    table.append(rows)
    table.drop().create_if_missing(RESULTS_SCHEMA).append(rows)
