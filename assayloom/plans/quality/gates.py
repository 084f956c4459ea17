"""Pre-load validation of the source listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayloom.errors import ValidationError
from assayloom.operators.combine import union_with_labels
from assayloom.operators.conform import normalize_column_names
from assayloom.operators.validation import (
    Constraints,
    run_key_checks,
    find_constraint_violations,
)
from assayloom.plans.model.cleaning import typed_orders, typed_results
from assayloom.sources.listings import Source, read_as_stored, read_listings
from assayloom.sources.scratch import freeze

DATASET_KEYS = {
    "lab_orders": "order_id",
    "lab_results": "result_id",
    "invoices": "invoice_id",
}
# Maximum string length per roster column, in code points.
ROSTER_MAX_LENGTHS = {"name": 50, "lastname": 50, "grade": 10, "major": 100}


def validate_datasets(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Check that orders, results and invoices are non-empty, have their key column and contain no null keys.

    All checks are reported, both before and after key cleanup. With ``strict``, a check that still fails
    after cleanup raises ``ValidationError``.
    """
    listings = {
        name: normalize_column_names(read_as_stored(spark, source, name))
        for name in DATASET_KEYS
    }
    checks = union_with_labels(
        "dataset",
        {
            name: run_key_checks(listings[name], key)
            for name, key in DATASET_KEYS.items()
        },
    )
    if strict:
        checks = freeze(checks)
        failed_checks = checks.filter("stage = 'cleaned' AND NOT passed").collect()
        if failed_checks:
            raise ValidationError(
                "; ".join(
                    f"{check.dataset} fails {check.check_name}"
                    for check in failed_checks
                )
            )
    return checks


def constraint_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Report rows that would violate the database's primary key, required field, foreign key or length constraints."""
    orders, results, students = read_listings(
        spark, source, "lab_orders", "lab_results", "students"
    )
    order_constraints = Constraints(
        "order_id", required=["order_id", "patient_user_id", "ordered_at", "status"]
    )
    result_constraints = Constraints(
        "result_id",
        required=["result_id", "order_id", "test_name", "performed_at"],
        foreign_keys={"order_id": orders},
    )
    return union_with_labels(
        "table_name",
        {
            "lab_orders": find_constraint_violations(
                typed_orders(orders), "arrival_no", order_constraints
            ),
            "lab_results": find_constraint_violations(
                typed_results(results), "arrival_no", result_constraints
            ),
            "students": find_constraint_violations(
                students, "id", Constraints(max_lengths=ROSTER_MAX_LENGTHS)
            ),
        },
    )
