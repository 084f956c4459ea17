"""Tests for shuffle behavior when enriching and validating wide result rows against large user and order tables."""

import pytest

from assayloom.crosscheck import build_duckdb_sql
from assayloom.plans import model, quality
from assayloom.sources.listings import read_listing
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    measure_shuffle_bytes,
)

ROWS = 6000
DENORMALIZED_VALUES = {
    "test_name": "BUN",
    "unit": "mg",
    "patient_user_id": 3,
    "ordered_at": "2026-01-01",
    "order_status": "draft",
    "performed_by_name": "Ada",
    "reviewed_by_name": "Berg",
    "doctor_name": "",
}
MISSING_VALUE_CASES = [
    *({name: None} for name in DENORMALIZED_VALUES),
    {"ordered_at": "junk"},
]


@pytest.fixture
def large_lab(lab, settings):
    """Build synthetic listings with too many users and orders to broadcast, and one row per missing-value case."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "5k"})
    join_keys = [
        {
            "order_id": n,
            "test_type_id": 5,
            "performed_by": n % 7,
            "doctor_reviewed_by": 10,
        }
        for n in range(ROWS)
    ]
    order = {
        "patient_user_id": 99,
        "ordered_by_doctor_id": 20,
        "ordered_at": "2026-01-02",
        "status": " Done",
    }
    return lab(
        test_types=[{"test_type_id": 5, "name": "Urea", "unit": "g"}],
        lab_users=[{"user_id": n, "username": f"user{n}"} for n in range(ROWS)],
        lab_orders=[order | {"order_id": n} for n in range(ROWS)],
        lab_results=[
            row
            | DENORMALIZED_VALUES
            | (MISSING_VALUE_CASES[n] if n < len(MISSING_VALUE_CASES) else {})
            for n, row in enumerate(join_keys)
        ],
    )


@pytest.mark.parametrize(
    "job", [model.enrich_results_named, quality.stale_result_details]
)
def test_selective_user_lookup_does_not_shuffle_results(spark, large_lab, job):
    result_df = job(spark, large_lab)
    assert_same_rows(result_df.collect(), run_sql(large_lab, build_duckdb_sql(job))[1])
    plan = get_physical_plan(result_df)
    assert "hashpartitioning(performed_by" not in plan
    assert "hashpartitioning(doctor_reviewed_by" not in plan


def test_fully_populated_results_are_not_shuffled(spark, large_lab, as_if_large):
    result_df = model.enrich_results_named(spark, large_lab)
    assert_same_rows(
        result_df.collect(),
        run_sql(large_lab, build_duckdb_sql(model.enrich_results_named))[1],
    )
    subset_source = {
        name: read_listing(spark, large_lab, name)
        for name in ("test_types", "lab_orders", "lab_users")
    }
    subset_source["lab_results"] = read_listing(spark, large_lab, "lab_results").filter(
        f"arrival_no <= {ROWS // 2}"
    )
    subset_result_df = model.enrich_results_named(spark, subset_source)
    assert len(subset_result_df.collect()) == ROWS // 2
    assert measure_shuffle_bytes(result_df) == measure_shuffle_bytes(subset_result_df)
