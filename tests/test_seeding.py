"""Test that random sampling is uniform and reproducible, and that generated tables have referential integrity."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayloom.errors import ValidationError
from assayloom.plans import kpis, quality, seeding
from assayloom.sources.listings import read_listing
from tests import brute_force
from tests.support import Stopped, assert_same_rows, read_stored_rows, collect_tuples

GENERATED_LISTINGS = (
    "lab_users",
    "patients",
    "care_assignments",
    "lab_orders",
    "lab_results",
)


def assert_uniform(samples, population):
    counts = Counter(samples)
    expected_count = len(samples) / len(population)
    assert set(counts) <= set(population)
    assert all(
        abs(counts[value] - expected_count) <= 5 * math.sqrt(expected_count) + 2
        for value in population
    )


def read_repartitioned(spark, source_dir, *table_names):
    return {
        name: read_listing(spark, source_dir, name).repartition(5)
        for name in table_names
    }


def test_staff_are_sampled_uniformly_for_orders_and_unassigned_patients(
    spark, data_dir, out
):
    source = str(data_dir / "sf0.01")
    users = brute_force.listing(source, "lab_users")
    assignments = brute_force.listing(source, "care_assignments")
    doctor_ids, nurse_ids, patient_ids = (
        {user["user_id"] for user in users if (user["role"] or "").upper() == role}
        for role in ("DOCTOR", "NURSE", "PATIENT")
    )
    unassigned_patient_ids = patient_ids - {
        row["patient_user_id"] for row in assignments if row["active"]
    }
    order_ids = {
        row["order_id"] for row in brute_force.listing(source, "lab_orders")
    } - {None}

    for _ in range(2):
        new_assignments = seeding.assign_staff(spark, source, out).collect()
        assert read_stored_rows(spark, out, "care_assignments").count() == len(
            assignments
        ) + len(unassigned_patient_ids)
    for kind, subject_ids, staff_ids in (
        ("doctor", unassigned_patient_ids, doctor_ids),
        ("nurse", order_ids, nurse_ids),
    ):
        assert sorted(
            row.subject_id for row in new_assignments if row.kind == kind
        ) == sorted(subject_ids)
        assert_uniform(
            [row.staff_user_id for row in new_assignments if row.kind == kind],
            staff_ids,
        )


def test_missing_staff_error_includes_doctor_and_nurse_counts(spark, lab):
    with pytest.raises(ValidationError, match="1 doctors and 0 nurses"):
        seeding.assign_staff(
            spark,
            lab(
                lab_users=[
                    {"user_id": 1, "role": "doctor"},
                    {"user_id": 2, "role": "nurse "},
                ]
            ),
        )


def test_panels_are_sampled_uniformly(spark, data_dir):
    source = str(data_dir / "sf0.1")
    panels = dict(collect_tuples(seeding.sample_tests(spark, source)))
    assert set(panels) == {
        row["order_id"] for row in brute_force.listing(source, "lab_orders")
    } - {None}
    assert all(len(set(panel)) == len(panel) for panel in panels.values())
    assert_uniform([len(panel) for panel in panels.values()], range(2, 6))
    catalogue = [
        test_type["test_type_id"]
        for test_type in brute_force.listing(source, "test_types")
    ]
    assert_uniform(
        [test_type_id for panel in panels.values() for test_type_id in panel], catalogue
    )


@pytest.mark.parametrize("catalogue", [[], [7], [7, 9]])
def test_panel_size_is_capped_at_catalogue_size(spark, lab, catalogue):
    source = lab(
        lab_orders=[{"order_id": 1}],
        test_types=[{"test_type_id": test_type_id} for test_type_id in catalogue],
    )
    assert (
        sorted(seeding.sample_tests(spark, source).first().test_type_ids) == catalogue
    )


@pytest.mark.parametrize("job", [seeding.assign_staff, seeding.sample_tests])
def test_sampling_depends_on_seed_not_partitioning(spark, odd_lab, request, job):
    baseline = collect_tuples(job(spark, odd_lab))
    assert sorted(baseline) != sorted(collect_tuples(job(spark, odd_lab, seed=7)))
    request.getfixturevalue("as_if_large")
    source = read_repartitioned(
        spark, odd_lab, "lab_users", "care_assignments", "lab_orders", "test_types"
    )
    assert_same_rows(job(spark, source).collect(), baseline)


def test_generated_tables_have_referential_integrity_and_realistic_values(
    spark, data_dir, out
):
    results_df = seeding.generate_lab_tables(
        spark, str(data_dir / "sf0.001"), out, patients=4000, staff=5
    )
    tables = {name: read_stored_rows(spark, out, name) for name in GENERATED_LISTINGS}
    assert [tables[name].count() for name in GENERATED_LISTINGS] == pytest.approx(
        [4005, 4000, 4000, 6000, 21_000], rel=0.03
    )
    assert quality.constraint_violations(
        spark, tables | {"students": spark.range(0)}
    ).isEmpty()
    rule_flags_df = quality.classify_flags(spark, out)
    assert_same_rows(
        collect_tuples(rule_flags_df, "arrival_no", "rule_flag"),
        collect_tuples(results_df, "result_id", "flag"),
    )
    doctor_kpis, nurse_kpis = (
        job(spark, out, by_role=True).collect()
        for job in (kpis.doctor_kpis, kpis.nurse_kpis)
    )
    assert sorted(row.doctor_id for row in doctor_kpis if row.doctor_name) == [1, 3, 5]
    assert sorted(row.performed_by for row in nurse_kpis if row.staff_name) == [2, 4]

    glucose_df = results_df.filter(F.lower("test_name").contains("glucose")).select(
        F.col("value").cast("int")
    )
    assert tuple(
        glucose_df.agg(F.avg("value"), F.stddev("value")).first()
    ) == pytest.approx((95, 12), abs=2)


def test_batched_generation_matches_single_run_after_failure_and_retry(
    spark, odd_lab, tmp_path, stop_before
):
    single_run_dir = str(tmp_path / "whole")
    batched_dir = str(tmp_path / "parts")
    seeding.generate_lab_tables(spark, odd_lab, single_run_dir, patients=30)
    seeding.generate_lab_tables(spark, odd_lab, batched_dir, patients=10)
    with pytest.raises(ValidationError, match="up to 10"):
        seeding.generate_lab_tables(spark, odd_lab, batched_dir, patients=20, offset=5)
    stop_before("lab_orders")
    with pytest.raises(Stopped):
        seeding.generate_lab_tables(spark, odd_lab, batched_dir, patients=20, offset=10)
    seeding.generate_lab_tables(spark, odd_lab, batched_dir, patients=20, offset=10)
    for name in GENERATED_LISTINGS:
        assert_same_rows(
            read_stored_rows(spark, batched_dir, name).collect(),
            read_stored_rows(spark, single_run_dir, name).collect(),
        )


def test_batches_are_order_independent_but_require_same_staff_and_seed(
    spark, odd_lab, tmp_path
):
    single_run_dir = str(tmp_path / "whole")
    batched_dir = str(tmp_path / "parts")
    seeding.generate_lab_tables(spark, odd_lab, single_run_dir, patients=20)
    for offset, patient_count in ((10, 10), (0, 10), (5, 10)):
        seeding.generate_lab_tables(
            spark, odd_lab, batched_dir, patients=patient_count, offset=offset
        )
    for overrides in ({"seed": 1}, {"staff": 4}):
        with pytest.raises(ValidationError, match="were made with"):
            seeding.generate_lab_tables(
                spark, odd_lab, batched_dir, patients=5, offset=20, **overrides
            )
    tables = {
        name: read_stored_rows(spark, batched_dir, name) for name in GENERATED_LISTINGS
    }
    assert quality.constraint_violations(
        spark, tables | {"students": spark.range(0)}
    ).isEmpty()
    for name, df in tables.items():
        assert_same_rows(
            df.collect(), read_stored_rows(spark, single_run_dir, name).collect()
        )
