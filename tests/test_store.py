"""Tests for jobs that modify stored tables: rejected rows, crash recovery and idempotent reruns."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from assayloom.crosscheck import build_duckdb_sql
from assayloom.plans import roster, store
from assayloom.plans.roster.maintenance import enrol, open_roster
from assayloom.plans.roster.questions import apply_standard_filters
from assayloom.sources.listings import read_listing
from assayloom.sources.stored_table import StoredTable
from tests.support import (
    Stopped,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    read_stored_rows,
    collect_tuples,
)

INTERRUPTION_CASES = [
    (store.patch_results, "patched_results", lambda commit: commit.number == 3),
    (store.patch_users, "patched_users", lambda commit: commit.marks.get("seeded")),
    (
        store.purge_cancelled_results,
        "result_listing",
        lambda commit: "rows_deleted" in commit.marks,
    ),
    (store.archive_old_results, "current_results", lambda commit: commit.number == 3),
    (
        store.insert_pending_orders,
        "order_book",
        lambda commit: "last_id" in commit.marks,
    ),
    (store.lab_store_rebuild, "archived_results", lambda commit: commit.schema is None),
    (store.results_table_round_trip, "typed_results", lambda commit: commit.folders),
    (store.clustered_lookup, "results_by_order", lambda commit: commit.folders),
    (roster.students_reload, "roster", lambda commit: commit.marks.get("last_id") == 0),
]


@pytest.mark.parametrize(
    ("job", "table", "when"),
    INTERRUPTION_CASES,
    ids=[job.__name__ for job, *_ in INTERRUPTION_CASES],
)
def test_reruns_after_interruption_are_idempotent(
    spark, odd_lab, out, stop_before, job, table, when
):
    _, expected = run_sql(odd_lab, build_duckdb_sql(job))
    stop_before(table, when)
    with pytest.raises(Stopped):
        job(spark, odd_lab, out)
    for _ in range(2):
        assert_same_rows(job(spark, odd_lab, out).collect(), expected)


def test_age_increment_is_not_reapplied_after_interruption(
    spark, odd_lab, out, stop_before
):
    stop_before("roster", lambda commit: commit.marks.get("deletes_due") is False)
    with pytest.raises(Stopped):
        roster.students_update_delete(spark, odd_lab, out)
    assert (
        read_stored_rows(spark, out, "roster").count()
        == read_listing(spark, odd_lab, "students").count()
    )
    _, expected = run_sql(odd_lab, build_duckdb_sql(roster.students_update_delete))
    assert_same_rows(
        roster.students_update_delete(spark, odd_lab, out).collect(), expected
    )


def test_new_students_get_sequential_ids_and_match_filters(spark, lab, out):
    students = [
        {"id": 7, "name": "anna", "lastname": "Zed", "age": 21, "grade": "A "},
        {"id": 3},
    ]
    schema = "name string, lastname string, age int, grade string"
    new_students_df = spark.createDataFrame(
        [("Bo", "Ye", 19, "A"), ("Al", "Ab", 22, None)], schema
    )
    enrolled_df = enrol(
        open_roster(read_listing(spark, lab(students=students), "students"), out),
        new_students_df,
        ["name"],
    )
    assert sorted(
        collect_tuples(apply_standard_filters(enrolled_df), "filter_name", "id")
    ) == [
        ("age_20_to_22", 7),
        ("age_20_to_22", 8),
        ("age_over_21", 8),
        ("grade_a", 9),
        *(("last_3_by_lastname", student_id) for student_id in (3, 7, 9)),
        ("name_starts_a", 8),
    ]


def test_patches_without_target_are_written_to_unmatched_table(spark, lab, out):
    patches = [
        {"entity": "result", "result_id": result_id, "value": ""}
        for result_id in (1, 2, None)
    ]
    source = lab(
        lab_results=[{"result_id": 1, "value": "5"}],
        record_patches=[*patches, patches[1] | {"patch_id": 2}],
    )
    assert collect_tuples(
        store.patch_results(spark, source, out), "value", "patch_count"
    ) == [("", 1)]
    assert sorted(
        collect_tuples(
            read_stored_rows(spark, out, "patched_results_unmatched"), "patch_id"
        )
    ) == [(2,), (3,)]


def test_purge_preserves_schema_and_records_deleted_row_count(spark, odd_lab, out):
    results_df = read_listing(spark, odd_lab, "lab_results")
    remaining_count = store.purge_cancelled_results(spark, odd_lab, out).count()
    table = StoredTable(spark, f"{out}/result_listing")
    assert table.read().dtypes == results_df.dtypes
    assert table.marks["rows_deleted"] == results_df.count() - remaining_count > 0


def test_order_id_sequence_continues_across_runs(spark, lab, out):
    requests = [{"patient_user_id": 5}, {}, {"patient_user_id": 6}]
    store.insert_pending_orders(spark, lab(order_requests=requests[:2]), out)
    inserted_df = store.insert_pending_orders(spark, lab(order_requests=requests), out)
    assert sorted(collect_tuples(inserted_df, "request_id", "order_id", "status")) == [
        (1, 1, "draft"),
        (3, 2, "draft"),
    ]
    assert collect_tuples(
        read_stored_rows(spark, out, "refused_requests"), "request_id"
    ) == [(2,)]


def test_rebuild_defaults_invalid_timestamps_and_stores_rejected_rows(spark, lab, out):
    orders = [
        {"order_id": 1, "patient_user_id": 5, "status": "draft", "ordered_at": "soon"},
        {"order_id": 2},
    ]
    source = lab(
        lab_orders=orders,
        lab_results=[{"result_id": 9, "order_id": 2, "test_name": "BUN"}],
    )
    store.lab_store_rebuild(spark, source, out, load_time=datetime(2026, 7, 1))
    store.lab_store_rebuild(spark, source, out)
    assert collect_tuples(read_stored_rows(spark, out, "orders")) == [
        (1, 5, datetime(2026, 7, 1), "draft")
    ]
    rejected_rows = collect_tuples(
        read_stored_rows(spark, out, "refused_rows"),
        "table_name",
        "arrival_no",
        "outcome",
    )
    assert sorted(rejected_rows) == [
        ("orders", 2, "null_required"),
        ("results", 1, "no_parent"),
    ]


def test_clustered_lookup_enables_data_skipping(spark, data_dir, out, as_if_large):
    lookup_df = store.clustered_lookup(spark, str(data_dir / "sf0.01"), out)
    assert "PushedFilters: [In(order_id" in get_physical_plan(lookup_df)
    ids_per_file = [
        pq.read_table(path)["order_id"].drop_null().to_pylist()
        for path in sorted(lookup_df.inputFiles())
    ]
    order_ids = [order_id for ids in ids_per_file for order_id in ids]
    assert len(ids_per_file) > 1 and order_ids == sorted(order_ids)
