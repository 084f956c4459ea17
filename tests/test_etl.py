"""Tests for incremental loads: parity with a Python reference implementation and recovery after interruption."""

import json
from datetime import datetime, timezone
from itertools import product

import pytest

from assayloom.plans import etl
from assayloom.plans.etl.datasets import DATASETS
from assayloom.sources.listings import read_listing
from assayloom.sources.stored_table import StoredTable
from tests import brute_force
from tests.support import Stopped, assert_same_rows, read_stored_rows, collect_tuples

LOAD_JOBS = {
    "orders": etl.curated_orders_load,
    "invoices": etl.curated_invoices_load,
    "results": etl.curated_results_load,
}


def run_numbers(rows):
    return sorted({row["run_no"] for row in rows})


def expected_table(payloads, dataset):
    rows_by_key, fields = {}, DATASETS[dataset].fields
    for run_no in run_numbers(payloads):
        rows_by_key |= brute_force.curated_batch(payloads, dataset, run_no) or {}
    return [
        (
            key,
            *(
                (
                    brute_force.decimal(row.get(name))
                    if name == "amount"
                    else row.get(name)
                )
                for name in fields
            ),
        )
        for key, row in rows_by_key.items()
    ]


def assert_fully_loaded(spark, source_dir, output_dir, audit_df):
    payloads = brute_force.listing(source_dir, "api_payloads")
    expected_audit_rows = []
    for run_id, (run_no, dataset) in enumerate(
        product(run_numbers(payloads), LOAD_JOBS), start=1
    ):
        batch = brute_force.curated_batch(payloads, dataset, run_no)
        expected_audit_rows.append(
            (
                run_id,
                run_no,
                dataset,
                len(batch or ()),
                "SUCCESS" if batch else "FAILED",
                not batch,
            )
        )
    assert_same_rows(
        [(*row[:5], bool(row.error_message)) for row in audit_df.collect()],
        expected_audit_rows,
    )
    for dataset in LOAD_JOBS:
        curated_df = spark.read.parquet(
            *StoredTable(spark, f"{output_dir}/{dataset}_curated").folders
        )
        assert_same_rows(
            curated_df.drop("load_ts", "run_no").collect(),
            expected_table(payloads, dataset),
        )


def make_response(run_no, *records, dataset="orders"):
    return {"run_no": run_no, "dataset": dataset, "body": json.dumps(records)}


@pytest.mark.parametrize("dataset", LOAD_JOBS)
def test_curated_table_matches_python_reference(spark, any_lab, dataset):
    expected = expected_table(brute_force.listing(any_lab, "api_payloads"), dataset)
    assert expected
    assert_same_rows(
        LOAD_JOBS[dataset](spark, any_lab).drop("load_ts").collect(), expected
    )


def test_full_run_on_sample_data(spark, data_dir, out):
    source = str(data_dir / "sf0.01")
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    audit_df = etl.curated_etl_run(spark, source, out)
    assert_fully_loaded(spark, source, out, audit_df)
    assert all(
        started_at <= row.created_at <= datetime.now(timezone.utc).replace(tzinfo=None)
        for row in audit_df.collect()
    )
    assert not read_stored_rows(spark, out, "unusable_responses").isEmpty()
    assert_same_rows(
        etl.curated_etl_run(spark, source, out).collect(), audit_df.collect()
    )


@pytest.mark.parametrize("loaded_before", [0, 2])
@pytest.mark.parametrize("table", ["etl_run_audit", "orders_curated"])
def test_full_run_resumes_after_interruption(
    spark, odd_lab, out, stop_before, table, loaded_before
):
    payloads_df = read_listing(spark, odd_lab, "api_payloads")
    etl.curated_etl_run(
        spark, {"api_payloads": payloads_df.filter(f"run_no <= {loaded_before}")}, out
    )
    stop_before(table)
    with pytest.raises(Stopped):
        etl.curated_etl_run(spark, odd_lab, out)
    assert_fully_loaded(spark, odd_lab, out, etl.curated_etl_run(spark, odd_lab, out))


def test_load_is_incremental_and_reload_only_updates_load_ts(spark, lab, out):
    first_response = make_response(
        1, {"id": 1, "status": "draft"}, {"id": 2, "status": "draft"}
    )
    source = lab(
        api_payloads=[
            first_response,
            make_response(2, {"order_id": 2.0}, {"order_id": "2", "status": "repeat"}),
        ]
    )
    initial_rows = sorted(
        collect_tuples(
            etl.curated_orders_load(spark, lab(api_payloads=[first_response]), out),
            "id",
            "status",
            "load_ts",
        )
    )
    updated_rows = sorted(
        collect_tuples(
            etl.curated_orders_load(spark, source, out), "id", "status", "load_ts"
        )
    )
    reloaded_rows = sorted(
        collect_tuples(
            etl.curated_orders_load(spark, source, out, reload_from=2),
            "id",
            "status",
            "load_ts",
        )
    )
    assert initial_rows[0] == updated_rows[0] == reloaded_rows[0]
    assert updated_rows[1][:2] == reloaded_rows[1][:2] == ("2", None)
    assert initial_rows[1][2] < updated_rows[1][2] < reloaded_rows[1][2]


def test_invalid_amount_fails_run_only_if_record_is_retained(spark, lab):
    responses = [
        make_response(
            1,
            {"id": 1, "amount": 5},
            {"id": 1, "amount": "bad"},
            {"amount": "bad"},
            dataset="invoices",
        ),
        make_response(
            2, {"id": 1, "amount": 6}, {"id": 2, "amount": "1e29"}, dataset="invoices"
        ),
    ]
    assert collect_tuples(
        etl.curated_invoices_load(spark, lab(api_payloads=responses)), "id", "amount"
    ) == [("1", 5)]


def test_typed_invoice_load_resumes_after_interruption(
    spark, any_lab, out, stop_before
):
    invoices = brute_force.listing(any_lab, "invoices")

    def build_expected_rows(last_run):
        sorted_by_precedence = sorted(
            invoices, key=lambda row: (row["run_no"], -row["arrival_no"])
        )
        latest_by_id = {
            row["invoice_id"]: row
            for row in sorted_by_precedence
            if row["run_no"] <= last_run
        }
        return [
            (
                str(key),
                brute_force.normalize_text(row["status"]),
                brute_force.decimal(row["total"]) or brute_force.decimal("0"),
                brute_force.time(row["created_at"]),
                brute_force.time(row["updated_at"]),
            )
            for key, row in latest_by_id.items()
            if key is not None
        ]

    etl.invoice_typed_load(
        spark,
        {"invoices": read_listing(spark, any_lab, "invoices").filter("run_no <= 1")},
        out,
    )
    stop_before("invoices_typed")
    with pytest.raises(Stopped):
        etl.invoice_typed_load(spark, any_lab, out)
    assert_same_rows(
        read_stored_rows(spark, out, "invoices_typed")
        .drop("load_ts", "run_no")
        .collect(),
        build_expected_rows(last_run=1),
    )
    assert_same_rows(
        etl.invoice_typed_load(spark, any_lab, out).drop("load_ts").collect(),
        build_expected_rows(last_run=99),
    )


def test_each_invoice_run_is_reported(spark, lab, out):
    source = lab(invoices=[{"invoice_id": 1}, {"invoice_id": 1}, {}, {"run_no": 2}])
    for _ in range(2):
        assert collect_tuples(etl.invoice_typed_load(spark, source, out), "id") == [
            ("1",)
        ]
    report_df = read_stored_rows(spark, out, "invoices_typed_runs")
    assert sorted(collect_tuples(report_df)) == [
        (1, 3, 1, None),
        (2, 1, 0, "no row has an invoice_id"),
    ]
