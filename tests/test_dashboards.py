"""Tests for sort order, exports, parameters and validation in the KPI and dashboard jobs."""

import csv
import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from assayloom.errors import ValidationError
from assayloom.plans import boards, kpis, model
from tests.support import read_exported_rows, get_physical_plan, collect_tuples


def read_csv_rows(spark, output_dir, name):
    rows = []
    for path in sorted(
        read_exported_rows(spark, output_dir, f"{name}.csv").inputFiles()
    ):
        with open(urlparse(path).path, newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_kpi_summary_matches_hand_computed_values(spark, lab):
    invoices = [
        {"invoice_id": 1, "total": "145", "status": "unpaid"},
        {"invoice_id": 2, "total": "245", "status": " paid"},
        {"invoice_id": 3, "total": "3970", "status": "PAID"},
    ]
    published_result = {
        "result_id": 1,
        "performed_at": "2026-01-01T10:00",
        "published_at": "2026-01-01T11:30",
    }
    source = lab(
        lab_results=[published_result, published_result, {"result_id": 2}, {}],
        invoices=invoices,
    )
    assert collect_tuples(kpis.kpi_summary(spark, source)) == [
        (0, 2, 1, 50.0, None, 1.5, 3, 4360.0, 1453.33, 33.33)
    ]
    assert collect_tuples(kpis.kpi_summary(spark, lab())) == [(0,) * 10]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (kpis.doctor_kpis, ["orders_created", "results_reviewed"]),
        (kpis.nurse_kpis, ["results_performed"]),
        (kpis.per_test_kpis, ["result_count"]),
        (kpis.billing_kpis, ["total_billed"]),
    ],
)
def test_kpi_tables_are_sorted_descending(spark, odd_lab, job, columns):
    metrics = [[row[name] for name in columns] for row in job(spark, odd_lab).collect()]
    assert metrics == sorted(metrics, reverse=True)


def test_staff_can_be_identified_by_role(spark, lab):
    user = {"user_id": 1, "first_name": " Ada", "username": "staff_1", "role": "doctor"}
    source = lab(lab_users=[user], lab_orders=[{"ordered_by_doctor_id": 1}])
    assert collect_tuples(kpis.doctor_kpis(spark, source), "doctor_name") == [(None,)]
    assert collect_tuples(
        kpis.doctor_kpis(spark, source, by_role=True), "doctor_name"
    ) == [("Ada",)]
    assert collect_tuples(
        model.enrich_orders(spark, source, by_role=True), "ordering_doctor_name"
    ) == [("Ada",)]


def test_kpis_prune_unused_columns(spark, odd_lab, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(kpis.nurse_kpis(spark, odd_lab))
    assert (
        "struct<result_id:bigint,performed_by:bigint,performed_at:string,flag:string,published_at:string>"
        in plan
    )


def test_exports_preserve_special_characters_and_overwrite_previous_output(
    spark, lab, odd_lab, out
):
    name = 'Zoë "Z", O\'Neil\\\n李'
    doctor = {"user_id": 1, "last_name": name, "username": "doc1"}
    source = lab(lab_users=[doctor], lab_orders=[{"ordered_by_doctor_id": 1}])
    kpis.kpi_dashboard_export(spark, odd_lab, out)
    assert (
        len(read_csv_rows(spark, out, "billing_kpis"))
        == kpis.billing_kpis(spark, odd_lab).count()
    )

    charts_df = kpis.kpi_dashboard_export(spark, source, out)
    assert [row["doctor_name"] for row in read_csv_rows(spark, out, "doctor_kpis")] == [
        name
    ]
    assert collect_tuples(
        read_exported_rows(spark, out, "doctor_kpis.csv"), "doctor_name"
    ) == [(name,)]
    assert [
        len(read_csv_rows(spark, out, table))
        for table in ("kpi_summary", "nurse_kpis", "billing_kpis")
    ] == [1, 0, 0]
    assert sorted(collect_tuples(charts_df)) == [
        ("orders_by_month", 1, None, 0.0),
        ("top_doctors_by_orders", 1, name, 0.0),
    ]


def test_board_is_partitioned_by_panel_and_reports_input_row_counts(
    spark, lab, odd_lab, out
):
    board_df = boards.operations_board(spark, odd_lab, out)
    assert {path.split("/")[-2] for path in board_df.inputFiles()} == {
        f"panel={row.panel}" for row in board_df.collect()
    }
    boards.operations_board(spark, lab(invoices=[{"status": "Paid "}]), out)
    assert collect_tuples(
        read_exported_rows(spark, out, "operations_board.parquet")
    ) == [("paid", None, 1.0, "paid_unpaid")]
    assert len(list(Path(out, "_replaced/operations_board.parquet").iterdir())) == 1
    metadata = json.loads(Path(out, "operations_board.parquet/_notes.json").read_text())
    assert metadata["listing_rows"] == {
        "lab_orders": 0,
        "lab_results": 0,
        "invoices": 1,
        "lab_users": 0,
    }


def test_trend_board_normalizes_column_names(spark):
    orders_df = spark.createDataFrame(
        [("7", "Draft"), ("7.0", "later")], [" Order_ID ", "STATUS"]
    )
    board_df = boards.orders_trend_board(spark, {"lab_orders": orders_df})
    assert dict(
        collect_tuples(board_df.filter("panel = 'cleanup'"), "label", "row_count")
    ) == {"rows_before": 2, "rows_after": 1}
    with pytest.raises(ValidationError):
        boards.orders_trend_board(spark, {"lab_orders": orders_df.select("STATUS")})


@pytest.mark.parametrize("job", [boards.orders_trend_board, boards.order_level_board])
def test_board_writes_no_output_on_validation_failure(spark, lab, out, job):
    with pytest.raises(ValidationError):
        job(
            spark,
            lab(
                lab_orders=[{"status": "draft"}],
                lab_results=[{"published_at": "2026-01-01"}],
            ),
            out,
        )
    assert not Path(out).exists()


def test_clinical_risk_board_succeeds_without_critical_results(spark, lab):
    board_df = boards.clinical_risk_board(spark, lab(lab_results=[{"flag": "normal"}]))
    assert dict(collect_tuples(board_df, "panel", "label")) == {
        "critical_split": "not_critical",
        "staff_productivity": "Unknown",
    }


def test_age_calculation_uses_as_of_date(spark, lab):
    source = lab(patients=[{"date_of_birth": "2000-01-01"}])
    board_df = boards.patient_demographics_board(spark, source, as_of=date(2010, 6, 1))
    assert collect_tuples(board_df) == [("age", "0", 1, 10.0, 10.0)]


def test_timeline_is_sorted_across_output_files(spark, odd_lab, as_if_large):
    files = sorted(boards.orders_timeline(spark, odd_lab).inputFiles())
    positions = [
        row.position for path in files for row in spark.read.parquet(path).collect()
    ]
    assert len(files) > 1 and positions == list(range(1, len(positions) + 1))
