"""Tests for streaming jobs: exactly-once output across restarts, and late or duplicate rows."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from assayloom import streaming
from assayloom.crosscheck import build_duckdb_sql
from assayloom.sources.listings import read_listing
from assayloom.sources.stored_table import RANGE_BITS, StoredTable
from assayloom.streaming import alerts, billing, orders, payloads
from assayloom.streaming.inputs import watch_folder
from assayloom.streaming.runner import STREAM_SETTINGS, MicroBatch
from tests.support import (
    Stopped,
    assert_same_rows,
    run_sql,
    read_stored_rows,
    collect_tuples,
    write_listings,
)

JOB_OUTPUT_TABLES = [
    (streaming.stream_critical_alerts, alerts.ALERTS_TABLE),
    (streaming.stream_order_status, orders.STATUSES),
    (streaming.stream_invoice_upsert, billing.UNIDENTIFIED),
    (streaming.stream_daily_revenue, billing.SUMS),
    (streaming.stream_daily_revenue, billing.DAILY),
    (streaming.stream_daily_revenue, billing.LEDGER),
    (streaming.stream_order_turnaround, orders.MATCHES),
    (streaming.stream_payload_ingest, payloads.RECORDS),
]


@pytest.fixture
def stop_after_second_write(monkeypatch):
    """Simulate one crash after the second micro-batch writes to a table but before the batch completes."""

    def inject_failure(table_name):
        original_once = MicroBatch.once
        written_tables = []

        def failing_once(self, table, change, rows):
            original_once(self, table, change, rows)
            written_tables.append(Path(table.path).name)
            if (
                written_tables[-1] == table_name
                and written_tables.count(table_name) == 2
            ):
                raise Stopped(table_name)

        monkeypatch.setattr(MicroBatch, "once", failing_once)

    return inject_failure


@pytest.fixture
def deliver(spark, lab, tmp_path):
    """Append a file with the given rows to a listing's landing folder and return a stream over that folder."""

    def write_landing_file(name, *rows):
        folder = str(tmp_path / "landing" / name)
        read_listing(spark, lab(**{name: list(rows)}), name).write.mode(
            "append"
        ).parquet(folder)
        return watch_folder(spark, folder, name)

    return write_landing_file


@pytest.mark.parametrize(
    ("job", "table"), JOB_OUTPUT_TABLES, ids=[table for _, table in JOB_OUTPUT_TABLES]
)
def test_stream_recovers_after_interruption(
    spark, odd_lab, out, stop_after_second_write, job, table
):
    stop_after_second_write(table)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, odd_lab, out)
    result = job(spark, odd_lab, out).collect()
    assert_same_rows(result, run_sql(odd_lab, build_duckdb_sql(job))[1])
    if job is streaming.stream_payload_ingest:
        assert read_stored_rows(spark, out, payloads.RECORDS).count() == sum(
            row.record_count for row in result
        )
        assert read_stored_rows(spark, out, payloads.QUARANTINE).count() == sum(
            row.quarantined_count for row in result
        )
    if job is streaming.stream_invoice_upsert:
        null_id_df = read_listing(spark, odd_lab, "invoices").filter(
            "invoice_id IS NULL"
        )
        assert_same_rows(
            read_stored_rows(spark, out, billing.UNIDENTIFIED).collect(),
            null_id_df.collect(),
        )


def test_folder_source_is_streamed_in_place(spark, odd_lab, tmp_path, out):
    read_listing(spark, odd_lab, "invoices").repartition(4).write.parquet(
        str(tmp_path / "invoices.parquet")
    )
    result_df = streaming.stream_invoice_upsert(spark, str(tmp_path), out, batches=2)
    assert_same_rows(
        result_df.collect(),
        run_sql(odd_lab, build_duckdb_sql(streaming.stream_invoice_upsert))[1],
    )
    assert not Path(out, "landed").exists()
    assert all(spark.conf.get(name, None) is None for name in STREAM_SETTINGS)


def test_single_file_source_is_reingested_only_when_changed(spark, lab, out):
    source = lab(invoices=[{"invoice_id": number} for number in range(6)])
    for _ in range(2):
        assert streaming.stream_invoice_upsert(spark, source, out).count() == 6
        assert (
            len(
                list(
                    Path(out, "_checkpoints", billing.INVOICES, "commits").glob(
                        "[0-9]*"
                    )
                )
            )
            == 3
        )
    write_listings(
        source, {"invoices": [{"invoice_id": number} for number in range(9)]}
    )
    assert streaming.stream_invoice_upsert(spark, source, out).count() == 9


def test_daily_revenue_applies_corrections_and_ignores_stale_rows(spark, out, deliver):
    def process_invoice(arrival_no, day, total, status):
        row = {
            "invoice_id": 1,
            "arrival_no": arrival_no,
            "created_at": day,
            "total": total,
            "status": status,
        }
        billing.start_daily_revenue(deliver("invoices", row), out).awaitTermination()
        return collect_tuples(read_stored_rows(spark, out, billing.DAILY))

    assert process_invoice(2, "2026-01-01", "10", "unpaid") == [
        (date(2026, 1, 1), 1, 10, 0)
    ]
    assert process_invoice(3, "2026-01-02", "12", "Paid") == [
        (date(2026, 1, 2), 1, 12, 12)
    ]
    assert process_invoice(1, "2025-01-01", "99", "paid") == [
        (date(2026, 1, 2), 1, 12, 12)
    ]
    assert process_invoice(4, "unknown", "12", "paid") == []


def test_running_stream_deduplicates_alerts(spark, out, deliver):
    critical_result = {"result_id": 1, "flag": "critical", "value": "9"}
    query = alerts.start_critical_alerts(
        deliver("lab_results", critical_result, critical_result),
        out,
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_tuples(
            read_stored_rows(spark, out, alerts.ALERTS_TABLE), "value"
        ) == [("9",)]
        deliver("lab_results", critical_result, critical_result | {"value": "10"})
        query.processAllAvailable()
        assert sorted(
            collect_tuples(read_stored_rows(spark, out, alerts.ALERTS_TABLE), "value")
        ) == [("10",), ("9",)]
    finally:
        query.stop()


def test_result_is_joined_once_to_late_arriving_order(spark, out, deliver):
    order = {"order_id": 1, "priority": "urgent", "ordered_at": "2020-01-01"}
    result = {"order_id": 1, "result_id": 5, "performed_at": "2020-01-01T00:45"}
    for new_orders, new_results, expected in (
        ([], [result], []),
        ([order], [], [(45,)]),
        ([order], [result], [(45,)]),
    ):
        streams = deliver("lab_orders", *new_orders), deliver(
            "lab_results", *new_results
        )
        orders.start_order_turnaround(*streams, out).awaitTermination()
        assert (
            collect_tuples(
                read_stored_rows(spark, out, orders.MATCHES), "turnaround_minutes"
            )
            == expected
        )


# Per job: four input rows per listing (one per file), the columns to compare, and the expected output after each file.
INCREMENTAL_INPUT_CASES = {
    streaming.stream_invoice_upsert: (
        {
            "invoices": [
                {"invoice_id": key, "run_no": run}
                for key, run in ((1, 2), (2, 1), (1, 1), (2, 3))
            ]
        },
        ["id", "run_no"],
        [[("1", 2)], [("1", 2), ("2", 1)], [("1", 2), ("2", 1)], [("1", 2), ("2", 3)]],
    ),
    streaming.stream_daily_revenue: (
        {
            "invoices": [
                {"invoice_id": int(key), "created_at": "2026-01-01", "total": total}
                for key, total in ("15", "27", "11", "3x")
            ]
        },
        ["invoice_count", "billed"],
        [[(1, 5)], [(2, 12)], [(2, 8)], [(3, 8)]],
    ),
    streaming.stream_critical_alerts: (
        {"lab_results": [{"value": value, "flag": "critical"} for value in "aaba"]},
        ["value"],
        [[("a",)], [("a",)], [("a",), ("b",)], [("a",), ("b",)]],
    ),
    streaming.stream_order_status: (
        {
            "record_patches": [
                {"entity": "order", "order_id": 1, "patch_id": n, "status": f"s{n}"}
                for n in (2, 3, 1, 4)
            ]
        },
        ["status"],
        [[("s2",)], [("s3",)], [("s3",)], [("s4",)]],
    ),
    streaming.stream_order_turnaround: (
        {
            "lab_orders": [
                {"order_id": key, "priority": "urgent", "ordered_at": "2026-01-01"}
                for key in (1, 2, 1, 3)
            ],
            "lab_results": [
                {
                    "order_id": key,
                    "result_id": 9,
                    "performed_at": f"2026-01-01T00:0{key}",
                }
                for key in (2, 3, 1, 2)
            ],
        },
        ["turnaround_minutes"],
        [[], [(2,)], [(1,), (2,)], [(1,), (2,), (3,)]],
    ),
    streaming.stream_payload_ingest: (
        {
            "api_payloads": [
                {"payload_id": len(body), "dataset": "orders", "body": body}
                for body in ("{}", "[{},{}]", "{}", "<")
            ]
        },
        ["payload_count", "quarantined_count", "record_count"],
        [[(1, 0, 1)], [(2, 0, 3)], [(2, 0, 3)], [(3, 1, 3)]],
    ),
}


@pytest.mark.parametrize("job", INCREMENTAL_INPUT_CASES)
def test_stream_processes_new_files_incrementally(spark, lab, tmp_path, out, job):
    listings, columns, expected_outputs = INCREMENTAL_INPUT_CASES[job]
    for step, expected in enumerate(expected_outputs):
        for name, rows in listings.items():
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            staging_dir = lab(
                **{
                    name: [
                        rows[step]
                        | ({"arrival_no": step} if name == "invoices" else {})
                    ]
                }
            )
            shutil.copy(
                f"{staging_dir}/{name}.parquet",
                tmp_path / f"{name}.parquet/{step}.parquet",
            )
        assert (
            sorted(collect_tuples(job(spark, str(tmp_path), out), *columns)) == expected
        )


def test_daily_revenue_sums_very_large_totals_and_retracts_them_exactly(
    spark, out, deliver
):
    def process_invoices(first_arrival_no, totals):
        rows = [
            {
                "invoice_id": key,
                "arrival_no": first_arrival_no + key,
                "created_at": "2026-01-01",
                "total": total,
            }
            for key, total in enumerate(totals)
        ]
        billing.start_daily_revenue(deliver("invoices", *rows), out).awaitTermination()
        return read_stored_rows(spark, out, billing.DAILY).first().billed

    assert process_invoices(0, ["1e30", "9e28", "9e28", "0.25"]) == pytest.approx(
        1.18e30
    )
    assert process_invoices(10, ["1", "1", "1"]) == 3.25


@pytest.mark.parametrize(
    "table", [alerts.ALERTS_TABLE, billing.LEDGER, orders.EVENTS, payloads.RECEIPTS]
)
def test_late_row_does_not_trigger_full_table_scan(
    spark, out, deliver, monkeypatch, table
):
    def start_query(*ids):
        day = "2026-01-01"
        if table == alerts.ALERTS_TABLE:
            return alerts.start_critical_alerts(
                deliver(
                    "lab_results", *({"result_id": n, "flag": "critical"} for n in ids)
                ),
                out,
            )
        if table == billing.LEDGER:
            return billing.start_daily_revenue(
                deliver("invoices", *({"invoice_id": n} for n in ids)), out
            )
        if table == payloads.RECEIPTS:
            return payloads.start_payload_ingest(
                deliver("api_payloads", *({"payload_id": n} for n in ids)), out
            )
        results_stream = deliver(
            "lab_results",
            *({"order_id": n, "result_id": n, "performed_at": day} for n in ids),
        )
        return orders.start_order_turnaround(deliver("lab_orders"), results_stream, out)

    start_query(*(number << RANGE_BITS for number in range(30))).awaitTermination()
    scanned_folders = set()
    original_scan = StoredTable._scan

    def scan_spy(self, folders):
        scanned_folders.update(folders if self.path.endswith(table) else ())
        return original_scan(self, folders)

    monkeypatch.setattr(StoredTable, "_scan", scan_spy)
    start_query(1, (29 << RANGE_BITS) + 1).awaitTermination()
    assert (
        len(scanned_folders) == 2 and read_stored_rows(spark, out, table).count() == 32
    )


def test_payload_batch_reads_each_receipt_once(
    spark, out, deliver, monkeypatch, as_if_large
):
    def ingest_payloads(ids):
        stream = deliver("api_payloads", *({"payload_id": n} for n in ids))
        payloads.start_payload_ingest(stream, out).awaitTermination()

    ingest_payloads(range(50))
    read_count = spark.sparkContext.accumulator(0)
    original_read_near = StoredTable.read_near
    count_reads_udf = F.udf(
        lambda key: read_count.add(1) or key, "bigint"
    ).asNondeterministic()
    monkeypatch.setattr(
        StoredTable,
        "read_near",
        lambda self, df: original_read_near(self, df).withColumn(
            "payload_id", count_reads_udf("payload_id")
        ),
    )
    ingest_payloads(range(45, 60))
    assert read_count.value == 50
    assert sorted(
        collect_tuples(read_stored_rows(spark, out, payloads.RECEIPTS), "payload_id")
    ) == [(n,) for n in range(60)]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplicates_payloads_across_batches_and_null_ids_per_batch(
    spark, out, deliver, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    # The payload bodies, including the truncated one, are synthetic test data.
    bodies = {None: "{}", 1: "[{},{}]", 2: '{"data": [', 3: None, 4: "[]"}
    for ids in ([1, 1, None, None, 2], [], [1, 2, 2, 3, 3, 4, None]):
        rows = ({"payload_id": n, "dataset": "orders", "body": bodies[n]} for n in ids)
        payloads.start_payload_ingest(
            deliver("api_payloads", *rows), out
        ).awaitTermination()
    records = collect_tuples(
        read_stored_rows(spark, out, payloads.RECORDS), "payload_id", "position"
    )
    assert_same_rows(records, [(1, 0), (1, 1), (None, 0), (None, 0)])
    assert_same_rows(
        collect_tuples(
            read_stored_rows(spark, out, payloads.QUARANTINE), "payload_id", "body"
        ),
        [(2, bodies[2]), (3, None)],
    )
    assert read_stored_rows(spark, out, payloads.RECEIPTS).count() == 6
