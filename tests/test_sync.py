"""Tests for the curated database sync against file-based tables and an embedded JDBC database."""

import json
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from assayloom.plans.etl import curated_database_sync
from assayloom.plans.etl.datasets import DATASETS
from assayloom.sources.jdbc import JdbcDatabase
from assayloom.sources.listings import read_listing
from tests import brute_force
from tests.support import Stopped, assert_same_rows, collect_tuples


def reference_sync(folder):
    """Compute the expected sync report and the expected rows of each table in plain Python."""
    payloads = brute_force.listing(folder, "api_payloads")
    report = []
    tables = {}
    for dataset in DATASETS.values():
        table = {}
        for run_no in sorted({payload["run_no"] for payload in payloads}):
            batch = {
                key: tuple(
                    (
                        brute_force.decimal
                        if name in dataset.amounts
                        else lambda text: text
                    )(row.get(name))
                    for name in dataset.fields
                )
                for key, row in (
                    brute_force.curated_batch(payloads, dataset.name, run_no) or {}
                ).items()
            }
            unchanged_count = len(batch.items() & table.items())
            counts = (
                len(batch.keys() - table),
                len(batch.keys() & table) - unchanged_count,
                unchanged_count,
                len(table.keys() - batch),
            )
            table |= batch
            report += (
                [(dataset.table_name, run_no, *counts, len(table))] if batch else []
            )
        tables[dataset.table_name] = [(key, *values) for key, values in table.items()]
    return report, tables


def test_sync_to_default_target_recovers_after_interruption(
    spark, any_lab, out, stop_before
):
    expected_report, expected_tables = reference_sync(any_lab)
    curated_database_sync(
        spark,
        {
            "api_payloads": read_listing(spark, any_lab, "api_payloads").filter(
                "run_no = 1"
            )
        },
        out,
    )
    stop_before("orders_curated")
    with pytest.raises(Stopped):
        curated_database_sync(spark, any_lab, out)
    for _ in range(2):
        assert_same_rows(
            curated_database_sync(spark, any_lab, out).collect(), expected_report
        )
    for name, rows in expected_tables.items():
        assert_same_rows(spark.table(name).drop("load_ts").collect(), rows)


def test_jdbc_sync_preserves_rows_missing_from_source(spark, lab, jdbc_url):
    database = JdbcDatabase(jdbc_url, connections=3)
    schema = f"{DATASETS['invoices'].schema}, load_ts timestamp_ntz"
    database.create_if_missing(spark, "invoices_curated", schema, "id")
    existing_rows = [
        (key, None, Decimal(1), "old", None, None, None) for key in ("held", "a")
    ]
    database.append(spark.createDataFrame(existing_rows, schema), "invoices_curated")
    runs = [
        [
            {"id": "a", "amount": "1.0", "status": "old"},
            {"id": "A", "amount": 1e-9},
            {"id": "b"},
        ],
        [{"id": "a", "amount": "bad"}],
        [{"id": "a"}, {"id": "b", "status": ""}],
    ]
    payloads = [
        {"run_no": run_no, "dataset": "invoices", "body": json.dumps(records)}
        for run_no, records in enumerate(runs, 1)
    ]
    expected_report = [
        ("invoices_curated", 1, 2, 0, 1, 1, 4),
        ("invoices_curated", 3, 0, 2, 0, 2, 4),
    ]
    assert (
        collect_tuples(
            curated_database_sync(
                spark, lab(api_payloads=payloads[:1]), jdbc_url=jdbc_url
            )
        )
        == expected_report[:1]
    )
    assert (
        collect_tuples(
            curated_database_sync(spark, lab(api_payloads=payloads), jdbc_url=jdbc_url)
        )
        == expected_report
    )
    invoices_df = database.read_by_text(
        "invoices_curated", spark.createDataFrame([("b",), ("B",)], "id string")
    )
    assert sorted(
        collect_tuples(
            invoices_df.selectExpr("id", "amount", "status", "load_ts IS NULL")
        )
    ) == [
        ("A", Decimal("1e-9"), None, False),
        ("a", None, None, False),
        ("b", None, "", False),
        ("held", 1, "old", True),
    ]


def test_jdbc_upsert_is_atomic_and_tolerates_task_retries(spark, jdbc_url, monkeypatch):
    database = JdbcDatabase(jdbc_url)
    pairs_df = spark.createDataFrame([(1, 2)], "id int, x int")
    database.create_if_missing(spark, "pairs", pairs_df.schema, "id")
    with pytest.raises(Py4JJavaError, match="MISSING"):
        database.upsert({"pairs": pairs_df, "missing": pairs_df})
    assert database.count(spark, "pairs") == 0

    original_append = JdbcDatabase.append
    duplicated_batches = iter([pairs_df.union(pairs_df)])
    monkeypatch.setattr(
        JdbcDatabase,
        "append",
        lambda self, df, table: original_append(
            self, next(duplicated_batches, df), table
        ),
    )
    database.upsert({"pairs": pairs_df})
    assert collect_tuples(database.read(spark, "pairs", "id")) == [(1, 2)]
