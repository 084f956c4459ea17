"""Tests for schema drift handling and the schema inventory."""

import json

import pytest

from assayloom.errors import ValidationError
from assayloom.plans.ingest import schema_drift_load
from assayloom.plans.ingest.drift import EXPECTED_FIELDS
from assayloom.plans.quality import schema_inventory
from assayloom.sources.catalog import register_listings
from assayloom.sources.schemas import LISTING_SCHEMAS
from tests import brute_force
from tests.support import Stopped, assert_same_rows, read_stored_rows, collect_tuples


def orders(run_no, *records):
    return {
        "payload_id": run_no,
        "run_no": run_no,
        "dataset": "orders",
        "body": json.dumps(records),
    }


def test_drift_report_matches_python_reference(spark, any_lab):
    runs_by_dataset, expected = {}, []
    for payload, _, fields in brute_force.records(
        brute_force.listing(any_lab, "api_payloads")
    ):
        record = {
            brute_force.normalize_text(name): value for name, value in fields.items()
        }
        runs_by_dataset.setdefault(payload["dataset"], {}).setdefault(
            payload["run_no"], []
        ).append(record)
    for dataset, declared_fields in EXPECTED_FIELDS.items():
        known_fields = set(declared_fields)
        previous_fields = None
        for run_no, records in sorted(runs_by_dataset[dataset].items()):
            current_fields = set().union(*records)
            drift = (
                {}
                if previous_fields is None
                else dict.fromkeys(current_fields - previous_fields, "appeared")
                | dict.fromkeys(previous_fields - current_fields, "vanished")
            )
            known_fields = known_fields | current_fields
            previous_fields = current_fields
            for name in known_fields:
                counts = sum(name in record for record in records), sum(
                    record.get(name) is not None for record in records
                )
                expected.append(
                    (
                        dataset,
                        run_no,
                        name,
                        name in declared_fields,
                        len(records),
                        *counts,
                        drift.get(name),
                    )
                )
    assert_same_rows(schema_drift_load(spark, any_lab).collect(), expected)


def test_load_evolves_schema_and_is_idempotent(spark, lab, out, stop_before):
    first_payload = orders(1, {" ID": 1.0}, {})
    second_payload = orders(
        2, {"a.b": [1, {}], "Position": "x", "position_": "y", " ": 0}
    )
    schema_drift_load(spark, lab(api_payloads=[first_payload]), out)
    stop_before("orders_records", lambda commit: len(commit.folders) == 2)
    with pytest.raises(Stopped):
        schema_drift_load(spark, lab(api_payloads=[first_payload, second_payload]), out)
    for payloads in ([second_payload, second_payload], [first_payload, second_payload]):
        schema_drift_load(spark, lab(api_payloads=payloads), out)
    records_df = read_stored_rows(spark, out, "orders_records")
    assert records_df.columns[3:] == [
        *EXPECTED_FIELDS["orders"],
        "_",
        "a.b",
        "position_",
        "position__",
    ]
    assert sorted((*row[:4], *row[-4:]) for row in records_df.collect()) == [
        (1, 1, 0, "1", *[None] * 4),
        (1, 1, 1, *[None] * 5),
        (2, 2, 0, None, "0", "[1,{}]", "x", "y"),
    ]


def test_strict_load_reports_field_with_invalid_timestamp(spark, lab, out):
    valid_payload = orders(
        1, {"created_at": " "}, {"created_at": "2026-01-01", "updated_at": None}
    )
    schema_drift_load(spark, lab(api_payloads=[valid_payload]), out, strict=True)
    with pytest.raises(ValidationError, match="times: updated_at in 1"):
        schema_drift_load(
            spark,
            lab(api_payloads=[valid_payload, orders(2, {"updated_at": "2026-02-30"})]),
            out,
            strict=True,
        )
    assert read_stored_rows(spark, out, "orders_records").count() == 2


def test_inventory_matches_python_reference(spark, any_lab):
    expected = []
    for name in LISTING_SCHEMAS:
        rows = brute_force.listing(any_lab, name)
        distinct_count = len(set(map(repr, rows)))
        distinct_values = {
            column: {repr(row[column]) for row in rows} for column in rows[0]
        }
        candidate_keys = [
            column
            for column, values in distinct_values.items()
            if "None" not in values and len(values) == distinct_count
        ]
        expected.append(
            (name, len(rows), distinct_count, ",".join(candidate_keys) or None)
        )
    assert_same_rows(schema_inventory(spark, any_lab).collect(), expected)


def test_inventory_discovers_new_tables(spark):
    schema = register_listings(spark, {"empty": spark.range(0)})
    assert collect_tuples(schema_inventory(spark, {}, schema=schema)) == [
        ("empty", 0, 0, None)
    ]
    nan, long_text = float("nan"), "x" * 100
    rows = [
        (nan, [1, 2], long_text, {"k": 1}),
        (nan, [1, 2], long_text, {"k": 1}),
        (None, [2, 1], long_text + " ", {"k": 1}),
        (0.0, [], "", {}),
    ]
    spark.createDataFrame(
        rows, "count double, `a.b` array<int>, text string, tags map<string, int>"
    ).write.saveAsTable(f"{schema}.odd")
    assert sorted(collect_tuples(schema_inventory(spark, {}, schema=schema)))[1] == (
        "odd",
        4,
        3,
        "a.b,text",
    )
