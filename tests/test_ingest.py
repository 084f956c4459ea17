"""Test JSON unwrapping, flattening and time series against Python references. The malformed bodies are synthetic."""

import json
import random
from datetime import datetime

import pytest

from assayloom.operators import numbering
from assayloom.plans import ingest
from assayloom.sources.listings import read_listing
from assayloom.sources.responses import deduplicate_responses
from assayloom.sources.stored_table import StoredTable
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    measure_shuffle_bytes,
    read_stored_rows,
    collect_tuples,
)

KIND_BY_TYPE = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    type(None): "null",
}


@pytest.fixture
def payloads(any_lab):
    return brute_force.listing(any_lab, "api_payloads")


def make_feed_response(*records, name="x_feed"):
    return {"dataset": name, "body": json.dumps(records)}


def test_records_are_stored_and_unusable_responses_quarantined(
    spark, any_lab, payloads, out
):
    for _ in range(2):
        shapes_df = ingest.json_envelope_unwrap(spark, any_lab, out)
    stored_records = collect_tuples(
        read_stored_rows(spark, out, "raw_records"),
        "payload_id",
        "position",
        "dataset",
        "record",
    )
    expected = [
        (payload["payload_id"], position, payload["dataset"], fields)
        for payload, position, fields in brute_force.records(payloads)
    ]
    assert [
        (*metadata, json.loads(record)) for *metadata, record in sorted(stored_records)
    ] == expected

    unusable_ids = {
        row.payload_id
        for row in shapes_df.filter(
            "shape IN ('refused', 'malformed', 'scalar')"
        ).collect()
    }
    expected_quarantined = {
        (p["payload_id"], p["body"])
        for p in payloads
        if p["payload_id"] in unusable_ids
    }
    assert_same_rows(
        collect_tuples(
            read_stored_rows(spark, out, "unusable_responses"), "payload_id", "body"
        ),
        expected_quarantined,
    )


def test_records_scan_accepts_duplicate_json_keys(spark, lab, out):
    source = lab(
        api_payloads=[
            {"dataset": "orders", "body": body}
            for body in ('{"id": 1, "id": 2, "ID": 3}', "<p>")
        ]
    )
    assert collect_tuples(ingest.json_records_scan(spark, source, out), "order_id") in (
        [(1,)],
        [(2,)],
        [(3,)],
    )
    assert all(
        path.endswith(".json")
        for path in read_stored_rows(spark, out, "landed_orders").inputFiles()
    )
    assert collect_tuples(
        read_stored_rows(spark, out, "unusable_responses"), "shape", "body"
    ) == [("malformed", "<p>")]


def test_json_flatten_matches_reference(spark, any_lab, payloads):
    expected = [
        (
            *(dataset, payload_id, position, path, json_type),
            (
                brute_force.field_text(value)
                if json_type in ("string", "boolean")
                else None
            ),
            float(value) if json_type == "number" else None,
            len(value) if json_type == "array" else None,
        )
        for dataset, records in brute_force.flatten_feeds(payloads).items()
        for payload_id, position, flat_record in records
        for path, value in flat_record.items()
        for json_type in [KIND_BY_TYPE[type(value)]]
    ]
    assert_same_rows(ingest.json_flatten(spark, any_lab).collect(), expected)


def test_flat_tables_have_a_typed_column_per_path(spark, lab, out):
    first_record = {
        "n": 2**53 + 1,
        "a": {"x": 1, "on": True},
        "tags": [1, "b"],
        "Position": "left",
    }
    source = lab(
        api_payloads=[
            make_feed_response(
                first_record, {"a": {"x": 1.5}, "N": "other"}, {}, name="../up_feed"
            )
        ]
    )
    ingest.json_flatten(spark, source, out)
    flat_df = read_stored_rows(spark, out, "flat/..%2Fup_feed")
    assert flat_df.columns == [
        "payload_id",
        "position",
        "n",
        "a.x",
        "a.on",
        "tags",
        "Position#2",
        "N#2",
    ]
    assert sorted(collect_tuples(flat_df)) == [
        (1, 0, 2**53 + 1, 1.0, True, '[1,"b"]', "left", None),
        (1, 1, None, 1.5, None, None, None, "other"),
        (1, 2, *[None] * 6),
    ]


def test_flatten_creates_a_column_per_path_for_wide_records(spark, lab, out):
    record = {f"field{i}": i for i in range(1005)}
    ingest.json_flatten(spark, lab(api_payloads=[make_feed_response(record)]), out)
    assert (
        read_stored_rows(spark, out, "flat/x_feed").first().asDict()
        == {"payload_id": 1, "position": 0} | record
    )


def test_large_response_is_ingested_without_truncation(spark, lab):
    body = json.dumps(
        [{"id": order_id, "notes": "n" * 50_000} for order_id in range(500)]
    )
    records_df = ingest.json_records_scan(
        spark, lab(api_payloads=[{"dataset": "orders", "body": body}])
    )
    assert len(body) > 25e6 and sorted(collect_tuples(records_df, "order_id")) == [
        (order_id,) for order_id in range(500)
    ]


def test_ingest_handles_deep_nesting_and_very_large_numbers(spark, lab, out):
    values = ["[" * depth + "]" * depth for depth in (1200, 50_000)] + [
        "7" * 4400,
        "1e" + "9" * 30,
    ]
    records = [f'{{"x":{value}}}' for value in values]
    source = lab(
        api_payloads=[
            {"dataset": "x_feed", "body": f'[{record}, {{"y": 1.50}}]'}
            for record in records
        ]
    )
    assert (
        collect_tuples(
            ingest.json_envelope_unwrap(spark, source, out), "shape", "record_count"
        )
        == [("array", 2)] * 4
    )
    stored_records = [
        row[-1]
        for row in sorted(collect_tuples(read_stored_rows(spark, out, "raw_records")))
    ]
    assert stored_records == [
        text for record in records for text in (record, '{"y":1.5}')
    ]
    assert (
        collect_tuples(
            ingest.json_flatten(spark, source).filter("kind = 'array'"), "array_length"
        )
        == [(1,)] * 2
    )


def test_deduplication_shuffles_only_duplicate_response_bodies(spark, lab, as_if_large):
    rng = random.Random(0)
    payloads = [
        {
            "payload_id": payload_id,
            "dataset": "orders",
            "body": rng.randbytes(5000).hex(),
        }
        for payload_id in range(200)
    ]
    payloads_df = read_listing(
        spark, lab(api_payloads=payloads + payloads[:3]), "api_payloads"
    )
    deduplicated_df = deduplicate_responses(payloads_df)
    assert sorted(row.body for row in deduplicated_df.collect()) == sorted(
        payload["body"] for payload in payloads
    )
    assert 30_000 < measure_shuffle_bytes(deduplicated_df) < 50_000


def test_lab_series_sorts_points_once(spark, odd_lab, monkeypatch):
    plans = {}
    original_replace = StoredTable.replace
    original_freeze = numbering.freeze
    monkeypatch.setattr(
        numbering,
        "freeze",
        lambda df: plans.update(sort=get_physical_plan(df)) or original_freeze(df),
    )
    monkeypatch.setattr(
        StoredTable,
        "replace",
        lambda self, df: plans.update(write=get_physical_plan(df))
        or original_replace(self, df),
    )
    ingest.lab_series(spark, odd_lab)
    assert (
        plans["sort"].count("partitioning(") == 1 and "Exchange" not in plans["write"]
    )


def test_inferred_column_roles_match_reference(spark, any_lab, payloads):
    expected = []
    for dataset, records in brute_force.flatten_feeds(payloads).items():
        *paths, numeric_count = brute_force.infer_roles(records)
        expected.append((dataset, *paths, len(records), numeric_count))
    assert_same_rows(ingest.infer_column_roles(spark, any_lab).collect(), expected)


def test_role_inference_uses_document_order_not_alphabetical_order(spark, lab):
    record = {
        "z": {"updated": "", "time": ""},
        "fluid": 1,
        "y": "2",
        "b": 3,
        "testName": "",
        "analyte": "",
    }
    roles_df = ingest.infer_column_roles(
        spark,
        lab(
            api_payloads=[
                make_feed_response(record),
                make_feed_response(name="empty_feed"),
            ]
        ),
    )
    assert collect_tuples(roles_df) == [("x_feed", "z.updated", "y", "testName", 1, 1)]


def test_lab_series_matches_reference_and_is_written_sorted(
    spark, any_lab, payloads, as_if_large
):
    expected = []
    for dataset, records in brute_force.flatten_feeds(payloads).items():
        points, paths = [], brute_force.infer_roles(records)[:3]
        for payload_id, position, flat_record in records:
            timestamp, value, series_name = (
                brute_force.field_text(flat_record.get(path)) for path in paths
            )
            if brute_force.number(value) is not None:
                measurement = (
                    series_name,
                    brute_force.time(timestamp),
                    brute_force.number(value),
                )
                points.append((dataset, payload_id, position, *measurement))
        points.sort(key=lambda point: point[4] or datetime.max)
        expected += [(*point, point_no) for point_no, point in enumerate(points)]
    series_df = ingest.lab_series(spark, any_lab)
    assert_same_rows(series_df.collect(), expected)
    points_per_file = [
        collect_tuples(spark.read.parquet(path), "dataset", "point_no")
        for path in sorted(series_df.inputFiles())
    ]
    stored_points = [point for points in points_per_file for point in points]
    assert stored_points == sorted(stored_points)


def test_feed_without_numeric_values_reports_error(spark, lab, out):
    assert ingest.lab_series(
        spark,
        lab(api_payloads=[make_feed_response({"memo_id": 1, "remark": "none"})]),
        out,
    ).isEmpty()
    report_df = read_stored_rows(spark, out, "feed_roles")
    assert collect_tuples(report_df, "dataset", "error") == [
        ("x_feed", "no field holds a numeric value")
    ]
