"""Tests for listing readers, stored tables, the catalog, JDBC and scratch storage."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assayloom.crosscheck import build_duckdb_sql
from assayloom.errors import ConcurrentWriteError, MissingTableError, ValidationError
from assayloom.plans.quality import table_profile
from assayloom.plans.store import results_table_round_trip
from assayloom.plans.store.access import TYPED_RESULTS_SCHEMA
from assayloom.sources import stored_table
from assayloom.sources.catalog import publish_table
from assayloom.sources.jdbc import JdbcDatabase
from assayloom.sources.listings import read_listing
from assayloom.sources.scratch import get_shared_folder, stage
from assayloom.sources.serial import insert_with_serial, truncate_serial
from assayloom.sources.stored_table import StoredTable
from tests.support import (
    Stopped,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_tuples,
)

SCHEMA = "id bigint, text string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def content(spark, path):
    return sorted(collect_tuples(StoredTable(spark, path).read()))


def test_read_listing_is_consistent_across_json_csv_and_dataframes(spark, tmp_path):
    record = {
        " Request_ID": 7.0,
        "sent_at": "2026-01-01T01:00+01:00",
        "test_type_ids": [1, 2],
        "notes": 'a, "b"\nc',
    }
    for file_format in ("json", "csv"):
        (tmp_path / file_format).mkdir()
    (tmp_path / "json/order_requests.json").write_text(json.dumps(record))
    csv_text = (
        'request_id,SENT_AT,test_type_ids,notes\n7,2026-01-01,"[1,2]","a, ""b""\nc"\n'
    )
    (tmp_path / "csv/order_requests.csv").write_text(csv_text)
    for source in (
        str(tmp_path / "json"),
        str(tmp_path / "csv"),
        {"order_requests": spark.createDataFrame([record])},
    ):
        expected = [(7, datetime(2026, 1, 1), None, None, [1, 2], 'a, "b"\nc', None)]
        assert collect_tuples(read_listing(spark, source, "order_requests")) == expected
        with pytest.raises(MissingTableError, match="invoices"):
            read_listing(spark, source, "invoices")


@pytest.mark.parametrize(
    ("line", "end", "divided"),
    [
        pytest.param('7,"a, ""b""", x ', "\n", True, id="quotes"),
        pytest.param('7,a,"b"', "\r\n", True, id="carriage returns"),
        pytest.param('\n7,"",', "\n", True, id="blanks"),
        pytest.param('7,"' + 'x""' * 20_000 + '",', "\n", True, id="long"),
        pytest.param('7,"two\nlines",', "\n", False, id="line break"),
        pytest.param('7" a,"two\nlines",6" b', "\n", False, id="stray quotes"),
        pytest.param("7,a,\r", "\n", False, id="mixed ends"),
        pytest.param("  ", "\n", False, id="white space"),
    ],
)
def test_large_csv_is_split_into_partitions_only_when_safe(
    spark, tmp_path, settings, monkeypatch, line, end, divided
):
    lines = [
        "id,name,major",
        *(f"{number},Bo {number},é" for number in range(2000)),
        line,
        "8,Al,",
    ]
    (tmp_path / "students.csv").write_bytes((end.join(lines) + end).encode())
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    single_partition_df = read_listing(spark, str(tmp_path), "students")
    monkeypatch.setattr("assayloom.sources.formats.LARGE_CSV_BYTES", 10_000)
    large_df = read_listing(spark, str(tmp_path), "students")
    assert (
        single_partition_df.rdd.getNumPartitions() == 1
        and (large_df.rdd.getNumPartitions() > 1) == divided
    )
    assert_same_rows(large_df.collect(), collect_tuples(single_partition_df))


def test_read_listing_merges_parquet_schemas(spark, tmp_path):
    folder = tmp_path / "students.parquet"
    folder.mkdir()
    pq.write_table(pa.table({"id": [1]}), folder / "a.parquet")
    pq.write_table(pa.table({"id": [2], "name": ["Bo"]}), folder / "b.parquet")
    assert sorted(
        collect_tuples(read_listing(spark, str(tmp_path), "students"), "id", "name")
    ) == [(1, None), (2, "Bo")]


def test_read_listing_null_fills_missing_columns_and_optionally_keeps_extras(spark):
    source = {
        "care_assignments": spark.createDataFrame(
            [([4], "7", "night")], ["ward.no", "Doctor_User_ID", " Shift"]
        )
    }
    declared_columns = ["doctor_user_id", "patient_user_id", "active"]
    assert read_listing(spark, source, "care_assignments").columns == declared_columns
    with_extras_df = read_listing(spark, source, "care_assignments", keep_extra=True)
    assert (with_extras_df.columns, with_extras_df.collect()) == (
        [*declared_columns, "ward.no", "shift"],
        [(7, None, None, [4], "night")],
    )


def test_table_create_append_truncate_and_drop(spark, out, rows):
    table = StoredTable(spark, out).drop().create_if_missing(SCHEMA)
    table.append(rows((1, "a")))
    table.create_if_missing("other int").append(spark.range(2, 3))
    before_truncate_df = table.read()
    table.truncate()
    assert content(spark, out) == [] and table.read().columns == ["id", "text"]
    assert sorted(collect_tuples(before_truncate_df)) == [(1, "a"), (2, None)]
    with pytest.raises(MissingTableError):
        table.drop().read()


@pytest.mark.parametrize("ranged_by", [None, "id"])
def test_upserts_overwrite_with_nulls_and_leave_one_row_per_key(
    spark, out, rows, ranged_by
):
    table = StoredTable(spark, out).create_if_missing(
        SCHEMA, key=["id"], ranged_by=ranged_by
    )
    table.upsert(rows((-1, "a"), (2, "b"), (2, "b")))
    table.upsert(rows((2, None), (2**40, "c")))
    assert content(spark, out) == [(-1, "a"), (2, None), (2**40, "c")]
    table.compact()
    table.upsert(rows((2**40, "d")))
    table.upsert(rows())
    assert sorted(collect_tuples(spark.read.parquet(*table.folders))) == [
        (-1, "a"),
        (2, None),
        (2**40, "d"),
    ]
    assert "Exchange" not in get_physical_plan(table.read())


def test_upsert_rewrites_only_affected_key_ranges(spark, out, rows):
    ids = [number << stored_table.RANGE_BITS for number in range(10)]
    table = StoredTable(spark, out).create_if_missing(
        SCHEMA, key=["id"], ranged_by="id"
    )
    table.upsert(rows(*((key, "old") for key in ids)))
    original_folders = set(table.folders)
    table.upsert(rows((ids[0], "new"), (ids[-1] + 1, "new")))
    assert (
        len(original_folders) == 10 and len(original_folders - set(table.folders)) == 2
    )
    assert [text for _, text in content(spark, out)] == ["new", *["old"] * 9, "new"]


def test_malformed_json_line_raises(spark, tmp_path):
    # The truncated line is synthetic test data.
    (tmp_path / "students.json").write_text('{"id": 1}\n{"id": \n')
    with pytest.raises(Exception, match="Malformed"):
        read_listing(spark, str(tmp_path), "students").collect()


def test_interrupted_write_leaves_table_unchanged_and_deletes_no_files(
    spark, out, rows, stop_before
):
    table = StoredTable(spark, out).replace(rows((1, "old")))
    stop_before("out")
    with pytest.raises(Stopped):
        table.replace(rows((2, "lost")))
    assert content(spark, out) == [(1, "old")]
    table.replace(rows((3, "new")))
    assert content(spark, out) == [(3, "new")]
    assert (
        len(table.superseded_folders()) == 2
        and len(list(Path(out, "data").iterdir())) == 3
    )


def test_concurrent_write_is_rejected(spark, out, rows):
    first_writer = StoredTable(spark, out).create_if_missing(SCHEMA)
    second_writer = StoredTable(spark, out)
    first_writer.append(rows((1, "first")))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(rows((2, "second")))
    assert content(spark, out) == [(1, "first")]


def test_re_adding_dropped_column_does_not_restore_values(spark, out, rows):
    table = StoredTable(spark, out).replace(rows((1, "gone")))
    table.drop_columns("TEXT", "never_there")
    table.add_columns("id int, text string")
    assert content(spark, out) == [(1, None)]


def test_truncate_preserves_serial_counter_unless_restarted(spark, out):
    names_df = spark.createDataFrame([("b",), ("a",)], "text string")
    insert_with_serial(
        StoredTable(spark, out).create_if_missing(SCHEMA), names_df, "id", ["text"]
    )
    for restart, expected in (
        (False, [(3, "a"), (4, "b")]),
        (True, [(1, "a"), (2, "b")]),
    ):
        truncate_serial(StoredTable(spark, out), restart)
        insert_with_serial(StoredTable(spark, out), names_df, "id", ["text"])
        assert content(spark, out) == expected


def test_published_table_can_be_overwritten_and_profiled(spark, tmp_path, rows):
    location = str(tmp_path / "it's here")
    spark.sql("CREATE DATABASE publishing")
    publish_table(rows((1, "old")), "publishing.notes", SCHEMA, location)
    publish_table(rows((2, ""), (3, None)), "publishing.notes", SCHEMA, location)
    assert sorted(collect_tuples(spark.sql("SELECT * FROM publishing.notes"))) == [
        (2, ""),
        (3, None),
    ]
    profile_df = table_profile(spark, {}, schema="publishing")
    assert collect_tuples(profile_df) == [
        ("notes", "id", 1, "bigint", 2, 0),
        ("notes", "text", 2, "string", 2, 1),
    ]
    with pytest.raises(ValidationError):
        publish_table(spark.range(1), "publishing.notes", "id bigint", location)


def test_catalog_table_is_stored_in_warehouse_not_scratch(spark, lab):
    source = lab(lab_results=[{"result_id": 1}])
    spark.sql(f"CREATE TABLE lasting ({TYPED_RESULTS_SCHEMA}) USING parquet")
    for name in ("lasting", "default.brand_new"):
        (path,) = results_table_round_trip(spark, source, table=name).inputFiles()
        assert spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:") in path
        assert collect_tuples(spark.table(name), "result_id") == [(1,)]


def test_jdbc_round_trip_preserves_results(spark, odd_lab, jdbc_url):
    _, expected = run_sql(odd_lab, build_duckdb_sql(results_table_round_trip))
    for _ in range(2):
        assert_same_rows(
            results_table_round_trip(spark, odd_lab, jdbc_url=jdbc_url).collect(),
            expected,
        )


def test_jdbc_reads_in_parallel_and_stores_nan_as_null(spark, jdbc_url):
    database = JdbcDatabase(jdbc_url, connections=3)
    values = [
        (1, 0.5, " é\n"),
        (50, float("nan"), ""),
        (2**40, None, "x"),
        (None, 1.0, "no key"),
    ]
    database.append(
        spark.createDataFrame(values, "ID bigint, BOUND double, NOTE string"), "results"
    )
    result_df = database.read(spark, "results", split_by="ID")
    assert result_df.rdd.getNumPartitions() == 3
    assert_same_rows(result_df.collect(), [values[0], (50, None, ""), *values[2:]])


def test_stage_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
