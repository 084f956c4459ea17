"""Test helpers for building small listings and comparing results."""

import math
import re
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from assayloom.sources.schemas import LISTING_SCHEMAS
from assayloom.sources.stored_table import StoredTable

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "decimal(10,2)": pa.decimal128(10, 2),
}
NOON = datetime(2026, 1, 1, 12)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def write_listings(source_dir, listings):
    """Write every listing to ``source_dir``. Row numbers and fetch metadata get defaults; other omitted values are null."""
    for name, ddl in LISTING_SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, re.split(r",\s", ddl))
            ]
        )
        rows = [
            dict.fromkeys(
                ("arrival_no", "patch_id", "payload_id", "request_id"), row_number
            )
            | {"run_no": 1, "http_status": 200, "fetched_at": NOON, "sent_at": NOON}
            | row
            for row_number, row in enumerate(listings.get(name, []), start=1)
        ]
        assert {column for row in listings.get(name, []) for column in row} <= set(
            schema.names
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(source_dir) / f"{name}.parquet"
        )
    return str(source_dir)


def collect_tuples(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def read_stored_rows(spark, output_dir, name):
    """Read a stored table written by a job."""
    return StoredTable(spark, f"{output_dir}/{name}").read()


def read_exported_rows(spark, output_dir, name):
    """Read a CSV or Parquet export directly from its path, as an external tool would."""
    if name.endswith(".csv"):
        return spark.read.csv(
            f"{output_dir}/{name}", header=True, escape='"', multiLine=True
        )
    return spark.read.parquet(f"{output_dir}/{name}")


def get_physical_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(df):
    """Return the total bytes shuffled by a DataFrame that has already been collected."""

    def sum_shuffle_bytes(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def run_sql(source_dir, sql):
    """Run a DuckDB query over the listings in ``source_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in LISTING_SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
