"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from assayloom.session import build_session
from assayloom.sources.stored_table import StoredTable
from tests.odd_rows import EdgeCaseGenerator
from tests.support import Stopped, write_listings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with daylight saving time, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_lab(tmp_path_factory):
    """Return a directory of small edge-case listings with nulls, duplicates, malformed values and hot keys."""
    return write_listings(
        tmp_path_factory.mktemp("odd"), EdgeCaseGenerator(seed=1).listings()
    )


@pytest.fixture(params=["sample", "odd"])
def any_lab(request, data_dir, odd_lab):
    """Parametrize a test over the smallest sample dataset and the edge-case dataset."""
    return str(data_dir / "sf0.001") if request.param == "sample" else odd_lab


@pytest.fixture
def lab(tmp_path_factory):
    """Return a function that writes listings from lists of dicts and returns their directory."""
    return lambda **listings: write_listings(tmp_path_factory.mktemp("lab"), listings)


@pytest.fixture
def out(tmp_path):
    """Return a temporary output path."""
    return str(tmp_path / "out")


@pytest.fixture
def jdbc_url(spark, tmp_path):
    """Return the JDBC URL of an embedded in-memory Derby database, which needs no server."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for one test."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force large-data code paths on small inputs, with no broadcast joins or shuffle partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("assayloom.operators.numbering.MIN_CHUNK_ROWS", 1)


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that injects one failure just before the first commit to ``table`` matching ``when``."""

    def inject_failure(table, when=lambda commit: commit.folders):
        original_publish = StoredTable._publish

        def publish_or_fail(self, commit):
            if self.path.endswith(f"/{table}") and when(commit):
                monkeypatch.setattr(StoredTable, "_publish", original_publish)
                raise Stopped(f"stopped before a commit to {table}")
            original_publish(self, commit)

        monkeypatch.setattr(StoredTable, "_publish", publish_or_fail)

    return inject_failure
