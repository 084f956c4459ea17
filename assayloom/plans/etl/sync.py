"""Sync the curated tables to a relational database and report the changes made by each run."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayloom.errors import ConcurrentWriteError
from assayloom.operators.combine import union_by_name
from assayloom.operators.conform import create_literal_df
from assayloom.operators.dedupe import keep_last
from assayloom.plans.etl.curated import open_curated_table, prepare_runs
from assayloom.plans.etl.datasets import DATASETS, Dataset
from assayloom.plans.etl.runs import PreparedRuns
from assayloom.session import run_concurrently
from assayloom.sources.jdbc import JdbcDatabase
from assayloom.sources.listings import Source, read_listing
from assayloom.sources.scratch import resolve_output_folder
from assayloom.sources.stored_table import StoredTable

LOG_SCHEMA = "run_no int, inserted bigint, changed bigint, unchanged bigint, absent bigint, rows_after bigint"
SyncLog = list[dict[str, int]]


def curated_database_sync(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Upsert pending curated batches into a database and report inserted, changed and unchanged counts per batch.

    The target is the database at ``jdbc_url``, which must support MERGE. If no URL is given, tables are written
    under ``output_dir``/``database`` and registered as temp views with the same names. Each table's pending
    batches are committed atomically with their sync log entries, so an interrupted job is safe to restart.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    targets = {
        name: (
            _JdbcTarget.open(spark, JdbcDatabase(jdbc_url), dataset)
            if jdbc_url
            else _FileTarget(
                open_curated_table(spark, f"{output_dir}/database", dataset), dataset
            )
        )
        for name, dataset in DATASETS.items()
    }
    logs = {name: target.log() for name, target in targets.items()}
    pending_filters = (
        (F.col("dataset") == name)
        & (F.col("run_no") > log[-1]["run_no"] if log else F.lit(True))
        for name, log in logs.items()
    )
    payloads = read_listing(spark, source, "api_payloads").filter(
        reduce(or_, pending_filters)
    )
    runs = prepare_runs(payloads, DATASETS.values(), output_dir)
    new_logs = run_concurrently(
        spark, (partial(_synchronise, targets[name], runs[name]) for name in DATASETS)
    )
    report = [
        {"table_name": dataset.table_name, **entry}
        for dataset, new_log in zip(DATASETS.values(), new_logs)
        for entry in logs[dataset.name] + new_log
    ]
    return create_literal_df(spark, report, f"table_name string, {LOG_SCHEMA}")


def _synchronise(target: _FileTarget | _JdbcTarget, runs: PreparedRuns) -> SyncLog:
    log, row_count = [], target.count()
    if not runs.passed():
        return log
    for change in (
        _detect_changes(target.read(runs.rows), runs.passed_rows(), target.dataset)
        .orderBy("run_no")
        .collect()
    ):
        absent_count = row_count - change.changed - change.unchanged
        row_count = row_count + change.inserted
        log.append(change.asDict() | {"absent": absent_count, "rows_after": row_count})
    target.apply(runs, log)
    if (actual_count := target.count()) != row_count:
        raise ConcurrentWriteError(
            f"{target.dataset.table_name} has {actual_count} rows after the upsert, not {row_count}"
        )
    return log


def _detect_changes(
    existing: DataFrame, incoming: DataFrame, dataset: Dataset
) -> DataFrame:
    """Count inserted, changed and unchanged rows for each run in a single pass.

    Each row is compared with the previous version of its id, starting from the existing row in the target.
    """
    versions = union_by_name([existing.drop("run_no"), incoming]).select(
        "id", "run_no", F.struct(*dataset.fields).alias("new")
    )
    version_window = Window.partitionBy("id").orderBy(F.asc_nulls_first("run_no"))
    with_previous = versions.withColumn("old", F.lag("new").over(version_window))
    change_conditions = {
        "inserted": "old IS NULL",
        "changed": "old != new",
        "unchanged": "old = new",
    }
    counts = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in change_conditions.items()
    )
    return with_previous.filter("run_no IS NOT NULL").groupBy("run_no").agg(*counts)


@dataclass(frozen=True)
class _FileTarget:
    """A file-backed sync target that stores its sync log in the table metadata."""

    table: StoredTable
    dataset: Dataset

    def __post_init__(self) -> None:
        self._offer_to_sql()

    def log(self) -> SyncLog:
        return self.table.marks.get("log", [])

    def count(self) -> int:
        return self.table.read().count()

    def read(self, incoming: DataFrame) -> DataFrame:
        return self.table.read()

    def apply(self, runs: PreparedRuns, log: SyncLog) -> None:
        runs.merge_into(self.table, log=self.log() + log)
        self._offer_to_sql()

    def _offer_to_sql(self) -> None:
        self.table.read().drop("run_no").createOrReplaceTempView(
            self.dataset.table_name
        )


@dataclass(frozen=True)
class _JdbcTarget:
    """A JDBC sync target that stores its sync log in a separate table in the same database."""

    spark: SparkSession
    database: JdbcDatabase
    dataset: Dataset
    log_table: str

    @classmethod
    def open(
        cls, spark: SparkSession, database: JdbcDatabase, dataset: Dataset
    ) -> _JdbcTarget:
        log_table = f"{dataset.table_name}_log"
        database.create_if_missing(
            spark, dataset.table_name, f"{dataset.schema}, load_ts timestamp_ntz", "id"
        )
        database.create_if_missing(spark, log_table, LOG_SCHEMA, "run_no")
        return cls(spark, database, dataset, log_table)

    def log(self) -> SyncLog:
        return [
            entry.asDict()
            for entry in sorted(
                self.database.read(self.spark, self.log_table, "run_no").collect()
            )
        ]

    def count(self) -> int:
        return self.database.count(self.spark, self.dataset.table_name)

    def read(self, incoming: DataFrame) -> DataFrame:
        return self.database.read_by_text(
            self.dataset.table_name, incoming.select("id")
        )

    def apply(self, runs: PreparedRuns, log: SyncLog) -> None:
        latest_df = keep_last(runs.passed_rows(), ["id"], ["run_no"]).select(
            "id", *self.dataset.fields, "load_ts"
        )
        log_df = create_literal_df(self.spark, log, LOG_SCHEMA)
        self.database.upsert(
            {self.dataset.table_name: latest_df, self.log_table: log_df}
        )
