"""Incremental table loads in which each run is applied atomically."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.times import utc_now
from assayloom.sources.scratch import stage
from assayloom.sources.stored_table import StoredTable, output_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a run: the number of rows to load, or the reason it failed."""

    row_count: int = 0
    error: str | None = None


def open_run_table(
    spark: SparkSession, output_dir: str | None, name: str, schema: str
) -> StoredTable:
    """Open or create a table keyed by ``id``, in which the latest run takes precedence for each key."""
    columns = f"{schema}, load_ts timestamp_ntz, run_no int"
    return output_table(spark, output_dir, name).create_if_missing(
        columns, key=["id"], sequence=["run_no"]
    )


def is_pending(table: StoredTable, reload_from: int | None = None) -> Column:
    """Return a predicate for runs after the table's ``last_run`` watermark, or from ``reload_from`` onward."""
    run_no = F.col("run_no")
    last_run = table.marks.get("last_run")
    if last_run is None:
        return run_no.isNotNull()
    return run_no > (
        last_run if reload_from is None else min(last_run, reload_from - 1)
    )


@dataclass(frozen=True)
class PreparedRuns:
    """Staged and validated runs. A backlog of any size is merged into a table in a single upsert."""

    rows: DataFrame
    verdicts: Mapping[int, ValidationResult]

    @classmethod
    def write(
        cls, df: DataFrame, refused: Mapping[int, str] | None = None
    ) -> PreparedRuns:
        """Stage and validate ``df``, which has one row per run and id.

        A row with a null ``id`` or an error message in ``fault`` fails its entire run.
        ``refused`` maps run numbers to the error to report if the run has no rows.
        """
        df = stage(df.withColumn("load_ts", utc_now()))
        error = F.when(F.col("id").isNull(), "a row has no key")
        if "fault" in df.columns:
            error = error.otherwise(F.col("fault"))
        runs = (
            df.groupBy("run_no")
            .agg(F.count("*").alias("rows"), F.min(error).alias("fault"))
            .collect()
        )
        results = {
            run_no: ValidationResult(error=reason)
            for run_no, reason in (refused or {}).items()
        }
        results |= {
            run.run_no: (
                ValidationResult(error=run.fault)
                if run.fault
                else ValidationResult(run.rows)
            )
            for run in runs
        }
        return cls(df, results)

    def verdict(self, run_no: int) -> ValidationResult:
        """Return the validation result for a run. Empty runs fail validation."""
        return self.verdicts.get(
            run_no, ValidationResult(error="the batch has no records")
        )

    def passed(self, after: int | None = None) -> list[int]:
        """Return the valid run numbers in ascending order, optionally only those greater than ``after``."""
        valid_runs = sorted(
            run_no for run_no, result in self.verdicts.items() if not result.error
        )
        return [run_no for run_no in valid_runs if after is None or run_no > after]

    def passed_rows(self, after: int | None = None) -> DataFrame:
        """Return the rows of the valid runs selected by ``passed``."""
        return self.rows.filter(F.col("run_no").isin(self.passed(after)))

    def merge_into(
        self, table: StoredTable, after: int | None = None, **metadata: object
    ) -> None:
        """Atomically upsert valid runs and update the ``last_run`` watermark. Failed runs are logged and skipped."""
        for run_no, result in sorted(self.verdicts.items()):
            if result.error:
                logger.warning(
                    "Run %d was not loaded into %s: %s",
                    run_no,
                    table.path,
                    result.error,
                )
        if valid_runs := self.passed(after):
            last_run = max(valid_runs[-1], table.marks.get("last_run", valid_runs[-1]))
            table.upsert(self.passed_rows(after), last_run=last_run, **metadata)
            logger.info("Runs %s were loaded into %s", valid_runs, table.path)
