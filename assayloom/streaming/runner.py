"""Run streaming jobs that write to stored tables with exactly-once semantics.

On restart, Spark replays the unfinished batch with the same batch ID. Each table commits that
ID atomically with the rows, so writes that have already completed can be skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache, partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayloom.operators.conform import create_empty_df
from assayloom.operators.lookup import lookup
from assayloom.sources.stored_table import StoredTable, output_table

STREAM_SETTINGS = {
    # These jobs never drop late data, so their state is unbounded. RocksDB keeps it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, a small cached batch would be written as one tiny file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# Prevents jobs that start concurrently from unsetting each other's session settings.
_QUERY_START_LOCK = Lock()


class MicroBatch:
    """A streaming micro-batch. ``rows`` holds its data, and ``table`` looks up the job's tables by name."""

    def __init__(
        self,
        df: DataFrame,
        number: int,
        table: Callable[[str], StoredTable],
        cleanup: ExitStack,
    ) -> None:
        self.table = table
        self._cleanup = cleanup
        self._keys: dict[str, DataFrame] = {}
        # Every job uses the batch more than once, so cache it to avoid rereading the source.
        self.rows = self.cached(df)
        # Batch IDs restart under a new checkpoint, so include the query ID, which changes with the checkpoint.
        self._identity = [
            df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"),
            number,
        ]

    def has_reached(self, table: StoredTable) -> bool:
        """Return whether an earlier attempt already committed this batch to the table."""
        return table.marks.get("last_batch") == self._identity

    def once(
        self, table: StoredTable, write_fn: Callable[..., Any], df: DataFrame
    ) -> None:
        """Call ``write_fn``, such as ``StoredTable.append``, unless this batch is already committed to the table."""
        if not self.has_reached(table):
            write_fn(table, df, last_batch=self._identity)

    def cached(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until the batch ends."""
        self._cleanup.callback(df.unpersist)
        return df.persist()

    def computed(self, df: DataFrame) -> DataFrame:
        """Eagerly cache ``df``, so joins have size statistics and parallel scans do not each materialize it."""
        # The union rebinds a table's DataFrame to the batch's session, whose settings coalesce small caches.
        df = self.cached(create_empty_df(self.rows.sparkSession, df.schema).union(df))
        df.write.save(format="noop", mode="append")
        return df

    def repeated(self, key: str) -> DataFrame:
        """Return the values of ``key`` that are duplicated in this batch."""
        return self._distinct(key).filter("_repeats").select(key)

    def history(self, table: StoredTable, key: str, primary: bool = False) -> DataFrame:
        """Return the stored rows whose ``key`` is null or in this batch, from a table range-partitioned by ``key``.

        Only partitions that the batch touches are read, so a late row adds one partition, not all later ones.
        If ``key`` is the ``primary`` key, hot key detection and null handling are skipped, so one pass is enough.
        """
        if not table.folders:
            return table.read()
        keys_df = self._distinct(key)
        stored_df = table.read_near(keys_df)
        if primary:
            return lookup(
                stored_df,
                {key: keys_df},
                "left_semi",
                [key],
                skew_like=stored_df.limit(0),
            )
        matched_df = lookup(stored_df, {key: keys_df}, "left_semi", stored_df.columns)
        return matched_df.unionByName(stored_df.filter(F.col(key).isNull()))

    def with_history(self, table: StoredTable, key: str) -> DataFrame:
        """Union the batch with its ``history`` and deduplicate, flagging rows not yet stored with ``is_new``."""
        history_df = self.history(table, key).withColumn("is_new", F.lit(False))
        combined_df = self.rows.withColumn("is_new", F.lit(True)).unionByName(
            history_df
        )
        return combined_df.groupBy(*self.rows.columns).agg(
            F.every("is_new").alias("is_new")
        )

    def _distinct(self, key: str) -> DataFrame:
        """Return the distinct values of ``key`` with a duplicate flag, computed once per batch."""
        if key not in self._keys:
            self._keys[key] = self.computed(
                self.rows.groupBy(key).agg((F.count("*") > 1).alias("_repeats"))
            )
        return self._keys[key]


def start_job(
    stream_df: DataFrame,
    apply_batch: Callable[[MicroBatch], None],
    output_dir: str,
    name: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming job, or resume it from its checkpoint under ``output_dir``.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it
    processes all available data and terminates.
    """
    # The job is the only writer to its tables, so each is opened once and reused across batches.
    get_table = cache(partial(output_table, stream_df.sparkSession, output_dir))

    def on_batch(batch_df: DataFrame, number: int) -> None:
        if output_mode == "update":
            # Spark 4.1 cannot write from a cached plan that retains the sort order of a streaming aggregate.
            batch_df = batch_df.repartition(
                batch_df.sparkSession.sparkContext.defaultParallelism
            )
        with ExitStack() as cleanup:
            apply_batch(MicroBatch(batch_df, number, get_table, cleanup))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, _with_default_settings(
        stream_df.sparkSession, STREAM_SETTINGS
    ):
        return writer.start(checkpointLocation=f"{output_dir}/_checkpoints/{name}")


def start_stateful_job(
    updates_df: DataFrame,
    write_fn: Callable[..., Any],
    output_dir: str,
    table: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a job that writes a streaming aggregate's updated rows to one table on each batch."""

    def apply_batch(batch: MicroBatch) -> None:
        target_table = batch.table(table)
        if batch.has_reached(target_table):
            # Spark commits a batch's state only if its rows are consumed, so read them even when the write is skipped.
            batch.rows.write.save(format="noop", mode="append")
        batch.once(target_table, write_fn, batch.rows)

    return start_job(
        updates_df, apply_batch, output_dir, table, interval, output_mode="update"
    )


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A query copies the session config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
