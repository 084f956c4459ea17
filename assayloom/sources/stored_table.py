"""File-based tables with atomic commits.

Spark cannot update Parquet in place, and overwriting a folder deletes the old data before the new
data is durable. Each write therefore creates a new folder under ``data/`` with Spark's standard writer,
then publishes a small numbered manifest under ``_commits/`` that lists the table's active folders.
A job that fails before publishing leaves the table unchanged. Only one writer at a time is supported.

The active folders always contain exactly the table's rows, so any tool can read them with a plain scan.
A table can be range-partitioned by an id, in which case an upsert rewrites only the affected partitions.

Writes never delete files. ``StoredTable.superseded_folders`` lists what a retention job can remove.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Collection, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayloom.errors import ConcurrentWriteError, MissingTableError
from assayloom.operators.conform import to_struct_type, create_empty_df, with_defaults
from assayloom.operators.dedupe import keep_last
from assayloom.sources.files import Folder
from assayloom.sources.formats import FORMAT_OPTIONS, READ_OPTIONS
from assayloom.sources.scratch import resolve_output_folder

# Ids increase over time, so a batch affects few partitions. Partition numbers wrap around to cap the folder count.
RANGE_BITS = 22
MAX_RANGES = 1024
_RANGE_COLUMN = "id_range"


@dataclasses.dataclass(frozen=True)
class Commit:
    """Metadata for one table version. ``schema`` is None if the table was dropped or never created."""

    number: int = 0
    schema: dict[str, Any] | None = None
    file_format: str = "parquet"
    key: Sequence[str] = ()
    sequence: Sequence[str] = ()
    ranged_by: str | None = None
    folders: Sequence[str] = ()
    marks: dict[str, Any] = dataclasses.field(default_factory=dict)


@dataclasses.dataclass(frozen=True)
class StagedBatches:
    """Batches that are written but not yet committed. ``rows`` reads them back for validation."""

    folder: str
    rows: DataFrame


class StoredTable:
    """A versioned, file-based table at ``path``.

    Write methods accept ``marks`` as keyword arguments: small metadata values, such as the last run
    loaded, that are committed atomically with the data. Jobs use them to resume.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._data = Folder(spark, f"{self.path}/data")
        self._commits = Folder(spark, f"{self.path}/_commits")
        commit_files = [
            name for name in self._commits.names() if not name.startswith(".")
        ]
        self._state = (
            Commit(**json.loads(self._commits.read_text(commit_files[-1])))
            if commit_files
            else Commit()
        )

    @property
    def exists(self) -> bool:
        return self._state.schema is not None

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise MissingTableError(f"There is no table at {self.path}")
        return StructType.fromJson(self._state.schema)

    @property
    def marks(self) -> dict[str, Any]:
        return dict(self._state.marks)

    @property
    def folders(self) -> list[str]:
        """The paths of the table's active data folders."""
        return [self._data.child(name) for name in self._state.folders]

    def superseded_folders(self) -> list[str]:
        """List folders left by old versions and failed jobs. Delete them only while no job is writing to the table."""
        active_folders = {name.split("/")[0] for name in self._state.folders}
        candidates = (
            name
            for name in self._data.names()
            if int(name.split("-")[0]) <= self._state.number
        )
        return [
            self._data.child(name) for name in candidates if name not in active_folders
        ]

    def read(self) -> DataFrame:
        """Read a snapshot as of the last commit this instance loaded or made. Later commits do not affect it."""
        return self._scan(self._state.folders)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions covering the ids in ``df``, or the full table if it is unpartitioned."""
        return self._scan(self._folders_near(df))

    def create_if_missing(
        self,
        schema: StructType | str,
        key: Sequence[str] = (),
        sequence: Sequence[str] = (),
        file_format: str = "parquet",
        ranged_by: str | None = None,
    ) -> StoredTable:
        """Create an empty table if it does not exist.

        Upserts require a ``key``. On a key conflict, the row with the higher ``sequence`` values is kept,
        with ties going to the incoming row. ``ranged_by`` names an integer column to range-partition by.
        """
        if not self.exists:
            schema = to_struct_type(schema).jsonValue()
            self._commit(
                schema=schema,
                key=key,
                sequence=sequence,
                file_format=file_format,
                ranged_by=ranged_by,
            )
        return self

    def seed(self, df: DataFrame, key: Sequence[str] = (), **marks: Any) -> StoredTable:
        """Initialize the table from ``df``, unless it already has data or was previously seeded."""
        self.create_if_missing(df.schema, key)
        if not self.folders and not self.marks.get("seeded"):
            self.replace(df, seeded=True, **marks)
        return self

    def drop(self) -> StoredTable:
        """Drop the table, including its schema and marks, if it exists."""
        if self.exists:
            self._publish(Commit(number=self._state.number + 1))
        return self

    def truncate(self, **marks: Any) -> None:
        """Remove all rows and keep the schema."""
        self._commit(marks, folders=())

    def add_columns(self, columns: StructType | str) -> None:
        """Append any missing ``columns`` to the schema without rewriting files. They are null for existing rows."""
        existing_names = {name.lower() for name in self.schema.names}
        missing_fields = [
            field
            for field in to_struct_type(columns)
            if field.name.lower() not in existing_names
        ]
        if missing_fields:
            self._commit(schema=StructType([*self.schema, *missing_fields]).jsonValue())

    def drop_columns(self, *names: str) -> None:
        """Drop the named columns if present. The data is rewritten so that dropped values cannot reappear."""
        to_drop = {name.lower() for name in names}
        if to_drop & {
            name.lower()
            for name in (
                *self._state.key,
                *self._state.sequence,
                self._state.ranged_by or "",
            )
        }:
            raise ValueError("Key, sequence and range columns cannot be dropped")
        new_schema = StructType(
            [field for field in self.schema if field.name.lower() not in to_drop]
        )
        if len(new_schema) < len(self.schema):
            self._commit(
                schema=new_schema.jsonValue(),
                folders=self._write_rows(self.read(), new_schema),
            )

    def replace(self, df: DataFrame, **marks: Any) -> StoredTable:
        """Overwrite the table's data with ``df``, creating the table from its schema if needed."""
        schema = self.schema if self.exists else df.schema
        self._commit(
            marks, schema=schema.jsonValue(), folders=self._write_rows(df, schema)
        )
        return self

    def recreate(self, df: DataFrame) -> StoredTable:
        """Overwrite both data and schema in one commit, for output whose columns depend on the data."""
        self._commit(
            schema=df.schema.jsonValue(), folders=self._write_rows(df, df.schema)
        )
        return self

    def append(self, df: DataFrame, **marks: Any) -> None:
        """Append ``df``, filling missing columns with null."""
        self._commit(
            marks, folders=[*self._state.folders, *self._write_rows(df, self.schema)]
        )

    def upsert(self, df: DataFrame, **marks: Any) -> None:
        """Insert new keys and update all columns of existing keys, rewriting only the affected partitions.

        ``df`` may contain duplicate keys if the rows are identical or have different ``sequence`` values.
        """
        if not self._state.key:
            raise ValueError(f"The table at {self.path} has no key to upsert by")
        affected_folders = self._folders_near(df)
        versions_df = with_defaults(df, self.schema).withColumn("_is_new", F.lit(True))
        if affected_folders:
            versions_df = versions_df.union(
                self._scan(affected_folders).withColumn("_is_new", F.lit(False))
            )
        merged_df = keep_last(
            versions_df, self._state.key, [*self._state.sequence, "_is_new"]
        )
        unaffected_folders = [
            name for name in self._state.folders if name not in affected_folders
        ]
        self._commit(
            marks,
            folders=[*unaffected_folders, *self._write_rows(merged_df, self.schema)],
        )

    def prepare_batches(self, df: DataFrame, batch_column: str) -> StagedBatches:
        """Stage ``df`` in one pass, partitioned by ``batch_column``, so ``commit_batch`` can commit selected batches.

        Batch ids must be numbers or path-safe strings. Columns outside the table schema can be read from
        the result, but are never added to the table.
        """
        extra_fields = [
            field for field in df.schema if field.name not in self.schema.names
        ]
        df = with_defaults(df, StructType([*self.schema, *extra_fields]))
        folder = self._write(df.withColumn("batch", F.col(batch_column)), "batch")
        return StagedBatches(
            folder, self.spark.read.schema(df.schema).parquet(self._data.child(folder))
        )

    def commit_batch(
        self,
        staged: StagedBatches,
        batch_id: int | str,
        *,
        replace: bool = False,
        **marks: Any,
    ) -> None:
        """Append one staged batch, or overwrite the table with it if ``replace`` is set. No data is rewritten."""
        if not self._data.has(staged.folder):
            raise FileNotFoundError(
                f"The prepared rows at {self._data.child(staged.folder)} are gone"
            )
        # An empty batch has no partition folder.
        folder = f"{staged.folder}/batch={batch_id}"
        retained_folders = () if replace else self._state.folders
        self._commit(
            marks,
            folders=(
                [*retained_folders, folder]
                if self._data.has(folder)
                else retained_folders
            ),
        )

    def compact(self) -> None:
        """Compact small files according to Spark's read partitions. Run periodically after many appends."""
        self.replace(self.read())

    def _range(self) -> Column:
        id_value = F.coalesce(F.col(self._state.ranged_by).try_cast("bigint"), F.lit(0))
        return F.pmod(F.shiftright(id_value, RANGE_BITS), F.lit(MAX_RANGES))

    def _folders_near(self, df: DataFrame) -> set[str]:
        if not self._state.ranged_by or len(self._state.folders) < 2:
            return set(self._state.folders)
        partitions = {
            f"{_RANGE_COLUMN}={range_id}"
            for (range_id,) in df.select(self._range()).distinct().collect()
        }
        return {
            name
            for name in self._state.folders
            if name.rpartition("/")[2] in partitions
        }

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        paths = [self._data.child(name) for name in folders]
        file_format = self._state.file_format
        return self.spark.read.load(
            paths, file_format, self.schema, **READ_OPTIONS[file_format]
        )

    def _write_rows(self, df: DataFrame, schema: StructType) -> list[str]:
        df = with_defaults(df, schema)
        if not self._state.ranged_by:
            return [self._write(df)]
        name = self._write(df.withColumn(_RANGE_COLUMN, self._range()), _RANGE_COLUMN)
        entries = Folder(self.spark, self._data.child(name)).names()
        return [
            f"{name}/{entry}" for entry in entries if entry.startswith(_RANGE_COLUMN)
        ]

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        name = f"{self._state.number + 1:010d}-{uuid4().hex[:12]}"
        file_format = self._state.file_format
        df.write.save(
            self._data.child(name),
            file_format,
            partitionBy=partition_by,
            **FORMAT_OPTIONS[file_format],
        )
        return name

    def _commit(self, marks: dict[str, Any] | None = None, **changes: Any) -> None:
        state = self._state
        self._publish(
            dataclasses.replace(
                state,
                number=state.number + 1,
                marks=state.marks | (marks or {}),
                **changes,
            )
        )

    def _publish(self, state: Commit) -> None:
        if not self._commits.publish_text(
            f"{state.number:010d}.json", json.dumps(dataclasses.asdict(state))
        ):
            raise ConcurrentWriteError(
                f"Another writer changed the table at {self.path}"
            )
        self._state = state


def output_table(spark: SparkSession, output_dir: str | None, name: str) -> StoredTable:
    """Return the table ``name`` under ``output_dir``, or under a scratch folder for a dry run."""
    return StoredTable(spark, f"{resolve_output_folder(spark, output_dir)}/{name}")
