"""Streaming sources for the input listings."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession

from assayloom.errors import ValidationError
from assayloom.operators.conform import to_struct_type, conform_to_schema
from assayloom.sources.files import Folder
from assayloom.sources.listings import Source, read_as_stored
from assayloom.sources.schemas import LISTING_SCHEMAS

DEFAULT_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
_LANDING_DIR = "landed"


def watch_folder(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the declared schema of listing ``name``."""
    return (
        spark.readStream.schema(LISTING_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def stream_listing(
    spark: SparkSession,
    source: Source,
    name: str,
    output_dir: str,
    batches: int,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream a listing's selected ``columns`` in about ``batches`` micro-batches, or more if it is very large.

    A Parquet directory is streamed in place, regardless of its file count. A single file or another format
    is first split into Parquet files in a landing directory under ``output_dir``. A checkpoint is tied to
    its source path, so the first run's source is recorded next to it and applies to all later runs.
    """
    schema = to_struct_type(LISTING_SCHEMAS[name])
    raw_df = read_as_stored(spark, source, name, expected=schema)
    conformed_df = conform_to_schema(raw_df, schema).select(*columns)

    def read_stream(path: str, num_files: int) -> DataFrame:
        return watch_folder(
            spark, path, name, min(max(1, num_files // batches), MAX_FILES_PER_BATCH)
        ).select(*columns)

    stream_name = f"{name}-{_digest(*columns)}"
    parquet_name = f"{name}.parquet"
    source_dir = None if isinstance(source, Mapping) else Folder(spark, source)
    is_streamable = (
        source_dir
        and source_dir.has_folder(parquet_name)
        and set(conformed_df.dtypes) <= set(raw_df.dtypes)
    )
    requested_source = source_dir.child(parquet_name) if is_streamable else _LANDING_DIR
    metadata_dir = Folder(spark, f"{output_dir}/_checkpoints/_sources")
    if not metadata_dir.has(stream_name):
        metadata_dir.publish_text(stream_name, requested_source)
    if (recorded_source := metadata_dir.read_text(stream_name)) != _LANDING_DIR:
        if recorded_source != requested_source:
            raise ValidationError(
                f"The stream under {output_dir} reads {name} from {recorded_source}, and cannot change over"
            )
        return read_stream(recorded_source, len(raw_df.inputFiles()))

    version = uuid4().hex
    if source_dir and source_dir.has(parquet_name):
        version = _digest(
            source_dir.child(parquet_name),
            source_dir.size(parquet_name),
            source_dir.modified(parquet_name),
        )
    # An unchanged Parquet listing is landed only once. Landing other sources again is safe: the jobs ignore duplicates.
    landing_dir = Folder(spark, f"{output_dir}/landed/{stream_name}")
    if not landing_dir.has(f"{version}/_SUCCESS"):
        rows_per_file = math.ceil(conformed_df.count() / batches)
        conformed_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            landing_dir.child(version), mode="append"
        )
    part_files = [
        file
        for file in Folder(spark, landing_dir.child(version)).names()
        if file.endswith(".parquet")
    ]
    return read_stream(landing_dir.child("*"), len(part_files))


def _digest(*parts: object) -> str:
    return uuid5(NAMESPACE_URL, repr(parts)).hex[:16]
