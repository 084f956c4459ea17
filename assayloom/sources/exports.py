"""Export data to a stable path for downstream tools.

An export is written to a staging folder and then renamed into place, so readers never see partial or mixed
output. The previous export is moved to ``_replaced``, for a retention job to remove. Between the two renames
the path is briefly missing; on an object store, where a rename is a copy, it is missing until the copy finishes.
"""

from __future__ import annotations

import json
import logging
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame

from assayloom.sources.files import Folder
from assayloom.sources.formats import FORMAT_OPTIONS, READ_OPTIONS
from assayloom.sources.scratch import resolve_output_folder

logger = logging.getLogger(__name__)


def export(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    file_format: str,
    partition_by: str | None = None,
    **notes: object,
) -> DataFrame:
    """Overwrite the folder ``<name>.<file_format>`` with ``df``, and return the data read back from it.

    Any ``notes`` are written to a ``_notes.json`` sidecar file, which data readers ignore.
    """
    spark = df.sparkSession
    export_name = f"{name}.{file_format}"
    folder = Folder(spark, resolve_output_folder(spark, output_dir))
    version = (
        f"{export_name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    )
    staging_dir = f"_drafts/{version}"
    df.write.save(
        folder.child(staging_dir),
        file_format,
        partitionBy=partition_by,
        **FORMAT_OPTIONS[file_format],
    )
    if notes:
        Folder(spark, folder.child(staging_dir)).publish_text(
            "_notes.json", json.dumps(notes)
        )
    if folder.has(export_name):
        folder.rename(export_name, f"_replaced/{version}")
    folder.rename(staging_dir, export_name)
    logger.info("Exported %s", folder.child(export_name))
    exported_df = spark.read.load(
        folder.child(export_name), file_format, df.schema, **READ_OPTIONS[file_format]
    )
    return exported_df.select(df.columns)
