"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from assayloom.functions.columns import quote_identifier
from assayloom.llm.texts import BLOCK_BYTES, block_slices, byte_lengths
from assayloom.sources.scratch import stage

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns with the same names."""
    temp_col = unique_column_name(rows, "record")
    rows = rows.withColumn(temp_col, struct_col)
    return rows.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in rows.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    The operators process smaller blocks anyway, and the JVM and Python each hold several off-heap copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    input_cols: Sequence[Column | str],
    schema: str,
    block_size: int = BLOCK_BYTES,
    size_of: Callable = byte_lengths,
) -> DataFrame:
    """Add the columns in ``schema`` using a blockwise Arrow UDF, without a shuffle.

    ``compute`` takes one Arrow array per input column and returns the new columns by name. Each block holds about
    ``block_size`` of the first input, as measured by ``size_of``, so memory use does not scale with Spark's batch size.
    """
    set_default_arrow_batch_size(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def compute_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for block in block_slices(size_of(columns[0]), block_size):
                result = compute(*(column[block] for column in columns))
                arrays = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Wrap the UDF in explode so that pushing down a filter on its result cannot make Spark evaluate it twice.
    return with_struct_fields(
        rows, F.explode(F.array(compute_in_blocks(F.struct(*input_cols))))
    )


def apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters rows or edits ``text``, keeping the original columns even if names collide."""
    original = F.struct(
        *(F.col(quote_identifier(name)) for name in docs.columns if name != "text")
    ).alias("original")
    transformed = transform(docs.select("text", original))
    return transformed.select(
        *(
            name if name == "text" else F.col("original")[name].alias(name)
            for name in docs.columns
        )
    )


def row_key() -> Column:
    """Return a non-null key that distinguishes documents even with null or duplicate ids. Identical rows share it."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
        F.xxhash64("text").alias("hash"),
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared scratch directory via ``stage``, with upstream shuffle cleanup enabled."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_DROP_SHUFFLE_FILES)
    conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        return stage(rows)
    finally:
        conf.set(_DROP_SHUFFLE_FILES, previous_value)


def join_aggregates(rows: DataFrame, aggregates: DataFrame, join_key: str) -> DataFrame:
    """Inner join ``rows`` to aggregates grouped by the join key, allowing AQE to split skewed partitions.

    AQE splits a skewed join only if both sides are shuffled solely for that join. Without the rebalance hint,
    the join would reuse the aggregation's shuffle.
    """
    return rows.join(aggregates.hint("rebalance"), join_key)
