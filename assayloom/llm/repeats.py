"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

1. Split each text into segments, shuffling only their hashes and positions.
2. Drop single-segment buckets, which cannot contain a repeat, and fetch the content of the remaining segments.
3. Sort each bucket's suffixes within one task, and derive the repeated spans from their common prefixes.

Identical segments are deduplicated within each task, and hot buckets (those with many distinct segments) are
split on longer shared substrings. This prevents skew from heavily duplicated texts or common passages.
"""

from __future__ import annotations

from collections.abc import Iterator, Set
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from assayloom.llm.arrays import merge_spans, run_start_mask
from assayloom.llm.frames import (
    with_arrow_columns,
    set_default_arrow_batch_size,
    row_key,
    settle,
    unique_column_name,
)
from assayloom.llm.stretches import (
    AnchorSegmenter,
    SegmentDeduplicator,
    Segment,
    find_repeated_ranges,
)
from assayloom.llm.texts import TextBlock, as_bytes, split_into_blocks
from assayloom.session import get_shuffle_partitions

# A bucket is split if its distinct segment count exceeds the average per partition, clamped to these limits.
MIN_BUCKET_LIMIT, MAX_BUCKET_LIMIT = 200, 20_000
# Maximum number of buckets to split per pass, largest first. The rest are sorted without splitting.
MAX_HOT_BUCKETS = 200_000
_SORTED_AT_ONCE = 4000

# Row schema shared by all stages. A null bucket marks a span that is already known to be repeated.
_ROW = pa.schema(
    {
        "id": pa.int64(),
        "hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "lead": pa.int32(),
    }
    | {"bucket": pa.int64(), "variant": pa.int64(), "content": pa.binary()}
)


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once, within or across texts.

    All occurrences are removed, including overlapping ones, and matches never cross text boundaries. Adds
    ``removed``, the maximal spans as UTF-8 byte offsets (``start``, exclusive ``end``), and ``kept``, the
    remaining bytes. ``kept`` is binary because a span may end inside a multi-byte character.

    Both columns are empty for a null or empty text. Ids may be null or non-unique, and duplicate rows count as
    repeats of each other. Texts are never truncated. Other columns pass through unchanged unless they are
    named ``removed`` or ``kept``.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    spans_df = find_repeated_spans(docs, min_bytes).groupBy(
        F.struct("id", "hash").alias(key_col)
    )
    spans_df = spans_df.agg(F.collect_set(F.struct("start", "end")).alias(spans_col))
    joined_df = docs.join(spans_df, row_key() == F.col(key_col), "left")
    schema = "removed array<struct<start: int, end: int>>, kept binary"
    cleaned_df = with_arrow_columns(
        joined_df,
        _remove_spans,
        [F.when(F.col(spans_col).isNotNull(), F.col("text")), spans_col],
        schema,
    )
    return cleaned_df.withColumn(
        "kept", F.coalesce("kept", F.col("text").cast("binary"), F.lit(b""))
    ).drop(key_col, spans_col)


def find_repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``start``/``end`` spans covering all repeats, keyed by the ``id`` and ``hash`` of ``row_key``."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts_df = docs.select(row_key().alias("key"), "text").select("key.*", "text")
    schema = from_arrow_schema(_ROW)
    set_default_arrow_batch_size(docs.sparkSession)
    hot_buckets = frozenset()
    while True:
        fingerprints_df = settle(
            texts_df.mapInArrow(
                partial(_fingerprint_texts, length=min_bytes, crowded=hot_buckets),
                schema,
            )
        )
        by_bucket = fingerprints_df.where("bucket IS NOT NULL").groupBy("bucket")
        bucket_counts_df = by_bucket.agg(
            F.count("*").alias("stretches"),
            F.count_distinct("variant").alias("variants"),
        )
        bucket_counts_df = settle(bucket_counts_df.where("stretches > 1"))
        if not (new_hot_buckets := _crowded_buckets(bucket_counts_df) - hot_buckets):
            break
        hot_buckets |= new_hot_buckets

    candidates_df = fingerprints_df.join(
        bucket_counts_df, "bucket", "left_semi"
    ).groupBy("id", "hash")
    candidates_df = candidates_df.agg(
        F.collect_set(F.struct("start", "end", "lead", "bucket")).alias("wanted")
    )
    segments_df = texts_df.join(candidates_df, ["id", "hash"]).mapInArrow(
        _fetch_segments, schema
    )
    partitioned_df = segments_df.repartition(
        get_shuffle_partitions(docs.sparkSession),
        F.coalesce("bucket", F.xxhash64("id", "start")),
    )
    spans_df = partitioned_df.sortWithinPartitions("bucket").mapInArrow(
        partial(_find_repeats_in_buckets, length=min_bytes), schema
    )
    return (
        settle(spans_df)
        .unionByName(fingerprints_df.where("bucket IS NULL"))
        .select("id", "hash", "start", "end")
    )


def _crowded_buckets(shared: DataFrame) -> frozenset[int]:
    total_variants, max_variants = (
        shared.agg(F.sum("variants"), F.max("variants")).fillna(0).first()
    )
    limit = min(
        max(
            total_variants // get_shuffle_partitions(shared.sparkSession),
            MIN_BUCKET_LIMIT,
        ),
        MAX_BUCKET_LIMIT,
    )
    hot_buckets_df = (
        shared.where(F.col("variants") > limit)
        .orderBy(F.desc("variants"), "bucket")
        .limit(MAX_HOT_BUCKETS)
    )
    return frozenset(
        row.bucket
        for row in (
            hot_buckets_df.select("bucket").collect() if max_variants > limit else ()
        )
    )


def _fingerprint_texts(
    batches: Iterator[pa.RecordBatch], length: int, crowded: Set[int]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of each text, with their content replaced by a ``variant`` hash."""
    segmenter = AnchorSegmenter(length)
    deduplicator = SegmentDeduplicator()
    for batch in split_into_blocks(batches):
        block = TextBlock(as_bytes(batch["text"]))
        starts, ends, anchors, buckets, variants = segmenter.stretches(block)
        text_indices = np.searchsorted(block.bounds, starts, "right") - 1
        columns = {
            name: batch[name].to_numpy()[text_indices] for name in ("id", "hash")
        }
        columns |= {
            "start": starts - block.bounds[text_indices],
            "lead": anchors - starts,
            "bucket": buckets,
        }

        # Handle consecutive duplicates as well as hot buckets, since periodic text yields the same segment many times.
        is_hot_or_duplicate = np.array(
            [bucket in crowded for bucket in buckets.tolist()], bool
        ) | ~run_start_mask(variants)
        contents = (
            block.data[start:end].tobytes()
            for start, end in zip(
                starts[is_hot_or_duplicate], ends[is_hot_or_duplicate]
            )
        )
        segments = map(
            Segment,
            *(column[is_hot_or_duplicate].tolist() for column in columns.values()),
            contents,
        )
        subsegments = [
            subsegment
            for segment in segments
            for subsegment in segmenter.split(segment, crowded, deduplicator)
        ]
        yield pa.RecordBatch.from_pylist(
            [*map(_fingerprint_segment, subsegments), *deduplicator.take_spans()], _ROW
        )
        columns |= {
            "end": ends - block.bounds[text_indices],
            "variant": variants,
            "content": pa.nulls(len(starts)),
        }
        yield pa.record_batch(columns).select(_ROW.names).cast(_ROW).filter(
            ~is_hot_or_duplicate
        )


def _fingerprint_segment(stretch: Segment) -> dict:
    end = stretch.start + len(stretch.content)
    variant = xxhash.xxh3_64_intdigest(stretch.content) >> 1
    return stretch._asdict() | {"end": end, "variant": variant, "content": None}


def _fetch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the deduplicated candidate segments with their content, plus the spans of any duplicates."""
    deduplicator = SegmentDeduplicator()
    for batch in split_into_blocks(batches):
        rows = zip(
            batch["id"].to_pylist(),
            batch["hash"].to_pylist(),
            as_bytes(batch["text"]),
            batch["wanted"],
        )
        segments = (
            Segment(doc_id, text_hash, start, lead, bucket, text[start:end])
            for doc_id, text_hash, text, candidates in rows
            for start, end, lead, bucket in _fields(candidates).T.tolist()
        )
        unique_segments = [
            segment._asdict()
            for segment in segments
            if not deduplicator.is_copy(segment)
        ]
        yield pa.RecordBatch.from_pylist(
            [*unique_segments, *deduplicator.take_spans()], _ROW
        )


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans from rows ordered by bucket, suffix-sorting a few thousand segments at a time."""
    deduplicator, pending = SegmentDeduplicator(), []

    def flush_pending() -> None:
        for repeated_range in find_repeated_ranges(pending, length):
            deduplicator.note(*repeated_range)
        pending.clear()

    for batch in batches:
        yield batch.filter(batch["bucket"].is_null())
        segments = map(
            Segment, *batch.select(Segment._fields).drop_null().to_pydict().values()
        )
        for bucket, bucket_segments in groupby(segments, attrgetter("bucket")):
            if len(pending) >= _SORTED_AT_ONCE and pending[-1].bucket != bucket:
                flush_pending()
            pending += [
                segment
                for segment in bucket_segments
                if not deduplicator.is_copy(segment)
            ]
        yield pa.RecordBatch.from_pylist(deduplicator.take_spans(), _ROW)
    flush_pending()
    yield pa.RecordBatch.from_pylist(deduplicator.take_spans(), _ROW)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict[str, list]:
    removed = [[]] * len(texts)
    kept = [None] * len(texts)
    for row, (text, row_spans) in enumerate(zip(as_bytes(texts), spans)):
        if row_spans.is_valid:
            starts, ends = np.array(merge_spans(*_fields(row_spans))).tolist()
            removed[row] = list(zip(starts, ends))
            kept[row] = b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
    return {"removed": removed, "kept": kept}


def _fields(structs: pa.ListScalar) -> np.ndarray:
    """Convert a list of integer structs to a 2D array with one row per field."""
    return np.array([field.to_numpy() for field in structs.values.flatten()], np.int64)
