"""Hashed word shingle sets for documents, and their rarest-first prefixes for prefix filtering."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)
from assayloom.llm.frames import (
    with_arrow_columns,
    set_default_arrow_batch_size,
    settle,
)
from assayloom.llm.texts import (
    WHITE_SPACE,
    TextBlock,
    as_bytes,
    block_slices,
    byte_lengths,
    build_list_array,
    shingle_hashes,
)

# The most frequent shingles are sent to every executor, at nine bytes each. All others are treated as equally rare.
MAX_COMMON_SHINGLES = 2_000_000
MIN_COMMON_COUNT = 4
_COUNT_BATCH_SIZE = 4_000_000


class ShingleSets:
    """The distinct shingles of each text as sorted 64-bit hashes, concatenated into one flat array.

    Texts are split into words on ASCII whitespace, and only ASCII letters are lowercased. A text with at least
    one but fewer than ``width`` words yields a single shingle containing all of them.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        block = TextBlock([text.lower() for text in as_bytes(texts)])
        starts, ends = find_true_runs(~block.mask(WHITE_SPACE))
        n_words = np.diff(np.searchsorted(starts, block.bounds))
        padded_offsets = lengths_to_offsets(n_words + width - 1)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = block.hashes(
            starts, ends
        )

        counts = np.maximum(n_words - width + 1, n_words > 0)
        hashes = shingle_hashes(padded_hashes, width)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(hashes, offsets[1:-1]):
            text_shingles.sort()
        is_first = run_start_mask(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        self.hashes = hashes[is_first]
        self.bounds = lengths_to_offsets(is_first)[offsets]
        self.sizes = np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        """Return one array of shingle hashes per text."""
        return np.split(self.hashes, self.bounds[1:-1])


def with_prefixes(
    texts_df: DataFrame, width: int, threshold: Fraction, min_matches: int
) -> DataFrame:
    """Add each shingle set's ``size``, 128-bit ``digest``, ``prefix`` and rare shingle count ``n_rare``.

    All sets use the same global ordering, rarest shingle first. Prefixes are long enough that any two sets
    meeting the threshold share ``min_matches`` prefix shingles, or their whole intersection if that is smaller.
    """
    common_hashes, log_counts = _common_shingles(texts_df, width)
    common_index, log_counts = pd.Index(common_hashes), np.append(
        log_counts, np.int8(0)
    )

    def compute_prefix_columns(texts: pa.Array) -> dict:
        sets = ShingleSets(texts, width)
        shingle_log_counts = log_counts[common_index.get_indexer(sets.hashes)]
        text_indices = lengths_to_sequence_ids(sets.sizes)
        order = np.argsort(text_indices << 8 | shingle_log_counts, kind="stable")
        max_unmatched = (
            sets.sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        lengths = np.minimum(max_unmatched + min_matches, sets.sizes)
        return {
            "size": sets.sizes,
            "digest": [
                xxhash.xxh3_128_digest(text_shingles) for text_shingles in sets.each()
            ],
            "prefix": build_list_array(
                lengths_to_offsets(lengths),
                sets.hashes[order[concat_ranges(sets.bounds[:-1], lengths)]].view(
                    np.int64
                ),
            ),
            "n_rare": np.diff(lengths_to_offsets(shingle_log_counts == 0)[sets.bounds]),
        }

    return with_arrow_columns(
        texts_df,
        compute_prefix_columns,
        ["text"],
        "size long, digest binary, prefix array<long>, n_rare long",
    )


def _common_shingles(texts_df: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles across all texts and the log2 of their approximate counts.

    As in lossy counting, a task only emits shingles seen at least twice in a buffer of millions, since shuffling
    every shingle would cost more than the join. Counts only affect the ordering, and any ordering yields the
    same matching pairs.
    """

    def flush_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate([np.zeros(0, np.uint64), *buffer])
        buffer.clear()
        hashes.sort()
        shingles, duplicate_counts = np.unique(
            hashes[~run_start_mask(hashes)], return_counts=True
        )
        return pa.record_batch(
            {"shingle": shingles.view(np.int64), "count": duplicate_counts + 1}
        )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            distinct_texts = batch["text"].unique()
            for rows in block_slices(byte_lengths(distinct_texts)):
                buffer.append(ShingleSets(distinct_texts[rows], width).hashes)
                if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
                    yield flush_counts(buffer)
        yield flush_counts(buffer)

    set_default_arrow_batch_size(texts_df.sparkSession)
    counts_df = texts_df.select("text").mapInArrow(
        count_shingles, "shingle long, count long"
    )
    counts_df = (
        counts_df.groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= MIN_COMMON_COUNT)
    )
    levels_df = settle(
        counts_df.select("shingle", F.log2("count").cast("byte").alias("level"))
    )
    level_sizes = sorted(levels_df.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in level_sizes)
    selected_levels = [
        level
        for (level, _), total in zip(level_sizes, running_totals)
        if total <= MAX_COMMON_SHINGLES
    ]
    common_table = levels_df.where(F.col("level").isin(selected_levels)).toArrow()
    return (
        common_table["shingle"].to_numpy().view(np.uint64),
        common_table["level"].to_numpy(),
    )
