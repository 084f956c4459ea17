"""Benchmark decontamination: detect exact and near-duplicate benchmark items in training documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayloom.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    lengths_to_sequence_ids,
    concat_ranges,
    find_true_runs,
)
from assayloom.llm.frames import with_arrow_columns, settle, unique_column_name
from assayloom.llm.simhash import HammingIndex, WindowHasher
from assayloom.llm.texts import TextBlock, as_strings, block_slices, shingle_hashes

_MATCHES_TYPE = (
    "array<struct<item_id: long, first_word: int, n_words: int, similarity: double>>"
)
_SHINGLE_BATCH_SIZE = 1 << 12


class MatchConfig(NamedTuple):
    """Settings for matching a text window against a benchmark item.

    At a similarity of 0.8, the Hamming distance between 64-bit fingerprints averages 10 and rarely exceeds 15;
    for exact copies it is 0. Use fewer, wider ``blocks`` for benchmarks with many items of each length.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 15
    blocks: int = 8


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``matches``, the ``benchmark`` items (``item_id``, ``text``) found in each text.

    Words are case-folded runs of letters and digits. Each item is compared with every window of the same word count;
    a shorter text is treated as a single window. A match requires SimHash fingerprints within the Hamming radius and
    a weighted Jaccard similarity over shingles that meets the threshold. Shingles are weighted by the byte length of
    their words, which downweights function words. Each item is reported once, at its best window (earliest on ties),
    with a zero-based ``first_word``. With the defaults, an item under about 49 words is missed if one interior word
    is changed.

    The benchmark is sent to the executors in shards of at most ``index_bytes`` plus one item, with one pass over the
    texts per shard. A single shard requires no document shuffle. With multiple shards, each pass writes only its
    matches, which are then joined to the documents once.

    Texts and items that are null or shorter than a shingle never match. Items are deduplicated, and a null
    ``item_id`` is reported as null. Every row, including duplicates, is searched independently and without
    truncation. Other columns are preserved unless their names collide with the output columns.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    shards = _shard_benchmark(items, index_bytes)

    def search_shard(df: DataFrame, shard: DataFrame) -> DataFrame:
        return with_arrow_columns(
            df,
            _BenchmarkIndex(shard.collect(), config).search,
            ["text"],
            f"matches {_MATCHES_TYPE}",
        )

    if len(shards) == 1:
        result = search_shard(docs, *shards)
    else:
        result = _merge_pass_matches(
            docs, (search_shard(docs.select("text"), shard) for shard in shards)
        )
    return result.withColumns(
        {"matches": F.sort_array("matches"), "contaminated": F.size("matches") > 0}
    )


def _shard_benchmark(items: DataFrame, index_bytes: int) -> list[DataFrame]:
    item_bytes, n_shards = F.octet_length("text"), 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_shard_bytes = shard_sizes.agg(F.max("size")).first()[0] or 0
        if max_shard_bytes <= index_bytes:
            return [items.where(shard_id == i) for i in range(n_shards)]
        n_shards = ceil(n_shards * max_shard_bytes / index_bytes)


def _merge_pass_matches(
    docs: DataFrame, pass_results: Iterator[DataFrame]
) -> DataFrame:
    """Run the passes sequentially and join their combined ``matches`` to the documents on a text digest."""
    digest = F.sha2("text", 256)
    join_key = unique_column_name(docs, "digest")
    matches_col = unique_column_name(docs, "found")
    pass_matches = (
        df.where(F.size("matches") > 0).select(digest.alias(join_key), "matches")
        for df in pass_results
    )
    staged = reduce(
        DataFrame.union, (settle(df.dropDuplicates([join_key])) for df in pass_matches)
    )
    merged = settle(
        staged.groupBy(join_key).agg(
            F.flatten(F.collect_list("matches")).alias(matches_col)
        )
    )
    joined = docs.join(merged, digest == F.col(join_key), "left")
    return joined.withColumn(
        "matches", F.coalesce(matches_col, F.array().cast(_MATCHES_TYPE))
    ).drop(join_key, matches_col)


class _Shingles:
    """Shingle hashes and weights for a batch of texts, stored in flat arrays."""

    def __init__(self, texts: list[str], width: int) -> None:
        block = TextBlock([text.casefold().encode() for text in texts])
        starts, ends = find_true_runs(block.alphanumeric())
        word_bounds = np.searchsorted(starts, block.bounds)
        byte_offsets = lengths_to_offsets(ends - starts)
        self.counts = np.maximum(np.diff(word_bounds) - width + 1, 0)
        self.bounds = lengths_to_offsets(self.counts)
        first_words = concat_ranges(word_bounds[:-1], self.counts)
        self.hashes = shingle_hashes(block.hashes(starts, ends), width)[first_words]
        self.weights = byte_offsets[first_words + width] - byte_offsets[first_words]

    def bag(self, start: int, length: int) -> Counter:
        """Return the total weight of each shingle in a window."""
        bag = Counter()
        window = slice(start, start + length)
        for shingle, weight in zip(
            self.hashes[window].tolist(), self.weights[window].tolist()
        ):
            bag[shingle] += weight
        return bag

    def fingerprints(self, text_indices: np.ndarray) -> np.ndarray:
        """Return the whole-text SimHash fingerprint for each of ``text_indices``."""
        result = np.zeros(len(text_indices), np.uint64)
        starts = self.bounds[text_indices]
        counts = self.counts[text_indices]
        for batch in block_slices(counts, _SHINGLE_BATCH_SIZE):
            positions = concat_ranges(starts[batch], counts[batch])
            bounds = lengths_to_offsets(counts[batch])
            result[batch] = WindowHasher(
                self.hashes[positions], self.weights[positions]
            ).fingerprints(bounds[:-1], bounds[1:])
        return result


class _BenchmarkIndex:
    """Search index over benchmark items, with one Hamming index per distinct item length."""

    def __init__(self, items: list, config: MatchConfig) -> None:
        self._ids = [item.item_id for item in items]
        self._matching = config
        self._items = _Shingles([item.text for item in items], config.shingle_words)
        self._known = pd.Index(np.unique(self._items.hashes))
        fingerprints = self._items.fingerprints(np.arange(len(items)))
        self._by_length = {}
        for length in np.setdiff1d(self._items.counts, [0]).tolist():
            item_indices = np.flatnonzero(self._items.counts == length)
            self._by_length[length] = item_indices, HammingIndex(
                fingerprints[item_indices], config.radius, config.blocks
            )

    def search(self, texts: pa.Array) -> dict[str, list]:
        """Return the benchmark ``matches`` for each text."""
        shingles = _Shingles(as_strings(texts), self._matching.shingle_words)
        text_indices = lengths_to_sequence_ids(shingles.counts)
        best_matches = [{} for _ in range(len(texts))]
        in_benchmark = self._known.get_indexer(shingles.hashes) >= 0
        candidates = chain(
            self._candidates(shingles, text_indices, in_benchmark),
            self._short_candidates(shingles, in_benchmark),
        )
        for start, length, item_idx in candidates:
            window_bag = shingles.bag(start, length)
            item_bag = self._items.bag(
                self._items.bounds[item_idx], self._items.counts[item_idx]
            )
            similarity = (window_bag & item_bag).total() / (
                window_bag | item_bag
            ).total()
            text_idx = text_indices[start]
            if (
                similarity >= self._matching.similarity
                and similarity > best_matches[text_idx].get(item_idx, (0,))[-1]
            ):
                n_words = length + self._matching.shingle_words - 1
                best_matches[text_idx][item_idx] = (
                    self._ids[item_idx],
                    start - shingles.bounds[text_idx],
                    n_words,
                    similarity,
                )
        return {"matches": [list(matches.values()) for matches in best_matches]}

    def _candidates(
        self, shingles: _Shingles, text_indices: np.ndarray, in_benchmark: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, length, item index) for each window within the Hamming radius of an equal-length item.

        A window's similarity to any item is at most the fraction of its weight that occurs in the benchmark.
        Windows whose upper bound is below the threshold cannot pass verification, so they are not fingerprinted.
        """
        hits = np.flatnonzero(in_benchmark)
        max_length = max(self._by_length, default=0)
        span_starts, span_ends = merge_spans(
            np.maximum(hits - max_length, 0),
            np.minimum(hits + max_length, len(in_benchmark)),
        )
        candidate_positions = concat_ranges(span_starts, span_ends - span_starts)
        for offset in range(0, len(candidate_positions), _SHINGLE_BATCH_SIZE):
            positions = candidate_positions[
                offset : offset + _SHINGLE_BATCH_SIZE + max_length
            ]
            weights = shingles.weights[positions]
            hasher = WindowHasher(shingles.hashes[positions], weights)
            cum_weights = lengths_to_offsets(weights)
            cum_hit_weights = lengths_to_offsets(weights * in_benchmark[positions])
            # Increases by more than one at gaps and text boundaries, so windows that span either can be rejected.
            gapped_positions = positions + text_indices[positions]
            for length, (item_indices, index) in self._by_length.items():
                starts = np.arange(
                    min(_SHINGLE_BATCH_SIZE, len(positions) - length + 1)
                )
                ends = starts + length
                upper_bound = (cum_hit_weights[ends] - cum_hit_weights[starts]) / (
                    cum_weights[ends] - cum_weights[starts]
                )
                starts = starts[
                    (
                        gapped_positions[ends - 1] - gapped_positions[starts]
                        == length - 1
                    )
                    & (upper_bound >= self._matching.similarity)
                ]
                if len(starts):
                    windows, entries = index.neighbours(
                        hasher.fingerprints(starts, starts + length)
                    )
                    for start, item_idx in zip(
                        positions[starts[windows]].tolist(),
                        item_indices[entries].tolist(),
                    ):
                        yield start, length, item_idx

    def _short_candidates(
        self, shingles: _Shingles, in_benchmark: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Like ``_candidates``, but compare each whole text against the items that are longer than it."""
        total_weights = np.diff(lengths_to_offsets(shingles.weights)[shingles.bounds])
        hit_weights = np.diff(
            lengths_to_offsets(shingles.weights * in_benchmark)[shingles.bounds]
        )
        short_indices = np.flatnonzero(
            (shingles.counts > 0) & (shingles.counts < max(self._by_length, default=0))
        )
        short_indices = short_indices[
            hit_weights[short_indices] / total_weights[short_indices]
            >= self._matching.similarity
        ]
        for offset in range(0, len(short_indices), _SHINGLE_BATCH_SIZE):
            batch = short_indices[offset : offset + _SHINGLE_BATCH_SIZE]
            fingerprints = shingles.fingerprints(batch)
            starts = shingles.bounds[batch]
            counts = shingles.counts[batch]
            for length, (item_indices, index) in self._by_length.items():
                shorter = np.flatnonzero(counts < length)
                if len(shorter):
                    windows, entries = index.neighbours(fingerprints[shorter])
                    matched = shorter[windows]
                    yield from zip(
                        starts[matched].tolist(),
                        counts[matched].tolist(),
                        item_indices[entries].tolist(),
                    )
