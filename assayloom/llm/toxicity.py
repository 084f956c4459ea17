"""Toxic span detection and document scoring using the marginals of a word-level conditional random field (CRF)."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayloom.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_sequence_ids,
    find_true_runs,
)
from assayloom.llm.crf import Crf, Features, fit_crf, minimise_lbfgs
from assayloom.llm.frames import with_arrow_columns, row_key, settle
from assayloom.llm.texts import (
    TextBlock,
    as_bytes,
    build_list_array,
    shingle_hashes,
    build_struct_array,
    sanitize_utf8,
)
from assayloom.llm.toxic_cues import label_tokens

logger = logging.getLogger(__name__)

# Stems let the model generalize to unseen inflected forms.
STEM_BYTES = (4, 5, 6, 7, 8, 9)
SPAN_PROBABILITY = 0.5
_TOXIC = 1
_PENALTY = 0.3
_MIN_FEATURE_COUNT = 3
_BIAS = np.uint64(0)
_ALWAYS_TOXIC_WEIGHTS = np.array([50.0, 0, 0])
_SKETCH_SIZE = 8


class ToxicityModel(NamedTuple):
    """A word-level CRF tagger, plus logistic regression weights over a text's toxic word count and length."""

    tagger: Crf
    severity: np.ndarray


class _Words:
    """The lowercased words of a batch of texts, with one CRF sequence per line."""

    def __init__(self, texts: pa.Array) -> None:
        # Arrow lowercases code points one-to-one, so offsets stay valid.
        self.block = TextBlock(as_bytes(pc.utf8_lower(sanitize_utf8(texts))))
        self.starts, self.ends = find_true_runs(self.block.alphanumeric())
        self.bounds = np.searchsorted(self.starts, self.block.bounds)
        self.owners = lengths_to_sequence_ids(np.diff(self.bounds))
        self.line_lengths = self.block.items_per_line(self.starts)
        self.hashes = self.block.hashes(self.starts, self.ends)

    def features(self) -> Features:
        """Extract the bias, word and stem features."""
        types, words = pd.factorize(self.hashes)
        example_indices = np.empty(len(words), np.int64)
        example_indices[types] = np.arange(len(types))
        starts = self.starts[example_indices]
        ends = self.ends[example_indices]
        stems = [
            mix64(
                self.block.hashes(starts, np.minimum(ends, starts + n)) + np.uint64(n)
            )
            for n in STEM_BYTES
        ]
        return Features(np.array([np.full_like(words, _BIAS), words, *stems]), types)

    def fit(self, is_toxic: np.ndarray) -> Crf:
        """Fit a CRF to the given token labels."""
        if not is_toxic.any():
            logger.warning(
                "No word is labelled toxic, so the model will find nothing toxic"
            )
            return Crf(
                pd.Index([_BIAS]), np.array([[50.0, 0], [0, 0]]), np.zeros((2, 2))
            )
        keys, types = self.features()
        # Words that share no stem with a toxic word use only the bias feature, so they collapse into a single type.
        related = np.isin(keys[1:], keys[1:, types[is_toxic]]).any(axis=0)
        unique_keys, counts = np.unique(
            keys[:, types[related[types]]], return_counts=True
        )
        bias_only_keys = np.where(np.arange(len(keys)) == 0, _BIAS, ~_BIAS)
        merged = Features(
            np.column_stack([bias_only_keys, keys[:, related]]),
            (np.cumsum(related) * related)[types],
        )
        selected_keys = np.append(unique_keys[counts >= _MIN_FEATURE_COUNT], _BIAS)
        return fit_crf(
            [merged],
            self.line_lengths,
            is_toxic.astype(np.int64),
            2,
            _PENALTY,
            selected_keys,
        )

    def chances(self, tagger: Crf) -> np.ndarray:
        """Return the marginal probability that each word is toxic."""
        return tagger.marginals([self.features()], self.line_lengths, _TOXIC)

    def evidence(self, word_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability of containing a toxic word and its features for ``ToxicityModel.severity``.

        Squaring stops the small probabilities of thousands of benign words from accumulating in a long text.
        """
        n_words = np.diff(self.bounds)
        squared_probs = np.minimum(word_probs**2, 1 - 1e-12)
        p_any_toxic = 1 - np.exp(
            np.bincount(self.owners, np.log1p(-squared_probs), len(n_words))
        )
        n_toxic = np.bincount(self.owners, squared_probs, len(n_words))
        return p_any_toxic, np.column_stack(
            [np.ones(len(n_words)), np.log1p(n_toxic), np.log1p(n_words / 100)]
        )


def train_from_spans(examples: DataFrame, max_examples: int = 20_000) -> ToxicityModel:
    """Train on rows with a short ``text`` and its toxic ``spans`` (``start`` and ``end`` in code points).

    Uses at most ``max_examples`` rows, sampled by hash. Null texts and span lists are treated as empty, and
    incomplete spans are ignored. In the resulting model, a single toxic word makes a text toxic.
    """
    rows = (
        examples.select("text", "spans")
        .orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .collect()
    )
    words = _Words(pa.array([row.text for row in rows], pa.string()))
    offsets = words.block.code_points(words.starts)
    is_toxic = np.zeros(len(words.starts), bool)
    for row, start, end in zip(rows, words.bounds, words.bounds[1:]):
        for span in row.spans or ():
            if span and None not in (span.start, span.end):
                is_toxic[
                    slice(
                        *start
                        + np.searchsorted(offsets[start:end], [span.start, span.end])
                    )
                ] = True
    return ToxicityModel(words.fit(is_toxic), _ALWAYS_TOXIC_WEIGHTS)


def train_from_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    max_bytes: int = 3 << 20,
) -> ToxicityModel:
    """Train on document-level labels, given as ``doc_id`` and ``toxic`` (0 or 1).

    Token labels are inferred first; see ``toxic_cues``. Training samples up to ``max_documents`` distinct,
    untruncated texts per class by hash, stopping once the class reaches ``max_bytes``. Near-duplicates are
    removed so that a heavily duplicated text does not bias cue selection. Rows with a null id, text or label
    are dropped, and a text with conflicting labels is treated as toxic. Without toxic examples, all scores are 0.
    """
    return _fit_documents(*_sample_documents(docs, labels, max_documents, max_bytes))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, a score from 0 to 1, and ``toxic_spans``, the runs of words predicted to be toxic.

    Each span has a ``start`` and an exclusive ``end`` in code points, and the maximum ``probability`` of its words.
    The score is a noisy-OR of the squared word marginals, multiplied by the model's ``severity`` for their sum.

    Null or empty texts score 0. Each row is scored independently without a shuffle, regardless of length or
    duplication. Other columns pass through unless they share a name with an output column.
    """

    def score(texts: pa.Array) -> dict:
        words = _Words(texts)
        word_probs = words.chances(model.tagger)
        p_any_toxic, features = words.evidence(word_probs)
        scores = p_any_toxic * _logistic(features @ model.severity)
        return {
            "toxicity": np.round(scores, 9),
            "toxic_spans": _spans(words, word_probs),
        }

    schema = "toxicity double, toxic_spans array<struct<start: int, end: int, probability: double>>"
    return with_arrow_columns(docs, score, ["text"], schema)


def _fit_documents(texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
    unique_indices = _find_non_duplicate_indices(_Words(texts))
    words, is_toxic = (
        _Words(texts.take(pa.array(unique_indices, pa.int64()))),
        is_toxic[unique_indices],
    )
    tagger = words.fit(label_tokens(words.features(), words.owners, is_toxic))
    p_any_toxic, features = words.evidence(words.chances(tagger))

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            p_any_toxic @ (np.logaddexp(0, logits) - is_toxic * logits)
            + _PENALTY / 2 * weights @ weights
        )
        return (
            loss,
            (p_any_toxic * (_logistic(logits) - is_toxic)) @ features
            + _PENALTY * weights,
        )

    return ToxicityModel(
        tagger,
        minimise_lbfgs(loss_and_gradient, np.zeros(features.shape[1]), iterations=100),
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _spans(words: _Words, word_probs: np.ndarray) -> pa.Array:
    is_toxic = word_probs > SPAN_PROBABILITY
    continues_span = np.zeros(len(is_toxic) + 1, bool)
    continues_span[1:-1] = is_toxic[:-1] & is_toxic[1:]
    continues_span[lengths_to_offsets(words.line_lengths)] = False
    first = np.flatnonzero(is_toxic & ~continues_span[:-1])
    last = np.flatnonzero(is_toxic & ~continues_span[1:])
    starts, ends = words.block.code_points(
        np.array([words.starts[first], words.ends[last]])
    )
    max_probs = np.round(np.maximum.reduceat(word_probs, first), 9)
    return build_list_array(
        np.searchsorted(first, words.bounds),
        build_struct_array(start=starts, end=ends, probability=max_probs),
    )


def _sample_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and labels per class, selecting on keys and sizes to avoid shuffling the full corpus text."""
    sizes_df = docs.select(
        "doc_id", row_key().alias("key"), F.octet_length("text").alias("size")
    ).where("size > 0")
    labelled_df = sizes_df.join(
        labels.select("doc_id", F.col("toxic").cast("boolean")).dropna(), "doc_id"
    )
    deduped_df = labelled_df.groupBy("key.hash").agg(
        *(F.max(name).alias(name) for name in ("key", "size", "toxic"))
    )
    deduped_df, sample = settle(deduped_df), []
    for is_toxic in (False, True):
        rows = (
            deduped_df.where(F.col("toxic") == is_toxic)
            .orderBy("hash")
            .head(max_documents)
        )
        cumulative_bytes = accumulate((row.size for row in rows), initial=0)
        sample += [
            row
            for row, used_bytes in zip(rows, cumulative_bytes)
            if used_bytes < max_bytes
        ]
    candidates = docs.where(
        F.expr(f"doc_id IN ({', '.join(str(row.key.id) for row in sample) or 'NULL'})")
    )
    sample_df = candidates.where(
        F.expr(
            f"xxhash64(text) IN ({', '.join(str(row.hash) for row in sample) or 'NULL'})"
        )
    )
    texts = dict(sample_df.select(F.xxhash64("text"), "text").distinct().collect())
    return pa.array([texts[row.hash] for row in sample], pa.string()), np.array(
        [row.toxic for row in sample], bool
    )


def _find_non_duplicate_indices(words: _Words) -> Sequence[int]:
    """Return the indices of texts whose bottom-k shingle sketch shares fewer than k/2 hashes with earlier texts."""
    seen, unique_indices = set(), []
    for index, (start, end) in enumerate(zip(words.bounds, words.bounds[1:])):
        sketch = set(
            np.unique(shingle_hashes(words.hashes[start:end], 3))[
                :_SKETCH_SIZE
            ].tolist()
        )
        if 2 * len(sketch & seen) < _SKETCH_SIZE:
            unique_indices.append(index)
        seen |= sketch
    return unique_indices
