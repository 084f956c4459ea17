"""Weak supervision: infer token-level toxicity labels from document-level labels."""

from __future__ import annotations

import heapq

import numpy as np

from assayloom.llm.arrays import lengths_to_offsets
from assayloom.llm.crf import Features

# Minimum number of toxic documents, and minimum lift over clean documents, for a feature to qualify as a cue.
MIN_DOCUMENTS = 3
MIN_LIFT = 6
# Cap the count per document, since further occurrences add no evidence.
MAX_OCCURRENCES = 3
FALSE_POSITIVE_COST = 0.5
MIN_GAIN, MIN_GAIN_PER_DOCUMENT = 1.5, 0.003


def label_tokens(
    features: Features, doc_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the tokens in toxic documents that have a cue (a feature that predicts toxicity).

    Cues are selected as in greedy set cover: a cue's gain shrinks as its documents are covered by other cues,
    and occurrences in clean documents are penalized. This excludes words that merely co-occur with toxic ones.
    """
    n_toxic = int(is_toxic.sum())
    class_ratio = n_toxic / max(len(is_toxic) - n_toxic, 1)
    candidates = [
        cue
        for keys in features.keys
        for cue in _candidates(keys, features.types, doc_indices, is_toxic, class_ratio)
    ]
    labels = np.zeros(len(doc_indices), bool)
    coverage = np.zeros(len(is_toxic))

    def score_candidate(index: int) -> tuple[float, np.ndarray, np.ndarray]:
        tokens, cost = candidates[index]
        docs, counts = np.unique(
            doc_indices[tokens[~labels[tokens]]], return_counts=True
        )
        gain = np.log1p(
            np.minimum(counts, MAX_OCCURRENCES) / (1 + coverage[docs])
        ).sum()
        return gain - cost, docs, counts

    # Lazy greedy selection: gains never increase, so a candidate that still ranks first after rescoring is the best.
    heap = sorted(
        (-score_candidate(index)[0], index) for index in range(len(candidates))
    )
    while heap and -heap[0][0] >= max(MIN_GAIN, MIN_GAIN_PER_DOCUMENT * n_toxic):
        neg_cached_gain, index = heapq.heappop(heap)
        gain, docs, counts = score_candidate(index)
        if gain < -neg_cached_gain:
            heapq.heappush(heap, (-gain, index))
        else:
            labels[candidates[index][0]] = True
            coverage[docs] += counts
    return labels


def _candidates(
    keys: np.ndarray,
    types: np.ndarray,
    doc_indices: np.ndarray,
    is_toxic: np.ndarray,
    class_ratio: float,
) -> list[tuple[np.ndarray, float]]:
    """Return each candidate cue's token indices in toxic documents and its false-positive cost."""
    unique_keys, codes = np.unique(keys, return_inverse=True)
    codes = codes[types]
    pairs, counts = np.unique(codes * len(is_toxic) + doc_indices, return_counts=True)
    (pair_codes, pair_docs), counts = np.divmod(pairs, len(is_toxic)), np.minimum(
        counts, MAX_OCCURRENCES
    )
    in_toxic = is_toxic[pair_docs]
    toxic_doc_counts, toxic_counts, clean_counts = (
        np.bincount(pair_codes, w, len(unique_keys))
        for w in (in_toxic, counts * in_toxic, counts * ~in_toxic)
    )
    eligible = (toxic_doc_counts >= MIN_DOCUMENTS) & (
        toxic_counts >= MIN_LIFT * class_ratio * (clean_counts + 1)
    )

    tokens = np.flatnonzero(eligible[codes] & is_toxic[doc_indices])
    tokens = tokens[np.argsort(codes[tokens], kind="stable")]
    offsets = lengths_to_offsets(
        np.bincount(codes[tokens], minlength=len(unique_keys))[eligible]
    )
    return list(
        zip(
            np.split(tokens, offsets[1:-1]),
            FALSE_POSITIVE_COST * class_ratio * clean_counts[eligible],
        )
    )
