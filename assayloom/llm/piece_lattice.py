"""SentencePiece segmentation lattice and exact sampling by forward filtering, backward sampling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from assayloom.llm.arrays import (
    GOLDEN_GAMMA,
    PackedSequences,
    lengths_to_offsets,
    mix64,
    lengths_to_sequence_ids,
)
from assayloom.llm.texts import BytePairs, array_from_buffers, array_to_buffers

_SPACE_SYMBOL = "\u2581"
_DRAW_BITS = 31


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback, stored as UTF-8 bytes with log probabilities.

    Unigram model scores are already log probabilities. A BPE model has only merge ranks, so its piece
    probabilities are derived from rank using Zipf's law. No training is performed.
    """

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=str(model_file))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text without loss"
            )
        ids = list(range(len(model)))
        type_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
        reserved = np.any([check(ids) for check in type_checks], axis=0)
        pieces = {
            n: model.id_to_piece(n).replace(_SPACE_SYMBOL, " ").encode()
            for n in ids
            if not reserved[n]
        }
        id_to_bytes = pieces | {
            piece_id: bytes([value])
            for value, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )
        self.is_character = np.array(
            [len(pieces.get(piece_id, b"").decode()) == 1 for piece_id in ids]
        )
        self.pairs = BytePairs(list(pieces.values()))

        scores = np.array(model.get_score(ids))
        zipf = 1 / np.where(reserved, len(ids), np.cumsum(~reserved))
        self.log_probabilities = (
            np.log(zipf / zipf.sum()) if np.all(scores == np.round(scores)) else scores
        )

        # Build a trie of the reversed pieces. Transition n, keyed by its source node and byte, leads to node n + 1.
        transitions, piece_by_node = {}, {}
        for piece_id, piece in pieces.items():
            node = 0
            for value in reversed(piece):
                node = transitions.setdefault(node * 256 + value, len(transitions) + 1)
            piece_by_node[node] = piece_id
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [piece_by_node.get(node, -1) for node in range(len(transitions) + 1)],
            np.int32,
        )

    def matches(
        self, data: np.ndarray, last_pos: np.ndarray, max_lengths: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Find the pieces whose last byte is at ``last_pos`` and that are at most ``max_lengths`` bytes long.

        Returns tuples of (length, indices into ``last_pos``, piece ids), longest first. Characters that have
        no piece of their own fall back to byte pieces.
        """
        groups, covered = [], np.zeros(len(data), bool)
        indices = np.arange(len(last_pos))
        nodes = 0
        length = 0
        while len(indices):
            nodes = (
                self._steps.get_indexer(
                    nodes * 256 + data[last_pos[indices] - length].astype(np.int64)
                )
                + 1
            )
            length += 1
            ids = self._piece_at[nodes]
            matched = np.flatnonzero(ids >= 0)
            groups.append((length, indices[matched], ids[matched]))
            char_ends = last_pos[indices[matched[self.is_character[ids[matched]]]]]
            covered[char_ends[:, None] - np.arange(length)] = True
            active = np.flatnonzero((nodes > 0) & (max_lengths[indices] > length))
            indices, nodes = indices[active], nodes[active]
        uncovered = np.flatnonzero(~covered[last_pos])
        return [
            *reversed(groups),
            (1, uncovered, self.byte_ids[data[last_pos[uncovered]]]),
        ]


class _Lattice(NamedTuple):
    """A lattice with one node after each byte and its incoming edges stored contiguously. Words start at node -1."""

    word_ends: np.ndarray
    first_edges: np.ndarray
    sources: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    thresholds: np.ndarray


def sample_pieces(
    vocabulary: Vocabulary,
    data: np.ndarray,
    text_offsets: np.ndarray,
    seeds: np.ndarray,
    alpha: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a segmentation of each text, weighted by its probability raised to the power ``alpha``.

    Returns the concatenated piece ids and each text's offsets into them. Texts are split into words at byte
    boundaries that no piece spans. Forward filtering runs once per distinct word, and backward sampling once per
    occurrence. Each random draw depends only on the text's seed and the position in it, not on other texts.
    """
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.pairs.adjacent(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = array_from_buffers(data, word_offsets).dictionary_encode()
    lattice = _forward_filter(vocabulary, *array_to_buffers(words.dictionary), alpha)

    nodes = lattice.word_ends[words.indices.to_numpy()]
    ends = word_offsets[1:]
    rng_states = seeds - text_offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA
    rng_states = np.repeat(
        rng_states, np.diff(np.searchsorted(word_offsets, text_offsets))
    )
    piece_by_end = np.full(len(data) + 1, -1, np.int32)
    while len(nodes):
        draws = (
            mix64(rng_states + ends.view(np.uint64) * GOLDEN_GAMMA)
            >> np.uint64(64 - _DRAW_BITS)
        ).astype(np.uint32)
        edges = lattice.first_edges[nodes]
        to_advance = np.flatnonzero(lattice.thresholds[edges] <= draws)
        while len(to_advance):
            edges[to_advance] += 1
            to_advance = to_advance[
                lattice.thresholds[edges[to_advance]] <= draws[to_advance]
            ]
        piece_by_end[ends] = lattice.pieces[edges]
        active = np.flatnonzero(lattice.sources[edges] >= 0)
        edges = edges[active]
        nodes = lattice.sources[edges]
        ends = ends[active] - lattice.lengths[edges]
        rng_states = rng_states[active]
    piece_ends = np.flatnonzero(piece_by_end >= 0)
    return piece_by_end[piece_ends], np.searchsorted(piece_ends, text_offsets, "right")


def _forward_filter(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray, alpha: float
) -> _Lattice:
    """Build the lattice, summing path weights into each node to get sampling thresholds for its incoming edges."""
    packed = PackedSequences(np.diff(offsets))
    node_ids = packed.unpack(np.arange(len(data), dtype=np.int32))
    max_lengths = lengths_to_sequence_ids(np.diff(packed.step_bounds)) + 1
    groups = vocabulary.matches(data, packed.order, max_lengths)
    in_degrees = np.bincount(
        np.concatenate([nodes for _, nodes, _ in groups]), minlength=len(data)
    )
    first_edges = lengths_to_offsets(in_degrees)
    sources, pieces, lengths = np.empty((3, first_edges[-1]), np.int32)
    next_slots = first_edges[:-1].copy()
    for length, nodes, ids in groups:
        edges = next_slots[nodes]
        sources[edges] = np.where(
            max_lengths[nodes] > length, node_ids[packed.order[nodes] - length], -1
        )
        pieces[edges], lengths[edges], next_slots[nodes] = ids, length, edges + 1

    log_weights = alpha * vocabulary.log_probabilities
    log_forward = np.zeros(len(data) + 1)
    thresholds = np.empty(len(pieces), np.uint32)
    for start, end in zip(packed.step_bounds.tolist(), packed.step_bounds[1:].tolist()):
        edges = slice(first_edges[start], first_edges[end])
        edge_starts = first_edges[start:end] - first_edges[start]
        targets = lengths_to_sequence_ids(in_degrees[start:end])
        scores = log_forward[sources[edges]] + log_weights[pieces[edges]]
        max_scores = np.full(end - start, -np.inf)
        np.maximum.at(max_scores, targets, scores)
        # Integer sums are exact, so a word's thresholds do not depend on the other words in the block.
        cum_weights = lengths_to_offsets(
            (np.exp(scores - max_scores[targets]) * 2.0**32).astype(np.int64)
        )
        totals = (
            cum_weights[edge_starts + in_degrees[start:end]] - cum_weights[edge_starts]
        )
        log_forward[start:end] = max_scores + np.log(np.maximum(totals, 1) / 2.0**32)
        thresholds[edges] = (
            (cum_weights[1:] - cum_weights[edge_starts][targets])
            / totals[targets]
            * 2.0**_DRAW_BITS
        )
    return _Lattice(
        node_ids[offsets[1:] - 1], first_edges, sources, pieces, lengths, thresholds
    )
