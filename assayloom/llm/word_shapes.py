"""Tokenization and word shape features. For example, ``Ann.42@mail.org`` has the shape ``Xx.99@x.x``."""

from __future__ import annotations

import re
import string

import numpy as np
import pandas as pd
import xxhash

from assayloom.llm.arrays import mix64, concat_ranges, run_start_mask, find_true_runs
from assayloom.llm.crf import Features
from assayloom.llm.texts import WHITE_SPACE, TextBlock, byte_class, array_from_buffers

_CONNECTORS = byte_class(".-_@:+/%")
_CLASSES = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"x" * 26 + b"X" * 26 + b"9" * 10 + b"x" * 128,
)
_LENGTH_BIN_EDGES = np.array([4, 10, 14, 20, 32])
_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
_LINE_BOUNDARY = b""


class ShapedTokens:
    """The tokens of a text block, with one CRF sequence per line.

    A token is either an alphanumeric run, including any internal connectors, or a run of other punctuation.
    """

    def __init__(self, block: TextBlock) -> None:
        is_word = block.alphanumeric()
        starts, ends = find_true_runs(block.mask(_CONNECTORS))
        is_infix = is_word[starts - 1] & is_word[ends]
        is_word[concat_ranges(starts[is_infix], (ends - starts)[is_infix])] = True
        visible = ~block.mask(WHITE_SPACE)
        run_starts = np.flatnonzero(run_start_mask(visible.view(np.uint8) + is_word))
        token_runs = np.flatnonzero(visible[run_starts])
        self.starts = run_starts[token_runs]
        self.ends = run_starts[token_runs + 1]
        self.line_lengths = block.items_per_line(self.starts)
        self._classes = block.translate(_CLASSES)
        self._visible = visible

    def features(self) -> list[Features]:
        """Extract features from each token's shape and length, and the shapes of two neighbours on either side."""
        shapes, shape_ids = self._shapes()
        n_bins = len(_LENGTH_BIN_EDGES) + 1
        length_bins = np.searchsorted(
            _LENGTH_BIN_EDGES, self.ends - self.starts, "right"
        )
        types, type_codes = pd.factorize(shape_ids * n_bins + length_bins)
        feature_names = [
            _extract_shape_features(shapes[code // n_bins], code % n_bins)
            for code in type_codes.tolist()
        ] or [_extract_shape_features(_LINE_BOUNDARY, 0)]
        groups = [
            Features(np.array([_keys(names) for names in feature_names]).T, types)
        ]

        neighbour_keys = _keys([*shapes, _LINE_BOUNDARY])
        padding = max(_NEIGHBOUR_OFFSETS)
        line_numbers = np.repeat(
            np.arange(1, len(self.line_lengths) + 1), self.line_lengths
        )
        positions = np.arange(len(shape_ids)) + padding * line_numbers
        padded_ids = np.full(
            len(shape_ids) + padding * (len(self.line_lengths) + 1),
            len(shapes),
            np.int32,
        )
        padded_ids[positions] = shape_ids
        for index, offset in enumerate(_NEIGHBOUR_OFFSETS):
            groups.append(
                Features(
                    mix64(neighbour_keys + np.uint64(index))[None],
                    padded_ids[positions + offset],
                )
            )
        return groups

    def _shapes(self) -> tuple[list[bytes], np.ndarray]:
        """Return the distinct shapes and each token's shape id. Runs of same-case letters collapse to one symbol."""
        classes = self._classes
        is_start = np.zeros(len(classes), bool)
        is_start[self.starts] = True
        indices = np.flatnonzero(
            is_start
            | (
                self._visible
                & (run_start_mask(classes) | ((classes | 0x20) != ord("x")))
            )
        )
        shapes = array_from_buffers(
            classes[indices], np.append(np.flatnonzero(is_start[indices]), len(indices))
        ).dictionary_encode()
        return shapes.dictionary.to_pylist(), shapes.indices.to_numpy()


def _extract_shape_features(shape: bytes, length_bin: int) -> list[bytes]:
    alphabet = bytes(sorted(set(shape)))
    n_transitions = len(re.findall(rb"9[xX]|xX", shape))
    return [
        b"bias",
        b"shape " + shape,
        b"outline " + re.sub(rb"(.)\1+", rb"\1", shape).lower(),
        b"alphabet %d " % length_bin + alphabet,
        b"marks " + alphabet.translate(None, b"xX9"),
        b"at sign %d" % min(shape.count(b"@"), 2),
        b"digits %d" % min(shape.count(b"9"), 20),
        b"changes %d %d" % (min(n_transitions, 3), length_bin),
    ]


def _keys(names: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(name) for name in names], np.uint64)
