"""SimHash over windows (Charikar, 2002), and exact Hamming search by multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from assayloom.llm.arrays import lengths_to_sequence_ids, concat_ranges

BITS = 64


class WindowHasher:
    """Stores prefix sums of weighted feature bits, so the SimHash of any window takes a single subtraction."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray) -> None:
        signs = (
            np.unpackbits(hashes.astype("<u8").view(np.uint8))
            .view(np.int8)
            .reshape(-1, BITS)
            * 2
            - 1
        )
        self._totals = np.zeros((len(hashes) + 1, BITS), np.int32)
        np.cumsum(
            signs * weights[:, None].astype(np.int32), axis=0, out=self._totals[1:]
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return one 64-bit fingerprint per window."""
        return np.packbits(self._totals[ends] - self._totals[starts] > 0).view("<u8")


class HammingIndex:
    """Finds all fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into ``blocks`` blocks. Any two within the radius differ by at most ``radius // blocks``
    bits in some block, so probing every such variant of each block gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int) -> None:
        if blocks < 2 or BITS % blocks or radius < 0:
            raise ValueError(
                f"blocks must be a divisor of {BITS} from 2 up, and the radius at least 0"
            )
        self._fingerprints = fingerprints
        self._radius = radius
        self._width = BITS // blocks
        flip_positions = (
            bits
            for count in range(radius // blocks + 1)
            for bits in combinations(range(self._width), count)
        )
        self._flips = np.array(
            [sum(1 << bit for bit in bits) for bits in flip_positions], np.uint64
        )
        keys = self._block_keys(fingerprints).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = order // blocks

    def neighbours(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and entry indices of all pairs within the radius."""
        probes = (self._block_keys(queries)[:, :, None] ^ self._flips).ravel()
        starts = np.searchsorted(self._keys, probes)
        counts = np.searchsorted(self._keys, probes, "right") - starts
        probes_per_query = BITS // self._width * len(self._flips)
        query_indices = lengths_to_sequence_ids(counts) // probes_per_query
        entry_indices = self._entries[concat_ranges(starts, counts)]
        in_radius = (
            np.bitwise_count(queries[query_indices] ^ self._fingerprints[entry_indices])
            <= self._radius
        )
        return np.divmod(
            np.unique(
                query_indices[in_radius] * len(self._fingerprints)
                + entry_indices[in_radius]
            ),
            len(self._fingerprints),
        )

    def _block_keys(self, fingerprints: np.ndarray) -> np.ndarray:
        block_indices = np.arange(BITS // self._width, dtype=np.uint64)
        width = np.uint64(self._width)
        return (fingerprints[:, None] >> block_indices * width) & np.uint64(
            (1 << self._width) - 1
        ) | block_indices << width
