"""Sparse suffix array construction by mergesort, comparing suffixes with Karp-Rabin prefix hashes.

Binary search over the hashes finds the longest common prefix (LCP) of two suffixes, so a comparison takes
logarithmic time. The result is verified against the raw bytes and rebuilt with another base on a hash collision.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from assayloom.llm.arrays import lengths_to_offsets

MODULUS = 2**31 - 1


class _Suffixes:
    """Suffixes of a byte array, each truncated to its own length and referenced by index."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ) -> None:
        self._data = np.append(data, np.uint8(0))
        self._starts = starts
        self._lengths = lengths
        powers = np.ones(1, np.uint64)
        while len(powers) <= len(data):
            next_powers = powers[: len(data) + 1 - len(powers)] * np.uint64(
                pow(base, len(powers), MODULUS)
            )
            powers = np.append(powers, next_powers % np.uint64(MODULUS))
        self._start_powers = powers[starts]
        powers *= self._data
        # The prefix sums may overflow, but the difference over a single suffix is small enough to stay exact.
        self._prefixes = lengths_to_offsets(powers.view(np.int64)).view(np.uint64)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, assuming no hash collisions."""
        limit = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            lcp = np.where(
                self._hash(left, candidate, right)
                == self._hash(right, candidate, left),
                candidate,
                lcp,
            )
        return lcp

    def next_byte(self, indices: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Return the byte after the first ``shared`` bytes of each suffix, or -1 if the suffix ends there."""
        next_bytes = self._data[self._starts[indices] + shared].astype(np.int16)
        return np.where(shared < self._lengths[indices], next_bytes, -1)

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether ``left`` sorts strictly before ``right`` by content, breaking ties by index."""
        lcp = self.common_extension(left, right)
        left_bytes = self.next_byte(left, lcp)
        right_bytes = self.next_byte(right, lcp)
        return np.where(
            left_bytes == right_bytes, left < right, left_bytes < right_bytes
        )

    def confirms(self, left: np.ndarray, right: np.ndarray, shared: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and has an LCP length of exactly ``shared``."""
        raw = self._data.tobytes()
        spans = zip(
            self._starts[left].tolist(), self._starts[right].tolist(), shared.tolist()
        )
        left_bytes = self.next_byte(left, shared)
        right_bytes = self.next_byte(right, shared)
        return bool(np.all((left_bytes < right_bytes) | (left_bytes < 0))) and all(
            raw[a : a + n] == raw[b : b + n] for a, b, n in spans
        )

    def _hash(
        self, indices: np.ndarray, lengths: np.ndarray, other_indices: np.ndarray
    ) -> np.ndarray:
        """Hash each suffix's prefix, scaled by the other suffix's base power to align offsets without division."""
        starts = self._starts[indices]
        modulus = np.uint64(MODULUS)
        hashes = (self._prefixes[starts + lengths] - self._prefixes[starts]) % modulus
        return hashes * self._start_powers[other_indices] % modulus


def hash_base(attempt: int) -> int:
    """Return a deterministic polynomial hash base for the given attempt."""
    return int(np.random.default_rng(attempt).integers(256, MODULUS))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bucket_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``data[start:start + length]`` within each contiguous bucket.

    Returns the suffix indices in sorted order and the LCP array: the number of leading bytes each suffix shares
    with its predecessor in the bucket, or -1 for the first. Both are exact.
    """
    bucket_starts = np.repeat(lengths_to_offsets(bucket_sizes)[:-1], bucket_sizes)
    non_first = np.flatnonzero(np.arange(len(starts)) > bucket_starts)
    for attempt in count():
        suffixes = _Suffixes(data, starts, lengths, hash_base(attempt))
        order = _mergesort(
            suffixes, bucket_starts, np.repeat(bucket_sizes, bucket_sizes)
        )
        adjacent_pairs = (order[non_first - 1], order[non_first])
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(*adjacent_pairs)
        if len(np.unique(order)) == len(order) and suffixes.confirms(
            *adjacent_pairs, lcp[non_first]
        ):
            return order, lcp


def _mergesort(
    suffixes: _Suffixes, bucket_starts: np.ndarray, bucket_sizes: np.ndarray
) -> np.ndarray:
    """Run a bottom-up mergesort, vectorized per level, ranking each suffix in its sibling run by binary search."""
    order, width = np.arange(len(bucket_starts)), 1
    while len(positions := np.flatnonzero(bucket_sizes > width)):
        starts = bucket_starts[positions]
        sizes = bucket_sizes[positions]
        run_indices, ranks_in_run = np.divmod(positions - starts, width)
        sibling_starts = starts + np.minimum((run_indices ^ 1) * width, sizes)
        low = sibling_starts.copy()
        high = np.minimum(sibling_starts + width, starts + sizes)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_before = suffixes.precedes(order[middle], order[positions[active]])
            low[active[is_before]], high[active[~is_before]] = (
                middle[is_before] + 1,
                middle[~is_before],
            )
        order[
            starts + (run_indices & ~1) * width + ranks_in_run + low - sibling_starts
        ] = order[positions]
        width *= 2
    return order
