"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_sequence_ids(lengths) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and each element that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)], ends[np.append(gaps, True)]


class PackedSequences:
    """A time-major layout for vectorizing a recurrence across variable-length sequences.

    ``order`` indexes the first element of every sequence, then the second, and so on, always with the
    longest sequence first. Each time step's elements form a contiguous slice, as do their predecessors.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        sorted_indices = np.argsort(-lengths, kind="stable")[
            : np.count_nonzero(lengths)
        ]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
        self.order = lengths_to_offsets(lengths)[sorted_indices][
            concat_ranges(0, batch_sizes)
        ] + lengths_to_sequence_ids(batch_sizes)
        self.step_bounds = lengths_to_offsets(batch_sizes)
        self.firsts = np.arange(len(sorted_indices))
        self.lasts = self.step_bounds[lengths[sorted_indices] - 1] + self.firsts

    def steps(self, backwards: bool = False):
        """Yield ``(previous, current)`` slices for every time step after the first."""
        offsets = self.step_bounds.tolist()
        step_indices = range(1, len(offsets) - 1)
        for step in reversed(step_indices) if backwards else step_indices:
            prev_start, start, end = offsets[step - 1 : step + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Restore packed values to their original sequence order."""
        values = np.empty_like(packed)
        values[self.order] = packed
        return values
