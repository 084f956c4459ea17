"""Per-task logic for ``repeats``: split texts into segments and find repeated substrings among them.

Every minimum-length window has an *anchor*, the start of its k-gram with the smallest hash (winnowing;
Schleimer et al., 2003). Identical windows have the same anchor offset, so only suffixes at anchors need sorting.
A *segment* is a run of windows with the same anchor. Its *bucket* is a hash of bytes common to all those windows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence, Set
from typing import NamedTuple

import numpy as np
import xxhash

from assayloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    merge_spans,
    run_start_mask,
)
from assayloom.llm.suffix_sort import sort_suffixes
from assayloom.llm.texts import TextBlock

_WINDOW_BATCH_SIZE = 1 << 16
_REMEMBERED_STRETCHES = 50_000
_LOW_32_MASK = np.uint64(2**32 - 1)


class Segment(NamedTuple):
    """A slice of the text keyed by ``id`` and ``hash``, from byte ``start``, ``lead`` bytes before the anchor."""

    id: int
    hash: int
    start: int
    lead: int
    bucket: int
    content: bytes


class AnchorSegmenter:
    """Finds and splits the segments for windows of ``length`` bytes."""

    def __init__(self, length: int) -> None:
        self.length = length
        self._core = math.ceil(length / 4)
        self._leads = length - self._core + 1
        self._powers = np.cumprod(np.full(_WINDOW_BATCH_SIZE + length, GOLDEN_GAMMA))
        self._inverses = (
            np.cumprod(
                np.full(
                    _WINDOW_BATCH_SIZE + length,
                    pow(int(GOLDEN_GAMMA), -1, 2**64),
                    np.uint64,
                )
            )
            * GOLDEN_GAMMA
        )

    def stretches(self, block: TextBlock) -> np.ndarray:
        """Return segments as five rows: ``start``, ``end``, ``anchor`` (block offsets), ``bucket`` and content hash."""
        is_valid_start = np.ones(len(block.data), bool)
        for start, end in zip(block.bounds.tolist(), block.bounds[1:].tolist()):
            is_valid_start[max(start, end - self.length) : end] = False
        segment_batches = [np.zeros((5, 0), np.int64)]
        for offset in range(0, len(block.data) - self.length, _WINDOW_BATCH_SIZE):
            segment_batches.append(
                self._winnow(
                    block.data[offset : offset + _WINDOW_BATCH_SIZE + self.length - 1],
                    is_valid_start[offset:],
                )
            )
            segment_batches[-1][:3] += offset
        return np.hstack(segment_batches)

    def split(
        self,
        segment: Segment,
        crowded: Set[int],
        deduplicator: SegmentDeduplicator,
        depth: int = 0,
    ) -> Iterator[Segment]:
        """Drop duplicates and recursively split segments in hot (``crowded``) buckets, down to single windows.

        Shorter runs of windows share more bytes, so subsegments hash to finer-grained buckets. Split points are
        relative to the anchor, so identical windows still land in the same bucket.
        """
        if deduplicator.is_copy(segment):
            return
        if depth == 2 or segment.bucket not in crowded:
            yield segment
            return
        width = 1 if depth else math.isqrt(self._leads)
        lead, content = segment.lead, segment.content
        min_lead = lead - (len(content) - self.length)
        for low in range(min_lead - min_lead % width, lead + 1, width):
            high = min(low + width, self._leads) - 1
            common_bytes = content[lead - low : lead - high + self.length]
            bucket = (
                xxhash.xxh3_64_intdigest(
                    common_bytes, seed=(segment.bucket + low) % 2**64
                )
                >> 1
            )
            offset = max(lead - high, 0)
            sub_content = content[offset : lead - low + self.length]
            subsegment = Segment(
                segment.id,
                segment.hash,
                segment.start + offset,
                lead - offset,
                bucket,
                sub_content,
            )
            yield from self.split(subsegment, crowded, deduplicator, depth + 1)

    def _winnow(self, data: np.ndarray, is_valid_start: np.ndarray) -> np.ndarray:
        """Segment one batch of windows by winnowing. Hash collisions only add extra segments to a bucket."""
        prefix_sums = lengths_to_offsets(
            (data * self._powers[: len(data)]).view(np.int64)
        ).view(np.uint64)
        kgram_hashes = (
            prefix_sums[self._core :] - prefix_sums[: -self._core]
        ) * self._inverses[: len(prefix_sums) - self._core]
        rolling_min = kgram_hashes & ~_LOW_32_MASK | np.arange(
            len(kgram_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self._leads - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        anchors = np.where(
            is_valid_start[: len(rolling_min)],
            (rolling_min & _LOW_32_MASK).view(np.int64),
            -1,
        )
        run_offsets = np.flatnonzero(np.append(run_start_mask(anchors), True))
        valid_runs = np.flatnonzero(anchors[run_offsets[:-1]] >= 0)
        starts = run_offsets[valid_runs]
        ends = run_offsets[valid_runs + 1] - 1 + self.length
        content_hashes = (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[
            starts
        ]
        return np.array(
            [
                starts,
                ends,
                anchors[starts],
                kgram_hashes[anchors[starts]].view(np.int64),
                content_hashes.view(np.int64),
            ]
        )


class SegmentDeduplicator:
    """Deduplicates identical segments and collects the spans that are known to be repeated.

    The cache size is bounded. A duplicate of an evicted segment passes through and is detected downstream.
    """

    def __init__(self) -> None:
        self._first: dict[tuple[int, bytes], Segment | None] = {}
        self._spans = defaultdict(list)

    def is_copy(self, segment: Segment) -> bool:
        """Return whether an identical segment was already seen, and if so record both as fully repeated."""
        if len(self._first) > _REMEMBERED_STRETCHES:
            self._first.clear()
        key = segment.bucket, segment.content
        first_seen = self._first.setdefault(key, segment)
        if first_seen is not segment:
            for occurrence in filter(None, (first_seen, segment)):
                self.note(occurrence, 0, len(occurrence.content))
            self._first[key] = None
        return first_seen is not segment

    def note(self, segment: Segment, start: int, end: int) -> None:
        """Record the byte range ``[start, end)`` of a segment as repeated."""
        self._spans[segment.id, segment.hash].append(
            (segment.start + start, segment.start + end)
        )

    def take_spans(self) -> list[dict]:
        """Return and clear the recorded spans, merged per text."""
        spans_by_text, self._spans = self._spans, defaultdict(list)
        return [
            {"id": text_key[0], "hash": text_key[1], "start": start, "end": end}
            for text_key, spans in spans_by_text.items()
            for start, end in zip(*merge_spans(*np.array(spans).T))
        ]


def find_repeated_ranges(
    segments: Sequence[Segment], length: int
) -> Iterable[tuple[Segment, int, int]]:
    """Return the byte range covered by each segment's repeated windows. Segments must be grouped by bucket.

    A forward suffix array sorts the bytes after the anchors, and a reverse one sorts the bytes before them. A
    window with ``lead`` bytes before its anchor is then keyed exactly by two group ids: the run of entries sharing
    ``lead`` bytes in the reverse array, and the run sharing the remaining bytes in the forward array. A key that
    occurs more than once is a repeat.
    """
    data = np.frombuffer(b"".join(segment.content for segment in segments), np.uint8)
    sizes, leads, buckets = (
        np.array([(len(s.content), s.lead, s.bucket) for s in segments], np.int64)
        .reshape(-1, 3)
        .T
    )
    bucket_sizes = np.diff(np.flatnonzero(np.append(run_start_mask(buckets), True)))
    anchors = lengths_to_offsets(sizes)[:-1] + leads
    forward_order, forward_lcp = sort_suffixes(
        data, anchors, sizes - leads, bucket_sizes
    )
    reverse_order, reverse_lcp = sort_suffixes(
        data[::-1], len(data) - anchors, leads, bucket_sizes
    )

    # From here on, segments are indexed in forward suffix array order.
    reverse_rank = np.argsort(reverse_order)[forward_order]
    max_forward_lcp = np.maximum(forward_lcp, np.append(forward_lcp[1:], -1))
    max_reverse_lcp = np.maximum(reverse_lcp, np.append(reverse_lcp[1:], -1))[
        reverse_rank
    ]
    min_leads = np.full(len(forward_order), length)
    max_leads = np.full(len(forward_order), -1)
    for lead in range(
        max(length - max_forward_lcp.max(initial=0), 0),
        max_reverse_lcp.max(initial=-1) + 1,
    ):
        candidates = np.flatnonzero(
            (max_forward_lcp >= length - lead) & (max_reverse_lcp >= lead)
        )
        forward_groups = np.cumsum(forward_lcp < length - lead)
        reverse_groups = np.cumsum(reverse_lcp < lead)
        window_keys = (
            forward_groups[candidates] << 32 | reverse_groups[reverse_rank[candidates]]
        )
        _, key_indices, key_counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        repeated = candidates[key_counts[key_indices] > 1]
        min_leads[repeated], max_leads[repeated] = (
            np.minimum(min_leads[repeated], lead),
            lead,
        )
    # Every window in a segment contains the anchor, so the repeated windows form one contiguous span.
    matched = np.flatnonzero(max_leads >= 0)
    segment_indices = forward_order[matched]
    starts = leads[segment_indices] - max_leads[matched]
    ends = leads[segment_indices] - min_leads[matched] + length
    return zip((segments[index] for index in segment_indices), starts, ends)
