"""Tests for suffix sorting and substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from assayloom.llm import repeats, stretches, suffix_sort
from assayloom.llm.queries import repeat_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    random_text,
)


def reference_remove_repeats(texts, length):
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                repeat_mask[start : start + length] = b"x" * length
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)], bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


@pytest.mark.parametrize("first_base", [1, 911])
def test_suffix_sort_is_exact_despite_hash_collisions(monkeypatch, first_base):
    attempts = []
    original_hash_base = suffix_sort.hash_base
    # With a base of 1, all anagrams collide.
    monkeypatch.setattr(
        suffix_sort,
        "hash_base",
        lambda attempt: attempts.append(attempt)
        or (original_hash_base(attempt) if attempt else first_base),
    )
    rng = np.random.default_rng(0)
    data = rng.integers(0, 2, 600, np.uint8)
    starts = rng.integers(0, 500, 301)
    lengths = rng.integers(0, 100, 301)
    order, lcp_lengths = suffix_sort.sort_suffixes(
        data, starts, lengths, np.array([200, 1, 100])
    )
    suffixes = [
        data[start : start + length].tobytes() for start, length in zip(starts, lengths)
    ]
    for bucket in (slice(0, 200), slice(200, 201), slice(201, 301)):
        expected = sorted(suffixes[bucket])
        assert [suffixes[index] for index in order[bucket]] == expected
        assert lcp_lengths[bucket].tolist() == [
            -1,
            *(len(commonprefix(pair)) for pair in zip(expected, expected[1:])),
        ]
    assert len(attempts) == (2 if first_base == 1 else 1)


@pytest.mark.parametrize("length", [1, 13, 400])
def test_remove_repeats_matches_reference(spark, length):
    rng = random.Random(length)
    passage = random_text(1, 300)
    ascii_text = random_text(2, 200).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("ab", k=300)) for _ in range(12)),
        *(
            f"{random_text(seed, 90)} {passage[seed * 9 : 900 + seed * 7]} {random_text(-seed - 50, 70)}"
            for seed in range(3, 12)
        ),
        *(
            f"1{ascii_text[:399]}2",
            f"3{ascii_text[:399]}4",
            f"5{ascii_text[400:800]}6",
            f"7{ascii_text[400:800]}8",
        ),
        *(passage[-500:-250], passage[-250:], passage[-500:]),
        *("z" * 400, "y" * 401, "é" * 700, "wxv" * 30_000, random_text(60, 99) * 2),
    ]
    result = repeats.remove_repeats(documents(spark, texts), length)
    assert collect_by_id(result, "removed", "kept") == list(
        reference_remove_repeats(texts, length)
    )


def test_splitting_oversized_buckets_preserves_result(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(repeats, "MAX_BUCKET_LIMIT", 3)
    monkeypatch.setattr(repeats, "_SORTED_AT_ONCE", 10)
    monkeypatch.setattr(stretches, "_REMEMBERED_STRETCHES", 40)
    calls = []
    find_oversized_buckets = repeats._crowded_buckets
    monkeypatch.setattr(
        repeats,
        "_crowded_buckets",
        lambda df: calls.append(1) or find_oversized_buckets(df),
    )
    texts = [
        f"{random_text(seed, 80)} {random_text(0, 60 + seed % 3 * 10)} {random_text(100 + seed, 80)}"
        for seed in range(1, 40)
    ]
    texts += [
        replace_words(random_text(500, 200), seed, seed % 3) for seed in range(40)
    ]
    assert collect_by_id(
        repeats.remove_repeats(documents(spark, texts)), "removed", "kept"
    ) == list(reference_remove_repeats(texts, 400))
    assert len(calls) == 3


def test_distinguishes_rows_with_duplicate_or_null_ids(spark):
    duplicate_text, unique_text, null_id_text = (
        random_text(seed, 100) for seed in range(3)
    )
    result = repeats.remove_repeats(
        documents(
            spark,
            [
                duplicate_text,
                duplicate_text,
                unique_text,
                null_id_text,
                null_id_text + "!",
            ],
            [1, 1, 1, None, None],
        )
    )
    assert sorted(bytes(row.kept) for row in result.collect()) == [
        b"",
        b"",
        b"",
        b"!",
        unique_text.encode(),
    ]


def test_report_matches_reference_on_sample(spark, sample, sample_texts):
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            sample_texts, reference_remove_repeats(sample_texts, 400)
        )
    ]
    assert (
        collect_by_id(
            repeat_report(spark, sample),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
