"""Test benchmark contamination detection against a brute-force sliding window search."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assayloom.llm import decontamination
from assayloom.llm.decontamination import MatchConfig, find_benchmark_items
from assayloom.llm.queries import contamination_report
from assayloom.llm.simhash import HammingIndex, WindowHasher
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    random_text,
)

ITEMS = [
    random_text(1000 + item_id, num_words)
    for item_id, num_words in enumerate([5, 14, 30, 30, 60, 90, 120])
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{random_text(n, n % 4 * 20)} {replace_words(ITEMS[n % 7], n, n % 3)} {random_text(n + 100, n % 5 * 9)}"
        for n in range(63)
    ),
    *(
        f"“{ITEMS[2].upper().replace(' ', ', ')}”",
        f"{ITEMS[1]} {ITEMS[3]} {ITEMS[1]}",
        ITEMS[4][:200],
        ITEMS[4][200:],
    ),
]


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def bag(words):
    ngram_counts = Counter(zip(*(words[offset:] for offset in range(5))))
    return Counter(
        {
            ngram: count * len("".join(ngram).encode())
            for ngram, count in ngram_counts.items()
        }
    )


def reference_matches(text):
    words = words_of(text)
    for item_id, item in enumerate(map(words_of, ITEMS)):
        windows = [
            bag(words[start : start + len(item)])
            for start in range(max(len(words) - len(item), 0) + 1)
        ]
        scores = [
            (window & bag(item)).total() / (window | bag(item)).total()
            for window in windows
        ]
        if max(scores, default=0) >= 0.8:
            yield item_id, scores.index(max(scores)), min(len(item), len(words)), max(
                scores
            )


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        [*enumerate(ITEMS), (0, ITEMS[0]), (8, None), (9, "x"), (None, "")],
        "item_id long, text string",
    )


@pytest.mark.parametrize(("radius", "blocks"), [(0, 2), (3, 4), (9, 4), (15, 8)])
def test_hamming_index_matches_brute_force_radius_search(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64).repeat(2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, radius + n % 2, replace=False))
        for n in range(400)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex(fingerprints, radius, blocks).neighbours(queries), expected
    )


def test_fingerprint_is_weighted_bitwise_majority_of_window():
    hasher = WindowHasher(
        np.array([0b1111, 0b0011, 0b0101, 0b1100], np.uint64), np.array([9, 2, 2, 3])
    )
    assert hasher.fingerprints(np.array([0, 1, 1]), np.array([2, 4, 3])).tolist() == [
        0b1111,
        0b0101,
        0b0001,
    ]


def test_max_radius_finds_all_similar_windows(spark, benchmark):
    expected = [list(reference_matches(text)) for text in TEXTS]
    assert sum(0.8 <= match[-1] < 1 for matches in expected for match in matches) > 5
    for index_bytes in (10**6, 900):
        result_df = find_benchmark_items(
            documents(spark, TEXTS),
            benchmark,
            MatchConfig(radius=64, blocks=32),
            index_bytes,
        )
        assert collect_by_id(result_df, "matches") == expected


def test_text_shorter_than_item_is_compared_as_single_window(spark, benchmark):
    trim_counts = [
        (head, tail) for head in (0, 1, 7) for tail in (0, 1, 2, 5, 11, 20, 25)
    ]
    truncated = [
        " ".join(words[head : -tail or None])
        for words in map(str.split, ITEMS)
        for head, tail in trim_counts
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *truncated,
        replace_words(" ".join(ITEMS[6].split()[2:]), 1, 1),
    ]
    docs = documents(spark, texts)
    expected = [list(reference_matches(text)) for text in texts]
    assert sum(match[-1] < 1 for matches in expected for match in matches) > 50
    assert (
        collect_by_id(
            find_benchmark_items(docs, benchmark, MatchConfig(radius=64, blocks=32)),
            "matches",
        )
        == expected
    )
    missing_last_word_df = documents(
        spark, [" ".join(item.split()[:-1]) for item in ITEMS[1:]]
    )
    assert all(
        collect_by_id(
            find_benchmark_items(missing_last_word_df, benchmark), "contaminated"
        )
    )


def test_sharded_benchmark_writes_no_text_and_preserves_edge_case_rows(
    spark, as_if_large, benchmark, monkeypatch
):
    written_columns = []
    original_settle = decontamination.settle
    monkeypatch.setattr(
        decontamination,
        "settle",
        lambda df: written_columns.extend(df.columns) or original_settle(df),
    )
    docs = documents(spark, [None, "", *[" ".join(ITEMS)] * 3], [1, 2, 3, 3, None])
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("digest", "found", "matches")}
    )
    result_df = find_benchmark_items(docs, benchmark, index_bytes=900).withColumn(
        "ids", F.col("matches.item_id")
    )
    all_ids = list(range(len(ITEMS)))
    assert collect_by_id(result_df, "ids", "digest", "found") == [
        (ids, "digest", "found") for ids in (all_ids, [], [], all_ids, all_ids)
    ]
    assert written_columns and "text" not in written_columns


def test_default_radius_flags_all_exact_and_most_fuzzy_matches(spark, benchmark):
    best_scores = [
        max((match[-1] for match in reference_matches(text)), default=0)
        for text in TEXTS
    ]
    flagged = collect_by_id(
        find_benchmark_items(documents(spark, TEXTS), benchmark), "contaminated"
    )
    assert all(
        flag == bool(score)
        for score, flag in zip(best_scores, flagged)
        if score in (0, 1)
    )
    assert (
        np.mean([flag for score, flag in zip(best_scores, flagged) if 0 < score < 1])
        >= 0.9
    )


def test_finds_item_after_many_partial_matches(spark, benchmark):
    text = f"{ITEMS[6][:300]} gap " * 300 + ITEMS[2]
    assert [
        match.item_id
        for match in collect_by_id(
            find_benchmark_items(documents(spark, [text]), benchmark), "matches"
        )[0]
    ] == [2]


def test_contamination_report_identifies_exact_matches_in_sample(
    spark, sample, sample_texts
):
    items = [
        " ".join(words_of(text))
        for text in pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    ]
    has_exact_match = [
        any(f" {item} " in f" {text} " for item in items)
        for text in map(" ".join, map(words_of, sample_texts))
    ]
    assert any(has_exact_match)
    assert [
        score == 1
        for score in collect_by_id(contamination_report(spark, sample), "similarity")
    ] == has_exact_match
