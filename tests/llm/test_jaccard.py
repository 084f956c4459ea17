"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from assayloom.llm import jaccard
from assayloom.llm.queries import near_duplicate_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    get_physical_plan,
    random_text,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_links(shingle_sets, threshold):
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    return [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        >= threshold
    ]


def reference_groups(texts, width=5, threshold=Fraction(4, 5)):
    shingle_sets, groups = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in reference_links(shingle_sets, threshold):
        low, high = sorted((groups[a], groups[b]))
        groups = (
            [low if group == high else group for group in groups]
            if low != high
            else groups
        )
    return [
        (len(shingle_set), group) for shingle_set, group in zip(shingle_sets, groups)
    ]


def make_overlapping_texts():
    words = random_text(1, 400).split()
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "X",
            "a b",
            "A\tB",
            "a b c",
            "É",
            "é",
            "p q r s t u v w",
            "p q r s t u v w x",
            "p q r s t u v w x y z",
        ),
        *(" ".join(words[start : start + 104]) for start in range(0, 120, 11)),
        *(" ".join(words[250:end]) for end in (333, 334, 354)),
        *(replace_words(random_text(2, 150), seed, seed % 6) for seed in range(60)),
        *(
            f"{random_text(3, 100)} {random_text(seed, seed % 20)}"
            for seed in range(10, 50)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(60)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (3, "0.5"), (1, "1")])
def test_groups_match_all_pairs_reference(spark, as_if_large, width, threshold):
    groups = jaccard.near_duplicate_groups(
        documents(spark, make_overlapping_texts()), width, float(threshold)
    )
    assert collect_by_id(groups, "n_shingles", "component_id") == reference_groups(
        make_overlapping_texts(), width, Fraction(threshold)
    )


def test_join_finds_all_links_between_distinct_shingle_sets(spark):
    shingle_sets = [shingles(text, 5) for text in make_overlapping_texts()]
    members, links = join_result = jaccard.jaccard_join(
        documents(spark, make_overlapping_texts())
    )
    representatives = [
        shingle_sets.index(shingle_set) if shingle_set else None
        for shingle_set in shingle_sets
    ]
    assert collect_by_id(members, "representative") == representatives
    expected = [
        (a, b)
        for a, b in reference_links(shingle_sets, Fraction(4, 5))
        if (representatives[a], representatives[b]) == (a, b)
    ]
    assert sorted(links.collect()) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in expected
    ]
    degrees = Counter(
        doc_id
        for link in reference_links(shingle_sets, Fraction(4, 5))
        for doc_id in link
    )
    assert collect_by_id(jaccard.count_links(join_result), "n_links") == [
        degrees[doc_id] for doc_id in range(len(shingle_sets))
    ]


def make_extended_texts():
    """Build original texts, each followed by 3 to 7 copies with 12 to 25% unique text appended.

    The copies of the last original fall just below the similarity threshold.
    """
    texts = []
    for family, (n_copies, n_added_words) in enumerate(
        [(3, 180), (4, 100), (5, 140), (6, 164), (7, 205), (3, 206)]
    ):
        original = random_text(family, 824)
        texts += [
            original,
            *(
                f"{original} {random_text(100 + 10 * family + i, n_added_words)}"
                for i in range(n_copies)
            ),
        ]
    return texts


def test_links_original_to_extended_copies(spark):
    texts = make_extended_texts()
    docs = documents(spark, texts)
    expected = reference_links([shingles(text, 5) for text in texts], Fraction(4, 5))
    assert (
        sorted(jaccard.jaccard_join(docs).links.select("doc_a", "doc_b").collect())
        == expected
    )
    assert collect_by_id(
        jaccard.near_duplicate_groups(docs), "n_shingles", "component_id"
    ) == reference_groups(texts)


def edited_family(seed):
    """Generate 16 to 61 texts, where each text after the first is an edited copy of an earlier one."""
    rng = random.Random(seed)
    texts = [random_text(seed, 300)]
    for _ in range(rng.randint(15, 60)):
        texts.append(replace_words(rng.choice(texts), rng.random(), rng.randint(1, 6)))
    return texts


def test_groups_transitive_near_duplicates(spark):
    texts, expected = [], []
    for family in map(edited_family, range(40)):
        expected += [
            (n_shingles, len(texts) + group)
            for n_shingles, group in reference_groups(family)
        ]
        texts += family
    assert (
        collect_by_id(
            jaccard.near_duplicate_groups(documents(spark, texts)),
            "n_shingles",
            "component_id",
        )
        == expected
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs passed to each `_verify` call."""
    pair_counts, original_verify = [], jaccard._verify
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    return pair_counts


def test_candidate_pair_count_is_linear_in_cluster_size(spark, verified):
    texts = [replace_words(random_text(1, 200), seed, seed % 3) for seed in range(900)]
    assert set(
        collect_by_id(
            jaccard.near_duplicate_groups(documents(spark, texts)), "component_id"
        )
    ) == {0}
    assert sum(verified) < len(texts)


def test_candidate_pair_count_stays_linear_with_excerpts_and_second_version(
    spark, verified
):
    words = random_text(1, 200).split()
    versions = " ".join(words), " ".join(words[:160] + random_text(2, 40).split())
    excerpts = [" ".join(words[start : start + 40]) for start in range(0, 161, 20)]
    texts = [
        *(replace_words(versions[seed % 8 == 0], seed, 1) for seed in range(400)),
        *excerpts,
    ]
    groups = jaccard.near_duplicate_groups(documents(spark, texts))
    assert collect_by_id(groups, "n_shingles", "component_id") == reference_groups(
        texts
    )
    assert sum(verified) < 3 * len(texts)


def test_handles_edge_case_ids_conflicting_columns_and_long_texts(spark):
    long_text = random_text(1, 200_000)
    short_text = random_text(2, 50)
    texts = [
        long_text,
        replace_words(long_text, 1, 500),
        short_text,
        short_text,
        short_text,
        "same id",
        None,
        None,
    ]
    ids = [9, 4, 7, 7, None, 7, 1, 2]
    docs = documents(spark, texts, ids).withColumns(
        {name: F.lit(name) for name in ("helper", "size", "component_id")}
    )
    groups = jaccard.near_duplicate_groups(docs)
    assert collect_by_id(groups, "component_id") == [None, 1, 2, 4, 7, 7, 7, 4]
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_by_id(
        deduplicated, "doc_id", "helper"
    ) == [(doc_id, "helper") for doc_id in (None, 1, 2, 4, 7)]


def test_hot_key_is_deduplicated_before_shuffle(spark, as_if_large):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    docs = documents(
        spark,
        [text] * 600 + [replace_words(text, 1, 1), other_text],
        [3] * 300 + [5] * 300 + [8, 9],
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert collect_by_id(deduplicated, "doc_id", "text") == [(3, text), (9, other_text)]
    _, partial_limit, upstream_plan = get_physical_plan(deduplicated).partition(
        "row_number(), 1, Partial"
    )
    assert partial_limit and "Exchange" not in upstream_plan.partition("Scan")[0]


def test_handles_empty_input(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_reference_on_sample(spark, sample, sample_texts):
    assert collect_by_id(
        near_duplicate_report(spark, sample), "n_shingles", "component_id"
    ) == reference_groups(sample_texts)
