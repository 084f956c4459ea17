"""Test the conditional random field against brute-force enumeration of all tag sequences."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from assayloom.llm.crf import Crf, Features, fit_crf

LENGTHS = np.array([3, 0, 5, 1, 5, 2])


@pytest.fixture(params=range(4))
def case(request):
    rng = np.random.default_rng(request.param)
    weights = np.hstack([rng.normal(size=(3, 6)), np.zeros((3, 1))])
    model = Crf(
        pd.Index(np.arange(6, dtype=np.uint64)), weights, rng.normal(size=(3, 3)) * 2
    )
    return model, Features(
        rng.integers(0, 7, (2, 9)).astype(np.uint64), rng.integers(0, 9, LENGTHS.sum())
    )


def enumerate_taggings(model, features):
    """For each input sequence, yield a dict mapping every possible tag sequence to its probability."""
    for token_types in np.split(features.types, np.cumsum(LENGTHS)[:-1]):
        scores = {
            tags: sum(
                model.weights[tag, features.keys[:, type_id]].sum()
                for tag, type_id in zip(tags, token_types)
            )
            + sum(
                model.transitions[transition]
                for transition in zip((0, *tags), (*tags, 0))
            )
            for tags in product(range(3), repeat=len(token_types))
        }
        normalizer = np.exp(list(scores.values())).sum()
        yield {tags: np.exp(score) / normalizer for tags, score in scores.items()}


def test_viterbi_finds_most_likely_tag_sequence(case):
    expected = [
        tag for probs in enumerate_taggings(*case) for tag in max(probs, key=probs.get)
    ]
    assert case[0].best_tags([case[1]], LENGTHS).tolist() == expected


def test_marginals_match_brute_force(case):
    expected = [
        sum(prob for tags, prob in probs.items() if tags[position] == 1)
        for probs, length in zip(enumerate_taggings(*case), LENGTHS)
        for position in range(length)
    ]
    assert case[0].marginals([case[1]], LENGTHS, 1) == pytest.approx(expected)


def test_training_learns_transition_weights():
    lengths = np.full(20, 6)
    token_types = np.tile([1, 0, 0, 0, 0, 0], 20)
    tags = np.tile([1, 0], 60)
    features = Features(np.array([[10, 11]], np.uint64), token_types)
    assert (
        fit_crf([features], lengths, tags, 2, penalty=0.1)
        .best_tags([features], lengths)
        .tolist()
        == tags.tolist()
    )
