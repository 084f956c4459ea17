"""Tests for subword sampling: segmentation distribution, reproducibility and round-trip decoding."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from assayloom.llm.arrays import lengths_to_offsets, mix64
from assayloom.llm.piece_lattice import sample_pieces
from assayloom.llm.pieces import decode_pieces, encode_pieces
from assayloom.llm.queries import PIECE_MODEL, sampled_pieces, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, random_text


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


def sample_segmentations(vocabulary, texts, alpha):
    utf8_texts = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(utf8_texts), np.uint8)
    offsets = lengths_to_offsets([len(utf8_text) for utf8_text in utf8_texts])
    ids, id_offsets = sample_pieces(
        vocabulary, data, offsets, mix64(np.arange(len(texts), dtype=np.uint64)), alpha
    )
    return [tuple(piece_ids.tolist()) for piece_ids in np.split(ids, id_offsets[1:-1])]


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:length]):
            yield from (
                (piece_id, *suffix_ids)
                for suffix_ids in enumerate_segmentations(processor, text[length:])
            )


@pytest.mark.parametrize("alpha", [0, 0.15, 1])
def test_samples_follow_exact_distribution(vocabulary, library, alpha):
    weights = {
        ids: math.exp(alpha * vocabulary.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations(library, "▁thé▁on")
    }
    sample_counts = Counter(
        sample_segmentations(vocabulary, [" thé on"] * 50_000, alpha)
    )
    assert len(weights) > 10 and set(sample_counts) <= set(weights)
    for ids, weight in weights.items():
        expected = 50_000 * weight / sum(weights.values())
        assert abs(sample_counts[ids] - expected) < 5 * math.sqrt(expected) + 2


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n\rab<0x41>s"), min_size=1, max_size=4))
def test_segmentation_is_lossless_for_any_text(vocabulary, texts):
    for text, ids in zip(
        texts, sample_segmentations(vocabulary, texts, 0.1), strict=True
    ):
        assert (
            b"".join(
                vocabulary.spellings[piece_id].as_py() for piece_id in ids
            ).decode()
            == text
        )


def test_round_trip_matches_input_and_sentencepiece(
    spark, vocabulary, library, sample, sample_texts
):
    encoded = sampled_pieces(spark, sample)
    rows = collect_by_id(
        decode_pieces(encoded, vocabulary), "decoded", "piece_ids", "lossless"
    )
    assert (
        [decoded for decoded, *_ in rows]
        == [library.decode(ids) for _, ids, _ in rows]
        == sample_texts
    )
    assert all(lossless for *_, lossless in rows)
    decoded_edge_cases = decode_pieces(
        encode_pieces(documents(spark, EDGE_CASE_TEXTS), vocabulary), vocabulary
    )
    assert collect_by_id(decoded_edge_cases, "decoded") == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_sampling_depends_only_on_seed_and_doc_id(spark, vocabulary):
    docs = documents(
        spark, [random_text(1, 200)] * 2 + [random_text(seed, 50) for seed in range(20)]
    )
    baseline = collect_by_id(encode_pieces(docs, vocabulary), "piece_ids")
    assert baseline[1::2] == collect_by_id(
        encode_pieces(docs.filter("doc_id % 2 = 1").repartition(7), vocabulary),
        "piece_ids",
    )
    assert (
        baseline[1]
        != baseline[0]
        != collect_by_id(encode_pieces(docs, vocabulary, seed=1), "piece_ids")[0]
    )


def test_decodes_edge_case_id_lists(spark, vocabulary, library):
    id_lists = [
        None,
        [],
        [1, None, library.piece_to_id("▁a"), 2],
        [library.piece_to_id("<0xFF>")],
    ]
    encoded = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, piece_ids array<int>"
    ).coalesce(1)
    assert collect_by_id(decode_pieces(encoded, vocabulary), "decoded") == [
        "",
        "",
        "a",
        "�",
    ]
