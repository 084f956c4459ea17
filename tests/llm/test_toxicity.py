"""Tests for toxicity model training and scoring. All insults are synthetic."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from assayloom.llm.queries import is_held_out, toxicity_report
from assayloom.llm.toxicity import (
    score_toxicity,
    train_from_documents,
    train_from_spans,
)
from tests.llm.corpus import collect_by_id, documents, replace_words, random_text

LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed):
    rng = random.Random(seed)
    words = random_text(seed, 80).split(" ")
    for position in rng.sample(range(len(words)), 3):
        words[position] = rng.choice(["grublet", "grublets", "grubleted", "snorkwit"])
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    duplicated_text = "quillon " + insulting(0)
    toxic_texts = [
        *map(insulting, range(40)),
        *(replace_words(duplicated_text, seed, 1) for seed in range(60)),
    ]
    texts = [
        *toxic_texts,
        *(random_text(seed, 80) for seed in range(100, 250)),
        None,
        "unlabelled",
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts) - 1)
    ] + [(0, 1), (None, 1), (251, None)]
    return train_from_documents(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_spans_use_code_point_offsets_and_model_generalizes_from_stems(spark, model):
    texts = [
        "İé😀 you SNORKWIT, and\n“snorkwit”",
        "the grublety and the grubletish ones",
    ]
    for text, (score, spans) in zip(
        texts,
        collect_by_id(
            score_toxicity(documents(spark, texts), model), "toxicity", "toxic_spans"
        ),
    ):
        assert score > 0.5
        assert [text[start:end].lower()[:4] for start, end, _ in spans] in (
            ["snor"] * 2,
            ["grub"] * 2,
        )


def test_long_texts_and_spuriously_correlated_words_are_not_flagged(spark, model):
    scored = score_toxicity(
        documents(spark, [random_text(7, 100_000), "quillon " * 5]), model
    )
    assert all(
        score < 0.05 and not spans
        for score, spans in collect_by_id(scored, "toxicity", "toxic_spans")
    )


def test_learns_multiword_spans_from_labeled_tokens(spark):
    rows = [
        (
            f"{random_text(seed, 5)} mud face {random_text(-seed, 5)}",
            [(len(random_text(seed, 5)) + 1, len(random_text(seed, 5)) + 9)],
        )
        for seed in range(30)
    ]
    rows += [
        (f"{random_text(seed, 5)} face {random_text(seed + 1, 3)} mud", None)
        for seed in range(30)
    ] + [(None, [None, (None, 2)])]
    model = train_from_spans(
        spark.createDataFrame(
            rows, "text string, spans array<struct<start int, end int>>"
        )
    )
    spans = collect_by_id(
        score_toxicity(documents(spark, ["oh mud face you", "face the mud"]), model),
        "toxic_spans",
    )
    assert [[span[:2] for span in doc_spans] for doc_spans in spans] == [[(3, 11)], []]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_empty_or_single_class_labels_yield_zero_scores(spark, labels):
    docs = documents(spark, [random_text(1, 20), random_text(2, 20)])
    assert collect_by_id(
        score_toxicity(
            docs,
            train_from_documents(docs, spark.createDataFrame(labels, LABELS_SCHEMA)),
        ),
        "toxicity",
    ) == [0, 0]


def test_held_out_accuracy_without_label_leakage(spark, sample, sample_labels):
    report = toxicity_report(spark, sample).toPandas()
    assert report.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in report.doc_id
    ]
    assert (
        report.score.between(0, 1).all()
        and (report.predicted == (report.score >= 0.3)).all()
    )
    held_out = report[report.held_out].merge(sample_labels)
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.85
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.05

    docs, labels = (
        spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_report = toxicity_report(
        spark, {"documents": docs.repartition(5), "labels": flipped_labels}
    )
    assert collect_by_id(flipped_report, "score") == pytest.approx(
        report.sort_values("doc_id").score.tolist(), abs=1e-8
    )
