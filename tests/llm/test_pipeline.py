"""Tests for each stage of the corpus pipeline. The insult and the email address are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from assayloom.llm.pieces import decode_pieces
from assayloom.sources.scratch import stage
from tests.llm.corpus import collect_by_id, documents, replace_words, random_text

ITEM = random_text(900, 30)
LONG = random_text(901, 100_000)
TOXIC_DOCS = {
    doc_id: f"{random_text(doc_id, 30)} snorkwit {random_text(doc_id + 50, 9)} snorkwit"
    for doc_id in range(20)
}
CLEAN_DOCS = {doc_id: random_text(doc_id, 60) for doc_id in range(100, 200)} | {
    200: None,
    201: "",
    202: LONG,
    None: "no id",
}
NEAR_DUPLICATE_DOCS = {
    300: CLEAN_DOCS[100].upper().replace("É", "é").replace("Ü", "ü"),
    301: replace_words(LONG, 1, 20),
}
LEAK = {400: f"{random_text(400, 40)} {ITEM} {random_text(401, 40)}"}
PRIVATE = {500: "write to ann@example.org soon"}
CONFLICTING_COLUMNS = (
    "toxicity",
    "helper",
    "matches",
    "contaminated",
    "pii",
    "redacted",
    "original",
    "piece_ids",
)


@pytest.fixture
def corpus(spark):
    rows = [
        *(TOXIC_DOCS | CLEAN_DOCS | NEAR_DUPLICATE_DOCS | LEAK | PRIVATE).items(),
        (101, CLEAN_DOCS[101]),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in TOXIC_DOCS | CLEAN_DOCS
        if doc_id != 202
    ]
    return {
        "documents": docs.withColumns(
            {"n_chars": F.length("text").cast("long")}
            | {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }


def test_each_stage_drops_only_expected_documents(spark, corpus, vocabulary):
    docs, remaining_ids = corpus["documents"], set(
        TOXIC_DOCS | CLEAN_DOCS | NEAR_DUPLICATE_DOCS | LEAK | PRIVATE
    )
    for (stage_name, transform), dropped_docs in zip(
        corpus_pipeline.STAGES, [TOXIC_DOCS, NEAR_DUPLICATE_DOCS, LEAK, {}]
    ):
        docs, remaining_ids = stage(
            transform(spark, docs, corpus)
        ), remaining_ids - set(dropped_docs)
        assert docs.dtypes == corpus["documents"].dtypes, stage_name
        assert set(collect_by_id(docs, "doc_id", *CONFLICTING_COLUMNS)) == {
            (doc_id, *CONFLICTING_COLUMNS) for doc_id in remaining_ids
        }, stage_name
    assert docs.filter("n_chars != length(text)").isEmpty()

    decoded = collect_by_id(
        decode_pieces(corpus_pipeline.encode(spark, docs, corpus), vocabulary),
        "doc_id",
        "decoded",
    )
    assert len(decoded) == len(remaining_ids)
    assert dict(decoded) == {
        doc_id: text or "" for doc_id, text in CLEAN_DOCS.items()
    } | {500: "write to [EMAIL] soon"}


def test_handles_empty_input(spark, corpus):
    result = corpus_pipeline.run(
        spark, {name: df.limit(0) for name, df in corpus.items()}
    )
    assert (
        result.columns == ["doc_id", "piece_ids", "lossless"] and result.collect() == []
    )
