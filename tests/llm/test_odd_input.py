"""Contract tests for operators that add columns: nulls, duplicates, long texts, empty input and name collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayloom.llm.decontamination import find_benchmark_items
from assayloom.llm.licenses import scan_licenses
from assayloom.llm.pieces import encode_pieces
from assayloom.llm.pii import find_personal_data
from assayloom.llm.quality import apply_quality_rules
from assayloom.llm.repeats import remove_repeats
from assayloom.llm.toxicity import score_toxicity, train_from_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_physical_plan, random_text

# Maps each operator's main output column to its expected value for null text.
EXPECTED_FOR_NULL = {
    "pii": [],
    "piece_ids": [],
    "n_words": 0,
    "removed": [],
    "contaminated": False,
    "toxicity": 0.0,
    "licenses": [],
}
INTERNAL_COLUMN_NAMES = [
    "record",
    "Record_",
    "key",
    "spans",
    "found",
    "id",
    "hash",
    "a.b",
]


@pytest.fixture(params=EXPECTED_FOR_NULL)
def operator(request, spark, tagger, vocabulary):
    benchmark = spark.createDataFrame(
        [(1, random_text(99, 30)), (None, None)], "item_id long, text string"
    )
    examples = spark.createDataFrame(
        [("a grub", [(2, 6)])] * 5,
        "text string, spans array<struct<start int, end int>>",
    )
    operators = {
        "pii": lambda docs: find_personal_data(docs, tagger),
        "piece_ids": lambda docs: encode_pieces(docs, vocabulary),
        "n_words": apply_quality_rules,
        "removed": remove_repeats,
        "contaminated": lambda docs: find_benchmark_items(docs, benchmark),
        "toxicity": lambda docs: score_toxicity(docs, train_from_spans(examples)),
        "licenses": scan_licenses,
    }
    return request.param, operators[request.param]


def test_handles_edge_case_rows_and_conflicting_columns(spark, operator):
    output_column, transform = operator
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "same id",
        "no id",
        random_text(1, 200_000),
        random_text(2, 20_000, 20_000),
        "a" * 30_000,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 50, None, -1, 2**62, 7]
    conflicting_columns = {
        name: F.lit(name) for name in [*INTERNAL_COLUMN_NAMES, output_column]
    }
    docs = documents(spark, texts, ids).withColumns(conflicting_columns)
    result = transform(docs)
    rows = result.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(zip(ids, texts))
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
    assert [row[output_column] for row in rows if not row.text] == [
        EXPECTED_FOR_NULL[output_column]
    ] * 2
    assert len(set(result.columns)) == len(result.columns)

    empty_result = transform(docs.filter("doc_id < -5"))
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


def test_handles_invalid_utf8(spark, operator):
    # Synthetic input with deliberately malformed UTF-8.
    malformed_docs = spark.createDataFrame(
        [(1, b"ok 12 \xff\xc3 \xe2\x80"), (2, b"\xc2")], "doc_id long, text binary"
    )
    result = operator[1](
        malformed_docs.withColumn("text", F.col("text").cast("string"))
    )
    assert len(result.select(operator[0]).dropna().collect()) == 2


def test_only_remove_repeats_shuffles(spark, operator):
    plan = get_physical_plan(operator[1](documents(spark, ["some text"])))
    assert "Exchange" not in plan or operator[0] == "removed"
    assert ("Python" in plan) != (operator[0] in ("n_words", "licenses"))
