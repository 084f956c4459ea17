"""Tests for token files: token IDs, the file format and selective reads."""

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assayloom.llm import token_encoder, token_files
from assayloom.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    token_file_report,
    tokenizer_file,
)
from assayloom.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from assayloom.llm.token_encoder import TokenEncoder
from assayloom.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, random_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x85 　\x1c'.,!-<|>0179sdtAéñèЖ中😀́²٣",
    "  ",
    "re",
    "ll",
    " the",
    "ción",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(BYTE_LEVEL_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TokenEncoder(tokenizer.to_str())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"),
            max_size=30,
        ).map("".join),
        min_size=1,
    )
)
def test_word_splitting_preserves_token_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(token_encoder, "_REMEMBERED_BYTES", 2000)
    for text in (random_text(seed % 5, 300) for seed in range(20)):
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
            tokenizer, text
        )


def test_frames_are_independent_checksummed_and_zstd_compatible():
    content = np.random.default_rng(0).bytes(1000)
    sink = io.BytesIO()
    writer = SeekableWriter(sink, frame_bytes=128, level=3)
    for start in range(0, 1000, 300):
        writer.write(content[start : start + 300])
    writer.finish()
    compressed = sink.getvalue()
    assert (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
        == content
    )

    # Flip one bit to simulate corruption in the first frame.
    reader = SeekableReader(
        io.BytesIO(compressed[:50] + bytes([compressed[50] ^ 1]) + compressed[51:])
    )
    assert [reader.read(*span) for span in ((128, 1000), (255, 257), (300, 300))] == [
        content[128:],
        content[255:257],
        b"",
    ]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(127, 129)
    for truncated in (compressed[:-1], compressed[1:], b""):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))


def test_report_matches_reference_tokenizer(spark, tokenizer, sample_texts, tmp_path):
    texts = [*sample_texts, *EDGE_CASE_TEXTS, random_text(1, 100_000)]
    expected_ids = [[*reference_token_ids(tokenizer, text), 0] for text in texts]
    starts = accumulate(map(len, expected_ids), initial=0)
    docs = documents(spark, texts).repartition(5)
    report = token_file_report(spark, {"documents": docs}, f"{tmp_path}/a b%20#")
    assert collect_by_id(report, "start", "n_tokens", "ids_crc32") == [
        (start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for start, token_ids in zip(starts, expected_ids)
    ]


def test_round_trip_with_edge_case_ids_32_bit_tokens_small_shards_and_word_bpe(
    spark, out, monkeypatch
):
    monkeypatch.setattr(token_files, "_ENCODING_BLOCK_BYTES", 10)
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    texts = [
        "Twice said",
        "Twice said",
        None,
        "no id",
        *(random_text(seed, 9) for seed in range(30)),
    ]
    doc_ids = [
        5,
        5,
        -3,
        None,
        *range(6, 36),
    ]
    write_token_files(
        documents(spark, texts, doc_ids).withColumn("start", F.lit("x")),
        out,
        tokenizer_path,
        70_000,
        shard_tokens=1,
    )
    rows = read_token_files(spark, out).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected_order = [3, 2, 0, 1, *range(4, 34)]
    assert [(row.doc_id, row.token_ids) for row in rows] == [
        (doc_ids[i], [*reference_token_ids(tokenizer, texts[i]), 70_000])
        for i in expected_order
    ]
    assert [row.start for row in rows[1:]] == list(
        accumulate(row.n_tokens for row in rows[:-1])
    )
    assert len(list(Path(out).glob("*.zst"))) > 30


def test_reads_only_required_frames(spark, tokenizer, out, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    texts = [random_text(seed, 300) for seed in range(20)]
    write_token_files(
        documents(spark, texts),
        out,
        tokenizer_file(BYTE_LEVEL_TOKENIZER),
        0,
        frame_tokens=256,
    )
    (shard,) = Path(out).glob("*.zst")
    # Simulate a corrupt first frame and an orphaned partial shard from a failed task.
    shard.write_bytes(bytes(40) + shard.read_bytes()[40:])
    Path(out, "shard-of-a-lost-task.zst").write_bytes(b"half")
    selected_docs = read_token_files(spark, out, doc_ids=[19, 7, 500])
    assert collect_by_id(selected_docs, "token_ids") == [
        [*reference_token_ids(tokenizer, texts[doc_id]), 0] for doc_id in (7, 19)
    ]
    with pytest.raises(PythonException, match="Frame 0"):
        read_token_files(spark, out).collect()


def test_heavily_duplicated_row_is_distributed_across_shards(spark, tokenizer, out):
    duplicate_docs = spark.range(0, 400, 1, 4).select(
        F.lit(7).alias("doc_id"), F.lit("again").alias("text")
    )
    write_token_files(duplicate_docs, out, tokenizer_file(BYTE_LEVEL_TOKENIZER), 0)
    assert [
        shard.n_documents for shard in spark.read.parquet(f"{out}/manifest").collect()
    ] == [100] * 4
    ids = [*reference_token_ids(tokenizer, "again"), 0]
    assert sorted(read_token_files(spark, out).collect()) == [
        (7, i * len(ids), len(ids), ids) for i in range(400)
    ]


def test_writes_empty_corpus_and_rejects_overwrite(spark, out):
    write_token_files(
        documents(spark, []), out, tokenizer_file(BYTE_LEVEL_TOKENIZER), 0
    )
    assert read_token_files(spark, out).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, ["more"]), out, tokenizer_file(BYTE_LEVEL_TOKENIZER), 0
        )
