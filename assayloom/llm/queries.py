"""Reports that each apply one operator, with production settings, to the tables in a corpus directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic) and ``benchmark`` (item_id, text).
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.llm.decontamination import find_benchmark_items
from assayloom.llm.jaccard import near_duplicate_groups
from assayloom.llm.licenses import scan_licenses
from assayloom.llm.piece_lattice import Vocabulary
from assayloom.llm.pieces import encode_pieces
from assayloom.llm.pii import PATTERN_KINDS, find_personal_data, train_pii_tagger
from assayloom.llm.pii_examples import generate_synthetic_examples
from assayloom.llm.quality import apply_quality_rules
from assayloom.llm.repeats import remove_repeats
from assayloom.llm.token_files import read_token_files, write_token_files
from assayloom.llm.toxicity import ToxicityModel, score_toxicity, train_from_documents
from assayloom.sources.listings import Source, read_as_stored
from assayloom.sources.scratch import resolve_output_folder

TOXICITY_THRESHOLD = 0.3
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file, which only needs to be accessible from the driver."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Pass tokenizer_dir, or set TOKENIZER_DIR to the folder with the tokenizer files."
        )
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(
    spark: SparkSession, docs: DataFrame, source: Source
) -> ToxicityModel:
    """Train a toxicity model on the labelled rows of ``docs``, excluding the holdout set."""
    return train_from_documents(
        docs, read_as_stored(spark, source, "labels").filter(~is_held_out())
    )


def personal_data_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report per-document counts and a digest of regex-matched PII spans, plus all spans as ``kind:start:end``."""
    pii_df = find_personal_data(
        _read_documents(spark, source),
        train_pii_tagger(generate_synthetic_examples(spark)),
    )
    pattern_spans = F.filter("pii", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", entries)

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans(F.col("pii")).alias("spans"),
    )


def sampled_pieces(
    spark: SparkSession, source: Source, seed: int = 0, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report a sampled segmentation for each document and whether it decodes to the original text."""
    vocabulary = Vocabulary(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    encoded_df = encode_pieces(_read_documents(spark, source), vocabulary, seed=seed)
    return encoded_df.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "lossless",
    )


def quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's counts and quality check results, followed by the underlying ratios."""
    quality_df = apply_quality_rules(_read_documents(spark, source)).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(
        *leading_cols,
        *(name for name in quality_df.columns if name not in leading_cols),
    )


def repeat_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report per document how much is removed as duplicate substrings of 400+ bytes, and a digest of the remainder."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(_read_documents(spark, source)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the benchmark items found in each document."""
    matches_df = find_benchmark_items(
        _read_documents(spark, source), read_as_stored(spark, source, "benchmark")
    )
    max_similarity = F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias(
        "similarity"
    )
    return matches_df.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        max_similarity,
        "matches",
    )


def near_duplicate_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(_read_documents(spark, source))


def toxicity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's toxicity score, prediction at a threshold of 0.3, and toxic spans.

    Held-out labels are never used.
    """
    docs = _read_documents(spark, source)
    return score_toxicity(docs, toxicity_model(spark, docs, source)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def license_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the licences declared in each document and the matching sentences."""
    licenses_df = scan_licenses(_read_documents(spark, source))
    return licenses_df.select(
        "doc_id", "license", "license_category", "licenses", "license_sentences"
    )


def token_file_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's offset, token count and checksum."""
    path = f"{resolve_output_folder(spark, output_dir)}/tokens"
    tokenizer_path = tokenizer_file(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    write_token_files(
        _read_documents(spark, source), path, tokenizer_path, END_OF_DOCUMENT
    )
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, source: Source) -> DataFrame:
    return read_as_stored(spark, source, "documents").select("doc_id", "text")
