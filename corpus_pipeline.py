"""Training corpus pipeline: drop toxic, near-duplicate and benchmark-contaminated documents, mask PII, and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns, regardless of name.
Every stage processes texts without truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.cli import main
from assayloom.llm.decontamination import find_benchmark_items
from assayloom.llm.frames import apply_text_transform, settle
from assayloom.llm.jaccard import drop_near_duplicates
from assayloom.llm.piece_lattice import Vocabulary
from assayloom.llm.pieces import encode_pieces
from assayloom.llm.pii import find_personal_data, train_pii_tagger
from assayloom.llm.pii_examples import generate_synthetic_examples
from assayloom.llm.queries import (
    PIECE_MODEL,
    TOXICITY_THRESHOLD,
    tokenizer_file,
    toxicity_model,
)
from assayloom.llm.toxicity import score_toxicity
from assayloom.sources.listings import read_as_stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.3. Null and empty texts are kept, and duplicate rows get the same result."""
    model = toxicity_model(spark, docs, sf_dir)
    return apply_text_transform(
        docs,
        lambda df: score_toxicity(df, model).filter(
            F.col("toxicity") < TOXICITY_THRESHOLD
        ),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group. Rows with blank text or a null ID are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept, and duplicates get the same result."""
    benchmark_df = read_as_stored(spark, sf_dir, "benchmark")
    return apply_text_transform(
        docs,
        lambda df: find_benchmark_items(df, benchmark_df).filter("NOT contaminated"),
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. All rows are kept, and null text stays null."""
    tagger = train_pii_tagger(generate_synthetic_examples(spark))
    masked_df = apply_text_transform(
        docs,
        lambda df: find_personal_data(df, tagger).withColumn("text", F.col("redacted")),
    )
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, sampled ``piece_ids`` and ``lossless``. Null or empty text has no tokens."""
    return encode_pieces(
        docs.select("doc_id", "text"), Vocabulary(tokenizer_file(PIECE_MODEL))
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_as_stored(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    raise SystemExit(main(jobs={"run": run}))
