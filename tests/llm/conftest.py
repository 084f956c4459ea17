"""Model and sample data fixtures shared by the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from assayloom.llm.piece_lattice import Vocabulary
from assayloom.llm.pii import train_pii_tagger
from assayloom.llm.pii_examples import generate_synthetic_examples
from assayloom.llm.queries import PIECE_MODEL, tokenizer_file


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return the directory of the 1,000-document sample corpus."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample):
    """Return the sample corpus texts, ordered by ``doc_id``."""
    return (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def sample_labels(sample):
    return pq.read_table(f"{sample}/labels.parquet").to_pandas()


@pytest.fixture(scope="session")
def tagger(spark):
    return train_pii_tagger(generate_synthetic_examples(spark))


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary(tokenizer_file(PIECE_MODEL))
