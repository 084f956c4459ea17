"""SentencePiece segmentation sampling for subword regularisation (Kudo, 2018), with lossless decoding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayloom.llm.arrays import lengths_to_offsets
from assayloom.llm.frames import with_arrow_columns
from assayloom.llm.piece_lattice import Vocabulary, sample_pieces
from assayloom.llm.texts import (
    as_bytes,
    array_from_buffers,
    build_list_array,
    array_to_buffers,
)


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Add ``piece_ids``, sampled from all segmentations of the text, and ``lossless``, a round-trip check.

    An ``alpha`` of 0 samples uniformly, and a large value gives the most probable segmentation. Sampling depends only
    on ``seed``, ``doc_id`` and the text, so it is deterministic across clusters and retries. Use a different seed
    per epoch. Texts are not normalised. A literal U+2581 uses byte fallback so that it does not decode to a space.

    Null or empty text yields no pieces. Null ids share one seed, and duplicate rows get identical pieces. Texts are
    never truncated, and no shuffle is needed. Other columns pass through unless they share an output column's name.
    """

    def encode(texts: pa.Array, seeds: pa.Array) -> dict:
        # SentencePiece prepends a space (the dummy prefix) to every text.
        prefixed = [text and b" " + text for text in as_bytes(texts)]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        offsets = lengths_to_offsets([len(part) for part in prefixed])
        ids, id_offsets = sample_pieces(
            vocabulary, data, offsets, seeds.to_numpy().view(np.uint64), alpha
        )
        lossless = pc.equal(
            _decode_ids(vocabulary, ids, id_offsets), array_from_buffers(data, offsets)
        )
        return {"piece_ids": build_list_array(id_offsets, ids), "lossless": lossless}

    seeds = F.xxhash64(F.lit(seed).cast("long"), F.col("doc_id").cast("long"))
    return with_arrow_columns(
        docs, encode, ["text", seeds], "piece_ids array<int>, lossless boolean"
    )


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``piece_ids``.

    A null or empty list decodes to an empty string. Null ids and control ids are skipped, invalid UTF-8 bytes
    become replacement characters, and an out-of-vocabulary id fails the job.
    """

    def count_pieces(piece_ids: pa.Array) -> np.ndarray:
        return piece_ids.value_lengths().fill_null(0).to_numpy()

    def decode(piece_ids: pa.Array) -> dict:
        texts = _decode_ids(
            vocabulary, piece_ids.flatten(), lengths_to_offsets(count_pieces(piece_ids))
        ).to_pylist()
        return {
            "decoded": [
                text.removeprefix(b" ").decode(errors="replace") for text in texts
            ]
        }

    return with_arrow_columns(
        df, decode, ["piece_ids"], "decoded string", size_of=count_pieces
    )


def _decode_ids(
    vocabulary: Vocabulary, ids: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    data, piece_offsets = array_to_buffers(vocabulary.spellings.take(ids))
    return array_from_buffers(data, piece_offsets[offsets])
