"""Binary storage for a tokenized corpus, with random access to individual documents.

A corpus directory contains shards and a Parquet ``manifest`` table with one row per shard. A shard is a
seekable Zstandard file of little-endian token ids, followed by separate frames with one index entry per
document. Each task attempt writes to unique file names and only files listed in the manifest are read, so
failed and retried tasks are safe. Executors open shards through PyArrow: local or mounted, HDFS, S3 or GCS.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from assayloom.llm.arrays import lengths_to_offsets
from assayloom.llm.frames import set_default_arrow_batch_size
from assayloom.llm.seekable import SeekableReader, SeekableWriter
from assayloom.llm.texts import (
    block_slices,
    byte_lengths,
    array_from_buffers,
    build_list_array,
)
from assayloom.llm.token_encoder import shared_encoder
from assayloom.session import get_shuffle_partitions
from assayloom.sources.files import Folder

SHARD_SCHEMA = "file string, id_bytes int, n_documents long, n_tokens long, first_id long, last_id long"
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_ENCODING_BLOCK_BYTES = 4 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    frame_tokens: int = 1 << 15,
    shard_tokens: int = 1 << 28,
    level: int = 3,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the ids to a new corpus in ascending ``doc_id`` order.

    Token ids use two bytes if the vocabulary fits, otherwise four. A shard is closed once it reaches
    ``shard_tokens``. Null or empty texts are stored as just the EOS token, and long texts span multiple frames.
    Null document ids sort first, rows with duplicate ids are all stored in a deterministic order, and other
    columns are ignored. Empty input produces a corpus with no shards. Fails if a manifest already exists.
    """
    spark = docs.sparkSession
    set_default_arrow_batch_size(spark)
    corpus_uri = Folder(spark, path).path
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    id_dtype = np.dtype(
        "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )
    definition = tokenizer.to_str()
    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _encode_blocks(batches, definition, eos_id, id_dtype)
        for first_block in blocks:
            name = f"shard-{uuid4().hex}.zst"
            fs, corpus_dir = _resolve_filesystem(corpus_uri)
            fs.create_dir(corpus_dir)
            with fs.open_output_stream(
                f"{corpus_dir}/{name}", compression=None
            ) as sink:
                writer = SeekableWriter(sink, frame_tokens * id_dtype.itemsize, level)
                index = _write_shard(writer, chain([first_block], blocks), shard_tokens)
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "id_bytes": id_dtype.itemsize, **_totals(index)}],
                schema,
            )

    # Duplicate rows are interchangeable, so the source partition id acts as a salt to spread them across tasks.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    df = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("origin")
    )
    sorted_df = df.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = sorted_df.mapInArrow(write_shards, SHARD_SCHEMA).withColumn(
        "sequence", F.monotonically_increasing_id()
    )
    shards.write.parquet(f"{corpus_uri}/manifest")


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read all documents in a corpus, or only ``doc_ids``, skipping shards and frames that cannot contain them.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and
    ``token_ids``: an array or, if ``packed``, little-endian unsigned 32-bit integers in one binary value.
    Unknown document ids are ignored. A frame checksum mismatch fails the job.
    """
    corpus_uri = Folder(spark, path).path
    # The manifest has one row per shard, not per document, so an unpartitioned window is safe.
    start_offset = F.sum("n_tokens").over(Window.orderBy("sequence")) - F.col(
        "n_tokens"
    )
    shards = spark.read.parquet(f"{corpus_uri}/manifest").withColumn(
        "start", start_offset
    )
    target_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            if target_ids is None or _may_contain_ids(shard, target_ids):
                fs, corpus_dir = _resolve_filesystem(corpus_uri)
                with fs.open_input_file(f"{corpus_dir}/{shard['file']}") as source:
                    yield from _read_shard(source, shard, target_ids, packed)

    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return shards.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_shards, schema
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], definition: str, eos_id: int, id_dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index entries and token ids for each block of documents."""
    for batch in batches:
        encoder = shared_encoder(definition)
        for rows in block_slices(byte_lengths(batch["text"]), _ENCODING_BLOCK_BYTES):
            doc_ids, (ids, offsets) = batch["doc_id"][rows], encoder.encode(
                batch["text"][rows]
            )
            entries = np.empty(len(doc_ids), INDEX_ENTRY)
            entries["doc_id"], entries["has_id"] = (
                doc_ids.fill_null(0),
                doc_ids.is_valid(),
            )
            entries["n_tokens"] = np.diff(offsets) + 1
            yield entries, np.insert(ids.astype(id_dtype), offsets[1:], eos_id)


def _write_shard(
    writer: SeekableWriter,
    blocks: Iterator[tuple[np.ndarray, np.ndarray]],
    capacity: int,
) -> np.ndarray:
    """Write blocks until the shard reaches ``capacity`` tokens, then write and return its index."""
    entries = []
    for block_entries, ids in blocks:
        writer.write(ids.tobytes())
        entries.append(block_entries)
        capacity -= len(ids)
        if capacity <= 0:
            break
    index = np.concatenate(entries)
    writer.end_frame()
    writer.write(index.tobytes())
    writer.finish()
    return index


def _totals(index: np.ndarray) -> dict[str, int]:
    doc_ids = index["doc_id"][index["has_id"]]
    id_range = (
        {"first_id": int(doc_ids[0]), "last_id": int(doc_ids[-1])}
        if len(doc_ids)
        else {}
    )
    return {
        "n_documents": len(index),
        "n_tokens": int(index["n_tokens"].sum(dtype=np.int64)),
        **id_range,
    }


def _may_contain_ids(shard: dict, target_ids: np.ndarray) -> bool:
    if shard["first_id"] is None:
        return False
    return target_ids.searchsorted(shard["first_id"]) < target_ids.searchsorted(
        shard["last_id"], "right"
    )


def _read_shard(
    source: BinaryIO, shard: dict, target_ids: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    reader = SeekableReader(source)
    id_bytes = shard["id_bytes"]
    index = np.frombuffer(
        reader.read(shard["n_tokens"] * id_bytes, reader.size), INDEX_ENTRY
    )
    starts = lengths_to_offsets(index["n_tokens"])[:-1]
    if target_ids is not None:
        is_target = index["has_id"] & np.isin(index["doc_id"], target_ids)
        index = index[is_target]
        starts = starts[is_target]
    lengths = index["n_tokens"].astype(np.int64)
    for rows in block_slices(lengths):
        spans = zip(
            (starts[rows] * id_bytes).tolist(),
            ((starts[rows] + lengths[rows]) * id_bytes).tolist(),
        )
        ids = np.frombuffer(
            b"".join(reader.read(*span) for span in spans), f"<u{id_bytes}"
        ).astype("<u4")
        offsets = lengths_to_offsets(lengths[rows])
        columns = {
            "doc_id": pa.array(
                index["doc_id"][rows].copy(), mask=~index["has_id"][rows]
            ),
            "start": shard["start"] + starts[rows],
            "n_tokens": lengths[rows],
            "token_ids": (
                array_from_buffers(ids, 4 * offsets).cast(pa.binary())
                if packed
                else build_list_array(offsets, ids.view("<i4"))
            ),
        }
        yield pa.record_batch(columns)
