"""Utilities for packing texts into a single byte array and hashing their words and shingles."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from assayloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_sequence_ids,
    run_start_mask,
)

# Intermediate arrays are tens of times larger than a block, so keep blocks small for CPU cache locality.
BLOCK_BYTES = 1 << 20
_LONG_WORD = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(chars: str, beyond_ascii: bool = False) -> bytes:
    """Build a ``TextBlock.mask`` lookup table matching the ASCII ``chars`` and, optionally, all non-ASCII bytes."""
    return bytes(
        chr(value) in chars if value < 128 else beyond_ascii for value in range(256)
    )


WHITE_SPACE = byte_class(" \t\n\v\f\r")
_ALPHANUMERIC = byte_class(string.ascii_letters + string.digits, beyond_ascii=True)


def block_slices(sizes: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Group consecutive rows into slices whose total size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes + 1)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks by the byte size of their ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in block_slices(byte_lengths(batch["text"]))
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating nulls as empty. Invalid UTF-8 bytes become replacement characters."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Convert invalid bytes to replacement characters, since Spark strings are not guaranteed to be valid UTF-8."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(as_strings(texts), texts.type)
    return texts


def array_from_buffers(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array of the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def array_to_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of a freshly computed (unsliced) array. Inverse of ``array_from_buffers``."""
    _, offsets, data = array.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(array) + 1)
        if len(array)
        else lengths_to_offsets([])
    )
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def build_list_array(offsets: np.ndarray, values) -> pa.Array:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class BytePairs:
    """Lookup table of the byte bigrams that occur in at least one token. No token can span any other bigram."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        token_indices = lengths_to_sequence_ids([len(token) for token in tokens])
        self._known = np.zeros(1 << 16, bool)
        self._known[
            self._codes(np.frombuffer(b"".join(tokens), np.uint8))[
                token_indices[:-1] == token_indices[1:]
            ]
        ] = True

    def adjacent(self, data: np.ndarray) -> np.ndarray:
        """Return whether each pair of consecutive bytes in ``data`` occurs in some token."""
        return self._known.take(self._codes(data))

    @staticmethod
    def _codes(data: np.ndarray) -> np.ndarray:
        return (data[:-1].astype(np.uint16) << 8) | data[1:]


class TextBlock:
    """Texts concatenated into one byte array, each newline-terminated so that no word or line spans two texts."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.bounds = lengths_to_offsets([len(text) + 1 for text in texts])
        # The padding lets ``hashes`` read eight bytes from any position.
        self._padded = b"\n".join([*texts, bytes(8)])
        self.data = np.frombuffer(self._padded, np.uint8, self.bounds[-1])

    def translate(self, table: bytes) -> np.ndarray:
        """Map every byte through a 256-entry lookup table."""
        return np.frombuffer(self._padded.translate(table), np.uint8, len(self.data))

    def mask(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class`` table."""
        return self.translate(table).view(bool)

    def alphanumeric(self) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a letter or digit.

        All non-ASCII characters count as alphanumeric except U+0080 to U+00BF, U+2000 to U+203F and
        U+3000 to U+303F, which contain the common whitespace and punctuation characters.
        """
        is_alnum = self.mask(_ALPHANUMERIC).copy()
        data = self.data
        two_byte_starts = np.flatnonzero(data == 0xC2)
        three_byte_starts = np.flatnonzero(
            ((data[:-1] | 1) == 0xE3) & (data[1:] == 0x80)
        )
        is_alnum[
            np.concatenate(
                [
                    two_byte_starts,
                    two_byte_starts + 1,
                    three_byte_starts,
                    three_byte_starts + 1,
                    three_byte_starts + 2,
                ]
            )
        ] = False
        return is_alnum

    def items_per_line(self, starts: np.ndarray) -> np.ndarray:
        """Count the positions that fall on each line. ``starts`` must be sorted in ascending order."""
        return np.diff(
            np.searchsorted(starts, np.flatnonzero(self.data == ord("\n"))), prepend=0
        )

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the block to code point offsets within their respective texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.bounds[np.searchsorted(self.bounds, positions, "right") - 1]
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return (positions - text_starts - n_continuations).astype(np.int32)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each span."""
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=(1,))
        lengths = ends - starts
        hashes = mix64(
            (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining = lengths[active] - offset
            hashes[active] = mix64(
                hashes[active]
                + (
                    uint64_view[starts[active] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            active = active[remaining > 8]
        for span_index in active:
            hashes[span_index] = xxhash.xxh3_64_intdigest(
                self.data[starts[span_index] : ends[span_index]]
            )
        return hashes


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine every ``width`` consecutive word hashes into a shingle hash, indexed by its first word."""
    count = max(len(word_hashes) - width + 1, 0)
    shingles = word_hashes[:count]
    for offset in range(1, width):
        shingles = shingles * GOLDEN_GAMMA + word_hashes[offset : offset + count]
    return mix64(shingles)
