"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table of sizes and checksums.

The seek table is stored in a trailing skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from assayloom.llm.arrays import lengths_to_offsets

# Magic numbers, checksum flag and seek table layout defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptFileError(ValueError):
    """Raised when a file's seek table is missing or does not match its contents."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Compresses a byte stream into frames of up to ``frame_bytes`` uncompressed bytes."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._waiting, self._entries = b"", []

    def write(self, content: bytes) -> None:
        """Append bytes, writing all complete frames and buffering the remainder."""
        content = self._waiting + content
        aligned_size = len(content) - len(content) % self._frame_bytes
        for start in range(0, aligned_size, self._frame_bytes):
            self._write_frame(content[start : start + self._frame_bytes])
        self._waiting = content[aligned_size:]

    def end_frame(self) -> None:
        """Flush any buffered bytes so that the next write starts a new frame."""
        if self._waiting:
            self._write_frame(self._waiting)
        self._waiting = b""

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self.end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write_frame(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._sink.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Reads arbitrary uncompressed byte ranges, decompressing and verifying only the frames they overlap."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._file_size = source.seek(0, 2)
        footer_size = struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(_FOOTER, self._tail(footer_size))
        if magic != _SEEKABLE_MAGIC or flags != _HAS_CHECKSUMS:
            raise CorruptFileError(
                "The file does not end in a seek table with checksums"
            )
        seek_table = self._tail(n_frames * struct.calcsize(_ENTRY) + footer_size)
        compressed_sizes, uncompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4", 3 * n_frames).reshape(-1, 3).T
        )
        self._stored_bounds = lengths_to_offsets(compressed_sizes)
        self._bounds = lengths_to_offsets(uncompressed_sizes)
        if (
            self._stored_bounds[-1] + struct.calcsize(_HEADER) + len(seek_table)
            != self._file_size
        ):
            raise CorruptFileError("The seek table does not match the size of the file")
        self.size = int(self._bounds[-1])
        self._latest = -1, b""

    def read(self, start: int, end: int) -> bytes:
        """Return the uncompressed bytes in ``[start, end)``. Sequential reads decompress each frame only once."""
        chunks = []
        for frame_index in range(
            self._bounds.searchsorted(start, "right") - 1,
            self._bounds.searchsorted(end),
        ):
            frame_start = self._bounds[frame_index]
            chunks.append(
                self._frame(frame_index)[
                    max(start - frame_start, 0) : end - frame_start
                ]
            )
        return b"".join(chunks)

    def _frame(self, frame_index: int) -> bytes:
        if self._latest[0] != frame_index:
            start, end = self._stored_bounds[frame_index : frame_index + 2].tolist()
            self._source.seek(start)
            try:
                content = self._decompressor.decompress(self._source.read(end - start))
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"Frame {frame_index} cannot be decompressed"
                ) from error
            if _checksum(content) != self._checksums[frame_index]:
                raise CorruptFileError(f"Frame {frame_index} fails its checksum")
            self._latest = frame_index, content
        return self._latest[1]

    def _tail(self, size: int) -> bytes:
        if size > self._file_size:
            raise CorruptFileError("The file is shorter than its seek table")
        self._source.seek(self._file_size - size)
        return self._source.read(size)
