"""Batch text tokenization with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from assayloom.llm.arrays import lengths_to_offsets
from assayloom.llm.texts import (
    BytePairs,
    as_bytes,
    as_strings,
    block_slices,
    byte_lengths,
    array_from_buffers,
    build_list_array,
    array_to_buffers,
    sanitize_utf8,
)

# The tokenizers library is fastest on inputs of about this size.
_CALL_BYTES = 1 << 10
_REMEMBERED_BYTES = 16 << 20
# Lookup table of UTF-8 lead bytes that never start a whitespace character.
_VISIBLE = bytes(
    0x21 <= value < 0x7F or 0xC3 <= value <= 0xE0 or value >= 0xE4
    for value in range(256)
)
# Contractions that the byte-level pre-tokenizer regex does not split.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SPACED_WORD = r"^ [!-~\x{C0}-\x{FFF}]+$"


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer pre-tokenizes with a fixed regex and never merges across a split. Text can
    therefore be split in two places without changing its ids: before a space that precedes a visible
    character, and between two visible characters that are not adjacent in any token. The resulting words
    mostly repeat, so their ids are cached. Other tokenizer types receive the texts unsplit.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _is_plain_byte_level(config := json.loads(definition))
        if self._cuts_words:
            tokens = _token_bytes(config)
            self._pairs = BytePairs([*tokens.values(), *_CONTRACTIONS])
            self._token_sizes = np.array(
                [len(tokens.get(token_id, b"")) for token_id in range(max(tokens) + 1)]
            )
            self._known = pa.array([], pa.large_string())
            self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self._cuts_words:
            ids = [self._ids(text) for text in as_strings(texts)]
            return np.concatenate(ids), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        parts = as_bytes(sanitize_utf8(texts))
        raw = b"".join(parts)
        text_offsets = lengths_to_offsets([len(part) for part in parts])
        is_split = np.append(self._cuts(raw), True)
        is_split[text_offsets] = True
        word_offsets = np.flatnonzero(is_split)

        words = array_from_buffers(raw, word_offsets).dictionary_encode()
        cache_indices = self._learn(words.dictionary.view(pa.large_string()))
        encoded = self._known_ids.take(cache_indices.take(words.indices))
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode and cache any of the distinct ``words`` not yet cached, and return each word's cache index."""
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        n_retained = (
            len(self._known) // 2
            if self._known.nbytes > _REMEMBERED_BYTES
            else len(self._known)
        )
        word_chunks = [self._known[:n_retained]]
        id_chunks = [self._known_ids[:n_retained]]
        # Build the hash table on the block's words, which are far fewer than the cached words.
        block_indices = pc.index_in(word_chunks[0], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[block_indices[block_indices >= 0]] = np.flatnonzero(
            block_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_prefixed = pc.match_substring_regex(
            words.take(misses), _SPACED_WORD
        ).to_numpy(zero_copy_only=False)
        for space_prefixed in (True, False):
            new_indices = misses[is_prefixed == space_prefixed]
            cache_indices[new_indices] = sum(map(len, word_chunks)) + np.arange(
                len(new_indices)
            )
            word_chunks.append(words.take(new_indices))
            id_chunks.append(self._encode_words(word_chunks[-1], space_prefixed))
        self._known, self._known_ids = pa.concat_arrays(word_chunks), pa.concat_arrays(
            id_chunks
        )
        return pa.array(cache_indices)

    def _cuts(self, raw: bytes) -> np.ndarray:
        """Return a mask of the bytes before which the text can safely be split."""
        data = np.frombuffer(raw, np.uint8)
        visible = np.frombuffer(raw.translate(_VISIBLE), bool)
        ends_visible = visible & (data < 0x80)
        ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        is_split = np.zeros(len(data), bool)
        is_split[:-1] = (data[:-1] == ord(" ")) & visible[1:]
        # Splitting before an apostrophe could create a contraction that the unsplit text does not have.
        is_split[1:] |= (
            ends_visible[:-1]
            & visible[1:]
            & (data[1:] != ord("'"))
            & ~self._pairs.adjacent(data)
        )
        return is_split

    def _encode_words(self, words: pa.Array, space_prefixed: bool) -> pa.Array:
        """Return each word's token ids. Space-prefixed words are encoded as a single string, which is faster."""
        (data, offsets), ids = array_to_buffers(words), [np.zeros(0, np.uint32)]
        for chunk in block_slices(byte_lengths(words), _CALL_BYTES):
            joined = data[offsets[chunk.start] : offsets[chunk.stop]]
            ids.append(
                self._ids(
                    joined.tobytes().decode()
                    if space_prefixed
                    else words[chunk].to_pylist()
                )
            )
        ids = np.concatenate(ids)
        return build_list_array(
            np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets), ids
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TokenEncoder:
    """Return the per-process encoder. Spark reuses Python workers, so the word cache persists across tasks."""
    return TokenEncoder(definition)


def _byte_symbols() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes keep their value; the rest are numbered from U+0100."""
    remapped = [
        value
        for value in range(256)
        if value == ord(" ") or not chr(value).isprintable()
    ]
    return {
        256 + remapped.index(value) if value in remapped else value: value
        for value in range(256)
    }


def _token_bytes(config: dict) -> dict[int, bytes]:
    symbols = _byte_symbols()
    vocab = {
        token_id: token.translate(symbols)
        for token, token_id in config["model"]["vocab"].items()
    }
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return {
        token_id: token.encode("latin-1", "replace")
        for token_id, token in vocab.items()
    } | added_tokens


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (pre_tokenizer.get("type"), model["type"]) != (
        "ByteLevel",
        "BPE",
    ) or not pre_tokenizer["use_regex"]:
        return False
    options = [pre_tokenizer["add_prefix_space"], config["normalizer"]]
    options += [
        model[name]
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    ]
    for token in config["added_tokens"]:
        options += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            re.search(r"\s", token["content"]),
        ]
    return not any(options) and all(
        chr(symbol) in model["vocab"] for symbol in _byte_symbols()
    )
