"""PII detection and redaction using validated regex matches and a conditional random field over word shapes."""

from __future__ import annotations

import ipaddress
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayloom.llm.arrays import lengths_to_offsets, run_start_mask
from assayloom.llm.crf import Crf, fit_crf
from assayloom.llm.frames import with_arrow_columns
from assayloom.llm.pii_patterns import TRIGGERS, is_card, is_phone, find_pattern_spans
from assayloom.llm.texts import TextBlock, as_bytes, byte_class, sanitize_utf8
from assayloom.llm.word_shapes import ShapedTokens

PATTERN_KINDS = ("email", "ip", "card", "phone")
# Consecutive tokens of these kinds are reported as separate spans.
_ONE_TOKEN_KINDS = ("email", "ip", "ssn", "secret")
_TRIGGERS = byte_class(TRIGGERS)


class PiiTagger(NamedTuple):
    """A trained PII tagger. Tag 0 marks non-PII text, and tag ``n`` marks ``kinds[n - 1]``."""

    kinds: tuple[str, ...]
    crf: Crf

    def spans(self, block: TextBlock) -> Iterator[tuple[int, str, int, int]]:
        """Return (text index, kind, start, end) for each run of tokens with the same PII tag on the Viterbi path."""
        tokens = ShapedTokens(block)
        tags = self.crf.best_tags(tokens.features(), tokens.line_lengths)
        is_single_token = np.array(
            [False, *(kind in _ONE_TOKEN_KINDS for kind in self.kinds)]
        )
        is_boundary = np.append(run_start_mask(tags) | is_single_token[tags], True)
        is_boundary[lengths_to_offsets(tokens.line_lengths)] = True
        first = np.flatnonzero(is_boundary[:-1] & (tags > 0))
        last = np.flatnonzero(is_boundary[1:] & (tags > 0))
        text_indices = np.searchsorted(block.bounds, tokens.starts[first], "right") - 1
        starts, ends = block.code_points(
            np.array([tokens.starts[first], tokens.ends[last]])
        ).tolist()
        return zip(
            text_indices.tolist(),
            (self.kinds[tag - 1] for tag in tags[first]),
            starts,
            ends,
        )


def train_pii_tagger(
    examples: DataFrame, max_examples: int = 20_000, penalty: float = 0.1
) -> PiiTagger:
    """Train the tagger on rows of short ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``).

    Span offsets are in code points, and a token is labelled by the span in which it starts. At most
    ``max_examples`` rows are used, sampled by hash. Null texts and span lists are treated as empty, and
    incomplete spans are ignored. A tagger trained without examples tags nothing.
    """
    rows = (
        examples.select("text", "spans")
        .orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .collect()
    )
    labels = [
        [(span.kind, span.start, span.end) for span in row.spans or () if span]
        for row in rows
    ]
    labels = [[span for span in spans if None not in span] for spans in labels]
    kinds = (
        *PATTERN_KINDS,
        *sorted({span[0] for spans in labels for span in spans} - set(PATTERN_KINDS)),
    )

    block = TextBlock([(row.text or "").encode() for row in rows])
    tokens = ShapedTokens(block)
    offsets = block.code_points(tokens.starts)
    token_bounds = np.searchsorted(tokens.starts, block.bounds)
    tags = np.zeros(len(offsets), np.int64)
    for spans, first, last in zip(labels, token_bounds, token_bounds[1:]):
        for kind, start, end in spans:
            tags[slice(*first + np.searchsorted(offsets[first:last], [start, end]))] = (
                kinds.index(kind) + 1
            )
    return PiiTagger(
        kinds,
        fit_crf(tokens.features(), tokens.line_lengths, tags, len(kinds) + 1, penalty),
    )


def find_personal_data(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add ``pii``, the PII spans in each text, and ``redacted``, the text with each span replaced by ``[KIND]``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``by_pattern`` flag. Email
    and IPv4 addresses, card numbers and international phone numbers that pass validation are always reported. The
    tagger adds spans that the patterns do not cover, such as national phone numbers and access keys; its email,
    IP, card and phone spans are validated too. Spans are sorted by start, then by the order of ``tagger.kinds``.
    Overlapping spans are merged for redaction.

    Null or empty text has no spans and is left unchanged. Rows are scanned independently, regardless of length or
    duplicates, without a shuffle. Other columns pass through unless they share an output column's name.
    """

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        encoded_texts = as_bytes(sanitize_utf8(texts))
        block = TextBlock(encoded_texts)
        tagged_spans = defaultdict(list)
        for text_index, *span in tagger.spans(block):
            tagged_spans[text_index].append(span)
        candidate_rows = np.flatnonzero(
            np.logical_or.reduceat(block.mask(_TRIGGERS), block.bounds[:-1])
        )
        pii_spans = [[]] * len(encoded_texts)
        redacted = [None] * len(encoded_texts)
        for row in {*candidate_rows.tolist(), *tagged_spans}:
            text = encoded_texts[row].decode()
            pii_spans[row] = _combine_spans(text, tagged_spans[row], tagger.kinds)
            redacted[row] = (
                _redact_spans(text, pii_spans[row]) if pii_spans[row] else None
            )
        return {"pii": pii_spans, "redacted": redacted}

    schema = "pii array<struct<kind: string, start: int, end: int, by_pattern: boolean>>, redacted string"
    return with_arrow_columns(docs, scan_batch, ["text"], schema).withColumn(
        "redacted", F.coalesce("redacted", "text")
    )


def _combine_spans(
    text: str, tagged_spans: list, kinds: tuple[str, ...]
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in find_pattern_spans(text)]
    covered = np.zeros(len(text), bool)
    for _, start, end, _ in spans:
        covered[start:end] = True
    validators = {
        "email": lambda value: "@" in value[1:],
        "ip": _is_ip_address,
        "card": is_card,
        "phone": is_phone,
    }
    for kind, start, end in tagged_spans:
        if not covered[start:end].all() and validators.get(kind, bool)(text[start:end]):
            spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0]), span[2]))


def _is_ip_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return True


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
