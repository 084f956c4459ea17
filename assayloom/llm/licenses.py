"""Licence recognition by sentences, in built-in functions only.

After German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files" (ASE 2010): sentences become identifiers, and rules match sequences of them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayloom.functions.columns import first_matching_label
from assayloom.llm.frames import let, with_struct_fields
from assayloom.llm.license_rules import (
    CATEGORIES,
    LEGAL_STEMS,
    RULES,
    SENTENCES,
    LicenseRule,
)

UNKNOWN_LICENSE = "unknown"
_TAG = r"(?:licen[sc]e|identifier):"
_END_PUNCTUATION = rf"[.!?:](?=\s)(?<!{_TAG})(?!(?<=\bv\.|\bver\.)\s++\d)"
_BLANK_LINE = r"\n[ \t\r#*/;-]*+\n"
_BETWEEN_TAGS = rf"\n(?=[^\n]{{0,40}}{_TAG})(?<={_TAG}[^\n]{{1,200}}\n)"
_SENTENCE_END = "|".join([_END_PUNCTUATION, _BLANK_LINE, _BETWEEN_TAGS])
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_OPERATOR = rf" (?:and|or) (?<={_SPDX_TAG}[^\n]{{1,200}})"
_LICENSE_KEYWORDS = r"\b(?:licens|redistribut|permission is)"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Find the licences that each text declares, anywhere in it, without Python and without a shuffle.

    Sentences end at a stop, a colon or a blank line, but not within ``v. 2``. Lines tagged like ``License: MIT``
    are sentences of their own, and so is each licence of an SPDX expression. Normalising leaves lower-case letters
    and digits with single spaces, so wrapping and comment markers do not matter. Each of ``sentences`` has to
    contain one of ``stems``. Adds:

    * ``license_sentences``: the identifiers in order. Any other sentence about licensing is ``unknown``
      and breaks a sequence, so that a licence with an inserted clause does not pass for the original.
    * ``licenses``: all that were recognised, the most restrictive category first and ties by name.
    * ``license`` and ``license_category``: the first of them, or null. Reserved rights come last, since open
      licences often reserve rights too.

    A null or empty text has empty lists. Rows are scanned alone, however long or repeated; other columns
    pass through unless they have one of these names.
    """
    _validate_rules(sentences, rules)

    def identify(sentence: Column) -> Column:
        known = {
            name: sentence.rlike(rf"\b(?:{phrase})\b")
            for name, phrase in sentences.items()
        }
        return first_matching_label(
            known | {UNKNOWN_LICENSE: sentence.rlike(_LICENSE_KEYWORDS)}
        )

    def identifiers(text: Column) -> Column:
        legal = F.filter(
            _split_sentences(text), lambda sentence: _contains_any(sentence, stems)
        )
        found = F.array_compact(
            F.transform(F.transform(legal, _normalise_sentence), identify)
        )
        return F.when(_contains_any(text, stems), found).otherwise(F.array())

    found = let(F.lower(F.coalesce("text", F.lit(""))), identifiers)
    return with_struct_fields(
        docs,
        let(
            found,
            lambda found: let(
                _match_rules(found, rules),
                lambda hits: _build_result_struct(found, hits),
            ),
        ),
    )


def _validate_rules(sentences: Mapping[str, str], rules: Sequence[LicenseRule]) -> None:
    if odd := [name for name in sentences if not re.fullmatch(r"\w+", name)]:
        raise ValueError(f"Sentence identifiers must be single words: {odd}")
    for rule in rules:
        if rule.category not in CATEGORIES or not set(
            rule.sentences.replace("?", "").split()
        ) <= set(sentences):
            raise ValueError(f"{rule} names an unknown category or sentence")


def _split_sentences(text: Column) -> Column:
    one_per_tag = F.when(
        text.contains(_SPDX_TAG),
        F.regexp_replace(text, _SPDX_OPERATOR, f". {_SPDX_TAG} "),
    )
    return F.split(one_per_tag.otherwise(text), _SENTENCE_END)


def _contains_any(text: Column, stems: Sequence[str]) -> Column:
    return reduce(or_, (text.contains(stem) for stem in stems))


def _normalise_sentence(sentence: Column) -> Column:
    return F.replace(
        F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")),
        F.lit("licence"),
        F.lit("license"),
    )


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order. Each strikes out the identifiers that it matches, so no later rule sees them."""

    def entry(rule: LicenseRule) -> Column:
        pattern = re.sub(r"(\w+)(\??) ?", r"(?:<\1>)\2", rule.sentences)
        fields = {
            "rank": CATEGORIES.index(rule.category),
            "license": rule.license,
            "category": rule.category,
        }
        hit = F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
        return F.struct(F.lit(pattern).alias("pattern"), hit.alias("hit"))

    def apply(state: Column, rule: Column) -> Column:
        struck = F.regexp_replace(state["rest"], rule["pattern"], F.lit("-"))
        matched = F.struct(
            struck.alias("rest"),
            F.array_append(state["hits"], rule["hit"]).alias("hits"),
        )
        return F.when(F.regexp_like(state["rest"], rule["pattern"]), matched).otherwise(
            state
        )

    none = F.array().cast("array<struct<rank: int, license: string, category: string>>")
    sequence = F.concat(F.lit("<"), F.concat_ws("><", identifiers), F.lit(">"))
    final = F.aggregate(
        F.array(*map(entry, rules)),
        F.struct(sequence.alias("rest"), none.alias("hits")),
        apply,
    )
    return F.when(
        F.size(identifiers) > 0, F.sort_array(F.array_distinct(final["hits"]))
    ).otherwise(none)


def _build_result_struct(identifiers: Column, hits: Column) -> Column:
    return F.struct(
        identifiers.alias("license_sentences"),
        hits["license"].alias("licenses"),
        F.get(hits, 0)["license"].alias("license"),
        F.get(hits, 0)["category"].alias("license_category"),
    )
