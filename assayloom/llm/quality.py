"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions.

The kinds of rule follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayloom.llm.frames import let, with_struct_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The commonest function words of English, German, French and Spanish, a line for each.
STOP_WORDS = """
    the of and to a in is that it for was on are as with be at by this have from or
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur pas au
    de la que el en y a los del se las por un para con no una es
""".split()


class Rule(NamedTuple):
    """A document passes if the named measure lies within the limits, which are inclusive."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")


DEFAULT_RULES = (
    Rule("n_words", at_most=100_000),
    Rule("mean_word_length", at_least=3, at_most=10),
    Rule("symbol_ratio", at_most=0.1),
    Rule("shouting_ratio", at_most=0.3),
    Rule("stop_word_ratio", at_least=0.06),
    Rule("duplicate_line_ratio", at_most=0.3),
    Rule("bullet_line_ratio", at_most=0.9),
    Rule("ellipsis_line_ratio", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Measure every text and judge it by ``rules``, without Python and without a shuffle.

    Words are separated by ASCII white space, and only lines with a word count as lines. Adds:

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``, ``n_dup_lines`` (equal to
      an earlier line) and ``n_repeat_words`` (in a run of three words that the text has twice or more).
    * ``mean_word_length``; per word ``symbol_ratio``, ``shouting_ratio`` (runs of capitals) and ``stop_word_ratio``;
      per line ``duplicate_line_ratio``, ``bullet_line_ratio`` and ``ellipsis_line_ratio``.
    * ``base_failed``: under 50 words, or over half of them repeated. No table can waive this.
    * ``failed_rules``, the measures outside their limits in the table's order, and ``kept``: nothing failed.

    A null or empty text has 0 for every measure and is not kept. A value on a limit passes. Rows are
    judged alone, however long or repeated; other columns pass through unless they have one of these names.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = let(
        words,
        lambda words: let(
            lines, lambda lines: _compute_counts(text, words, lines, stop_words)
        ),
    )
    return with_struct_fields(
        docs,
        let(counts, lambda counts: _evaluate_rules(_compute_metrics(counts), rules)),
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    spellings = sorted(
        {
            spell(word)
            for word in stop_words
            for spell in (str.lower, str.capitalize, str.upper)
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_shouts": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
        "n_repeat_words": _repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦▪]"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_with_ellipsis(line: Column) -> Column:
    return let(
        F.btrim(line, F.lit(" \t\r")),
        lambda line: line.endswith("...") | line.endswith("…"),
    )


def _repeated_words(words: Column) -> Column:
    """Sorting brings equal runs of three words together, so no text takes quadratic time.

    All runs are sorted as numbers, with a hash above their place. Only those whose hash repeats are
    then sorted and compared as text.
    """

    def run_at(place: Column) -> list[Column]:
        return [words[place], words[place + 1], words[place + 2]]

    def as_number(place: Column) -> Column:
        return F.shiftleft(F.xxhash64(*run_at(place)), 32).bitwiseOR(place)

    def as_text(number: Column) -> Column:
        place = number.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *run_at(place)).alias("run"), place.alias("place")
        )

    numbers = F.transform(F.sequence(F.lit(0), F.size(words) - 3), as_number)
    suspects = _find_duplicates(numbers, lambda number: F.shiftright(number, 32))
    repeats = _find_duplicates(F.transform(suspects, as_text), lambda item: item["run"])
    places = F.transform(
        repeats, lambda item: F.sequence(item["place"], item["place"] + 2)
    )
    return F.when(
        F.size(words) > 3, F.size(F.array_distinct(F.flatten(places)))
    ).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key, by which they sort, with another."""

    def twins(ordered: Column) -> Column:
        def has_twin(item: Column, rank: Column) -> Column:
            return (key(item) == key(F.get(ordered, rank - 1))) | (
                key(item) == key(F.get(ordered, rank + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(items), twins)


def _compute_metrics(counts: Column) -> dict[str, Column]:
    def ratio(part: str, whole: str) -> Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    plain = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    return {name: counts[name] for name in plain} | {
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "shouting_ratio": ratio("n_shouts", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
    }


def _evaluate_rules(measures: dict[str, Column], rules: Sequence[Rule]) -> Column:
    if unknown := [rule.measure for rule in rules if rule.measure not in measures]:
        raise ValueError(f"Unknown measures {unknown}; choose from {list(measures)}")
    breaches = [
        F.when(~measures[measure].between(low, high), measure)
        for measure, low, high in rules
    ]
    failed = F.array_compact(F.array(*breaches).cast("array<string>"))
    words = measures["n_words"]
    repeated = measures["n_repeat_words"]
    base_failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
    verdict = {
        "base_failed": base_failed,
        "failed_rules": failed,
        "kept": ~base_failed & (F.size(failed) == 0),
    }
    return F.struct(
        *(value.alias(name) for name, value in (measures | verdict).items())
    )
