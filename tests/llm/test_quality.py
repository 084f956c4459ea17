"""Tests for quality rules against a pure Python reference and ground-truth labels."""

import re
from collections import Counter

import pytest

from assayloom.llm.quality import Rule, apply_quality_rules
from assayloom.llm.queries import quality_report
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, random_text

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(char in "#*$%&|<>" for char in text), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference(spark, sample_texts):
    half_repeated = " ".join(map(str, [*range(13), *range(100, 126), *range(13)]))
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\r\nx\nx\n \n \n",
        half_repeated,
        random_text(1, 150_000),
    ]
    report = quality_report(spark, {"documents": documents(spark, texts)})
    assert collect_by_id(report, *COUNT_COLUMNS) == [
        reference_counts(text or "") for text in texts
    ]


def test_each_quality_defect_fails_expected_rule(spark):
    clean_text = random_text(1, 240).replace("\n", " and the\n")
    lines = clean_text.split("\n")
    cases = {
        clean_text: [],
        clean_text.replace(" ", " | ", 40): ["symbol_ratio"],
        clean_text.upper(): ["shouting_ratio"],
        clean_text.replace("the", "teh").replace("and", "nad"): ["stop_word_ratio"],
        clean_text + "\nmenu" * 12: ["duplicate_line_ratio"],
        "\n".join(f" • {line}" for line in lines): ["bullet_line_ratio"],
        "\n".join(f"{line}... " for line in lines): ["ellipsis_line_ratio"],
        clean_text + "q" * 2000: ["mean_word_length"],
    }
    result = apply_quality_rules(documents(spark, list(cases)))
    assert collect_by_id(result, "failed_rules", "kept") == [
        (failed_rules, not failed_rules) for failed_rules in cases.values()
    ]


def test_applies_and_validates_custom_rules(spark):
    docs = documents(spark, [random_text(1, n_words) for n_words in (49, 59, 60, 61)])
    assert collect_by_id(
        apply_quality_rules(docs, [Rule("n_words", 60, 60)]), "kept"
    ) == [False, False, True, False]
    assert collect_by_id(apply_quality_rules(docs, []), "kept") == [
        False,
        True,
        True,
        True,
    ]
    with pytest.raises(ValueError, match="n_wrods"):
        apply_quality_rules(docs, [Rule("n_wrods")])


def test_filter_decisions_match_labels(spark, sample, sample_labels):
    labeled_report = (
        quality_report(spark, sample)
        .where("NOT base_failed")
        .toPandas()
        .merge(sample_labels)
    )
    assert (labeled_report.kept == (labeled_report.quality == 1)).mean() > 0.98
