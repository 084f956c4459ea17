"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from assayloom.llm.pii import find_personal_data, train_pii_tagger
from assayloom.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from assayloom.llm.pii_patterns import find_pattern_spans
from assayloom.llm.queries import personal_data_report
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, random_text


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(text):
    return (
        sum(
            sum(extract_digits(str(digit << position % 2)))
            for position, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "a é _ @ . - + ( 0 0007 25 256 b.c @x.y 1.2.3 4111111111111111 +15551234567".split()
            + [" "]
        )
    )
)
def test_linear_time_patterns_match_reference(fragments):
    assert list(find_pattern_spans("".join(fragments))) == reference_spans(
        "".join(fragments)
    )


def test_long_character_runs_avoid_quadratic_backtracking():
    assert list(
        find_pattern_spans(f"{'a' * 10**6} @ {'1' * 10**5} {'0' * 5000}1.2.3.4")
    ) == [("ip", 1_100_004, 1_105_011)]


def test_report_matches_reference_patterns(spark, sample_texts):
    texts = [
        *sample_texts,
        *EDGE_CASE_TEXTS,
        "😀 4111111111111111@a.b +1.22.133.244 5 😀 1.2.3.4.5",
    ]
    report = personal_data_report(spark, {"documents": documents(spark, texts)})
    for text, (*counts, digest, spans) in zip(
        texts, collect_by_id(report, *report.columns[1:]), strict=True
    ):
        expected = sorted(reference_spans(text), key=lambda span: span[1])
        expected_strings = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected_strings).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_strings
        ] == expected_strings


def test_tagger_finds_pii_missed_by_patterns_and_preserves_clean_text(spark, tagger):
    cases = {
        "Größe: call (202) 555-0143 today": "Größe: call [PHONE] today",
        'set token = "0f3a9c71be5d48a2c6e07b19d4f85a3c7e21b690" first': 'set token = "[SECRET]" first',
        "SSN: 078-05-1120\nfrom 2001:db8:85a3::7334": "SSN: [SSN]\nfrom [IP]",
        "ask josé.12@mail.example.com or bo@example.org!": "ask [EMAIL] or [EMAIL]!",
    }
    clean_texts = [
        random_text(3, 500),
        "On 2024-05-17 at 10:30, order 4111111111111112 cost $1,250.00 (version 3.11.4).",
    ]
    result = find_personal_data(documents(spark, [*cases, *clean_texts]), tagger)
    assert collect_by_id(result, "redacted") == [*cases.values(), *clean_texts]


def test_recall_and_precision_on_held_out_examples(spark, tagger):
    rows = find_personal_data(
        generate_synthetic_examples(spark, count=600, seed=1), tagger
    ).collect()
    # Random digits rarely form a valid card number or IP address, and invalid ones are intentionally rejected.
    expected, predicted = (
        {
            (row.text, *span[:3])
            for row in rows
            for span in row[column]
            if span.kind not in ("card", "ip")
        }
        for column in ("spans", "pii")
    )
    assert len(expected & predicted) > 0.95 * len(expected) > 200
    assert len(expected & predicted) > 0.92 * len(predicted)


def test_training_handles_nulls_and_empty_input(spark):
    rows = [("badge AB-123 here", [("badge", 6, 12), None, (None, 0, 1)])] * 9 + [
        (None, None),
        ("plain words", []),
    ]
    docs = documents(spark, ["my badge XY-987 and a@b.cd"])
    for examples, expected in (
        (rows, "my badge [BADGE] and [EMAIL]"),
        ([], "my badge XY-987 and [EMAIL]"),
    ):
        tagger = train_pii_tagger(spark.createDataFrame(examples, EXAMPLE_SCHEMA))
        assert collect_by_id(find_personal_data(docs, tagger), "redacted") == [expected]
