"""Test scalar expressions with fixed cases and against Python reference implementations on generated inputs.

The malformed timestamps, numbers and JSON are synthetic test data.
"""

import json
import statistics
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayloom.functions import json_values, numbers, text, times
from assayloom.functions.analytes import rule_flag, match_rule_number
from assayloom.functions.clinical import critical_reason
from assayloom.functions.draws import RowRandomGenerator
from assayloom.operators.conform import create_literal_df
from tests import brute_force
from tests.support import collect_tuples

FEW_LARGE_EXAMPLES = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def apply(spark, function, values, data_type="string"):
    df = create_literal_df(spark, [{"x": value} for value in values], f"x {data_type}")
    return [result for (result,) in df.select(function(F.col("x"))).collect()]


def assert_maps(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def joined_strings(*parts):
    return st.lists(
        st.tuples(*map(st.sampled_from, parts)).map("".join), min_size=150, max_size=150
    )


def test_trim_removes_only_surrounding_unicode_whitespace(spark):
    assert set(text.WHITE_SPACE) == set(brute_force.SPACES)
    padded = f"{text.WHITE_SPACE}a \tb{text.WHITE_SPACE}"
    assert_maps(spark, text.trimmed, {padded: "a \tb", "​a": "​a", " ": "", None: None})
    assert_maps(
        spark, numbers.as_number, {f"{text.WHITE_SPACE}1{text.WHITE_SPACE}": 1.0}
    )


def test_title_case_capitalizes_after_any_non_letter(spark):
    cases = {
        "partially_paid": "Partially_Paid",
        "WRITTEN-OFF": "Written-Off",
        "\tpayé 2x": "\tPayé 2X",
    }
    cases |= {"": "", None: None}
    assert_maps(spark, text.title_case, cases)


def test_placeholder_keys_are_case_sensitive(spark):
    assert_maps(
        spark,
        text.usable_key,
        {" 7 ": "7", "NULL": "NULL"} | dict.fromkeys(["nan", " None", "null", ""]),
    )


def test_as_number_parses_valid_input_and_returns_null_otherwise(spark):
    valid = {"1.": 1.0, "+.5": 0.5, "-1e3": -1000.0, "1e-999": 0.0, "9" * 30: 1e30}
    invalid = [
        "nan",
        "inf",
        "Infinity",
        "3d",
        "3f",
        "0x1p3",
        "4,7",
        "1_0",
        "١",
        ".",
        "1e",
        "1e999",
        "9" * 400,
        None,
    ]
    assert_maps(spark, numbers.as_number, valid | dict.fromkeys(invalid))


def test_as_decimal_rounds_half_away_from_zero(spark):
    cases = {
        "1.005": "1.01",
        "-0.125": "-0.13",
        "99999999.994": "99999999.99",
        "0e50": "0",
        "1e-999999999": "0",
    }
    overflow_cases = dict.fromkeys(["99999999.995", "1e999999999"])
    expected = {raw: Decimal(value) for raw, value in cases.items()} | overflow_cases
    assert_maps(spark, lambda x: numbers.as_decimal(x, numbers.MEASUREMENT), expected)


def test_as_id_preserves_64_bit_precision(spark):
    max_long = 2**63 - 1
    valid = {
        "7": 7,
        "7.0": 7,
        " 7\n": 7,
        "7e2": 700,
        "-0.0": 0,
        f"{max_long}.0": max_long,
        str(-max_long - 1): -max_long - 1,
    }
    assert_maps(
        spark,
        numbers.as_id,
        valid | dict.fromkeys(["7.5", "nan", "1e-50", str(max_long + 1), "", None]),
    )


def test_as_id_accepts_only_exact_integers(spark):
    valid = {"7." + "0" * 50: 7, "700e-2": 7, "0.07E+2": 7, "-.5e1": -5, "0.0e-999": 0}
    assert_maps(
        spark,
        numbers.as_id,
        valid
        | dict.fromkeys(
            ["7.00000000000000000001", "701e-2", "6." + "9" * 40, "1e-999"]
        ),
    )


def test_two_decimals_rounds_half_to_even(spark):
    assert_maps(
        spark,
        numbers.two_decimals,
        {0.125: 0.12, 0.135: 0.14, 1.015: 1.01, 1e307: 1e307, None: None},
        "double",
    )
    assert str(*apply(spark, numbers.two_decimals, [-0.001], "double")) == "0.0"


def test_steady_sum_is_exact_for_amounts_and_handles_extreme_values(spark):
    def compute_sum(values):
        (result,) = apply(spark, numbers.steady_sum, values, "double")
        return result

    assert compute_sum([0.1] * 10) == 1.0
    assert compute_sum([1e-9, 2e-9, None]) == pytest.approx(3e-9)
    assert compute_sum([1e305, 1.0]) == 1e305
    assert compute_sum([None]) == 0.0


@FEW_LARGE_EXAMPLES
@given(
    joined_strings(
        ["", " ", "$"],
        ["", "+", "-"],
        ["", "0", "12", "9" * 9],
        ["", ".", ","],
        ["", "005", "9" * 25],
        ["", "e2", "E-7", "d"],
    )
)
def test_number_parsing_matches_reference(spark, values):
    assert apply(spark, numbers.as_number, values) == list(
        map(brute_force.number, values)
    )
    decimals = apply(
        spark, lambda x: numbers.as_decimal(x, numbers.MEASUREMENT), values
    )
    assert decimals == [brute_force.decimal(value, 10, 2) for value in values]


@FEW_LARGE_EXAMPLES
@given(
    joined_strings(
        ["", "", "\t"],
        [
            "2025-03-09",
            "2024-02-29",
            "2025-12-31",
            "2025-02-29",
            "0000-01-01",
            "2025-3-9",
        ],
        ["", "T02:30", " 23:59:59", "T00:00:00.5", "T01:02:03.000004"]
        + ["T01:02:03.1234567", "T24:00", "T10:00:60", "T10"],
        ["", "", "Z", "+05:30", "-23:59", "+24:00", "+0530", " UTC"],
        ["", "", "\n"],
    )
)
def test_timestamp_parsing_matches_reference(spark, values):
    assert apply(spark, times.as_time, values) == list(map(brute_force.time, values))


def test_offsets_are_converted_to_utc(spark):
    assert_maps(
        spark,
        times.as_time,
        {"2026-01-01T01:00+05:30": datetime(2025, 12, 31, 19, 30), "2026-01-01Z": None},
    )
    tz_aware = datetime(2026, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert apply(spark, lambda _: times.time_literal(tz_aware), [""]) == [
        datetime(2025, 12, 31, 23)
    ]


def test_durations_ignore_session_timezone_dst_transition(spark):
    start = times.time_literal(datetime(2025, 3, 9, 1, 30))
    cases = {
        "2025-03-09T02:30": 1.0,
        "2025-03-09T03:30": 2.0,
        "2025-03-09T01:00": -0.5,
        "junk": None,
    }
    assert_maps(
        spark, lambda end: times.hours_between(start, times.as_time(end)), cases
    )


def test_age_is_truncated_toward_zero(spark):
    cases = {"1980-05-10": 45, "2026-12-01": 0, "2028-01-01": -1, "": None}
    assert_maps(
        spark,
        lambda birth_date: times.age_in_years(
            times.as_day(birth_date), date(2026, 2, 15)
        ),
        cases,
    )


def test_critical_reasons(spark):
    nan = float("nan")
    cases = [
        ("1", "NUMERIC", 2.0, 9.0, "critical", "below", "below"),
        ("10", "numeric", None, 9.0, None, "above", "above"),
        ("9", "numeric", 9.0, 9.0, "normal", None, None),
        ("5", "numeric", nan, nan, None, None, None),
        ("10", " numeric", 2.0, 9.0, None, None, "above"),
        ("high", "numeric", 2.0, 9.0, " Critical\t", "flagged", "flagged"),
    ]
    schema = "value string, result_type string, critical_min double, critical_max double, flag string"
    results_df = spark.createDataFrame([case[:5] for case in cases], schema)
    assert collect_tuples(
        results_df, critical_reason(), critical_reason(numeric_tests_only=False)
    ) == [case[5:] for case in cases]


def test_flag_rules_at_boundary_values(spark):
    normal_abnormal_critical = {
        "Glucose": ("70 99", "69.9 180", "180.1"),
        "Hemoglobin A1c": ("5.6", "5.7 9.9", "10"),
        "VLDL": ("99", "100 189", "190"),
        "HDL": ("40", "25 39", "24"),
        "Triglycerides": ("149", "150 499", "500"),
        "Cholesterol, total": ("199", "200 299", "300"),
        "Creatinine": ("0.6 1.3", "0.5 2.9", "3"),
        "BUN": ("7 20", "6 59", "60"),
        "WBC": ("4 11", "3.9 24.9", "25"),
        "Hgb": ("12 17.5", "11 19.9", "20"),
        "Urine protein": ("14", "15 199", "200"),
        "Rapid flu": ("Negative", "negative Positive 5", ""),
        "Remnant cholesterol": ("999 text", "", ""),
    }
    cases = [
        (name, value, flag)
        for name, groups in normal_abnormal_critical.items()
        for flag, values in zip(("normal", "abnormal", "critical"), groups)
        for value in values.split()
    ]
    cases += [("Glucose", "high", None), ("COVID", None, None), (None, None, "normal")]
    results_df = spark.createDataFrame(cases, "name string, value string, flag string")
    flag = rule_flag(match_rule_number("name"), "value", numbers.as_number("value"))
    assert collect_tuples(results_df, "name", "value", flag) == cases


@pytest.mark.parametrize(
    "body",
    [
        '{"a":1} x',
        "[1]]",
        "1 2",
        "1,2",
        "[1,]",
        "{'a':1}",
        "[NaN]",
        '{"a":',
        "",
        " ",
        None,
    ],
)
def test_parse_body_rejects_malformed_json(body):
    assert json_values.parse_body(body, ("data",), dict) == ("malformed", [])


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("12.0", "12"),
        ("1200.00", "1200"),
        ("1e21", "1" + "0" * 21),
        ("-1.5E-7", "-0.00000015"),
        ("0e0", "0"),
        ("1e999999999", "1e+999999999"),
        ("12345678901234567890.123456789", "12345678901234567890.123456789"),
        ('"12.0"', "12.0"),
        (r'"\ud83d\ude00 \ud83d \\ud83d"', "\U0001f600 \ufffd \\ud83d"),
        ("true", "true"),
        ('[1, {"z": "é\\n", "a": null}]', '[1,{"z":"é\\n","a":null}]'),
        ("null", None),
    ],
)
def test_field_text_normalizes_numbers_and_preserves_strings(value, expected):
    shape, texts = json_values.parse_body(
        f'{{"x": {value}}}', (), lambda record: json_values.field_text(record["x"])
    )
    assert (shape, texts) == ("object", [expected])


def flatten(document):
    _, (leaves,) = json_values.parse_body(document, (), json_values.leaves)
    return [
        (path, text if json_type == "string" else json.loads(text or json_type))
        for path, json_type, text, _ in leaves
    ]


NAMES = st.sampled_from(["z", "a", "A", "a.z", "", 'é "x"'])
SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text()
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(NAMES, children),
    max_leaves=12,
)


@settings(derandomize=True, database=None, deadline=None)
@given(st.dictionaries(NAMES, VALUES))
def test_leaves_match_recursive_reference(document):
    assert flatten(json.dumps(document)) == list(brute_force.leaves(document).items())


def test_leaves_are_extracted_from_deeply_nested_json():
    assert flatten('{"n":' * 600 + "1" + "}" * 600) == [(".".join("n" * 600), 1)]


def test_random_samples_follow_expected_distributions(spark):
    rng = RowRandomGenerator(7, "id")
    sample_columns = (
        rng.standard_normal("x"),
        rng.between("y", 2, 5),
        rng.distinct_below("z", 4, 3),
    )
    rows = collect_tuples(spark.range(12_000), *sample_columns)
    normal_samples, uniform_samples, distinct_samples = zip(*rows)
    assert statistics.fmean(normal_samples) == pytest.approx(0, abs=0.04)
    assert statistics.stdev(normal_samples) == pytest.approx(1, abs=0.04)
    assert Counter(uniform_samples) == pytest.approx(
        dict.fromkeys(range(2, 6), 3000), rel=0.08
    )
    permutation_counts = Counter(map(tuple, distinct_samples))
    assert all(
        len(set(permutation)) == 3 and set(permutation) <= set(range(4))
        for permutation in permutation_counts
    )
    assert list(permutation_counts.values()) == pytest.approx([500] * 24, rel=0.2)


@given(
    st.lists(
        st.sampled_from(
            [
                *"[]{},: \n1",
                '"a"',
                '"a":',
                "-2.5e1",
                "null",
                "NaN",
                "[]",
                "{}",
                "[1,2]",
                '{"b":[{}]}',
            ]
        )
    )
)
@settings(max_examples=2000, deadline=None)
def test_parse_without_limits_matches_standard_parser(parts):
    for text in (template % "".join(parts) for template in ("%s", "[%s]", '{"k":%s}')):
        if json_values.parse_body(text, (), dict)[0] == "malformed":
            with pytest.raises(json.JSONDecodeError):
                json_values.parse_without_limits(text)
        else:
            assert json_values.parse_without_limits(text) == json.loads(
                text, parse_float=Decimal
            )
