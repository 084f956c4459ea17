"""Test sort order, parameters, failure handling and error bounds of reports, data quality checks and estimates."""

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from assayloom.errors import ValidationError
from assayloom.plans import insights, quality, reports
from assayloom.sources.schemas import LISTING_SCHEMAS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_stored_rows,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (reports.orders_with_results, ["order_id", "result_id"]),
        (reports.orders_with_optional_results, ["order_id", "result_id"]),
        (reports.review_split, ["review_state", "result_id"]),
    ],
)
def test_report_rows_are_sorted(spark, odd_lab, job, columns):
    sort_keys = [
        [row[name] for name in columns] for row in job(spark, odd_lab).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_orders_and_results_are_joined_and_sorted_in_one_shuffle(
    spark, lab, as_if_large
):
    results = [{"result_id": n, "order_id": n % 20} for n in range(60)]
    joined_df = reports.orders_with_results(
        spark, lab(lab_orders=[{"order_id": n} for n in range(9)], lab_results=results)
    )
    plan = get_physical_plan(joined_df)
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_only_earliest_records_with_non_null_ids_are_joined(spark, lab, as_if_large):
    orders = [
        {"order_id": order_id, "patient_user_id": patient_id}
        for order_id, patient_id in ((2, None), (1, 5), (1, 6), (None, 7))
    ]
    result_rows = [
        (9, 1, "a"),
        (9, 2, "b"),
        (8, 2, None),
        (7, None, "c"),
        (7, 1, "d"),
        (None, 1, "e"),
        (6, 3, "f"),
    ]
    results = [
        dict(zip(("result_id", "order_id", "value"), row))
        for row in [*result_rows, (5, 1, ""), (5, 1, "")]
    ]
    joined_df = reports.orders_with_results(
        spark, lab(lab_orders=orders, lab_results=results)
    )
    assert collect_tuples(joined_df.drop("test_name", "flag")) == [
        (1, 5, 5, ""),
        (1, 5, 9, "a"),
        (2, None, 8, None),
    ]
    assert (
        collect_tuples(reports.orders_with_results(spark, lab(lab_orders=orders))) == []
    )
    assert (
        collect_tuples(reports.orders_with_results(spark, lab(lab_results=results)))
        == []
    )


def test_long_and_short_series_skip_incomplete_and_superseded_results(
    spark, lab, as_if_large
):
    def make_result(result_id, patient_id, value, performed_at="2026-01-01"):
        ids = {"result_id": result_id, "patient_user_id": patient_id, "test_type_id": 1}
        return ids | {"value": value, "performed_at": performed_at}

    long_series = [make_result(100 + n, 1, str(n)) for n in range(80)]
    short_series = [
        make_result(1, 1, "0"),
        make_result(1, 2, "7", "2026-01-02"),
        make_result(2, 2, "5"),
        make_result(2, 2, "5"),
    ]
    excluded_results = [
        make_result(3, 2, "9"),
        make_result(3, 2, None),
        make_result(None, 2, "1"),
        make_result(4, None, "1"),
        make_result(5, 2, "1", ""),
    ]
    changes_df = insights.patient_result_changes(
        spark, lab(lab_results=long_series + short_series + excluded_results)
    )
    assert_same_rows(
        collect_tuples(
            changes_df, "result_id", "series_no", "value_change", "hours_since_previous"
        ),
        [(2, 1, None, None), (1, 2, 2.0, 24.0), (100, 1, None, None)]
        + [(100 + n, n + 1, 1.0, 0.0) for n in range(1, 80)],
    )


def test_query_parameters_are_safe_from_sql_injection(spark, lab):
    flag = "x' OR '1'='1 {results} :min_count --"
    results = [
        {"result_id": 1, "test_name": "A", "flag": flag},
        {"result_id": 2, "test_name": "B", "flag": "x"},
    ]
    counts_df = reports.result_counts_by_test(
        spark, lab(lab_results=results), flag=flag, min_count=1
    )
    assert sorted(collect_tuples(counts_df)) == [
        ("at_least", 1, "A", 1),
        ("at_least", 2, "B", 1),
        ("with_flag", 1, "A", 1),
    ]


def test_newest_records_respects_limit(spark, lab):
    source = lab(lab_orders=[{"order_id": order_id} for order_id in (1, 3, None, 3, 2)])
    assert collect_tuples(
        reports.newest_records(spark, source, limit=3), "position", "id"
    ) == [(1, 3), (2, 3), (3, 2)]


def test_strict_validation_error_includes_dataset_and_check(spark, odd_lab):
    assert quality.validate_datasets(spark, odd_lab, strict=True).count() == 18
    source = {
        "lab_orders": spark.sql("SELECT 1 AS ORDER_ID"),
        "lab_results": spark.sql("SELECT CAST(NULL AS bigint) AS result_id"),
        "invoices": spark.sql("SELECT 1 AS id"),
    }
    expected = "lab_results fails not_empty; invoices fails not_empty; invoices fails key_present"
    with pytest.raises(ValidationError, match=expected):
        quality.validate_datasets(spark, source, strict=True)


def test_table_profile(spark, any_lab):
    expected = []
    for table_name in LISTING_SCHEMAS:
        rows = brute_force.listing(any_lab, table_name)
        for position, column in enumerate(rows[0], start=1):
            expected.append(
                (
                    table_name,
                    column,
                    position,
                    len(rows),
                    sum(row[column] is None for row in rows),
                )
            )
    assert_same_rows(
        quality.table_profile(spark, any_lab).drop("data_type").collect(), expected
    )


def test_normal_ranges_match_reference(spark, any_lab):
    sorted_results = sorted(
        brute_force.listing(any_lab, "lab_results"), key=lambda row: row["arrival_no"]
    )
    values_by_test = defaultdict(list)
    for result_id, row in {row["result_id"]: row for row in sorted_results}.items():
        if None not in (
            result_id,
            row["test_type_id"],
            value := brute_force.number(row["value"]),
        ):
            values_by_test[row["test_type_id"]].append(value)
    expected = []
    for test_type_id, values in values_by_test.items():
        inliers, iterations = brute_force.sigma_clip(values)
        mean = statistics.fmean(inliers)
        range_stats = (None, None, None)
        if len(inliers) > 1:
            stddev = statistics.stdev(inliers)
            range_stats = stddev, mean - 1.96 * stddev, mean + 1.96 * stddev
        expected.append(
            (test_type_id, len(values), len(inliers), iterations, mean, *range_stats)
        )
    assert_same_rows(quality.trimmed_normal_ranges(spark, any_lab).collect(), expected)


def test_extreme_values_are_clipped_as_outliers(spark, lab):
    values = [(1, value) for value in ["11", "13"] * 20 + ["1e200", "-1.7e308"]] + [
        (2, "1e-200"),
        (2, "3e-200"),
    ]
    source = lab(
        lab_results=[
            {"result_id": n, "test_type_id": test_type_id, "value": text}
            for n, (test_type_id, text) in enumerate(values)
        ]
    )
    ranges = sorted(
        collect_tuples(
            quality.trimmed_normal_ranges(spark, source),
            "kept_count",
            "rounds",
            "mean_value",
            "sd_value",
        )
    )
    assert ranges == [
        pytest.approx((2, 0, 2e-200, 2**0.5 * 1e-200), rel=1e-9, abs=0),
        pytest.approx((40, 2, 12, (40 / 39) ** 0.5)),
    ]


def test_approx_percentiles_are_within_rank_error_bounds(spark, data_dir):
    source = str(data_dir / "sf0.01")
    minutes_by_group = defaultdict(list)
    for row in brute_force.listing(source, "lab_results"):
        start = brute_force.time(row["ordered_at"])
        end = brute_force.time(row["performed_at"])
        for group in (
            (("test", row["test_type_id"]), ("all", None)) if start and end else ()
        ):
            minutes_by_group[group].append((end - start).total_seconds() / 60)
    estimates = insights.approx_turnaround_percentiles(spark, source).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*group, len(values)) for group, values in minutes_by_group.items()],
    )
    for scope, test_type_id, count, *percentiles in estimates:
        values = sorted(minutes_by_group[scope, test_type_id])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_approx_unique_patients_is_within_tolerance_in_every_scope(spark, any_lab):
    patients_by_group = defaultdict(list)
    for row in brute_force.listing(any_lab, "lab_orders"):
        doctor_id = row["ordered_by_doctor_id"]
        patient_id = row["patient_user_id"]
        ordered_at = brute_force.time(row["ordered_at"])
        if None not in (doctor_id, patient_id, ordered_at):
            month = f"{ordered_at:%Y-%m}"
            scopes = {
                "doctor_month": (doctor_id, month),
                "doctor": (doctor_id, None),
                "month": (None, month),
            }
            for group in (
                *((scope, *key) for scope, key in scopes.items()),
                ("all", None, None),
            ):
                patients_by_group[group].append(patient_id)
    estimates = insights.approx_unique_patients(spark, any_lab).collect()
    assert_same_rows(
        [row[:4] for row in estimates],
        [
            (*group, len(patient_ids))
            for group, patient_ids in patients_by_group.items()
        ],
    )
    assert all(
        row.unique_patients
        == pytest.approx(len(set(patients_by_group[row[:3]])), rel=0.05)
        for row in estimates
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark, out):
    orders_df = spark.range(600_000).select(
        (F.col("id") % 2).alias("ordered_by_doctor_id"),
        (F.col("id") % 200_001).alias("patient_user_id"),
        F.lit("2026-01-01").alias("ordered_at"),
    )
    estimates_df = insights.approx_unique_patients(
        spark, {"lab_orders": orders_df}, out
    )
    assert [row.unique_patients for row in estimates_df.collect()] == pytest.approx(
        [200_001] * 6, rel=0.03
    )
    assert all(
        len(row.patients) < 17_000
        for row in read_stored_rows(spark, out, "patient_sketches").collect()
    )
