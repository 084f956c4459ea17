"""Small test cases with hand-calculated expected results for each job: nulls, ties, duplicates and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from assayloom.plans import (
    boards,
    etl,
    insights,
    kpis,
    model,
    quality,
    reports,
    roster,
    store,
)
from tests.support import read_exported_rows, collect_tuples

_ = None
DAY, NEXT_DAY = "2026-01-01", "2026-01-02"


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def at(hours):
    return datetime(2026, 1, 1) + timedelta(hours=hours)


USERS = table(
    "user_id first_name last_name username role",
    (1, " Ada\t", "Berg", "doc1", "doctor"),
    (2, _, " ", "nurse2", "NURSE "),
    (3, "", "Cole", "patient3", "PATIENT"),
    (4, "Dan", _, "Doc4", "NURSE"),
)


@pytest.fixture
def check(spark, lab):
    """Return a helper that runs a job on the given tables plus ``USERS`` and asserts its output, ignoring row order.

    All columns are compared unless ``columns`` names a subset.
    """

    def assert_job_output(job, expected, columns="", **tables):
        actual = collect_tuples(
            job(spark, lab(lab_users=USERS, **tables)), *columns.split()
        )
        assert len(actual) == len(expected) and all(
            actual.count(row) == expected.count(row) for row in expected
        ), actual

    return assert_job_output


def test_clean_users(check):
    expected = [
        (1, "doc1", "Ada Berg", "Ada Berg", "doctor", "doctor", _, _),
        (2, "nurse2", "", "nurse2", "nurse", _, _, _),
        (3, "patient3", "Cole", "Cole", "patient", "patient", _, _),
        (4, "Doc4", "Dan", "Dan", _, "nurse", _, _),
    ]
    check(model.clean_users, expected)


def test_account_role_conflicts(check):
    check(
        quality.account_role_conflicts,
        [(2, "nurse", _), (4, _, "nurse")],
        "user_id prefix_group role_group",
    )


def test_clean_patients_and_admissions_timeline(check):
    columns = "patient_id user_id date_of_birth current_status admission_date allergies"
    duplicate_row = (_, 8, "2000-07-02T00:30+01:00", " in ", DAY, "None")
    patients = table(
        columns,
        duplicate_row,
        duplicate_row,
        (5, 8, "2001-02-30", "", " ", _),
        (_, _, "2027-12-01", _, DAY, ""),
    )
    expected = [(8, date(2000, 7, 1), "IN", at(0), "None")] * 2 + [
        (5, _, "", _, _),
        (_, date(2027, 12, 1), _, at(0), ""),
    ]
    check(
        model.clean_patients,
        expected,
        columns.replace("patient_id user_id", "patient_key"),
        patients=patients,
    )
    check(
        boards.admissions_timeline,
        [(8, 25), (8, 25), (_, -1)],
        "patient_key age",
        patients=patients,
    )


def test_clean_and_enrich_orders(check):
    columns = "patient_user_id ordered_by_doctor_id ordered_at priority status notes"
    orders = table(
        columns,
        (3, 1, "2026-01-01T00:00+01:00", " Urgent", "DRAFT\n", " A b "),
        (1, 4, "soon", _, "", _),
    )
    expected_cleaned = [(at(-1), "2025-12", "urgent", "draft", "A b"), (_, _, _, "", _)]
    check(
        model.clean_orders,
        expected_cleaned,
        "ordered_at order_month priority status notes",
        lab_orders=orders,
    )
    expected_enriched = [(" Urgent", "Ada Berg", "patient3"), (_, _, _)]
    check(
        model.enrich_orders,
        expected_enriched,
        "priority ordering_doctor_name patient_username",
        lab_orders=orders,
    )


def test_clean_results(check):
    results = table(
        "performed_at doctor_reviewed_at published_at value flag publish_status",
        (f"{DAY} 02:00", f"{DAY}T01:30Z", NEXT_DAY, " 1e2", " High", "draft"),
        (_, DAY, "junk", "nan", _, "PUBLISHED"),
        (DAY, _, _, "4,7", "", " published"),
    )
    expected = [
        (1, _, at(2), at(1.5), at(24), 100, "high", -0.5, 22, True),
        (2, _, _, at(0), _, _, _, _, _, True),
        (3, _, at(0), _, _, _, "", _, _, False),
    ]
    check(model.clean_results, expected, lab_results=results)


def test_clean_enrich_and_aggregate_invoices(check):
    invoices = table(
        "invoice_id patient_user_id patient_id total status created_at paid_at",
        (7, 3, 1, "-2.5", "PAID", DAY, f"{NEXT_DAY} 12:00"),
        (7, _, 3, "10", " paid", NEXT_DAY, DAY),
        (_, 1, 3, "$9.50", _, DAY, _),
    )
    expected_cleaned = [(3, -2.5, "paid", 1.5), (3, 10, "paid", -1), (1, 0, _, _)]
    check(
        model.clean_invoices,
        expected_cleaned,
        "patient_key total status days_to_pay",
        invoices=invoices,
    )
    expected_enriched = [(-2.5, "PAID", "Cole"), (10, " paid", "Cole"), (_, _, _)]
    check(
        model.enrich_invoices,
        expected_enriched,
        "total status patient_name",
        invoices=invoices,
    )
    check(
        kpis.billing_kpis,
        [(3, "Cole", 1, 7.5, 0.25, 1), (1, _, 0, 0, _, 0)],
        invoices=invoices,
    )


def test_clean_test_types(check):
    columns = "test_type_id name normal_min normal_max critical_max"
    test_types = table(columns, (1, " BUN ", " 7", "2e1", "inf"), (2, _, "", "<5", _))
    check(
        model.clean_test_types,
        [(1, "BUN", 7, 20, _), (2, _, _, _, _)],
        columns,
        test_types=test_types,
    )


RELATED_TABLES = {
    "test_types": table("test_type_id name unit", (5, " BUN", "mg")),
    "lab_orders": table(
        "order_id patient_user_id ordered_by_doctor_id ordered_at status",
        (9, 3, 4, DAY, " Draft"),
        (9, 1, 1, NEXT_DAY, "later"),
        (_, 3, 1, DAY, "no id"),
    ),
    "lab_results": table(
        "order_id test_type_id performed_by doctor_reviewed_by test_name ordered_at doctor_name",
        (9, 5, 2, 1, _, "junk", _),
        (9, 5, 1, 4, "old", DAY, ""),
        (_, 6, 77, _, "BUN", _, _),
    ),
}


def test_enrich_results(check):
    order_fields = 3, 4, _, "Cole", at(0), _, " Draft"
    expected = [
        (
            1,
            _,
            9,
            " BUN",
            "mg",
            _,
            "nurse2",
            "nurse2",
            "Ada Berg",
            "doc1",
            *order_fields,
        ),
        (2, _, 9, " BUN", "mg", _, _, _, _, _, *order_fields),
        (3, *[_] * 16),
    ]
    check(model.enrich_results, expected, **RELATED_TABLES)


def test_enrich_results_named(check):
    expected = [
        (1, _, "BUN", "mg", 3, at(0), "draft", "nurse2", "Ada Berg", "Dan"),
        (2, _, "old", "mg", 3, at(0), "draft", "Ada Berg", "Dan", ""),
        (3, _, "BUN", _, _, _, _, "Unknown", "Unknown", "Unknown"),
    ]
    check(model.enrich_results_named, expected, **RELATED_TABLES)


def test_stale_result_details(check):
    missing_fields = [
        (name, 3, 3, 0, 0)
        for name in "unit patient_user_id order_status performed_by_name reviewed_by_name".split()
    ]
    populated_fields = [
        ("test_name", 3, 1, 0, 1),
        ("ordered_at", 3, 2, 1, 0),
        ("doctor_name", 3, 2, 0, 1),
    ]
    check(
        quality.stale_result_details,
        missing_fields + populated_fields,
        **RELATED_TABLES,
    )


def test_staff_and_test_kpis(check):
    results = table(
        "result_id test_type_id performed_by doctor_reviewed_by performed_at published_at value flag",
        (1, 5, 2, 1, DAY, f"{DAY} 01:00", "0.25", "CRITICAL"),
        (1, 5, 2, 1, DAY, f"{DAY} 02:00", "0", "High"),
        (_, 5, 2, 1, DAY, _, "x", " critical"),
        (2, 6, _, _, _, _, _, _),
    )
    tables = RELATED_TABLES | {"lab_results": results}
    check(kpis.nurse_kpis, [(2, "nurse2", 1, 1.5, 1, 1), (_, _, 1, _, 0, 0)], **tables)
    check(
        kpis.per_test_kpis, [(" BUN", 1, 66.67, 0.12, 33.33), (_, 1, 0, _, 0)], **tables
    )
    expected_doctor_kpis = [
        (1, "Ada Berg", 1, 2, 1, 2, _, 1.5),
        (4, _, 1, 1, 0, 0, _, _),
        (_, _, 0, 0, 1, 0, _, _),
    ]
    check(kpis.doctor_kpis, expected_doctor_kpis, **tables)


def test_critical_results(check):
    results = table(
        "result_type value critical_min critical_max flag doctor_name ordered_at performed_at",
        ("NUMERIC", "0.9", 1, 0, "critical", " Dr ", NEXT_DAY, DAY),
        ("numeric", "5.1", float("nan"), 5, _, _, _, DAY),
        ("numeric", "5", 5, 5, "high", _, _, _),
        (" numeric", "9", 1, 5, _, _, _, _),
        ("text", "Positive", 1, 5, " Critical", "", DAY, f"{DAY} 00:00:30"),
    )
    expected = [
        (1, "Dr", 0.9, "below", -1440),
        (2, "Unknown", 5.1, "above", _),
        (5, "", _, "flagged", 0.5),
    ]
    check(
        boards.critical_results,
        expected,
        "arrival_no doctor_name value_num reason turnaround_minutes",
        lab_results=results,
    )


def test_latest_published_result(check):
    results = table(
        "order_id result_id publish_status published_at",
        *[
            (1, 1, "published", f"{DAY}T10:00+05:00"),
            (1, 2, " Published", f"{DAY} 06:00"),
            (1, 3, "draft", NEXT_DAY),
        ],
        *[
            (2, _, "published", DAY),
            (2, 5, "published", DAY),
            (2, 5, "published", DAY),
            (2, 4, "published", "junk"),
        ],
        *[(_, 7, "published", _), (_, 6, "published", _), (3, 8, _, DAY)],
    )
    expected = [(1, 2, 2, at(6)), (2, 5, 5, at(0)), (_, 6, 9, _)]
    check(
        boards.latest_published_result,
        expected,
        "order_id result_id arrival_no published_at",
        lab_results=results,
    )


def test_order_workload_board(check):
    orders = table(
        "status ordered_by_doctor_id patient_user_id",
        ("a", 1, 0),
        ("A", 1, 10),
        ("", _, 100),
        (_, _, 90),
    )
    bins = [("0", 1, 0, 10), ("1", 1, 10, 20), ("9", 2, 90, 100)]
    expected = [
        *(("by_status", label, 1, _, _) for label in ("a", "A", "")),
        ("by_doctor", "1", 2, _, _),
    ]
    check(
        boards.order_workload_board,
        expected + [("patient_id_histogram", *row) for row in bins],
        lab_orders=orders,
    )


def test_key_quality_report(check):
    page = '[{"id": "nan", " Order_ID": 1.0}, {"order_id": " 1"}, {"order_id": "NAN"}, {"uuid": "u"}, null]'
    payloads = table(
        "payload_id dataset run_no body",
        *[(1, "orders", 1, page), (1, "orders", 1, page), (2, "orders", 2, '{"x": 1}')],
        *[(3, "results", 1, "<html>"), (4, "x_feed", 1, page)],
    )
    expected = [
        ("orders", 1, "order_id", 4, 1, 1, 2),
        ("orders", 2, _, 1, 1, 0, 0),
        ("results", 1, _, 0, 0, 0, 0),
    ]
    check(etl.key_quality_report, expected, api_payloads=payloads)


def test_duplicate_patient_groups(check):
    patients = table(
        "patient_id user_id email first_name last_name date_of_birth",
        *[
            (4, _, "A@x", _, _, _),
            (_, 2, " a@X", "Eva", "Ng", DAY),
            (9, 1, _, "eva ", "NG", f"{DAY} 23:00"),
        ],
        *[
            (5, _, "none", "Éva", "Ng", DAY),
            (6, _, "none", "", "Ng", DAY),
            (7, _, "b@x", "", "Ng", DAY),
        ],
        (_, _, "b@x", "Eva", "Ng", DAY),
    )
    check(
        quality.duplicate_patient_groups,
        [(2, 2, 3), (4, 2, 3), (9, 2, 3), (5, 5, 1), (6, 6, 1), (7, 7, 1)],
        patients=patients,
    )


STATUS_PATCHES = table(
    "patch_id entity order_id status sent_at",
    *[
        (1, "order", 1, "Draft", at(0)),
        (2, "order", 1, "reviewed", at(50)),
        (3, "order", 1, " published", at(26)),
    ],
    *[
        (3, "order", 1, " published", at(26)),
        (4, "order", 1, _, at(99)),
        (5, "user", 2, "cancelled", at(99)),
    ],
    *[
        (6, "order", 2, "draft", at(25)),
        (7, "order", 2, "reviewed", at(27)),
        (8, "order", _, "lost", at(0)),
    ],
)


def test_patch_orders_and_backlog_aging(check):
    orders = table(
        "order_id status ordered_at",
        *[
            (1, "draft", DAY),
            (2, "cancelled", "2026-06-30"),
            (3, "draft", DAY),
            (3, _, "2026-06-30 00:00:01"),
        ],
        *[
            (4, _, "2027-01-01"),
            (5, " A", "2026-06-01"),
            (6, "a", "junk"),
            (_, "a", DAY),
        ],
    )
    patched = [
        (1, " published", 4),
        (2, "reviewed", 2),
        (3, _, 0),
        (4, _, 0),
        (5, " A", 0),
        (6, "a", 0),
    ]
    check(
        store.patch_orders,
        patched,
        "order_id status patch_count",
        lab_orders=orders,
        record_patches=STATUS_PATCHES,
    )
    expected = [
        ("reviewed", _, "under_7_days", 1, datetime(2026, 6, 30)),
        (_, _, "under_1_day", 2, datetime(2026, 6, 30, 0, 0, 1)),
        ("a", _, "older", 1, datetime(2026, 6, 1)),
        ("a", _, "undated", 1, _),
    ]
    check(
        insights.backlog_aging,
        expected,
        lab_orders=orders,
        record_patches=STATUS_PATCHES,
    )


def test_patch_users(check):
    patches = table(
        "entity user_id role status",
        ("user", 1, "x", _),
        ("user", 1, "doctor", _),
        ("user", 2, _, ""),
        ("User", 3, "x", _),
    )
    expected = [
        (1, "doctor", _, False),
        (2, "NURSE ", "", True),
        (3, "PATIENT", _, False),
        (4, "NURSE", _, False),
    ]
    check(
        store.patch_users,
        expected,
        "user_id role status changed",
        record_patches=patches,
    )


def test_order_stage_durations(check):
    expected = [
        ("draft", "reviewed", 2, 2, 26, 50),
        ("reviewed", "published", 1, 1, -24, -24),
    ]
    check(insights.order_stage_durations, expected, record_patches=STATUS_PATCHES)


def test_daily_order_throughput_csv_export(spark, lab, odd_lab, out):
    counts = {
        "draft": ["110", "001", "000"],
        "published": ["000", "110", "100"],
        "reviewed": ["000", "110", "100"],
    }
    expected = [
        (f"2026-01-0{day + 1}", status, *days[day])
        for day in range(3)
        for status, days in counts.items()
    ]
    for source in (odd_lab, lab(record_patches=STATUS_PATCHES)):
        insights.daily_order_throughput(spark, source, out)
    assert (
        sorted(
            collect_tuples(read_exported_rows(spark, out, "daily_order_throughput.csv"))
        )
        == expected
    )


def test_inpatient_census(check):
    stays = [
        (1, 26, 27),
        (1, 27, 28),
        (1, 29, 29),
        (2, 27, 28),
        (2, 27, 28),
        (3, 27, 99),
        (3, 28, 29),
        (4, 25, 24),
        (_, 20, 21),
    ]
    patients = table(
        "user_id admission_date discharge_date",
        *((key, f"2026-06-{start}", f"2026-06-{end}") for key, start, end in stays),
    )
    days = {
        26: (1, 0, 1, _),
        27: (2, 0, 3, _),
        28: (0, 2, 1, 1.5),
        29: (1, 1, 1, 0),
        30: (0, 0, 1, _),
    }
    check(
        insights.inpatient_census,
        [(date(2026, 6, day), *metrics) for day, metrics in days.items()],
        patients=patients,
    )


def test_outstanding_tests(check):
    requests = table("order_id test_type_ids", (1, [5, 5, 6, _]), (2, _), (_, [7]))
    results = table(
        "order_id test_type_id", (1, 5), (1, 7), (1, 7), (1, _), (2, 5), (3, 5)
    )
    expected = [(1, 6, "missing"), (1, 7, "unrequested"), (2, 5, "unrequested")]
    check(
        insights.outstanding_tests,
        expected,
        order_requests=requests,
        lab_results=results,
    )


RESULT_HISTORY = table(
    "result_id patient_user_id test_type_id performed_at value flag doctor_reviewed_by doctor_reviewed_at",
    (1, 3, 5, DAY, "99", "normal", _, _),
    (2, 3, 5, DAY, "4", " Critical", 1, f"{DAY} 04:00"),
    (1, 3, 5, DAY, "1", "critical", 1, f"{DAY} 04:30"),
    (3, 3, 5, "2026-01-07", "Negative", "high", _, _),
    (4, 3, 5, "2026-01-08", "2", "critical", _, DAY),
    (5, _, _, DAY, "2", _, _, _),
    (_, 3, 5, DAY, "7", "critical", _, _),
)


def test_critical_rate_trend(check):
    expected = [
        (5, date(2026, 1, 1), 2, 2, 0, 2, 1, 0),
        (5, date(2026, 1, 7), 1, 0, 1, 3, 2 / 3, 1 / 3),
        (5, date(2026, 1, 8), 1, 1, 0, 2, 0.5, 0.5),
        (_, date(2026, 1, 1), 1, 0, 0, 1, 0, 0),
    ]
    check(insights.critical_rate_trend, expected, lab_results=RESULT_HISTORY)


def test_critical_review_delays(check):
    check(
        insights.critical_review_delays,
        [(5, 3, 1, 1, 1, 4.5, at(168))],
        lab_results=RESULT_HISTORY,
    )


def test_patient_result_changes(check):
    expected = [
        (1, 3, 5, at(0), 1, 1, _, _, _),
        (2, 3, 5, at(0), 2, 4, 1, 3, 0),
        (4, 3, 5, at(168), 3, 2, 4, -2, 168),
    ]
    check(insights.patient_result_changes, expected, lab_results=RESULT_HISTORY)


def test_flag_bounds_audit(check):
    test_types = table(
        "test_type_id normal_min normal_max critical_min critical_max",
        (5, "2", "x", "1", "3.9"),
    )
    expected = [
        (5, "critical", flag, 1, 1 / 3) for flag in ("abnormal", "normal", "critical")
    ]
    check(
        quality.flag_bounds_audit,
        expected,
        lab_results=RESULT_HISTORY,
        test_types=test_types,
    )


def test_patient_summary(check):
    tables = {
        "lab_results": RESULT_HISTORY,
        "lab_orders": table(
            "order_id patient_user_id ordered_at",
            (1, 4, NEXT_DAY),
            (1, 3, DAY),
            (2, 3, "junk"),
        ),
        "invoices": table(
            "invoice_id patient_id total", (1, 3, "1.004"), (2, 3, "x"), (3, 88, _)
        ),
        "care_assignments": table(
            "patient_user_id doctor_user_id active",
            (3, 1, True),
            (3, 1, True),
            (3, 4, _),
            (2, _, True),
        ),
    }
    expected = [
        (3, "Cole", 2, at(0), 4, 3, 2, 1, 1),
        (88, _, 0, _, 0, 0, 1, 0, 0),
        (2, "nurse2", 0, _, 0, 0, 0, 0, 0),
    ]
    check(insights.patient_summary, expected, **tables)


def test_receivables_aging(check):
    invoices = table(
        "invoice_id patient_id status created_at total",
        *[
            (1, 3, " Unpaid", "2026-06-01", "5"),
            (2, 3, "unpaid", "2027-01-01", "-1"),
            (3, _, "unpaid", "2026-05-31 23:59", "x"),
        ],
        *[
            (4, 3, "unpaid", DAY, "9"),
            (4, 3, "paid", DAY, "9"),
            (5, 3, "partially_paid", _, "2"),
        ],
    )
    expected = [
        ("unpaid", "up_to_30", 2, 1, 4),
        ("unpaid", "up_to_60", 1, 0, 0),
        ("partially_paid", "undated", 1, 1, 2),
    ]
    check(insights.receivables_aging, expected, invoices=invoices)


def test_billing_gaps(check):
    orders = table(
        "order_id status",
        (1, "Published"),
        (2, "draft"),
        (2, "cancelled"),
        (3, _),
        (4, "published"),
        (5, "draft"),
    )
    invoices = table(
        "invoice_id order_id status total",
        *[
            (1, 1, " VOID", "1"),
            (2, 2, _, "2"),
            (3, 3, "paid", "3"),
            (4, 3, "paid", "x"),
        ],
        *[
            (5, 4, "paid", "5"),
            (5, 4, "paid", "5"),
            (6, 9, "paid", "6"),
            (7, _, "paid", "7"),
        ],
    )
    expected = [
        (1, "unbilled", "published", 0, 0),
        (2, "billed_though_cancelled", "cancelled", 1, 2),
        (3, "billed_repeatedly", _, 2, 3),
        (9, "unknown_order", _, 1, 6),
    ]
    check(insights.billing_gaps, expected, lab_orders=orders, invoices=invoices)


def test_order_result_joins_and_review_split(check):
    tables = {
        "lab_orders": table("order_id patient_user_id", (1, 3), (1, 4), (2, _), (_, 3)),
        "lab_results": table(
            "result_id order_id doctor_reviewed_by",
            (7, 1, _),
            (7, 2, 1),
            (_, 2, 1),
            (8, _, 99),
        ),
    }
    check(reports.orders_with_results, [(1, 3, 7, _, _, _)], **tables)
    check(reports.orders_with_optional_results, [(1, 3, 7, _), (2, _, _, _)], **tables)
    check(reports.orders_without_results, [(2, _)], **tables)
    check(
        reports.review_split,
        [("unreviewed", 7, _, _), ("reviewed", 8, _, 99)],
        **tables,
    )


def test_archive_comparison_reports(check):
    rounded_value = Decimal("1.01")
    columns = "result_id order_id test_name value performed_at"
    tables = {
        "lab_results": table(
            columns,
            (1, 9, "a", "x", DAY),
            (1, 9, "a", "1.005", DAY),
            (2, _, "A", "1e9", DAY),
            (3, 9, _, _, _),
        ),
        "archived_results": table(
            columns,
            (1, 9, "a", rounded_value, at(0)),
            (2, 9, "a", _, at(0)),
            (4, 9, "", rounded_value, at(0)),
        ),
    }
    verdicts = [
        (1, "same", _),
        (2, "changed", "order_id,test_name"),
        (3, "current_only", _),
        (4, "archived_only", _),
    ]
    check(reports.archive_reconcile, verdicts, **tables)
    check(
        reports.diff_missing_keys,
        [("current_only", "A"), ("current_only", _), ("archived_only", "")],
        **tables,
    )
    check(
        reports.diff_changed_values,
        [("a", _, rounded_value, 1), ("a", rounded_value, _, 1)],
        **tables,
    )
    names = [("union", name) for name in ("a", "A", _, "")] + [
        ("union_all", name) for name in (*"aaaaA", _, "")
    ]
    check(reports.result_name_union, names, **tables)


def test_students_report(check):
    students = table(
        "id age grade major", (1, 20, "A", _), (2, 21, "A", _), (3, _, "a", "Art")
    )
    expected = [
        *[
            ("total", _, 3),
            ("grade_a", _, 2),
            ("distinct_major", _, _),
            ("distinct_major", "Art", _),
        ],
        *[
            ("distinct_grade", "A", _),
            ("distinct_grade", "a", _),
            ("per_major", _, 2),
            ("per_major", "Art", 1),
        ],
        *[
            ("majors_over_one", _, 2),
            ("avg_age_per_grade", "A", 20.5),
            ("avg_age_per_grade", "a", _),
        ],
    ]
    check(roster.students_report, expected, students=students)
