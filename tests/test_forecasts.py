"""Check that the models outperform their baselines on held-out data and have no target leakage."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from assayloom.functions.times import as_day
from assayloom.plans import forecasts
from assayloom.sources.listings import read_listings
from tests.support import read_stored_rows, collect_tuples


def test_turnaround_model_outperforms_median_baseline(spark, data_dir, out):
    predictions = forecasts.predict_turnaround(
        spark, str(data_dir / "sf0.01"), out
    ).collect()
    metrics = read_stored_rows(spark, out, "turnaround_predictions_quality").first()
    assert len({row.result_id for row in predictions}) == len(predictions) > 1000
    assert fmean(
        abs(row.predicted_minutes - row.actual_minutes) for row in predictions
    ) == pytest.approx(metrics.model)
    assert metrics.model <= 0.6 * metrics.baseline


def test_turnaround_for_unseen_test_types_uses_only_training_data(spark, lab):
    orders = [
        {"order_id": 1, "ordered_at": "2026-03-31", "priority": "urgent"},
        {"order_id": 2, "ordered_at": "2026-04-01"},
    ]
    results = [
        {
            "result_id": 1,
            "order_id": 1,
            "test_type_id": 5,
            "performed_at": "2026-03-31T00:30",
        },
        {"result_id": 2, "order_id": 2, "performed_at": "2026-04-01T10:00"},
        {"result_id": 3, "order_id": 2, "performed_at": "2026-04-01"},
    ]
    with_training_data = lab(lab_orders=orders, lab_results=results)
    without_training_data = lab(lab_orders=orders, lab_results=results[1:])
    assert collect_tuples(forecasts.predict_turnaround(spark, with_training_data)) == [
        (2, 600, pytest.approx(30))
    ]
    assert collect_tuples(
        forecasts.predict_turnaround(spark, without_training_data)
    ) == [(2, 600, None)]


def test_unpaid_invoice_model_meets_auc_threshold(spark, data_dir, out):
    predictions = forecasts.predict_unpaid_invoices(
        spark, str(data_dir / "sf0.01"), out
    ).collect()
    assert len({row.invoice_id for row in predictions}) == len(predictions) > 500
    paid_scores = sorted(row.risk for row in predictions if not row.unpaid)
    concordant_counts = [
        (bisect_left(paid_scores, row.risk) + bisect_right(paid_scores, row.risk)) / 2
        for row in predictions
        if row.unpaid
    ]
    auc = fmean(concordant_counts) / len(paid_scores)
    assert auc >= 0.65
    assert read_stored_rows(
        spark, out, "unpaid_risks_quality"
    ).first().model == pytest.approx(auc, abs=0.01)


def test_risk_scores_have_no_target_leakage(spark, any_lab):
    invoices_df, patients_df = read_listings(spark, any_lab, "invoices", "patients")
    masked_status = F.when(
        as_day("created_at") >= "2026-01-01",
        F.regexp_replace("status", r"(?i)[a-z_-]+", "void"),
    )
    masked_df = invoices_df.withColumn(
        "status", F.coalesce(masked_status, "status")
    ).drop("paid_at", "updated_at")
    risks, masked_risks = (
        dict(
            collect_tuples(
                forecasts.predict_unpaid_invoices(spark, source), "invoice_id", "risk"
            )
        )
        for source in (any_lab, {"invoices": masked_df, "patients": patients_df})
    )
    assert (
        risks
        and risks == pytest.approx(masked_risks)
        and all(0 <= risk <= 1 for risk in risks.values())
    )


def test_risk_score_falls_back_to_default_without_training_data(spark, lab):
    source = lab(
        invoices=[{"invoice_id": 1, "created_at": "2026-02-01", "status": "void"}]
    )
    assert collect_tuples(forecasts.predict_unpaid_invoices(spark, source)) == [
        (1, True, 0.5)
    ]


def test_forecast_outperforms_recent_mean_baseline(spark, data_dir, out):
    predictions = forecasts.forecast_daily_orders(
        spark, str(data_dir / "sf0.1"), out
    ).collect()
    metrics = read_stored_rows(spark, out, "order_forecast_quality").first()
    assert len({row[:2] for row in predictions}) == 56
    assert fmean(
        abs(row.forecast_orders - row.actual_orders) for row in predictions
    ) == pytest.approx(metrics.model)
    assert metrics.model <= 0.6 * metrics.baseline


def test_forecast_captures_weekly_seasonality_and_ignores_future_orders(spark, lab):
    start = date(2026, 6, 3)
    training_days = [start - timedelta(days=days_ago) for days_ago in range(1, 88)]
    order_days = [day for day in training_days for _ in range(day.weekday())] + [
        start
    ] * 50
    orders = [
        {"order_id": n, "ordered_at": str(day), "priority": " Urgent"}
        for n, day in enumerate(order_days)
    ]
    for priority, day, actual, forecast in forecasts.forecast_daily_orders(
        spark, lab(lab_orders=orders)
    ).collect():
        assert actual == (50 if (priority, day) == ("urgent", start) else 0)
        assert forecast == pytest.approx(day.weekday() if priority == "urgent" else 0)


def test_forecast_trains_on_full_order_history(spark, lab):
    old_orders = [
        {
            "order_id": n,
            "ordered_at": str(date(2023, 1, 1) + timedelta(n)),
            "priority": "urgent",
        }
        for n in range(28)
    ]
    recent_orders = [
        {
            "order_id": -n,
            "ordered_at": str(date(2026, 6, 3) - timedelta(n)),
            "priority": "urgent",
        }
        for n in range(1, 29)
    ]
    recent_only_total, full_history_total = (
        sum(
            row.forecast_orders
            for row in forecasts.forecast_daily_orders(
                spark, lab(lab_orders=orders)
            ).collect()
        )
        for orders in (recent_orders, old_orders + recent_orders)
    )
    assert recent_only_total == pytest.approx(28) and 0 < full_history_total < 20
