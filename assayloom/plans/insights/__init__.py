"""Backlogs, trends, patient histories and receivables."""

from assayloom.plans.insights.estimates import (
    approx_turnaround_percentiles,
    approx_unique_patients,
)
from assayloom.plans.insights.flows import daily_order_throughput, inpatient_census
from assayloom.plans.insights.orders import (
    backlog_aging,
    order_stage_durations,
    outstanding_tests,
)
from assayloom.plans.insights.patients import (
    billing_gaps,
    patient_summary,
    receivables_aging,
)
from assayloom.plans.insights.results import (
    critical_rate_trend,
    critical_review_delays,
    patient_result_changes,
)

__all__ = [
    "approx_turnaround_percentiles",
    "approx_unique_patients",
    "backlog_aging",
    "billing_gaps",
    "critical_rate_trend",
    "critical_review_delays",
    "daily_order_throughput",
    "inpatient_census",
    "order_stage_durations",
    "outstanding_tests",
    "patient_result_changes",
    "patient_summary",
    "receivables_aging",
]
