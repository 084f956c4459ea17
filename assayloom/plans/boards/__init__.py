"""Tables for the operational and clinical dashboards."""

from assayloom.plans.boards.clinical import (
    clinical_risk_board,
    critical_results,
    latest_published_result,
    order_level_board,
)
from assayloom.plans.boards.operations import (
    operations_board,
    order_workload_board,
    orders_trend_board,
)
from assayloom.plans.boards.population import patient_demographics_board
from assayloom.plans.boards.timelines import admissions_timeline, orders_timeline

__all__ = [
    "admissions_timeline",
    "clinical_risk_board",
    "critical_results",
    "latest_published_result",
    "operations_board",
    "order_level_board",
    "order_workload_board",
    "orders_timeline",
    "orders_trend_board",
    "patient_demographics_board",
]
