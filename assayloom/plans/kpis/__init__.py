"""Key performance indicators, and the dashboard export built from them."""

from assayloom.plans.kpis.dashboard import kpi_dashboard_export
from assayloom.plans.kpis.tables import (
    billing_kpis,
    doctor_kpis,
    kpi_summary,
    nurse_kpis,
    per_test_kpis,
)

__all__ = [
    "billing_kpis",
    "doctor_kpis",
    "kpi_dashboard_export",
    "kpi_summary",
    "nurse_kpis",
    "per_test_kpis",
]
