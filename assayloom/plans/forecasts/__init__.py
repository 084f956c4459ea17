"""Models that predict turnaround time, unpaid invoices and daily demand."""

from assayloom.plans.forecasts.demand import forecast_daily_orders
from assayloom.plans.forecasts.turnaround import predict_turnaround
from assayloom.plans.forecasts.unpaid import predict_unpaid_invoices

__all__ = [
    "forecast_daily_orders",
    "predict_turnaround",
    "predict_unpaid_invoices",
]
