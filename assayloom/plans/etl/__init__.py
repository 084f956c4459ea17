"""Incremental, per-run loads into curated tables, with validation and an audit trail."""

from assayloom.plans.etl.billing import invoice_typed_load
from assayloom.plans.etl.curated import (
    curated_etl_run,
    curated_invoices_load,
    curated_orders_load,
    curated_results_load,
)
from assayloom.plans.etl.keys import key_quality_report
from assayloom.plans.etl.sync import curated_database_sync

__all__ = [
    "curated_database_sync",
    "curated_etl_run",
    "curated_invoices_load",
    "curated_orders_load",
    "curated_results_load",
    "invoice_typed_load",
    "key_quality_report",
]
