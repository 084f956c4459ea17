"""Cleaned listings, and the star schema that joins them."""

from assayloom.plans.model.cleaning import (
    clean_invoices,
    clean_orders,
    clean_patients,
    clean_results,
    clean_test_types,
    clean_users,
)
from assayloom.plans.model.enrichment import (
    enrich_invoices,
    enrich_orders,
    enrich_results,
    enrich_results_named,
)

__all__ = [
    "clean_invoices",
    "clean_orders",
    "clean_patients",
    "clean_results",
    "clean_test_types",
    "clean_users",
    "enrich_invoices",
    "enrich_orders",
    "enrich_results",
    "enrich_results_named",
]
