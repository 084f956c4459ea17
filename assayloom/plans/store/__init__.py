"""Jobs that rebuild, update and publish the relational lab store."""

from assayloom.plans.store.access import clustered_lookup, results_table_round_trip
from assayloom.plans.store.changes import (
    archive_old_results,
    insert_pending_orders,
    patch_orders,
    patch_results,
    patch_users,
    purge_cancelled_results,
)
from assayloom.plans.store.rebuild import lab_store_rebuild

__all__ = [
    "archive_old_results",
    "clustered_lookup",
    "insert_pending_orders",
    "lab_store_rebuild",
    "patch_orders",
    "patch_results",
    "patch_users",
    "purge_cancelled_results",
    "results_table_round_trip",
]
