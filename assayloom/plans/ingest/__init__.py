"""Parse raw JSON responses into records, flat tables and measurement series."""

from assayloom.plans.ingest.drift import schema_drift_load
from assayloom.plans.ingest.envelopes import json_envelope_unwrap, json_records_scan
from assayloom.plans.ingest.feeds import json_flatten
from assayloom.plans.ingest.series import infer_column_roles, lab_series

__all__ = [
    "infer_column_roles",
    "json_envelope_unwrap",
    "json_flatten",
    "json_records_scan",
    "lab_series",
    "schema_drift_load",
]
