"""Data quality: validation gates, constraint checks, profiling, flag audits and duplicate patient detection."""

from assayloom.plans.quality.consistency import (
    account_role_conflicts,
    stale_result_details,
)
from assayloom.plans.quality.duplicates import duplicate_patient_groups
from assayloom.plans.quality.flags import (
    classify_flags,
    flag_bounds_audit,
    trimmed_normal_ranges,
)
from assayloom.plans.quality.gates import constraint_violations, validate_datasets
from assayloom.plans.quality.inventory import schema_inventory
from assayloom.plans.quality.profiles import coercion_loss_report, table_profile

__all__ = [
    "account_role_conflicts",
    "classify_flags",
    "coercion_loss_report",
    "constraint_violations",
    "duplicate_patient_groups",
    "flag_bounds_audit",
    "schema_inventory",
    "stale_result_details",
    "table_profile",
    "trimmed_normal_ranges",
    "validate_datasets",
]
