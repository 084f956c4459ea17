"""Maintenance jobs and reports for the student roster."""

from assayloom.plans.roster.maintenance import (
    students_reload,
    students_schema_migration,
    students_update_delete,
)
from assayloom.plans.roster.questions import students_report

__all__ = [
    "students_reload",
    "students_report",
    "students_schema_migration",
    "students_update_delete",
]
