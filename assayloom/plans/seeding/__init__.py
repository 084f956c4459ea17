"""Reproducible random assignments and synthetic tables for test environments."""

from assayloom.plans.seeding.assignments import (
    assign_staff,
    explode_order_tests,
    sample_tests,
)
from assayloom.plans.seeding.generation import generate_lab_tables

__all__ = [
    "assign_staff",
    "explode_order_tests",
    "generate_lab_tables",
    "sample_tests",
]
