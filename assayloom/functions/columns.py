"""Helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quote_identifier(name: str) -> str:
    """Quote an identifier derived from data so that its dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_true(condition: Column) -> Column:
    """Make a condition null-safe by treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_matching_label(
    conditions: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, falling back to ``otherwise``."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the labels of all true conditions as an array, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
