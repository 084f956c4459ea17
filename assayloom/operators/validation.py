"""Pre-load data quality checks and relational constraint validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayloom.errors import ValidationError
from assayloom.operators.dedupe import exclude_keys
from assayloom.operators.lookup import lookup


def run_key_checks(df: DataFrame, key: str) -> DataFrame:
    """Run the ``not_empty``, ``key_present`` and ``no_null_key`` checks for the ``raw`` and ``cleaned`` stages.

    Cleaning drops null keys and deduplicates by key. If the key column is missing, every key counts as null.
    """
    has_key_col = key in df.columns
    col = F.col(key) if has_key_col else F.lit(None).cast("string")
    counts = df.agg(
        F.count("*").alias("total"),
        F.count(col).alias("keyed"),
        F.count_distinct(col).alias("kept"),
    )

    def build_checks(
        stage: str, row_count: Column, null_key_count: Column
    ) -> list[Column]:
        outcomes = {
            "not_empty": (row_count > 0, F.lit(0)),
            "key_present": (F.lit(has_key_col), F.lit(0)),
            "no_null_key": (null_key_count < 1, null_key_count),
        }
        return [
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(name).alias("check_name"),
                passed.alias("passed"),
                row_count.alias("row_count"),
                bad_row_count.cast("bigint").alias("bad_rows"),
            )
            for name, (passed, bad_row_count) in outcomes.items()
        ]

    raw_checks = build_checks("raw", F.col("total"), F.col("total") - F.col("keyed"))
    return counts.select(
        F.inline(
            F.array(*raw_checks, *build_checks("cleaned", F.col("kept"), F.lit(0)))
        )
    )


def require_non_empty(df: DataFrame, message: str) -> None:
    """Raise ``ValidationError`` with ``message`` if ``df`` is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise ValidationError(message)


@dataclass(frozen=True)
class Constraints:
    """Relational table constraints. ``foreign_keys`` maps a column to a parent table with the same column."""

    primary_key: str | None = None
    required: Sequence[str] = ()
    foreign_keys: Mapping[str, DataFrame] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)


def with_key_violations(
    df: DataFrame, row_id: str, constraints: Constraints
) -> DataFrame:
    """Add boolean columns that flag primary key and foreign key violations.

    ``repeats_key``: a row with a lower ``row_id`` has the same primary key. ``unknown_<column>``: the foreign
    key is missing from the parent table. Only the violating keys, which are usually few, are joined back.
    """
    violations, flags = {}, {}
    if key := constraints.primary_key:
        row_id_ranges = df.groupBy(key).agg(
            F.min(row_id).alias("_first_row"), F.max(row_id).alias("_last_row")
        )
        violations[key] = row_id_ranges.filter("_first_row < _last_row").drop(
            "_last_row"
        )
        flags["repeats_key"] = F.col(row_id) > F.coalesce("_first_row", row_id)
    for name, parent_df in constraints.foreign_keys.items():
        flag_col = f"unknown_{name}"
        orphan_keys = exclude_keys(
            df.select(name).distinct(), parent_df.select(name).distinct(), name
        )
        orphan_keys = orphan_keys.withColumn(flag_col, F.lit(True))
        violations[name] = (
            violations[name].join(orphan_keys, name, "full")
            if name in violations
            else orphan_keys
        )
        flags[flag_col] = F.col(flag_col).isNotNull()
    return (
        lookup(df, violations, spread_by=[row_id])
        .withColumns(flags)
        .select(*df.columns, *flags)
    )


def find_constraint_violations(
    df: DataFrame, row_id: str, constraints: Constraints
) -> DataFrame:
    """Return one row per constraint violation, with ``row_id``, ``rule`` and ``column_name``."""
    conditions = {
        ("not_null", name): F.col(name).isNull() for name in constraints.required
    }
    if constraints.primary_key:
        conditions["primary_key", constraints.primary_key] = F.col("repeats_key")
    conditions |= {
        ("foreign_key", name): F.col(f"unknown_{name}")
        for name in constraints.foreign_keys
    }
    conditions |= {
        ("max_length", name): F.length(name) > limit
        for name, limit in constraints.max_lengths.items()
    }
    violations = [
        F.when(
            condition,
            F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("column_name")),
        )
        for (rule, name), condition in conditions.items()
    ]
    return (
        with_key_violations(df, row_id, constraints)
        .select(F.col(row_id).alias("row_id"), F.inline(F.array(*violations)))
        .filter(F.col("rule").isNotNull())
    )
