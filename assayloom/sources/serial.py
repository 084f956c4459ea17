"""Auto-increment ids for stored tables. The counter is committed atomically with the rows to keep them in sync."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayloom.functions.columns import ColumnOrName
from assayloom.operators.conform import with_defaults
from assayloom.operators.numbering import number_and_count
from assayloom.sources.stored_table import StoredTable


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id, or 0 if there is none."""
    return df.agg(F.coalesce(F.max(id_column), F.lit(0))).first()[0]


def seed_with_counter(table: StoredTable, df: DataFrame, id_column: str) -> StoredTable:
    """Seed a new table with rows that already have ids, and initialize its counter to the maximum id."""
    return table.seed(df, last_id=get_max_id(df, id_column))


def insert_with_serial(
    table: StoredTable,
    df: DataFrame,
    id_column: str,
    order_by: Sequence[ColumnOrName],
    defaults: Mapping[str, Column] | None = None,
    above: int | None = None,
) -> int:
    """Append ``df`` with the next sequential ids, assigned in ``order_by`` order, and return the inserted row count.

    Missing columns are filled from ``defaults``. ``above`` is the maximum id already in use elsewhere.
    """
    last_id = max(
        (
            used_id
            for used_id in (table.marks.get("last_id"), above)
            if used_id is not None
        ),
        default=0,
    )
    numbered_df, inserted_count = number_and_count(
        df, order_by, id_column, start=last_id + 1
    )
    if inserted_count:
        table.append(
            with_defaults(numbered_df, table.schema, defaults),
            last_id=last_id + inserted_count,
        )
    return inserted_count


def truncate_serial(table: StoredTable, restart_ids: bool) -> None:
    """Truncate the table, preserving the id counter unless ``restart_ids`` is set."""
    table.truncate(last_id=0 if restart_ids else table.marks.get("last_id", 0))
