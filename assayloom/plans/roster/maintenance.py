"""Maintenance jobs for the stored student roster. The source listing is never modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.columns import ColumnOrName
from assayloom.operators.combine import union_with_labels
from assayloom.operators.mutations import delete_where, update_where
from assayloom.operators.profile import profile_columns
from assayloom.sources.listings import Source, read_listing
from assayloom.sources.schemas import LISTING_SCHEMAS
from assayloom.sources.serial import (
    insert_with_serial,
    seed_with_counter,
    truncate_serial,
)
from assayloom.sources.stored_table import StoredTable, output_table

ROSTER_TABLE = "roster"
ROSTER_SCHEMA = LISTING_SCHEMAS["students"]
TRIAL_COLUMNS = {"gpa": "double", "enrollment_year": "int"}


def open_roster(students: DataFrame, output_dir: str | None) -> StoredTable:
    """Return the stored roster, seeding it from ``students`` on first use."""
    return seed_with_counter(
        output_table(students.sparkSession, output_dir, ROSTER_TABLE), students, "id"
    )


def enrol(
    roster: StoredTable, new_students: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Append ``new_students`` with the next serial IDs, assigned in ``order_by`` order, and return the roster."""
    insert_with_serial(roster, new_students, "id", order_by)
    return roster.read()


def students_schema_migration(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Add two columns to the stored roster and drop them again, profiling the table at each stage.

    Each step is idempotent and runs twice to simulate a retried deployment.
    """
    roster = open_roster(read_listing(spark, source, "students"), output_dir)
    steps = {
        "created": lambda: roster.create_if_missing(ROSTER_SCHEMA),
        "added": lambda: roster.add_columns(
            ", ".join(f"{name} {dtype}" for name, dtype in TRIAL_COLUMNS.items())
        ),
        "dropped": lambda: roster.drop_columns(*TRIAL_COLUMNS),
    }
    profiles = {}
    for stage, step in steps.items():
        step()
        step()
        profiles[stage] = profile_columns(
            roster.read(),
            {"non_null_count": F.count, "distinct_count": F.count_distinct},
        )
    return union_with_labels("stage", profiles).drop("data_type")


def students_reload(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Truncate and reload the roster twice: first with its ID sequence ``continued``, then ``restarted``."""
    students = read_listing(spark, source, "students")
    roster = (
        output_table(spark, output_dir, ROSTER_TABLE)
        .drop()
        .create_if_missing(ROSTER_SCHEMA)
    )
    seed_with_counter(roster, students, "id")
    snapshots = {}
    for stage, restart_ids in {"continued": False, "restarted": True}.items():
        truncate_serial(roster, restart_ids)
        snapshots[stage] = enrol(
            roster, students.withColumnRenamed("id", "source_id"), ["source_id"]
        )
    return union_with_labels("stage", snapshots)


def students_update_delete(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    regrade_name: str = "James",
    new_grade: str = "A",
    ageing_major: str = "Statistics",
    leaving_lastname: str = "Smith",
    min_age: int = 19,
) -> DataFrame:
    """Apply two updates and two deletes to the stored roster.

    Assign ``new_grade`` to students named ``regrade_name`` and increment the age of those in ``ageing_major``,
    then delete students whose last name is ``leaving_lastname`` or whose age is below ``min_age``.

    The updates are written in one commit and the deletes in another. If the job stops between
    commits, the next run resumes at the deletes, so ages are not incremented twice.
    """
    roster = open_roster(read_listing(spark, source, "students"), output_dir)
    if not roster.marks.get("deletes_due"):
        updated_df = update_where(
            roster.read(), F.col("name") == regrade_name, {"grade": F.lit(new_grade)}
        )
        updated_df = update_where(
            updated_df, F.col("major") == ageing_major, {"age": F.col("age") + 1}
        )
        roster.replace(updated_df, deletes_due=True)
    delete_condition = (F.col("lastname") == leaving_lastname) | (
        F.col("age") < min_age
    )
    return roster.replace(
        delete_where(roster.read(), delete_condition), deletes_due=False
    ).read()
