"""Randomly assign staff and tests. Results are deterministic for a given seed and input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.errors import ValidationError
from assayloom.functions.draws import DEFAULT_SEED, RowRandomGenerator
from assayloom.functions.text import blank_to_null
from assayloom.operators.combine import union_with_labels
from assayloom.operators.lookup import lookup
from assayloom.plans.model.names import UserDirectory
from assayloom.plans.seeding.pools import SamplingPool
from assayloom.sources.listings import Source, read_listings
from assayloom.sources.scratch import stage
from assayloom.sources.stored_table import output_table

TESTS_PER_ORDER = (2, 5)


def assign_staff(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a random doctor to each patient without an active one, and a random nurse to each order.

    Staff are identified by role, and the job fails if there are no doctors or no nurses. New doctor
    assignments are appended to the stored ``care_assignments`` table, skipping those written by an earlier run.
    """
    users, assignments, orders = read_listings(
        spark, source, "lab_users", "care_assignments", "lab_orders"
    )
    directory = UserDirectory(users, by_role=True)
    doctors, nurses = (
        SamplingPool(directory.members(group).select("user_id"))
        for group in ("doctor", "nurse")
    )
    if not doctors.size or not nurses.size:
        raise ValidationError(
            f"Both kinds of staff are needed; found {doctors.size} doctors and {nurses.size} nurses"
        )

    patient_key = "patient_user_id"
    patients = directory.members("patient").select(F.col("user_id").alias(patient_key))
    unassigned_patients = patients.join(
        _get_assigned_patients(assignments), patient_key, "left_anti"
    )
    doctor_assignments = stage(
        doctors.draw_one(
            unassigned_patients,
            "doctor_user_id",
            RowRandomGenerator(seed, patient_key),
            [patient_key],
        )
    )
    table = output_table(spark, output_dir, "care_assignments").seed(assignments)
    table.append(
        doctor_assignments.join(
            _get_assigned_patients(table.read()), patient_key, "left_anti"
        ).withColumn("active", F.lit(True))
    )

    nurse_assignments = nurses.draw_one(
        _distinct_order_ids(orders),
        "nurse_user_id",
        RowRandomGenerator(seed, "order_id"),
        ["order_id"],
    )
    assignments_by_role = {
        "doctor": doctor_assignments.toDF("subject_id", "staff_user_id"),
        "nurse": nurse_assignments.toDF("subject_id", "staff_user_id"),
    }
    return union_with_labels("kind", assignments_by_role).withColumn(
        "active", F.lit(True)
    )


def sample_tests(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a panel of two to five distinct tests for each order."""
    orders, tests = read_listings(spark, source, "lab_orders", "test_types")
    return with_test_panels(_distinct_order_ids(orders), tests, seed)


def explode_order_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each order request into one draft result per requested test. Retried requests are deduplicated."""
    requests, tests = read_listings(spark, source, "order_requests", "test_types")
    distinct_requests = requests.select(
        "request_id", "order_id", "patient_user_id", "test_type_ids"
    ).distinct()
    return build_draft_results(distinct_requests, tests, "request_id").select(
        "request_id",
        "position",
        "order_id",
        "patient_user_id",
        "test_type_id",
        "test_name",
        "publish_status",
    )


def with_test_panels(orders: DataFrame, tests: DataFrame, seed: int) -> DataFrame:
    """Add a ``test_type_ids`` array sampled from the test catalogue for each ``order_id``."""
    rng = RowRandomGenerator(seed, "order_id")
    panel_size = rng.between("panel size", *TESTS_PER_ORDER)
    test_pool = SamplingPool(tests.select("test_type_id"))
    return test_pool.draw_several(
        orders, "test_type_ids", rng, ["order_id"], panel_size, max(TESTS_PER_ORDER)
    )


def build_draft_results(
    requests: DataFrame, tests: DataFrame, id_col: str
) -> DataFrame:
    """Return one draft result per non-null element of ``test_type_ids``. A missing test name defaults to the id."""
    exploded_ids = F.posexplode_outer("test_type_ids").alias("position", "test_type_id")
    requested_tests = requests.select("*", exploded_ids).drop("test_type_ids")
    test_names = tests.select("test_type_id", blank_to_null("name").alias("test_name"))
    drafts = lookup(
        requested_tests.dropna(subset=["test_type_id"]),
        {"test_type_id": test_names},
        spread_by=[id_col, "position"],
    )
    return drafts.withColumns(
        {
            "test_name": F.coalesce("test_name", F.col("test_type_id").cast("string")),
            "publish_status": F.lit("draft"),
        }
    )


def _distinct_order_ids(orders: DataFrame) -> DataFrame:
    return orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()


def _get_assigned_patients(assignments: DataFrame) -> DataFrame:
    return assignments.filter("active").select("patient_user_id").distinct()
