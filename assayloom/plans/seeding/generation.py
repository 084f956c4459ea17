"""Generate synthetic, referentially consistent laboratory records for test environments.

Every value is a function of the seed and the patient number, and ids are derived from that number.
The combined tables are therefore identical regardless of batch size or cluster.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.errors import MissingTableError, ValidationError
from assayloom.functions.analytes import (
    rule_flag,
    match_rule_number,
    generate_test_value,
)
from assayloom.functions.columns import first_matching_label
from assayloom.functions.draws import DEFAULT_SEED, RowRandomGenerator
from assayloom.functions.numbers import as_number
from assayloom.functions.times import time_literal
from assayloom.operators.combine import union_by_name
from assayloom.operators.validation import require_non_empty
from assayloom.plans.seeding.assignments import (
    TESTS_PER_ORDER,
    build_draft_results,
    with_test_panels,
)
from assayloom.sources.listings import Source, read_listing
from assayloom.sources.schemas import LISTING_SCHEMAS
from assayloom.sources.scratch import resolve_output_folder
from assayloom.sources.stored_table import output_table

BASE_PATIENTS = 1000
DEFAULT_STAFF = 40
ORDERS_PER_PATIENT = (1, 2)
PATIENTS_PER_TASK = 500_000

# Values and ranges sampled to generate profiles and orders.
FIRST_NAMES = (
    "Ada",
    "Bruno",
    "Chiara",
    "Dmitri",
    "Esra",
    "Farid",
    "Greta",
    "Hiro",
    "Imani",
    "Jonas",
)
LAST_NAMES = (
    "Abara",
    "Berglund",
    "Castell",
    "Dunmore",
    "Eriksen",
    "Fontaine",
    "Galvan",
    "Hale",
    "Ito",
    "Joshi",
)
BIRTH_YEARS = (1950, 2006)
GENDERS = ("M", "F")
PATIENT_STATUSES = ("INPATIENT", "OUTPATIENT")
ALLERGIES = ("None", "Penicillin", "Peanuts", "Latex")
PRIORITIES = ("routine", "urgent")
FIRST_ORDER_DAY = date(2026, 1, 1)
ORDER_DAYS = 181
MINUTES_TO_RESULT = (10, 240)


@dataclass(frozen=True)
class PatientBatch:
    """The patients numbered ``offset + 1`` to ``offset + patients``. All batches must share ``staff`` and ``seed``."""

    patients: int
    offset: int = 0
    staff: int = DEFAULT_STAFF
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.staff < 2 or self.patients < 0 or self.offset < 0:
            raise ValueError(
                "A batch needs two or more staff, and no negative number of patients or offset"
            )

    @property
    def last_patient(self) -> int:
        return self.offset + self.patients


def generate_lab_tables(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    patients: int | None = None,
    offset: int = 0,
    staff: int = DEFAULT_STAFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append a batch of users, profiles, assignments, orders and results to stored listings; return the results.

    Tests come from the source's test catalogue. ``patients`` defaults to 1,000 plus the number of
    users in the source. The output location can be used as the source of other jobs.

    Batches are idempotent and can be generated in any order. A batch is rejected if it partially
    overlaps the stored batches or uses a different ``seed`` or ``staff``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    tests = read_listing(spark, source, "test_types")
    require_non_empty(tests, "test_types has no test to order")
    batch = PatientBatch(
        BASE_PATIENTS + _count_users(spark, source) if patients is None else patients,
        offset,
        staff,
        seed,
    )

    output_table(spark, output_dir, "test_types").seed(tests)
    for name, df in generate_listings(tests, batch).items():
        table = output_table(spark, output_dir, name).create_if_missing(
            LISTING_SCHEMAS[name]
        )
        stored_batches = table.marks.get("batches", [])
        if not _is_stored(batch, [PatientBatch(**params) for params in stored_batches]):
            if name == "lab_users" and not stored_batches:
                df = union_by_name([df, _generate_staff(spark, batch)])
            table.append(df, batches=[*stored_batches, asdict(batch)])
    return read_listing(spark, output_dir, "lab_results").select(
        "result_id",
        "order_id",
        "patient_user_id",
        "test_type_id",
        "test_name",
        "value",
        "flag",
        "performed_by",
        "ordered_at",
        "performed_at",
        "publish_status",
    )


def generate_listings(tests: DataFrame, batch: PatientBatch) -> dict[str, DataFrame]:
    """Return one batch's DataFrames, keyed by listing name. Staff are generated separately."""
    patients = _generate_patients(tests.sparkSession, batch)
    orders = _generate_orders(patients, batch)
    return {
        "lab_users": patients.withColumn("status", F.lit("APPROVED")),
        "patients": patients.withColumn("patient_id", F.col("user_id")),
        "care_assignments": patients.withColumns(
            {"patient_user_id": F.col("user_id"), "active": F.lit(True)}
        ),
        "lab_orders": orders.withColumn("arrival_no", F.col("order_id")),
        "lab_results": _generate_results(orders, tests, batch).withColumn(
            "arrival_no", F.col("result_id")
        ),
    }


def _is_stored(batch: PatientBatch, stored_batches: list[PatientBatch]) -> bool:
    if stored_batches and (stored_batches[0].seed, stored_batches[0].staff) != (
        batch.seed,
        batch.staff,
    ):
        raise ValidationError(
            f"The tables were made with seed {stored_batches[0].seed} and {stored_batches[0].staff} staff"
        )
    overlap = sum(
        max(
            min(other.last_patient, batch.last_patient)
            - max(other.offset, batch.offset),
            0,
        )
        for other in stored_batches
    )
    if 0 < overlap < batch.patients:
        max_patient_no = max(other.last_patient for other in stored_batches)
        raise ValidationError(
            f"The batch overlaps stored ones, which have patients up to {max_patient_no}; use a free offset"
        )
    return bool(stored_batches) and overlap == batch.patients


def _count_users(spark: SparkSession, source: Source) -> int:
    try:
        return read_listing(spark, source, "lab_users").count()
    except MissingTableError:
        return 0


def _random_name_columns(rng: RowRandomGenerator) -> list[Column]:
    return [
        rng.choice("first name", FIRST_NAMES).alias("first_name"),
        rng.choice("last name", LAST_NAMES).alias("last_name"),
    ]


def _generate_staff(spark: SparkSession, batch: PatientBatch) -> DataFrame:
    """Generate staff with the lowest user ids: odd ids for doctors and even ids for nurses."""
    return spark.range(
        1, batch.staff + 1, numPartitions=batch.staff // PATIENTS_PER_TASK + 1
    ).select(
        F.col("id").alias("user_id"),
        *_random_name_columns(RowRandomGenerator(batch.seed, -F.col("id"))),
        F.format_string("staff_%05d", "id").alias("username"),
        first_matching_label({"DOCTOR": F.col("id") % 2 == 1}, "NURSE").alias("role"),
        F.lit("APPROVED").alias("status"),
    )


def _generate_patients(spark: SparkSession, batch: PatientBatch) -> DataFrame:
    rng = RowRandomGenerator(batch.seed, "id")
    birth_date = F.make_date(
        rng.between("year", *BIRTH_YEARS),
        rng.between("month", 1, 12),
        rng.between("day", 1, 28),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, batch.patients // PATIENTS_PER_TASK
    )
    return spark.range(
        batch.offset + 1, batch.last_patient + 1, numPartitions=num_partitions
    ).select(
        F.col("id").alias("patient_no"),
        (F.col("id") + batch.staff).alias("user_id"),
        *_random_name_columns(rng),
        F.format_string("patient_%05d", "id").alias("username"),
        F.format_string("patient_%05d@lab.example", "id").alias("email"),
        F.lit("PATIENT").alias("role"),
        birth_date.alias("date_of_birth"),
        rng.choice("gender", GENDERS).alias("gender"),
        rng.choice("status", PATIENT_STATUSES).alias("current_status"),
        rng.choice("allergy", ALLERGIES).alias("allergies"),
        (2 * rng.below("doctor", (batch.staff + 1) // 2) + 1).alias("doctor_user_id"),
    )


def _generate_orders(patients: DataFrame, batch: PatientBatch) -> DataFrame:
    order_numbers = F.sequence(
        F.lit(1),
        RowRandomGenerator(batch.seed, "patient_no").between(
            "orders", *ORDERS_PER_PATIENT
        ),
    )
    rng = RowRandomGenerator(batch.seed, "order_id")
    time_offset = F.make_dt_interval(
        mins=rng.between("minute", 0, ORDER_DAYS * 24 * 60 - 1)
    )
    return (
        patients.withColumn("turn", F.explode(order_numbers))
        .withColumn(
            "order_id",
            (F.col("patient_no") - 1) * max(ORDERS_PER_PATIENT) + F.col("turn"),
        )
        .select(
            "order_id",
            F.col("user_id").alias("patient_user_id"),
            F.col("doctor_user_id").alias("ordered_by_doctor_id"),
            (time_literal(FIRST_ORDER_DAY) + time_offset).alias("ordered_at"),
            rng.choice("priority", PRIORITIES).alias("priority"),
            F.lit("published").alias("status"),
            (2 * rng.below("nurse", batch.staff // 2) + 2).alias("performed_by"),
        )
    )


def _generate_results(
    orders: DataFrame, tests: DataFrame, batch: PatientBatch
) -> DataFrame:
    rng = RowRandomGenerator(batch.seed, "result_id")
    turnaround_time = F.make_dt_interval(mins=rng.between("wait", *MINUTES_TO_RESULT))
    return (
        build_draft_results(
            with_test_panels(orders, tests, batch.seed), tests, "order_id"
        )
        .withColumnRenamed("status", "order_status")
        .withColumn(
            "result_id",
            (F.col("order_id") - 1) * max(TESTS_PER_ORDER) + F.col("position") + 1,
        )
        .withColumns(
            {
                "rule_no": match_rule_number("test_name"),
                "score": rng.standard_normal("value"),
            }
        )
        .withColumn("value", generate_test_value("rule_no", "score"))
        .withColumn("number", as_number("value"))
        .withColumn("flag", rule_flag("rule_no", "value", "number"))
        .withColumn("performed_at", F.col("ordered_at") + turnaround_time)
    )
