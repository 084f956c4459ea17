"""Entity resolution for duplicate patient registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.text import folded
from assayloom.operators.components import find_component_roots
from assayloom.operators.lookup import lookup
from assayloom.plans.model.cleaning import typed_patients
from assayloom.sources.listings import Source, read_listing


def duplicate_patient_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group patient keys into connected components, matching on email or on full name and birth date.

    Each group is identified by its minimum key. An unmatched key forms a group of size 1.
    """
    patients = typed_patients(read_listing(spark, source, "patients")).filter(
        F.col("patient_key").isNotNull()
    )
    roots = find_component_roots(_build_match_edges(patients)).toDF(
        "patient_key", "group_key"
    )
    group_sizes = roots.groupBy("group_key").agg((F.count("*") + 1).alias("group_size"))
    members = (
        patients.select("patient_key")
        .distinct()
        .join(roots, "patient_key", "left")
        .withColumn("group_key", F.coalesce("group_key", "patient_key"))
    )
    members_with_size = lookup(
        members, {"group_key": group_sizes}, spread_by=["patient_key"], skew_like=roots
    )
    return members_with_size.select("patient_key", "group_key", "group_size").fillna(
        1, ["group_size"]
    )


def _build_match_edges(patients: DataFrame) -> DataFrame:
    """Link each patient key to the minimum patient key with the same match key.

    This yields the same components as linking all pairs, with a linear number of edges.
    """
    email = folded("email")
    first = folded("first_name")
    last = folded("last_name")
    dob = F.col("date_of_birth")
    # Encode as JSON arrays to avoid delimiter collisions, whatever characters the fields contain.
    candidates = F.array(
        F.when(email.contains("@"), F.to_json(F.array(email))),
        F.when(
            (first != "") & (last != "") & dob.isNotNull(),
            F.to_json(F.array(first, last, dob.cast("string"))),
        ),
    )
    match_keys = patients.select(
        "patient_key", F.explode(candidates).alias("trait")
    ).dropna()
    shared_keys = match_keys.groupBy("trait").agg(
        F.min("patient_key").alias("least"), F.max("patient_key").alias("greatest")
    )
    shared_keys = shared_keys.filter("least < greatest").drop("greatest")
    edges = lookup(
        match_keys.distinct(),
        {"trait": shared_keys},
        "inner",
        ["patient_key"],
        skew_like=match_keys,
    )
    return edges.select("patient_key", "least")
