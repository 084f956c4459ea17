"""Infer each batch's key field, which can vary between runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.columns import first_matching_label
from assayloom.functions.text import usable_key
from assayloom.plans.etl.datasets import DATASETS
from assayloom.sources import responses
from assayloom.sources.listings import Source, read_listing

# Candidate key fields, in order of preference.
KEY_FIELDS = ("id", "order_id", "result_id", "invoice_id", "uuid", "_id")


def key_field() -> Column:
    """Return an aggregate expression for the batch's key field: the first candidate with any valid key."""
    return first_matching_label(
        {name: F.count(usable_key(name)) > 0 for name in KEY_FIELDS}
    )


def key_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the key field and the number of records dropped for null or duplicate keys, per dataset and run."""
    payloads = read_listing(spark, source, "api_payloads").filter(
        F.col("dataset").isin(*DATASETS)
    )
    records = responses.unwrap_to_fields(
        responses.deduplicate_responses(payloads), KEY_FIELDS
    )

    # Count all candidates in one pass. A trailing null sentinel provides the total record count.
    candidates = F.posexplode_outer(
        F.array(*map(usable_key, KEY_FIELDS), F.lit(None))
    ).alias("preference", "key")
    candidate_counts = (
        records.select("dataset", "run_no", "position", candidates)
        .filter(F.col("key").isNotNull() | (F.col("preference") == len(KEY_FIELDS)))
        .groupBy("dataset", "run_no", "preference")
        .agg(
            F.count("position").alias("records"),
            F.count("key").alias("keyed"),
            F.count_distinct("key").alias("kept"),
        )
    )
    total = F.max("records")
    non_null = F.min_by("keyed", "preference")
    distinct = F.min_by("kept", "preference")
    return candidate_counts.groupBy("dataset", "run_no").agg(
        F.get(F.lit(list(KEY_FIELDS)), F.min("preference")).alias("key_field"),
        total.alias("rows_before"),
        (total - non_null).alias("null_keys"),
        (non_null - distinct).alias("duplicate_keys"),
        distinct.alias("rows_after"),
    )
