"""The patient population dashboard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from assayloom.functions.times import DEFAULT_AS_OF, age_in_years, as_day
from assayloom.plans.boards.panels import (
    build_histogram_panel,
    build_non_null_count_panel,
    publish_board,
)
from assayloom.sources.listings import Source, read_listing


def patient_demographics_board(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    bins: int = 10,
) -> DataFrame:
    """Publish patient profile counts by raw gender, status and allergy values, and a histogram of age on ``as_of``."""
    patients = read_listing(spark, source, "patients")
    panels = {
        name: build_non_null_count_panel(patients, name)
        for name in ("gender", "current_status", "allergies")
    }
    panels["age"] = build_histogram_panel(
        patients, age_in_years(as_day("date_of_birth"), as_of), bins
    )
    return publish_board(output_dir, "patient_demographics_board", panels)
