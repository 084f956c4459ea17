"""Queries on the student roster. Strings are matched exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.columns import all_matching_labels
from assayloom.operators.combine import union_by_name, union_with_labels
from assayloom.sources.listings import Source, read_listing


def students_report(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the roster: counts, distinct majors and grades, students per major and mean age per grade."""
    students = read_listing(spark, source, "students")
    count_by_major = students.groupBy(F.col("major").alias("label")).agg(
        F.count("*").alias("value")
    )
    avg_age_by_grade = students.groupBy(F.col("grade").alias("label")).agg(
        F.avg("age").alias("value")
    )
    measures = {
        "total": students.agg(F.count("*").alias("value")),
        "grade_a": students.agg(F.count_if(F.col("grade") == "A").alias("value")),
        "distinct_major": count_by_major.select("label"),
        "distinct_grade": avg_age_by_grade.select("label"),
        "per_major": count_by_major,
        "majors_over_one": count_by_major.filter("value > 1"),
        "avg_age_per_grade": avg_age_by_grade,
    }
    return union_with_labels("measure", measures).select(
        "measure", "label", F.col("value").cast("double")
    )


def apply_standard_filters(roster: DataFrame) -> DataFrame:
    """Return students matching each standard filter, tagged with ``filter_name``. Nulls never satisfy a comparison."""
    filters = {
        "age_over_21": F.col("age") > 21,
        "grade_a": F.col("grade") == "A",
        "name_starts_a": F.col("name").like("A%"),
        "age_20_to_22": F.col("age").between(20, 22),
    }
    last_three = roster.orderBy(F.desc_nulls_first("lastname"), "id").limit(3)
    return union_by_name(
        [
            roster.select(
                F.explode(all_matching_labels(filters)).alias("filter_name"), "*"
            ),
            last_three.select(F.lit("last_3_by_lastname").alias("filter_name"), "*"),
        ]
    )
