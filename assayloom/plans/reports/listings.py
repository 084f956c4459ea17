"""Reports on individual listings: result counts per test, review status and latest records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayloom.functions.columns import first_matching_label
from assayloom.operators.combine import union_with_labels
from assayloom.operators.dedupe import get_earliest_records
from assayloom.operators.numbering import number_rows_within_groups
from assayloom.sources.listings import Source, read_listing, read_listings

_COUNTS_BY_TEST_SQL = """
    WITH per_test AS (
        SELECT test_name, count_if(flag = :flag) AS with_flag, count(*) AS at_least
        FROM {results}
        GROUP BY test_name
    )
    SELECT report, test_name, cnt
    FROM per_test UNPIVOT (cnt FOR report IN (with_flag, at_least))
    WHERE cnt >= CASE report WHEN 'at_least' THEN :min_count ELSE 1 END
"""


def result_counts_by_test(
    spark: SparkSession, source: Source, *, flag: str = "normal", min_count: int = 2
) -> DataFrame:
    """Rank tests by the number of results matching ``flag`` (``with_flag``) and by total results (``at_least``).

    The second ranking only includes tests with at least ``min_count`` results.
    The query is parameterized, so quotes or SQL in the arguments are treated as literal values.
    """
    results = get_earliest_records(
        read_listing(spark, source, "lab_results"), "result_id"
    )
    counts = spark.sql(
        _COUNTS_BY_TEST_SQL,
        args={"flag": flag, "min_count": min_count},
        results=results,
    )
    ranked = number_rows_within_groups(
        counts, ["report"], [F.desc("cnt"), F.asc_nulls_last("test_name")], "position"
    )
    return ranked.select("report", F.col("position").cast("int"), "test_name", "cnt")


def review_split(spark: SparkSession, source: Source) -> DataFrame:
    """Return doctor-reviewed results followed by unreviewed results, each sorted by result ID."""
    review_state = first_matching_label(
        {"unreviewed": F.col("doctor_reviewed_by").isNull()}, otherwise="reviewed"
    )
    return (
        get_earliest_records(read_listing(spark, source, "lab_results"), "result_id")
        .select(
            review_state.alias("review_state"),
            "result_id",
            "test_name",
            "doctor_reviewed_by",
        )
        .orderBy("review_state", "result_id")
    )


def newest_records(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` patient profiles and the top ``limit`` orders by descending ID."""
    patients, orders = read_listings(spark, source, "patients", "lab_orders")
    sort_order = [
        F.desc("id"),
        F.asc_nulls_last("status"),
        F.asc_nulls_last("date_text"),
    ]

    def get_top_records(df: DataFrame, *columns: str) -> DataFrame:
        df = df.select(*columns).toDF("id", "status", "date_text")
        return df.filter(F.col("id").isNotNull()).orderBy(*sort_order).limit(limit)

    top_records = {
        "patients": get_top_records(
            patients, "patient_id", "current_status", "admission_date"
        ),
        "lab_orders": get_top_records(orders, "order_id", "status", "ordered_at"),
    }
    position = F.row_number().over(Window.partitionBy("source").orderBy(*sort_order))
    return union_with_labels("source", top_records).select(
        "source", position.alias("position"), "id", "status", "date_text"
    )
