"""Daily inflows, outflows and running balances for orders and inpatients."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayloom.functions.text import folded
from assayloom.functions.times import DEFAULT_AS_OF, as_day, time_literal
from assayloom.operators.calendar import daily_balance, explode_date_range
from assayloom.sources.exports import export
from assayloom.sources.listings import Source, read_listing
from assayloom.sources.scratch import stage


def daily_order_throughput(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count, per day and status, the orders in that status at end of day and those that entered or left it.

    An order's end-of-day status comes from the update with the highest ``patch_id`` sent by then, so
    intermediate statuses within a day are not counted. The rows are exported to ``daily_order_throughput.csv``.
    """
    patches = read_listing(spark, source, "record_patches").filter(
        "entity = 'order' AND order_id IS NOT NULL"
    )
    updates = patches.withColumns(
        {"status": folded("status"), "day": F.to_date("sent_at")}
    ).filter("status != ''")

    # Pre-aggregate to one row per order and day, regardless of the number of updates.
    daily_latest = updates.groupBy("order_id", "day").agg(
        F.max(F.struct("patch_id", "status")).alias("latest")
    )
    order_window = Window.partitionBy("order_id").orderBy("day")
    daily_statuses = daily_latest.withColumn(
        "new", F.max("latest").over(order_window)["status"]
    )
    daily_statuses = daily_statuses.withColumn("old", F.lag("new").over(order_window))
    unpivot_expr = F.expr(
        "stack(2, new, 1, 0, old, 0, 1) AS (status, entered_count, left_count)"
    )
    events = daily_statuses.filter("NOT new <=> old").select("day", unpivot_expr)

    date_ranges = stage(
        updates.groupBy("status").agg(
            F.min("day").alias("first"), F.max("day").alias("last")
        )
    )
    date_bounds = date_ranges.agg(
        F.min("first").cast("string"), F.max("last").cast("string")
    ).first()
    date_spine = date_ranges.select(
        "status", explode_date_range(*(F.lit(day).cast("date") for day in date_bounds))
    )
    daily_counts = daily_balance(
        events, date_spine, ["status"], "entered_count", "left_count"
    )
    daily_counts = daily_counts.select(
        "day",
        "status",
        F.col("balance").alias("order_count"),
        "entered_count",
        "left_count",
    )
    return export(
        daily_counts.orderBy("day", "status"),
        output_dir,
        "daily_order_throughput",
        "csv",
    )


def inpatient_census(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute admissions, discharges, census and mean length of completed stays for each day before ``as_of``.

    A patient's admission-to-discharge intervals are merged into one stay if they share a date. Intervals with
    a missing or unparseable discharge date are open-ended, and those that end before they start are dropped.
    """
    report_end = time_literal(as_of).cast("date")
    intervals = read_listing(spark, source, "patients").select(
        F.coalesce("patient_id", "user_id").alias("patient"),
        as_day("admission_date").alias("start"),
        # An end date after the last reported day is equivalent to an open-ended interval.
        F.coalesce(as_day("discharge_date"), report_end).alias("end"),
    )
    intervals = intervals.filter("patient IS NOT NULL AND start <= end")
    # Pre-aggregate to one row per patient and admission date, regardless of the number of profiles.
    intervals = intervals.groupBy("patient", "start").agg(F.max("end").alias("end"))
    patient_window = Window.partitionBy("patient").orderBy("start")
    is_new_stay = F.col("start") > F.max("end").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_stay_ids = intervals.withColumn("is_apart", is_new_stay).withColumn(
        "stay", F.count_if("is_apart").over(patient_window)
    )
    stays = with_stay_ids.groupBy("patient", "stay").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )

    events = stays.selectExpr(
        "stack(2, start, 1, 0, 0, end, 0, 1, datediff(end, start)) AS (day, admissions, discharges, days)"
    )
    date_spine = intervals.agg(F.min("start").alias("first")).select(
        explode_date_range(F.col("first"), report_end - 1)
    )
    return daily_balance(events, date_spine, [], "admissions", "discharges").select(
        "day",
        "admissions",
        "discharges",
        F.col("balance").alias("census"),
        F.try_divide("days", "discharges").alias("avg_stay_days"),
    )
