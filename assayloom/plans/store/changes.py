"""Jobs that patch, delete, archive and insert rows in stored tables.

Each job seeds its table from the listing on the first run, and operates on the stored table afterwards.
All jobs are idempotent and can be safely rerun after an interruption at any point.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.text import folded
from assayloom.functions.times import as_time, time_literal
from assayloom.operators.combine import union_by_name, union_with_labels
from assayloom.operators.dedupe import (
    get_earliest_records,
    get_latest_records,
    exclude_keys,
)
from assayloom.operators.lookup import lookup
from assayloom.operators.mutations import (
    delete_by_keys,
    delete_where,
    compact_patches,
    apply_patches,
)
from assayloom.plans.store.tables import to_store_results
from assayloom.sources.listings import Source, read_listings
from assayloom.sources.serial import get_max_id, insert_with_serial
from assayloom.sources.stored_table import StoredTable, output_table

logger = logging.getLogger(__name__)

RESULT_FIELDS = ("value", "flag", "performed_by", "publish_status")
USER_FIELDS = ("role", "status")
ORDER_BOOK_SCHEMA = """
    request_id bigint, order_id bigint, patient_user_id bigint, ordered_by_doctor_id bigint,
    ordered_at timestamp_ntz, priority string, status string, notes string"""


def patch_results(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge field updates into ``patched_results``, keeping the latest value supplied for each field."""
    results, patches = read_listings(spark, source, "lab_results", "record_patches")
    initial_results = get_earliest_records(results, "result_id").select(
        "result_id", "order_id", *RESULT_FIELDS
    )
    table = output_table(spark, output_dir, "patched_results")
    table.seed(_init_patch_count(initial_results), key=["result_id"])
    merge_patches(
        table, patches.filter("entity = 'result'"), "result_id", RESULT_FIELDS
    )
    return table.read()


def patch_users(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge role and approval updates into ``patched_users``, and flag the accounts that changed."""
    users, patches = read_listings(spark, source, "lab_users", "record_patches")
    table = output_table(spark, output_dir, "patched_users")
    table.seed(
        users.select(
            "user_id",
            "username",
            *USER_FIELDS,
            F.struct(*USER_FIELDS).alias("original"),
        ),
        ["user_id"],
    )
    merge_patches(table, patches.filter("entity = 'user'"), "user_id", USER_FIELDS)
    return (
        table.read()
        .withColumn("changed", F.struct(*USER_FIELDS) != F.col("original"))
        .drop("original")
    )


def patch_orders(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge status updates into ``patched_orders``, and return each order's original and current status."""
    orders, patches = read_listings(spark, source, "lab_orders", "record_patches")
    initial_orders = get_latest_records(orders, "order_id").select(
        "order_id", F.col("status").alias("listed_status"), "status"
    )
    table = output_table(spark, output_dir, "patched_orders")
    table.seed(_init_patch_count(initial_orders), key=["order_id"])
    merge_patches(table, patches.filter("entity = 'order'"), "order_id", ["status"])
    return table.read()


def merge_patches(
    table: StoredTable, patches: DataFrame, key: str, fields: Sequence[str]
) -> None:
    """Apply all ``patches`` in ``patch_id`` order, using a single join with the table.

    Patches with a null or unmatched key are quarantined in ``<table>_unmatched``.
    """
    compacted_patches = compact_patches(patches, key, fields, "patch_id")
    batches = table.prepare_batches(
        apply_patches(table.read(), compacted_patches, key), "found"
    )
    unmatched_keys = batches.rows.filter("NOT found").select(key, "found")
    # Deduplicate retries first, since salting cannot spread identical rows across partitions.
    flagged_patches = lookup(
        patches.distinct(), {key: unmatched_keys}, "left", ["patch_id"]
    )
    unmatched_patches = flagged_patches.filter(
        F.col(key).isNull() | ~F.col("found")
    ).select(*patches.columns)
    StoredTable(table.spark, f"{table.path}_unmatched").replace(unmatched_patches)
    table.commit_batch(batches, "true", replace=True)


def purge_cancelled_results(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Delete draft results of cancelled orders from ``result_listing``, and return the remaining rows.

    The number of deleted rows is logged and recorded as ``rows_deleted`` in the table's metadata.
    """
    results, orders = read_listings(spark, source, "lab_results", "lab_orders")
    table = output_table(spark, output_dir, "result_listing").seed(results)
    cancelled_orders = (
        get_latest_records(orders, "order_id")
        .filter(folded("status") == "cancelled")
        .select("order_id")
    )
    stored_results = table.read()
    is_draft = folded("publish_status") == "draft"

    # Counting scans only two columns, and avoids rewriting the table when there is nothing to delete.
    draft_counts = (
        stored_results.filter(is_draft)
        .groupBy("order_id")
        .count()
        .join(cancelled_orders, "order_id")
    )
    delete_count = draft_counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    if delete_count:
        table.replace(
            delete_by_keys(stored_results, cancelled_orders, only_where=is_draft),
            rows_deleted=delete_count,
        )
    logger.info("Deleted %d draft results of cancelled orders", delete_count)
    return table.read().select(
        "arrival_no", "result_id", "order_id", "value", "publish_status"
    )


def archive_old_results(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    before: date = date(2025, 7, 1),
) -> DataFrame:
    """Move complete results performed earlier than ``before`` from ``current_results`` to ``result_archive``.

    Returns the union of both tables. The archive is upserted first, so a failure between the two writes
    loses no data and a rerun creates no duplicates.
    """
    results, archived_results = read_listings(
        spark, source, "lab_results", "archived_results"
    )
    current_table = output_table(spark, output_dir, "current_results")
    current_table.seed(
        get_latest_records(to_store_results(results), "result_id").drop("arrival_no")
    )
    archive_table = output_table(spark, output_dir, "result_archive").seed(
        archived_results, key=["result_id"]
    )

    is_complete = F.col("order_id").isNotNull() & F.col("test_name").isNotNull()
    should_archive = is_complete & (F.col("performed_at") < time_literal(before))
    current_results = current_table.read()
    if not current_results.filter(should_archive).isEmpty():
        archive_table.upsert(current_results.filter(should_archive))
        current_table.replace(delete_where(current_results, should_archive))
    return union_with_labels(
        "location", {"current": current_table.read(), "archive": archive_table.read()}
    ).drop("doctor_reviewed_by")


def insert_pending_orders(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append pending order requests to ``order_book`` as drafts with sequential new ids, and return them.

    Each new order stores its ``request_id``, so reruns skip it. Requests without a patient
    are written to ``refused_requests`` and do not consume an id.
    """
    requests, orders = read_listings(spark, source, "order_requests", "lab_orders")
    order_book = output_table(spark, output_dir, "order_book").create_if_missing(
        ORDER_BOOK_SCHEMA
    )
    order_book.seed(
        get_earliest_records(orders, "order_id").withColumn(
            "ordered_at", as_time("ordered_at")
        )
    )

    pending_requests = requests.filter(F.col("order_id").isNull())
    has_patient = F.col("patient_user_id").isNotNull()
    output_table(spark, output_dir, "refused_requests").replace(
        pending_requests.filter(~has_patient).distinct()
    )

    stored_orders = order_book.read()
    has_request = F.col("request_id").isNotNull()
    valid_requests = pending_requests.filter(has_patient).select(
        "request_id",
        "patient_user_id",
        F.col("sent_at").alias("ordered_at"),
        "priority",
        "notes",
    )
    new_orders = exclude_keys(
        valid_requests.distinct(), stored_orders.filter(has_request), "request_id"
    )
    max_order_id = get_max_id(
        union_by_name(
            df.select("order_id") for df in (stored_orders, orders, requests)
        ),
        "order_id",
    )
    insert_with_serial(
        order_book,
        new_orders,
        "order_id",
        ["request_id"],
        {"status": F.lit("draft")},
        above=max_order_id,
    )
    return order_book.read().filter(has_request)


def _init_patch_count(df: DataFrame) -> DataFrame:
    return df.withColumn("patch_count", F.lit(0).cast("bigint"))
