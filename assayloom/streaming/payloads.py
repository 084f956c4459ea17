"""Streaming ingestion of API responses into raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayloom.operators.dedupe import exclude_keys
from assayloom.sources import responses
from assayloom.sources.listings import Source
from assayloom.sources.scratch import resolve_output_folder
from assayloom.sources.stored_table import StoredTable, output_table
from assayloom.streaming.inputs import DEFAULT_BATCHES, stream_listing
from assayloom.streaming.runner import MicroBatch, start_job

RECORDS = "ingested_records"
QUARANTINE = "ingest_quarantine"
RECEIPTS = "ingest_receipts"
RECEIPT_SCHEMA = """
    payload_id bigint, dataset string, run_no int, fetched_at timestamp_ntz, shape string, record_count int"""


def stream_payload_ingest(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream landed responses into the raw record table, and return ingestion metrics per dataset and run."""
    output_dir = resolve_output_folder(spark, output_dir)
    payloads_df = stream_listing(spark, source, "api_payloads", output_dir, batches)
    start_payload_ingest(payloads_df, output_dir).awaitTermination()
    receipts_df = output_table(spark, output_dir, RECEIPTS).read()
    return receipts_df.groupBy("dataset", "run_no").agg(
        F.count("*").alias("payload_count"),
        F.count_if(responses.is_unusable()).alias("quarantined_count"),
        F.sum("record_count").alias("record_count"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def start_payload_ingest(
    payloads_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append records from valid responses to ``ingested_records``, and invalid responses to ``ingest_quarantine``.

    Every response is logged in ``ingest_receipts``, so duplicates are detected no matter how late they arrive.
    """
    schemas = {
        RECORDS: responses.RECORD_SCHEMA,
        QUARANTINE: responses.QUARANTINE_SCHEMA,
        RECEIPTS: RECEIPT_SCHEMA,
    }
    for name, schema in schemas.items():
        partition_key = "payload_id" if name == RECEIPTS else None
        output_table(payloads_df.sparkSession, output_dir, name).create_if_missing(
            schema, ranged_by=partition_key
        )
    return start_job(payloads_df, _ingest_batch, output_dir, RECORDS, interval)


def _ingest_batch(batch: MicroBatch) -> None:
    receipts_table = batch.table(RECEIPTS)
    seen_ids_df = batch.computed(
        batch.history(receipts_table, "payload_id", primary=True).select("payload_id")
    )
    new_df = exclude_keys(
        responses.deduplicate_responses(batch.rows, batch.repeated("payload_id")),
        seen_ids_df,
        "payload_id",
    )
    parsed_df = batch.cached(responses.unwrap_to_json(new_df))
    # Write the receipts last: until they are committed, a retried batch treats the same responses as new.
    batch.once(
        batch.table(RECORDS), StoredTable.append, responses.select_records(parsed_df)
    )
    batch.once(
        batch.table(QUARANTINE),
        StoredTable.append,
        parsed_df.filter(responses.is_unusable()),
    )
    batch.once(
        receipts_table, StoredTable.append, responses.select_responses(parsed_df)
    )
