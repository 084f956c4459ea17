"""Structured Streaming jobs.

Each ``stream_*`` job processes a listing in micro-batches and returns its output table. It wraps a
``start_*`` function in the same module, which accepts any stream and can run continuously.
Results are independent of row order, duplicates and micro-batch boundaries.
"""

from assayloom.streaming.alerts import stream_critical_alerts
from assayloom.streaming.billing import stream_daily_revenue, stream_invoice_upsert
from assayloom.streaming.orders import stream_order_status, stream_order_turnaround
from assayloom.streaming.payloads import stream_payload_ingest

__all__ = [
    "stream_critical_alerts",
    "stream_daily_revenue",
    "stream_invoice_upsert",
    "stream_order_status",
    "stream_order_turnaround",
    "stream_payload_ingest",
]
