"""Structured Streaming jobs over arriving billing files.

- :func:`stream_ingest` appends each arriving file to bronze exactly once (file sink plus
  checkpoint);
- :func:`stream_dedup_first_arrival` stores the first arrivals of each micro-batch, from which
  :func:`kept_first_arrivals` takes the first of each transaction id;
- :func:`stream_daily_store_revenue` stores each micro-batch's completed revenue per store and
  sale day, which :func:`accumulated_revenue` adds up;
- :func:`stream_orphan_alerts` is a stateless stream-static join against the CRM keys;
- :func:`stream_kpi_reconciliation` rolls up again only the store-days a micro-batch touched.

Every job runs with ``trigger(availableNow=True)``: it processes what has arrived and stops,
and a restart resumes from its checkpoint without losing or repeating rows.
"""

from trueledger.streaming.jobs import (
    accumulated_revenue,
    billing_stream,
    current_reconciliation,
    kept_first_arrivals,
    latest_revisions,
    stream_daily_store_revenue,
    stream_dedup_first_arrival,
    stream_ingest,
    stream_kpi_reconciliation,
    stream_orphan_alerts,
)

__all__ = [
    "accumulated_revenue",
    "billing_stream",
    "current_reconciliation",
    "kept_first_arrivals",
    "latest_revisions",
    "stream_daily_store_revenue",
    "stream_dedup_first_arrival",
    "stream_ingest",
    "stream_kpi_reconciliation",
    "stream_orphan_alerts",
]
