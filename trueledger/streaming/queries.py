"""The streaming jobs run over the billing files of a data folder.

Each query streams ``<data_dir>/billing_txns*.parquet`` (every file of the billing table)
into the job's lasting folder under the shared root, waits until all available input is
processed, and returns the stored result read back. A later call processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trueledger.plans.feeds import clean_analytics, read_feed
from trueledger.session import job_root
from trueledger.streaming.jobs import (
    billing_stream,
    accumulated_revenue,
    current_reconciliation,
    kept_first_arrivals,
    stream_daily_store_revenue,
    stream_dedup_first_arrival,
    stream_ingest,
    stream_kpi_reconciliation,
    stream_orphan_alerts,
)


def billing_files(data_dir: str) -> str:
    """Glob of the billing table's files in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/billing_txns*.parquet"


def stream_billing_ingest_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    base = root or job_root(spark, "stream_billing_ingest", data_dir)
    stream_ingest(billing_stream(spark, billing_files(data_dir)), f"{base}/bronze/billing", f"{base}/checkpoints/ingest")
    return spark.read.parquet(f"{base}/bronze/billing")


def stream_dedup_transactions_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    base = root or job_root(spark, "stream_dedup_transactions", data_dir)
    stream_dedup_first_arrival(billing_stream(spark, billing_files(data_dir)), f"{base}/dedup", f"{base}/checkpoints/dedup")
    return kept_first_arrivals(spark, f"{base}/dedup")


def stream_daily_store_revenue_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    base = root or job_root(spark, "stream_daily_store_revenue", data_dir)
    stream_daily_store_revenue(billing_stream(spark, billing_files(data_dir)), base, f"{base}/checkpoints/revenue")
    return accumulated_revenue(spark, base)


def stream_orphan_alerts_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    base = root or job_root(spark, "stream_orphan_alerts", data_dir)
    crm = read_feed(spark, data_dir, "crm")
    stream_orphan_alerts(billing_stream(spark, billing_files(data_dir)), crm, f"{base}/alerts", f"{base}/checkpoints/alerts")
    return spark.read.parquet(f"{base}/alerts")


def stream_kpi_reconciliation_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    base = root or job_root(spark, "stream_kpi_reconciliation", data_dir)
    analytics = clean_analytics(read_feed(spark, data_dir, "analytics"))
    stream_kpi_reconciliation(billing_stream(spark, billing_files(data_dir)), base, f"{base}/checkpoints/kpi")
    return current_reconciliation(spark, base, analytics)


# ---------------------------------------------------------------------------------------
# Reference SQL for the final results (DuckDB dialect, tables registered as views)
# ---------------------------------------------------------------------------------------

STREAM_BILLING_INGEST_SQL = "SELECT * FROM billing_txns"

STREAM_DEDUP_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, amount, transaction_date, status, store_id, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at ASC,
     amount DESC NULLS LAST, status DESC NULLS LAST, transaction_date DESC NULLS LAST,
     customer_id::VARCHAR DESC NULLS LAST, store_id::VARCHAR DESC NULLS LAST) AS rn
  FROM billing_txns WHERE transaction_id IS NOT NULL) WHERE rn = 1
"""

STREAM_DAILY_STORE_REVENUE_SQL = """
WITH b AS (SELECT store_id, TRY_CAST(amount AS DOUBLE) AS a, received_at,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(transaction_date AS DATE) END AS d
  FROM billing_txns WHERE status = 'completed')
SELECT store_id, d AS transaction_date, SUM(a::DECIMAL(38, 6))::DOUBLE AS revenue, COUNT(*) AS transactions
FROM b WHERE d IS NOT NULL AND a IS NOT NULL AND received_at < (d + 4)::TIMESTAMPTZ GROUP BY 1, 2
"""

STREAM_ORPHAN_ALERTS_SQL = """
SELECT transaction_id, customer_id, store_id, received_at,
       CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM billing_txns b WHERE NOT EXISTS (SELECT 1 FROM crm_accounts c WHERE c.customer_id = b.customer_id)
"""
