"""The billing ledger: one typed row per transaction in its latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.functions import KNOWN_STATUSES, parse_double, parse_iso_date
from trueledger.operators.merge import nulls_lowest
from trueledger.plans.feeds import BILLING_COLUMNS, read_feed
from trueledger.session import cut_lineage, job_root, run_concurrently
from trueledger.sources import LayerStore


def latest_versions(billing: DataFrame) -> DataFrame:
    """Per transaction id the version that arrived last, as delivered, with the number of
    distinct ``versions`` and the first arrival. Versions that arrived together are settled by
    the greatest values as text."""
    values = nulls_lowest(["amount", "status", "transaction_date", "customer_id", "store_id"], as_text=True)
    newest = F.struct("received_at", *[v.alias(f"_{k}") for k, v in enumerate(values)])
    found = billing.select(*BILLING_COLUMNS).distinct().groupBy("transaction_id").agg(
        F.max_by(F.struct(*BILLING_COLUMNS), newest).alias("_row"),
        F.count("*").alias("versions"),
        F.min("received_at").alias("first_received_at"),
    )
    return found.select("_row.*", "versions", "first_received_at")


def billing_ledger(latest: DataFrame, crm: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From latest versions, the typed ledger and the transactions kept out of it, as delivered.

    A transaction is unusable without a numeric amount, a real sale date and a known status
    (case and outer spaces aside); ``reason`` names the columns at fault. No older version takes
    its place.
    """
    amount, day, status = parse_double("amount"), parse_iso_date("transaction_date"), F.lower(F.trim("status"))
    faults = {
        "transaction_id": F.col("transaction_id").isNull(),
        "amount": amount.isNull(),
        "transaction_date": day.isNull(),
        "status": ~F.coalesce(status.isin(KNOWN_STATUSES), F.lit(False)),
    }
    judged = latest.withColumn("reason", F.concat_ws(",", *[F.when(bad, F.lit(c)) for c, bad in faults.items()]))
    usable = judged.filter(F.col("reason") == "").withColumns({"amount": amount, "transaction_date": day, "status": status})
    known = crm.select("customer_id").dropna().distinct().withColumn("_known", F.lit(True))
    ledger = usable.join(known, "customer_id", "left").select(
        "transaction_id", "customer_id", "store_id", "transaction_date", "amount", "status", "received_at",
        F.col("_known").isNotNull().alias("customer_known"), "versions", "first_received_at",
    )
    return ledger, judged.filter(F.col("reason") != "").select(*BILLING_COLUMNS, "reason")


def billing_ledger_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stores the ledger and the quarantined transactions, replacing the previous ones, and
    returns the ledger."""
    store = LayerStore(root or job_root(spark, "billing_ledger", data_dir))
    latest = cut_lineage(latest_versions(read_feed(spark, data_dir, "billing")))
    ledger, quarantined = billing_ledger(latest, read_feed(spark, data_dir, "crm"))
    run_concurrently([
        lambda: store.write(ledger, "gold", "billing_ledger"),
        lambda: store.write(quarantined, "gold", "billing_quarantine"),
    ])
    return store.read(spark, "gold", "billing_ledger")


# Reference SQL (DuckDB dialect, tables registered as views under their names)
BILLING_LEDGER_SQL = """
WITH v AS (SELECT *, COUNT(*) OVER p AS versions, MIN(received_at) OVER p AS first_received_at
  FROM (SELECT DISTINCT * FROM billing_txns) WINDOW p AS (PARTITION BY transaction_id)),
latest AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC,
  amount DESC NULLS LAST, status DESC NULLS LAST, transaction_date DESC NULLS LAST,
  customer_id::VARCHAR DESC NULLS LAST, store_id::VARCHAR DESC NULLS LAST) = 1),
typed AS (SELECT transaction_id, customer_id, store_id,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date,
    CASE WHEN regexp_full_match(amount, '[-+]?[0-9.]+') THEN TRY_CAST(amount AS DOUBLE) END AS amount,
    lower(trim(status)) AS status, received_at, versions, first_received_at FROM latest)
SELECT transaction_id, customer_id, store_id, transaction_date, amount, status, received_at,
  customer_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM crm_accounts WHERE customer_id IS NOT NULL) AS customer_known,
  versions, first_received_at
FROM typed WHERE transaction_date IS NOT NULL AND amount IS NOT NULL
  AND status IN ('completed', 'pending', 'failed', 'refunded')
"""
