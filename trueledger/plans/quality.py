"""The cross-system quality pipeline: bronze ingest, silver standardisation, record-level
comparison of CRM and billing, and the store-day KPI reconciliation of billing against the
analytics system, plus the run-all entry point and the combined trust score.

Stages communicate only through stored tables under a :class:`LayerStore` root. Figures
are computed as single aggregation passes: the ten comparison figures come from one scan of
each feed, with billing reduced to per-customer counts before it meets the CRM, so the
marketplace customer that holds a tenth of billing is one row in every join.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from trueledger.functions import COMPLETED, exceeds_tolerance, month_start, percent_of, relative_diff
from trueledger.operators.quality import duplicate_keys, excess_duplicates, orphan_records, schema_drift
from trueledger.operators.rows import conform_to_schema
from trueledger.plans.feeds import (
    CLEANERS,
    DELIVERED_SCHEMAS,
    EXPECTED_COLUMNS,
    clean_analytics,
    clean_billing,
    clean_crm,
    money_sum,
    read_feed,
)
from trueledger.session import job_root, run_concurrently
from trueledger.sources import LayerStore, ingest_with_lineage

FEEDS = ["crm", "billing", "analytics"]

# Relative difference above which a reported KPI disagrees with billing.
KPI_TOLERANCE = 0.02


# ---------------------------------------------------------------------------------------
# Bronze and silver
# ---------------------------------------------------------------------------------------


def bronze_ingest(sources: Mapping[str, DataFrame], store: LayerStore) -> DataFrame:
    """Lands each feed unchanged in ``bronze/<feed>`` with ``_ingested_at`` and
    ``_source_file``, replacing the previous table, and reports ``dataset, rows_written``.

    Row counts are observed during the write itself (no second scan of the source).
    """
    spark = next(iter(sources.values())).sparkSession

    def land(name: str, df: DataFrame):
        def job() -> tuple[str, int]:
            obs = Observation(f"bronze_{name}")
            store.write(ingest_with_lineage(df).observe(obs, F.count(F.lit(1)).alias("rows")), "bronze", name)
            return name, int(obs.get["rows"])

        return job

    # The feeds are independent: their writes run as concurrent jobs.
    counts = run_concurrently([land(name, df) for name, df in sources.items()])
    return spark.createDataFrame(counts, "dataset string, rows_written bigint")


def ingest_sources(sources: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Lands every source in ``<root>/bronze`` and reports rows per source (see
    :func:`bronze_ingest`)."""
    return bronze_ingest(sources, LayerStore(root))


def silver_standardize(spark: SparkSession, store: LayerStore, feeds: list[str] = FEEDS) -> DataFrame:
    """Checks each bronze feed's column names against its contract and stores the report, one row
    per feed, as ``reports/schema_drift``; then adds missing contract columns as typed nulls,
    cleans, and writes ``silver/<feed>``.

    The report is there even if a feed can't be cleaned. No row is dropped; extra columns pass
    through.
    """
    bronze = {name: store.read(spark, "bronze", name) for name in feeds}
    reports = [schema_drift(spark, df.columns, name, EXPECTED_COLUMNS[name]) for name, df in bronze.items()]
    store.write(reduce(DataFrame.unionByName, reports).coalesce(1), "reports", "schema_drift")

    def standardize(name: str):
        return lambda: store.write(CLEANERS[name](conform_to_schema(bronze[name], DELIVERED_SCHEMAS[name])), "silver", name)

    # The feeds are independent: their writes run as concurrent jobs.
    run_concurrently([standardize(name) for name in feeds])
    return store.read(spark, "reports", "schema_drift")


def standardize_sources(spark: SparkSession, root: str, feeds: list[str] = FEEDS) -> DataFrame:
    """Checks, cleans and stores every bronze feed under ``<root>/silver`` and reports
    schema drift per feed (see :func:`silver_standardize`)."""
    return silver_standardize(spark, LayerStore(root), feeds)


# ---------------------------------------------------------------------------------------
# Record-level comparison of CRM and billing
# ---------------------------------------------------------------------------------------


def comparison_summary(crm: DataFrame, billing: DataFrame) -> DataFrame:
    """The ten record-level figures of cleaned CRM against cleaned billing, one row.

    Counts are of rows, not keys: a key seen three times adds 2 duplicates, null keys form
    one group, a billing row with a null customer is an orphan, and every copy of a CRM
    customer without transactions counts.

    Plan: the CRM is scanned once and reduced to one row per customer id (rows, missing
    e-mails, missing cities); billing is reduced once per customer id (rows, missing amounts)
    and once per transaction id (rows). The per-customer sides meet in one full outer join,
    at most one row per key on each side, and every figure is a conditional sum over it.
    """
    crm_keys = crm.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_crm_n"),
        F.count_if(F.col("email").isNull()).alias("_crm_me"),
        F.count_if(F.col("city").isNull()).alias("_crm_mc"),
    )
    bill_keys = billing.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_bill_n"),
        F.count_if(F.col("amount").isNull()).alias("_bill_ma"),
    )
    paired = crm_keys.alias("c").join(bill_keys.alias("b"), F.col("c.customer_id") == F.col("b.customer_id"), "full_outer")

    def total(c) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    link_stats = paired.agg(
        total("_crm_n").alias("crm_row_count"),
        total("_bill_n").alias("billing_row_count"),
        total(F.when(F.col("_crm_n") > 1, F.col("_crm_n") - 1)).alias("crm_duplicate_customer_ids"),
        total(F.when(F.col("_crm_n").isNull(), F.col("_bill_n"))).alias("billing_orphan_records"),
        total(F.when(F.col("_bill_n").isNull(), F.col("_crm_n"))).alias("crm_customers_with_no_transactions"),
        total("_crm_me").alias("crm_missing_email"),
        total("_crm_mc").alias("crm_missing_city"),
        total("_bill_ma").alias("billing_missing_amount"),
    )
    billing_dups = excess_duplicates(billing, "transaction_id", "billing_duplicate_transaction_ids")
    return link_stats.withColumn("billing_duplicate_transaction_ids", billing_dups.scalar()).select(
        "crm_row_count",
        "billing_row_count",
        "crm_duplicate_customer_ids",
        "billing_duplicate_transaction_ids",
        "billing_orphan_records",
        percent_of("billing_orphan_records", "billing_row_count").alias("billing_orphan_pct"),
        "crm_customers_with_no_transactions",
        "crm_missing_email",
        "crm_missing_city",
        "billing_missing_amount",
    )


BILLING_FINDING_COLUMNS = ["transaction_id", "customer_id", "amount", "transaction_date", "status", "store_id"]


def orphan_billing_rows(crm: DataFrame, billing: DataFrame) -> DataFrame:
    """Cleaned billing rows whose customer is null or unknown to the CRM (repeats kept)."""
    return orphan_records(billing.select(*BILLING_FINDING_COLUMNS), crm, "customer_id")


def persist_findings(findings: Mapping[str, DataFrame], store: LayerStore) -> list[str]:
    """Stores each findings table under ``findings/<name>`` for investigation, replacing the
    previous run's copy; returns the paths written. The tables are written concurrently."""
    return run_concurrently([lambda n=name, d=df: store.write(d, "findings", n) for name, df in findings.items()])


def compare_stage(spark: SparkSession, store: LayerStore) -> DataFrame:
    """Reads silver CRM and billing, stores the findings (orphan billing rows and duplicated
    CRM keys) and the summary, and returns the stored one-row summary."""
    crm = store.read(spark, "silver", "crm")
    billing = store.read(spark, "silver", "billing")
    findings = {
        "billing_orphans": orphan_billing_rows(crm, billing),
        "crm_duplicate_keys": duplicate_keys(crm, "customer_id"),
    }
    run_concurrently(
        [
            lambda: persist_findings(findings, store),
            lambda: store.write(comparison_summary(crm, billing), "gold", "comparison_summary"),
        ]
    )
    return store.read(spark, "gold", "comparison_summary")


# ---------------------------------------------------------------------------------------
# Store-day KPI reconciliation
# ---------------------------------------------------------------------------------------


def daily_rollup(billing: DataFrame, keys: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Completed, dated billing per ``keys`` and day: distinct customers, revenue and mean
    transaction. Repeated rows each count; status must be exactly ``completed``."""
    done = billing.filter((F.col("status") == COMPLETED) & F.col("transaction_date").isNotNull())
    return done.groupBy(*keys, F.col("transaction_date").alias("date")).agg(
        F.count_distinct("customer_id").alias("billing_total_customers"),
        money_sum("amount").alias("billing_total_revenue"),
        F.try_divide(money_sum("amount"), F.count("amount")).alias("billing_avg_transaction"),
    )


def reconcile_aggregates(reported: DataFrame, actual: DataFrame, keys: list[str], tol: float = KPI_TOLERANCE) -> DataFrame:
    """Full outer join of reported KPIs and billing roll-ups on ``keys``, with relative
    differences (against billing) and the mismatch flag.

    A difference that cannot be computed counts as 0; a side without a count (no analytics
    row or a null count, or no billing group) is a mismatch.
    """
    joined = reported.join(actual, keys, "full_outer")
    diffs = {
        "customers_diff_pct": relative_diff("total_customers", "billing_total_customers"),
        "revenue_diff_pct": relative_diff("total_revenue", "billing_total_revenue"),
        "avg_txn_diff_pct": relative_diff("avg_transaction", "billing_avg_transaction"),
    }
    flagged = joined.withColumns(diffs).withColumn(
        "mismatch_flag",
        exceeds_tolerance(list(diffs), tol)
        | F.col("total_customers").isNull()
        | F.col("billing_total_customers").isNull(),
    )
    return flagged


RECONCILED_COLUMNS = [
    "store_id",
    "date",
    "total_customers",
    "total_revenue",
    "avg_transaction",
    "billing_total_customers",
    "billing_total_revenue",
    "billing_avg_transaction",
    "customers_diff_pct",
    "revenue_diff_pct",
    "avg_txn_diff_pct",
    "mismatch_flag",
]


def daily_kpi_reconciliation(billing: DataFrame, analytics: DataFrame) -> DataFrame:
    """Store-day reconciliation of cleaned analytics against cleaned billing."""
    reported = analytics.select("store_id", "date", "total_customers", "total_revenue", "avg_transaction")
    return reconcile_aggregates(reported, daily_rollup(billing), ["store_id", "date"]).select(*RECONCILED_COLUMNS)


def mismatch_summary(reconciled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Six figures over reconciled rows, for all rows or per ``keys`` group: rows compared,
    rows missing on each side, mismatches, mismatch rate (%) and the average revenue
    difference (%)."""
    names = list(keys)
    return reconciled.groupBy(*names).agg(
        F.count(F.lit(1)).alias("days_compared"),
        F.count_if(F.col("total_customers").isNull()).alias("days_missing_in_analytics"),
        F.count_if(F.col("billing_total_customers").isNull()).alias("days_missing_in_billing"),
        F.count_if(F.col("mismatch_flag")).alias("days_with_mismatch"),
        F.avg("revenue_diff_pct").alias("_avg_rev"),
    ).select(
        *names,
        "days_compared",
        "days_missing_in_analytics",
        "days_missing_in_billing",
        "days_with_mismatch",
        percent_of("days_with_mismatch", "days_compared").alias("mismatch_rate_pct"),
        F.round(F.col("_avg_rev") * 100, 2).alias("avg_revenue_diff_pct"),
    )


def store_reconciliation_trend(reconciled: DataFrame) -> DataFrame:
    """The summary figures per store and calendar month of the reconciled store-days
    (``month`` is null for days whose date could not be read), to show which store's
    reported KPIs disagree with billing, and since when."""
    monthly = reconciled.withColumn("month", month_start("date"))
    return mismatch_summary(monthly, ["store_id", "month"])


def reconcile_stage(spark: SparkSession, store: LayerStore) -> DataFrame:
    """Reads silver billing and analytics, writes the reconciled rows and their summary as
    gold tables (replacing previous ones), and returns the stored summary."""
    billing = store.read(spark, "silver", "billing")
    analytics = store.read(spark, "silver", "analytics")
    store.write(daily_kpi_reconciliation(billing, analytics), "gold", "daily_reconciliation")
    reconciled = store.read(spark, "gold", "daily_reconciliation")
    store.write(mismatch_summary(reconciled), "gold", "reconciliation_summary")
    return store.read(spark, "gold", "reconciliation_summary")


# ---------------------------------------------------------------------------------------
# Run all stages
# ---------------------------------------------------------------------------------------

FIGURES_SCHEMA = StructType(
    [StructField("stage", StringType()), StructField("metric", StringType()), StructField("value", DoubleType())]
)


def _figures(stage: str, one_row: DataFrame, prefix: str = "") -> DataFrame:
    """Unpivots a one-row frame of numbers to ``stage, metric, value`` rows."""
    structs = [
        F.struct(F.lit(stage).alias("stage"), F.lit(prefix + c).alias("metric"), F.col(c).cast("double").alias("value"))
        for c in one_row.columns
    ]
    return one_row.select(F.inline(F.array(*structs)))


def quality_run_all(spark: SparkSession, sources: Mapping[str, DataFrame], store: LayerStore) -> DataFrame:
    """Runs bronze → silver → compare → reconcile, each stage starting once the one before has
    stored its tables, and returns the headline figures as ``stage, metric, value``.

    Each stage stores its figures under ``runs/<number>`` after its tables. After a failure, the
    next call goes on with the same run at its first incomplete stage. After a complete run, it
    starts the next one, which reads the feeds anew and replaces the tables.
    """
    run = next(n for n in count(1) if not store.exists(spark, f"runs/{n}", "reconcile"))
    reports = f"runs/{run}"

    def done(stage: str) -> bool:
        return store.exists(spark, reports, stage)

    if not done("bronze"):
        counts = bronze_ingest(sources, store)
        wide = counts.groupBy().pivot("dataset", list(sources)).agg(F.first("rows_written"))
        store.write(_figures("bronze", wide, "rows_written_"), reports, "bronze")
    if not done("silver"):
        drift = silver_standardize(spark, store, list(sources))
        flags = drift.groupBy().pivot("dataset", list(sources)).agg(
            F.first(F.col("drift_detected").cast("int"))
        )
        store.write(_figures("silver", flags, "drift_"), reports, "silver")
    if not done("compare"):
        store.write(_figures("compare", compare_stage(spark, store)), reports, "compare")
    store.write(_figures("reconcile", reconcile_stage(spark, store)), reports, "reconcile")
    out = store.read(spark, reports, "bronze")
    for stage in ["silver", "compare", "reconcile"]:
        out = out.unionByName(store.read(spark, reports, stage))
    return out


def feed_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three delivered feeds of ``data_dir`` keyed by dataset name."""
    return {name: read_feed(spark, data_dir, name) for name in FEEDS}


# ---------------------------------------------------------------------------------------
# Queries over a data folder
# ---------------------------------------------------------------------------------------


def bronze_ingest_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Lands the three feeds of ``data_dir`` in bronze and reports the rows landed per feed."""
    store = LayerStore(root or job_root(spark, "bronze_ingest", data_dir))
    return bronze_ingest(feed_sources(spark, data_dir), store)


def silver_standardize_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bronze ingest, then standardisation into silver; returns the schema drift report."""
    store = LayerStore(root or job_root(spark, "silver_standardize", data_dir))
    bronze_ingest(feed_sources(spark, data_dir), store)
    return silver_standardize(spark, store)


def crm_billing_comparison_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ten comparison figures of cleaned CRM and billing; stores the orphan billing rows and
    the duplicated CRM keys as findings tables."""
    store = LayerStore(root or job_root(spark, "crm_billing_comparison", data_dir))
    crm = clean_crm(read_feed(spark, data_dir, "crm"))
    billing = clean_billing(read_feed(spark, data_dir, "billing"))
    persist_findings(
        {
            "billing_orphans": orphan_billing_rows(crm, billing),
            "crm_duplicate_keys": duplicate_keys(crm, "customer_id"),
        },
        store,
    )
    return comparison_summary(crm, billing)


def orphan_transactions_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cleaned billing rows whose customer is unknown to the CRM, stored as a findings table."""
    store = LayerStore(root or job_root(spark, "orphan_transactions", data_dir))
    crm = read_feed(spark, data_dir, "crm")
    billing = clean_billing(read_feed(spark, data_dir, "billing"))
    store.write(orphan_billing_rows(crm, billing), "findings", "billing_orphans")
    return store.read(spark, "findings", "billing_orphans")


def daily_kpi_reconciliation_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store-day reconciliation of analytics against billing, written as a gold table."""
    store = LayerStore(root or job_root(spark, "daily_kpi_reconciliation", data_dir))
    billing = clean_billing(read_feed(spark, data_dir, "billing"))
    analytics = clean_analytics(read_feed(spark, data_dir, "analytics"))
    store.write(daily_kpi_reconciliation(billing, analytics), "gold", "daily_reconciliation")
    return store.read(spark, "gold", "daily_reconciliation")


def daily_kpi_reconciliation_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation as a lazy frame, without storing it."""
    billing = clean_billing(read_feed(spark, data_dir, "billing"))
    analytics = clean_analytics(read_feed(spark, data_dir, "analytics"))
    return daily_kpi_reconciliation(billing, analytics)


def reconciliation_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six summary figures of the store-day reconciliation."""
    return mismatch_summary(daily_kpi_reconciliation_frame(spark, data_dir))


def store_reconciliation_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_reconciliation_trend(daily_kpi_reconciliation_frame(spark, data_dir))


def quality_run_all_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All four stages over the feeds of ``data_dir``; headline figures per stage."""
    store = LayerStore(root or job_root(spark, "quality_run_all", data_dir))
    return quality_run_all(spark, feed_sources(spark, data_dir), store)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names)
# ---------------------------------------------------------------------------------------

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

CLEAN_BILLING_SQL = f"""
SELECT transaction_id, customer_id, TRY_CAST(amount AS DOUBLE) AS amount,
       CASE WHEN regexp_full_match(transaction_date, {_ISO}) THEN TRY_CAST(transaction_date AS DATE) END
         AS transaction_date,
       status, store_id, received_at
FROM billing_txns
"""

CLEAN_CRM_SQL = f"""
SELECT customer_id, name,
       CASE WHEN email IN ('UNKNOWN', 'XX_CITY', 'N/A', 'NULL', '') THEN NULL ELSE email END AS email,
       CASE WHEN regexp_full_match(signup_date, {_ISO}) THEN TRY_CAST(signup_date AS DATE) END AS signup_date,
       CASE WHEN city IN ('UNKNOWN', 'XX_CITY', 'N/A', 'NULL', '') THEN NULL ELSE city END AS city
FROM crm_accounts
"""

DAILY_KPI_RECONCILIATION_SQL = f"""
WITH b AS ({CLEAN_BILLING_SQL}),
roll AS (
  SELECT store_id, transaction_date AS date,
         COUNT(DISTINCT customer_id) AS billing_total_customers,
         SUM(amount::DECIMAL(38, 6))::DOUBLE AS billing_total_revenue,
         SUM(amount::DECIMAL(38, 6))::DOUBLE / NULLIF(COUNT(amount), 0) AS billing_avg_transaction
  FROM b WHERE status = 'completed' AND transaction_date IS NOT NULL
  GROUP BY store_id, transaction_date),
a AS (
  SELECT store_id,
         CASE WHEN regexp_full_match(date, {_ISO}) THEN TRY_CAST(date AS DATE) END AS date,
         CAST(trunc(TRY_CAST(total_customers AS DOUBLE)) AS INTEGER) AS total_customers,
         TRY_CAST(total_revenue AS DOUBLE) AS total_revenue,
         TRY_CAST(avg_transaction AS DOUBLE) AS avg_transaction
  FROM analytics_daily),
j AS (
  SELECT COALESCE(a.store_id, r.store_id) AS store_id, COALESCE(a.date, r.date) AS date,
         a.total_customers, a.total_revenue, a.avg_transaction,
         r.billing_total_customers, r.billing_total_revenue, r.billing_avg_transaction
  FROM a FULL OUTER JOIN roll r ON a.store_id = r.store_id AND a.date = r.date),
d AS (
  SELECT *,
    CASE WHEN billing_total_customers <> 0 THEN
      abs(total_customers - billing_total_customers)::DOUBLE / abs(billing_total_customers) END AS customers_diff_pct,
    CASE WHEN billing_total_revenue <> 0 THEN
      abs(total_revenue - billing_total_revenue) / abs(billing_total_revenue) END AS revenue_diff_pct,
    CASE WHEN billing_avg_transaction <> 0 THEN
      abs(avg_transaction - billing_avg_transaction) / abs(billing_avg_transaction) END AS avg_txn_diff_pct
  FROM j)
SELECT store_id, date, total_customers, total_revenue, avg_transaction,
       billing_total_customers, billing_total_revenue, billing_avg_transaction,
       customers_diff_pct, revenue_diff_pct, avg_txn_diff_pct,
       (COALESCE(customers_diff_pct, 0) > 0.02 OR COALESCE(revenue_diff_pct, 0) > 0.02
        OR COALESCE(avg_txn_diff_pct, 0) > 0.02
        OR total_customers IS NULL OR billing_total_customers IS NULL) AS mismatch_flag
FROM d
"""

RECONCILIATION_SUMMARY_SQL = f"""
WITH r AS ({DAILY_KPI_RECONCILIATION_SQL})
SELECT COUNT(*) AS days_compared,
       COUNT(*) FILTER (WHERE total_customers IS NULL) AS days_missing_in_analytics,
       COUNT(*) FILTER (WHERE billing_total_customers IS NULL) AS days_missing_in_billing,
       COUNT(*) FILTER (WHERE mismatch_flag) AS days_with_mismatch,
       round(100.0 * COUNT(*) FILTER (WHERE mismatch_flag) / NULLIF(COUNT(*), 0), 2) AS mismatch_rate_pct,
       round(100 * AVG(revenue_diff_pct), 2) AS avg_revenue_diff_pct
FROM r
"""

CRM_BILLING_COMPARISON_SQL = f"""
WITH c AS ({CLEAN_CRM_SQL}), b AS ({CLEAN_BILLING_SQL}),
cd AS (SELECT COALESCE(SUM(n - 1), 0) AS x FROM (SELECT customer_id, COUNT(*) AS n FROM c GROUP BY 1) WHERE n > 1),
bd AS (SELECT COALESCE(SUM(n - 1), 0) AS x FROM (SELECT transaction_id, COUNT(*) AS n FROM b GROUP BY 1) WHERE n > 1),
o AS (SELECT COUNT(*) AS x FROM b WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = b.customer_id)),
nt AS (SELECT COUNT(*) AS x FROM c WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.customer_id = c.customer_id))
SELECT (SELECT COUNT(*) FROM c) AS crm_row_count,
       (SELECT COUNT(*) FROM b) AS billing_row_count,
       (SELECT x FROM cd)::BIGINT AS crm_duplicate_customer_ids,
       (SELECT x FROM bd)::BIGINT AS billing_duplicate_transaction_ids,
       (SELECT x FROM o) AS billing_orphan_records,
       round(100.0 * (SELECT x FROM o) / NULLIF((SELECT COUNT(*) FROM b), 0), 2) AS billing_orphan_pct,
       (SELECT x FROM nt) AS crm_customers_with_no_transactions,
       (SELECT COUNT(*) FROM c WHERE email IS NULL) AS crm_missing_email,
       (SELECT COUNT(*) FROM c WHERE city IS NULL) AS crm_missing_city,
       (SELECT COUNT(*) FROM b WHERE amount IS NULL) AS billing_missing_amount
"""

ORPHAN_TRANSACTIONS_SQL = f"""
WITH b AS ({CLEAN_BILLING_SQL})
SELECT transaction_id, customer_id, amount, transaction_date, status, store_id FROM b
WHERE NOT EXISTS (SELECT 1 FROM crm_accounts c WHERE c.customer_id = b.customer_id)
"""

STORE_RECONCILIATION_TREND_SQL = f"""
WITH r AS ({DAILY_KPI_RECONCILIATION_SQL})
SELECT store_id, date_trunc('month', date)::DATE AS month, COUNT(*) AS days_compared,
       COUNT(*) FILTER (WHERE total_customers IS NULL) AS days_missing_in_analytics,
       COUNT(*) FILTER (WHERE billing_total_customers IS NULL) AS days_missing_in_billing,
       COUNT(*) FILTER (WHERE mismatch_flag) AS days_with_mismatch,
       round(100.0 * COUNT(*) FILTER (WHERE mismatch_flag) / NULLIF(COUNT(*), 0), 2) AS mismatch_rate_pct,
       round(100 * AVG(revenue_diff_pct), 2) AS avg_revenue_diff_pct
FROM r GROUP BY 1, 2
"""
