from conftest import assert_matches_sql

from trueledger.plans import quality


def test_daily_kpi_reconciliation_matches_sql(spark, sf001, scratch_dir):
    df = quality.daily_kpi_reconciliation_query(spark, sf001, root=scratch_dir)
    assert df.columns == quality.RECONCILED_COLUMNS
    assert_matches_sql(df, sf001, quality.DAILY_KPI_RECONCILIATION_SQL)


def test_reconciliation_summary_matches_sql(spark, sf001):
    assert_matches_sql(quality.reconciliation_summary_query(spark, sf001), sf001, quality.RECONCILIATION_SUMMARY_SQL)


def test_store_reconciliation_trend_matches_sql_and_adds_up(spark, sf001):
    trend = quality.store_reconciliation_trend_query(spark, sf001)
    assert_matches_sql(trend, sf001, quality.STORE_RECONCILIATION_TREND_SQL)
    total = quality.reconciliation_summary_query(spark, sf001).first()
    sums = trend.groupBy().sum("days_compared", "days_with_mismatch", "days_missing_in_billing").first()
    assert tuple(sums) == (total.days_compared, total.days_with_mismatch, total.days_missing_in_billing)


def test_crm_billing_comparison_matches_sql(spark, sf001, scratch_dir):
    df = quality.crm_billing_comparison_query(spark, sf001, root=scratch_dir)
    assert_matches_sql(df, sf001, quality.CRM_BILLING_COMPARISON_SQL)


def test_orphan_transactions_match_sql(spark, sf001, scratch_dir):
    df = quality.orphan_transactions_query(spark, sf001, root=scratch_dir)
    assert_matches_sql(df, sf001, quality.ORPHAN_TRANSACTIONS_SQL)


import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from trueledger.plans import billing
from trueledger.sources import LayerStore


def test_bronze_keeps_rows_and_adds_lineage(spark, sf001, scratch_dir):
    counts = {r.dataset: r.rows_written for r in quality.bronze_ingest_query(spark, sf001, root=scratch_dir).collect()}
    con = duckdb.connect()
    for name, table in [("crm", "crm_accounts"), ("billing", "billing_txns"), ("analytics", "analytics_daily")]:
        assert counts[name] == con.execute(f"SELECT COUNT(*) FROM '{sf001}/{table}.parquet'").fetchone()[0]
        landed = LayerStore(scratch_dir).read(spark, "bronze", name)
        assert landed.filter("_ingested_at IS NULL OR _source_file IS NULL").count() == 0
        assert landed.select("_source_file").distinct().first()[0] == f"{table}.parquet"
    again = {r.dataset: r.rows_written for r in quality.bronze_ingest_query(spark, sf001, root=scratch_dir).collect()}
    assert again == counts


def test_silver_reports_drift_and_keeps_rows(spark, sf001, scratch_dir):
    drift = {r.dataset: r for r in quality.silver_standardize_query(spark, sf001, root=scratch_dir).collect()}
    assert drift["crm"].extra_columns == ["phone"] and drift["crm"].missing_columns == [] and drift["crm"].drift_detected
    assert drift["billing"].extra_columns == ["store_id", "received_at"]
    assert drift["analytics"].extra_columns == ["store_id"]
    store = LayerStore(scratch_dir)
    silver_crm = store.read(spark, "silver", "crm")
    assert dict(silver_crm.dtypes)["signup_date"] == "date" and "phone" in silver_crm.columns
    assert silver_crm.count() == store.read(spark, "bronze", "crm").count()
    assert dict(store.read(spark, "silver", "analytics").dtypes)["total_customers"] == "int"


def test_missing_contract_column_is_added_as_nulls(spark, scratch_dir):
    store = LayerStore(scratch_dir)
    bronze = spark.createDataFrame([("2024-01-01", "3", "n/a")], "date string, total_customers string, total_revenue string")
    store.write(bronze, "bronze", "analytics")
    report = quality.silver_standardize(spark, store, ["analytics"]).first()
    assert report.missing_columns == ["avg_transaction"] and report.drift_detected
    row = store.read(spark, "silver", "analytics").first()
    assert row.avg_transaction is None and row.total_customers == 3 and row.total_revenue is None


def test_run_all_figures_and_restart(spark, sf001, scratch_dir):
    first = quality.quality_run_all_query(spark, sf001, root=scratch_dir)
    figures = {(r.stage, r.metric): r.value for r in first.collect()}
    compare = quality.crm_billing_comparison_query(spark, sf001, root=f"{scratch_dir}/alone").first().asDict()
    for k, v in compare.items():
        assert figures[("compare", k)] == (None if v is None else float(v))
    summary = quality.reconciliation_summary_query(spark, sf001).first().asDict()
    for k, v in summary.items():
        assert figures[("reconcile", k)] == (None if v is None else float(v))
    assert figures[("silver", "drift_crm")] == 1.0
    # A stop during the last two stages: their reports are gone, the rerun resumes there.
    shutil.rmtree(f"{scratch_dir}/runs/1/compare")
    shutil.rmtree(f"{scratch_dir}/runs/1/reconcile")
    bronze_before = os.listdir(f"{scratch_dir}/bronze/crm")
    again = {(r.stage, r.metric): r.value for r in quality.quality_run_all_query(spark, sf001, root=scratch_dir).collect()}
    assert again == figures
    assert os.listdir(f"{scratch_dir}/bronze/crm") == bronze_before
    # After a complete run, the next call reads the feeds anew.
    quality.quality_run_all_query(spark, sf001, root=scratch_dir)
    assert os.listdir(f"{scratch_dir}/bronze/crm") != bronze_before


def test_drift_report_outlives_a_failing_cleaner_and_case_changes_keep_values(spark, scratch_dir, monkeypatch):
    store = quality.LayerStore(scratch_dir)
    rows = spark.createDataFrame([(1, "Ann", "a@x.org", "2024-01-01", "Rome")], "customer_id long, name string, Email string, signup_date string, city string")
    store.write(rows, "bronze", "crm")
    report = quality.silver_standardize(spark, store, ["crm"]).first()
    assert (report.missing_columns, report.extra_columns) == (["email"], ["Email"])
    assert store.read(spark, "silver", "crm").first().email == "a@x.org"

    def fail(df):
        raise ValueError("cannot clean")

    monkeypatch.setitem(quality.CLEANERS, "crm", fail)
    other = quality.LayerStore(f"{scratch_dir}/other")
    other.write(rows, "bronze", "crm")
    with pytest.raises(ValueError):
        quality.silver_standardize(spark, other, ["crm"])
    assert other.read(spark, "reports", "schema_drift").count() == 1


def test_trust_score_recombines_components(spark, sf001):
    row = billing.trust_score_query(spark, sf001).first()
    parts = {k: getattr(row, k) for k in billing.TRUST_WEIGHTS}
    assert all(0 <= v <= 1 for v in parts.values())
    expected = 100 * sum(billing.TRUST_WEIGHTS[k] * v for k, v in parts.items())
    assert abs(row.score - expected) < 1e-9 and 0 <= row.score <= 100


def test_reconciling_a_table_with_itself_flags_nothing_but_missing(spark, sf001):
    b = quality.clean_billing(spark.read.parquet(f"{sf001}/billing_txns.parquet"))
    roll = quality.daily_rollup(b)
    reported = roll.select(
        "store_id", "date",
        F.col("billing_total_customers").cast("int").alias("total_customers"),
        F.col("billing_total_revenue").alias("total_revenue"),
        F.col("billing_avg_transaction").alias("avg_transaction"),
    )
    out = quality.reconcile_aggregates(reported, roll, ["store_id", "date"])
    assert out.filter("mismatch_flag").count() == 0


def test_approximate_figures_within_their_bounds(spark, sf001):
    con = duckdb.connect()
    exact = dict(
        ((r[0], str(r[1])), r[2])
        for r in con.execute(
            f"""SELECT store_id, TRY_CAST(transaction_date AS DATE) d, COUNT(DISTINCT customer_id)
                FROM '{sf001}/billing_txns.parquet'
                WHERE status = 'completed' AND regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                GROUP BY 1, 2"""
        ).fetchall()
    )
    approx = {(r.store_id, str(r.date)): r.approx_customers for r in billing.approx_daily_distinct_customers_query(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.15 * v and (approx[k] == 0) == (v == 0) for k, v in exact.items())
    amounts = con.execute(f"SELECT store_id, TRY_CAST(amount AS DOUBLE) a FROM '{sf001}/billing_txns.parquet' WHERE a IS NOT NULL").fetchall()
    by_store = {}
    for s, a in amounts:
        by_store.setdefault(s, []).append(a)
    for r in billing.approx_amount_quantiles_query(spark, sf001).collect():
        vals = sorted(by_store[r.store_id])
        n = len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    total = con.execute(f"SELECT COUNT(*) FROM '{sf001}/billing_txns.parquet'").fetchone()[0]
    shares = dict(con.execute(f"SELECT customer_id, COUNT(*) FROM '{sf001}/billing_txns.parquet' WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    heavy = {r.customer_id: r.est_rows for r in billing.approx_heavy_customers_query(spark, sf001).collect()}
    assert {c for c, n in shares.items() if n >= 0.01 * total} <= set(heavy)
    assert all(shares[c] >= 0.005 * total and abs(heavy[c] - shares[c]) <= 0.005 * total for c in heavy)
