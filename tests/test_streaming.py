"""Streaming jobs: parity with batch results, and restarts that neither lose nor repeat rows."""

import shutil

import pyarrow.parquet as pq
from conftest import assert_matches_sql, assert_same_rows, rows_of_spark

from trueledger.plans import quality
from trueledger.streaming import queries
from trueledger.streaming.jobs import billing_stream, stream_ingest

def test_stream_ingest_equals_table(spark, sf001, scratch_dir):
    df = queries.stream_billing_ingest_query(spark, sf001, root=scratch_dir)
    assert df.filter("_ingested_at IS NULL OR _source_file IS NULL").count() == 0
    assert_matches_sql(df.drop("_ingested_at", "_source_file"), sf001, queries.STREAM_BILLING_INGEST_SQL)


def test_stream_ingest_restart_adds_nothing(spark, sf0001, scratch_dir):
    landing = f"{scratch_dir}/landing"
    table = pq.read_table(f"{sf0001}/billing_txns.parquet")
    half = table.num_rows // 2
    import os

    os.makedirs(landing)
    pq.write_table(table.slice(0, half), f"{landing}/part-1.parquet")
    out, cp = f"{scratch_dir}/bronze", f"{scratch_dir}/cp"
    stream_ingest(billing_stream(spark, landing), out, cp)
    stream_ingest(billing_stream(spark, landing), out, cp)
    assert spark.read.parquet(out).count() == half
    pq.write_table(table.slice(half), f"{landing}/part-2.parquet")
    stream_ingest(billing_stream(spark, landing), out, cp)
    stream_ingest(billing_stream(spark, landing), out, cp)
    landed = spark.read.parquet(out)
    assert landed.count() == table.num_rows
    assert {r[0] for r in landed.select("_source_file").distinct().collect()} == {"part-1.parquet", "part-2.parquet"}


def test_stream_dedup_matches_first_arrival(spark, sf001, scratch_dir):
    assert_matches_sql(queries.stream_dedup_transactions_query(spark, sf001, root=scratch_dir), sf001, queries.STREAM_DEDUP_TRANSACTIONS_SQL)


def test_stream_revenue_matches_batch_rule(spark, sf001, scratch_dir):
    df = queries.stream_daily_store_revenue_query(spark, sf001, root=scratch_dir)
    assert_matches_sql(df, sf001, queries.STREAM_DAILY_STORE_REVENUE_SQL)


def test_stream_orphan_alerts(spark, sf001, scratch_dir):
    assert_matches_sql(queries.stream_orphan_alerts_query(spark, sf001, root=scratch_dir), sf001, queries.STREAM_ORPHAN_ALERTS_SQL)


def test_stream_kpi_reconciliation_converges_to_batch(spark, sf0001, scratch_dir):
    landing = f"{scratch_dir}/landing"
    import os

    os.makedirs(landing)
    table = pq.read_table(f"{sf0001}/billing_txns.parquet").sort_by("received_at")
    step = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * step, step), f"{landing}/part-{i}.parquet")
    from trueledger.plans.feeds import clean_analytics, read_feed
    from trueledger.streaming.jobs import current_reconciliation, stream_kpi_reconciliation

    analytics = clean_analytics(read_feed(spark, sf0001, "analytics"))
    stream_kpi_reconciliation(billing_stream(spark, landing, max_files_per_trigger=1), scratch_dir, f"{scratch_dir}/cp")
    streamed = current_reconciliation(spark, scratch_dir, analytics)
    batch = quality.daily_kpi_reconciliation_frame(spark, sf0001)
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(batch))
    shutil.rmtree(landing)


def test_stream_dedup_across_batches_and_restarts(spark, sf0001, scratch_dir):
    import os

    from trueledger.streaming.jobs import kept_first_arrivals, stream_dedup_first_arrival

    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    table = pq.read_table(f"{sf0001}/billing_txns.parquet").sort_by("received_at")
    step = table.num_rows // 4 + 1
    out, cp = f"{scratch_dir}/dedup", f"{scratch_dir}/cp"
    for i in range(4):
        pq.write_table(table.slice(i * step, step), f"{landing}/part-{i}.parquet")
        stream_dedup_first_arrival(billing_stream(spark, landing), out, cp)
        stream_dedup_first_arrival(billing_stream(spark, landing), out, cp)
    assert_matches_sql(kept_first_arrivals(spark, out), sf0001, queries.STREAM_DEDUP_TRANSACTIONS_SQL)


def _deliver(spark, folder, number, rows):
    """One billing file; later files are read by later micro-batches."""
    schema = "transaction_id bigint, customer_id bigint, amount string, transaction_date string, status string, store_id bigint, received string"
    df = spark.createDataFrame(rows, schema).selectExpr("* except (received)", "timestamp(received) AS received_at")
    df.coalesce(1).write.parquet(f"{folder}/file-{number}")


def test_future_sale_date_makes_no_later_row_late(spark, scratch_dir):
    from trueledger.streaming.jobs import accumulated_revenue, stream_daily_store_revenue

    for k, day in enumerate(["2024-01-01", "2099-01-01", "2024-01-04", "2024-01-01"]):
        _deliver(spark, f"{scratch_dir}/in", k, [(k, 1, "5.5", day, "completed", 1, "2024-01-04 10:00:00")])
        stream_daily_store_revenue(billing_stream(spark, f"{scratch_dir}/in/*"), scratch_dir, f"{scratch_dir}/cp")
    got = {str(r.transaction_date): (r.revenue, r.transactions) for r in accumulated_revenue(spark, scratch_dir).collect()}
    assert got == {"2024-01-01": (11.0, 2), "2099-01-01": (5.5, 1), "2024-01-04": (5.5, 1)}


def test_first_arrival_is_kept_whatever_the_order_and_gap(spark, scratch_dir):
    from trueledger.streaming.jobs import kept_first_arrivals, stream_dedup_first_arrival

    arrivals = ["2024-03-01 08:00:00", "2024-06-10 08:00:00", "2024-02-20 08:00:00"]  # 101 days later, then earlier
    for k, received in enumerate(arrivals):
        _deliver(spark, f"{scratch_dir}/in", k, [(7, 1, str(k), "2024-02-20", "completed", 1, received)])
        stream_dedup_first_arrival(billing_stream(spark, f"{scratch_dir}/in/*"), f"{scratch_dir}/out", f"{scratch_dir}/cp")
    assert [(r.transaction_id, r.amount) for r in kept_first_arrivals(spark, f"{scratch_dir}/out").collect()] == [(7, "2")]


def test_registered_call_resumes_in_its_lasting_folder(spark, sf0001):
    first = queries.stream_orphan_alerts_query(spark, sf0001).count()
    assert queries.stream_orphan_alerts_query(spark, sf0001).count() == first > 0


def test_late_analytics_rows_revise_the_reconciliation(spark, scratch_dir):
    from trueledger.streaming.jobs import current_reconciliation, stream_kpi_reconciliation

    _deliver(spark, f"{scratch_dir}/in", 0, [(1, 1, "5.5", "2024-01-01", "completed", 1, "2024-01-01 10:00:00")])
    reports = spark.sql("SELECT 1L AS store_id, DATE'2024-01-01' AS date, 1L AS total_customers, 5.5D AS total_revenue, 5.5D AS avg_transaction")
    for analytics, flagged in (reports.limit(0), True), (reports, False), (reports.withColumn("total_revenue", reports.total_revenue * 2), True):
        stream_kpi_reconciliation(billing_stream(spark, f"{scratch_dir}/in/*"), scratch_dir, f"{scratch_dir}/cp")
        assert [r.mismatch_flag for r in current_reconciliation(spark, scratch_dir, analytics).collect()] == [flagged]
