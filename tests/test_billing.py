import pytest
from conftest import assert_matches_sql

from trueledger.plans import billing

CASES = [
    ("billing_status_audit_query", "BILLING_STATUS_AUDIT_SQL"),
    ("store_monthly_revenue_query", "STORE_MONTHLY_REVENUE_SQL"),
    ("late_transactions_query", "LATE_TRANSACTIONS_SQL"),
    ("customer_billing_summary_query", "CUSTOMER_BILLING_SUMMARY_SQL"),
    ("duplicate_transaction_keys_query", "DUPLICATE_TRANSACTION_KEYS_SQL"),
    ("transaction_conflicts_query", "TRANSACTION_CONFLICTS_SQL"),
    ("volume_drift_query", "VOLUME_DRIFT_SQL"),
    ("distribution_drift_query", "DISTRIBUTION_DRIFT_SQL"),
    ("store_day_anomalies_query", "STORE_DAY_ANOMALIES_SQL"),
    ("late_revenue_impact_query", "LATE_REVENUE_IMPACT_SQL"),
    ("store_trust_scores_query", "STORE_TRUST_SCORES_SQL"),
    ("reconciliation_gap_causes_query", "RECONCILIATION_GAP_CAUSES_SQL"),
    ("unknown_customer_trend_query", "UNKNOWN_CUSTOMER_TREND_SQL"),
    ("arrival_profile_query", "ARRIVAL_PROFILE_SQL"),
]


@pytest.mark.parametrize("query,sql", CASES)
def test_billing_query_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(getattr(billing, query)(spark, sf001), sf001, getattr(billing, sql))


def test_validate_billing_matches_sql(spark, sf001, scratch_dir):
    df = billing.validate_billing_query(spark, sf001, root=scratch_dir)
    assert_matches_sql(df, sf001, billing.VALIDATE_BILLING_SQL)


BILLING_SCHEMA = (
    "transaction_id long, customer_id long, amount string, transaction_date string, status string,"
    " store_id long, received_at timestamp"
)


def _billing_rows(spark, rows):
    from datetime import datetime, timezone

    def ts(s):
        return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)

    return spark.createDataFrame([(*r[:6], ts(r[6])) for r in rows], BILLING_SCHEMA)


def test_store_day_anomalies_fill_gaps_and_flag_spikes(spark):
    import numpy as np

    rows = []
    # Store 1: 10 a day for 30 days, then 100 on day 31; store 2 sells on days 1 and 32 only.
    for day in range(1, 32):
        rows.append((day, 1, "100.0" if day == 31 else "10.0", f"2024-01-{day:02d}", "completed", 1, "2024-02-05T00:00:00"))
    rows.append((100, 2, "5.0", "2024-01-01", "completed", 2, "2024-02-05T00:00:00"))
    rows.append((101, 2, "7.0", "2024-02-01", "completed", 2, "2024-02-05T00:00:00"))
    # Not counted: another status, an unparsable date, a non-numeric amount (still a sale day).
    rows.append((102, 1, "999.0", "2024-01-15", "refunded", 1, "2024-02-05T00:00:00"))
    rows.append((103, 1, "999.0", "15/01/2024", "completed", 1, "2024-02-05T00:00:00"))
    rows.append((104, 2, "n/a", "2024-01-10", "completed", 2, "2024-02-05T00:00:00"))
    out = {(r.store_id, str(r.date)): r for r in billing.store_day_anomalies(_billing_rows(spark, rows)).collect()}
    assert sorted(out) == [(1, "2024-01-31"), (2, "2024-01-31"), (2, "2024-02-01")]
    spike = out[(1, "2024-01-31")]
    assert (spike.revenue, spike.window_mean, spike.window_std, spike.z, spike.is_anomaly) == (100.0, 10.0, 0.0, None, True)
    series = np.array([5.0] + [0.0] * 30 + [7.0])
    for day_index, key in [(30, (2, "2024-01-31")), (31, (2, "2024-02-01"))]:
        prior = series[day_index - 30:day_index]
        r = out[key]
        assert r.revenue == series[day_index]
        assert r.window_mean == pytest.approx(prior.mean())
        assert r.window_std == pytest.approx(prior.std(ddof=1))
        if prior.std(ddof=1) == 0:
            assert r.z is None and r.is_anomaly == (series[day_index] != prior.mean())
        else:
            z = (series[day_index] - prior.mean()) / prior.std(ddof=1)
            assert r.z == pytest.approx(z) and r.is_anomaly == (abs(z) > 3)


def test_late_revenue_impact_cut_off_is_the_fourth_utc_day(spark):
    rows = [
        (1, 1, "10.0", "2024-03-01", "completed", 7, "2024-03-01T12:00:00"),
        (2, 1, "20.0", "2024-03-01", "completed", 7, "2024-03-04T23:59:59.999999"),
        (3, 1, "40.0", "2024-03-01", "completed", 7, "2024-03-05T00:00:00"),
        (3, 1, "40.0", "2024-03-01", "completed", 7, "2024-03-05T00:00:00"),
        (4, 1, "80.0", "2024-03-01", "pending", 7, "2024-03-01T00:00:00"),
        (5, 1, "x", "2024-03-01", "completed", 7, "2024-03-01T00:00:00"),
        (6, 1, "5.0", "2024-03-02", "completed", 7, "2024-03-02T00:00:00"),
    ]
    out = {str(r.transaction_date): r for r in billing.late_revenue_impact(_billing_rows(spark, rows)).collect()}
    first = out["2024-03-01"]
    assert (first.rows, first.late_rows, first.total_revenue, first.on_time_revenue, first.late_revenue) == (4, 2, 110.0, 30.0, 80.0)
    assert first.late_revenue_pct == 72.73
    assert (out["2024-03-02"].late_rows, out["2024-03-02"].late_revenue_pct) == (0, 0.0)


def test_on_time_revenue_is_what_streaming_counts(spark, sf001):
    from conftest import rows_of_spark, rows_of_sql

    from trueledger.streaming.queries import STREAM_DAILY_STORE_REVENUE_SQL

    impact = billing.late_revenue_impact_query(spark, sf001).filter("rows > late_rows")
    got = rows_of_spark(impact.select("store_id", "transaction_date", "on_time_revenue", (impact.rows - impact.late_rows)))
    assert sorted(got, key=repr) == sorted(rows_of_sql(sf001, STREAM_DAILY_STORE_REVENUE_SQL), key=repr)


def test_store_trust_scores_components_by_hand(spark):
    rows = [
        (1, 10, "5.0", "2024-01-01", "completed", 1, "2024-01-01T10:00:00"),
        (1, 10, "5.0", "2024-01-01", "completed", 1, "2024-01-01T11:00:00"),
        (2, 99, "abc", "2024-01-01", "completed", 1, "2024-01-01T12:00:00"),
        (3, None, "7.0", "2024-01-02", "pending", 1, "2024-01-02T12:00:00"),
        (4, 10, "8.0", "2024-01-02", "completed", 2, "2024-01-02T12:00:00"),
    ]
    crm = spark.createDataFrame([(10, "Ann"), (11, "Bob")], "customer_id long, name string")
    # Store 1 reports one day exactly; store 2 reports nothing, so its billing day mismatches.
    analytics = spark.createDataFrame(
        [(1, "2024-01-01", "2", "10.0", "5.0")],
        "store_id long, date string, total_customers string, total_revenue string, avg_transaction string",
    )
    out = {r.store_id: r for r in billing.store_trust_scores(crm, _billing_rows(spark, rows), analytics).collect()}
    s1, s2 = out[1], out[2]
    assert s1.rows == 4 and s1.completeness == 0.75 and s1.uniqueness == 0.75
    # Orphans: customer 99 and the null customer (2 of 4); store-days: 2024-01-01 matches.
    assert s1.consistency == pytest.approx(1 - (0.5 + 0.0) / 2)
    assert s1.stability is None and s2.stability is None
    assert s1.score == pytest.approx(100 * (0.75 * 0.30 + 0.75 * 0.20 + 0.75 * 0.35) / 0.85)
    assert (s2.rows, s2.completeness, s2.uniqueness, s2.consistency) == (1, 1.0, 1.0, 0.5)


def test_gap_causes_attribute_each_row_once(spark):
    rows = [
        (1, 10, "10.0", "2024-03-01", "completed", 1, "2024-03-01T09:00:00"),
        (1, 10, "10.0", "2024-03-01", "completed", 1, "2024-03-02T09:00:00"),  # on-time re-delivery
        (2, 99, "5.0", "2024-03-01", "completed", 1, "2024-03-01T10:00:00"),  # unknown customer
        (3, 10, "20.0", "2024-03-01", "completed", 1, "2024-03-06T00:00:00"),  # late
        (3, 10, "20.0", "2024-03-01", "completed", 1, "2024-03-07T00:00:00"),  # late copy: late first
        (None, None, "3.0", "2024-03-01", "completed", 1, "2024-03-01T11:00:00"),  # no id, no customer
        (5, 10, "7.0", "2024-03-01", "pending", 1, "2024-03-01T11:00:00"),  # not counted
    ]
    crm = spark.createDataFrame([(10, "Ann")], "customer_id long, name string")
    analytics = spark.createDataFrame(
        [(1, "2024-03-01", "3", "10.0", "2.0")],
        "store_id long, date string, total_customers string, total_revenue string, avg_transaction string",
    )
    out = billing.reconciliation_gap_causes(crm, _billing_rows(spark, rows), analytics).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.reported_revenue, r.billing_revenue, r.revenue_gap) == (10.0, 68.0, 58.0)
    assert (r.late_revenue, r.redelivered_revenue, r.unknown_customer_revenue, r.unexplained_revenue) == (40.0, 10.0, 8.0, 0.0)


def test_unknown_customer_trend_by_hand(spark):
    rows = [
        (1, 10, "10.0", "2024-01-05", "completed", 1, "2024-01-05T09:00:00"),
        (2, 99, "30.0", "2024-01-06", "completed", 1, "2024-01-06T09:00:00"),
        (3, None, "5.0", "2024-01-07", "pending", 1, "2024-01-07T09:00:00"),
        (4, 10, "x", "2024-02-01", "completed", 1, "2024-02-01T09:00:00"),
        (5, 99, "1.0", "01/02/2024", "completed", 1, "2024-02-01T09:00:00"),
    ]
    crm = spark.createDataFrame([(10, "Ann")], "customer_id long, name string")
    out = {str(r.month): r for r in billing.unknown_customer_trend(crm, _billing_rows(spark, rows)).collect()}
    assert sorted(out) == ["2024-01-01", "2024-02-01"]
    jan, feb = out["2024-01-01"], out["2024-02-01"]
    assert (jan.rows, jan.unknown_rows, jan.unknown_row_pct) == (3, 2, 66.67)
    assert (jan.revenue, jan.unknown_revenue, jan.unknown_revenue_pct) == (40.0, 30.0, 75.0)
    assert (feb.rows, feb.unknown_rows, feb.revenue, feb.unknown_revenue, feb.unknown_revenue_pct) == (1, 0, None, 0.0, None)


def test_arrival_profile_buckets_lags_in_utc_hours(spark):
    rows = [
        (1, 1, "1.0", "2024-01-10", "completed", 1, "2024-01-10T23:30:00"),
        (2, 1, "1.0", "2024-01-09", "completed", 1, "2024-01-10T23:59:59"),
        (3, 1, "1.0", "2024-01-06", "completed", 1, "2024-01-10T23:00:00"),
        (4, 1, "1.0", "2024-01-11", "completed", 1, "2024-01-10T23:10:00"),
        (5, 1, "1.0", "bad", "completed", 1, "2024-01-10T23:10:00"),
        (6, 1, "1.0", "2024-01-07", "completed", 1, "2024-01-10T00:00:00"),
    ]
    df = _billing_rows(spark, rows)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        out = {r.arrival_hour: r for r in billing.arrival_profile(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(out) == [0, 23]
    late = out[23]
    assert (late.rows, late.early, late.same_day, late.one_day, late.later, late.max_lag_days) == (4, 1, 1, 1, 1, 4)
    assert (out[0].rows, out[0].three_days) == (1, 1)


def test_trust_score_components_by_hand(spark):
    rows = [
        (1, 10, "5.0", "2024-01-01", "completed", 1, "2024-01-01T10:00:00"),
        (1, 10, "5.0", "2024-01-01", "completed", 1, "2024-01-01T11:00:00"),
        (2, 99, "abc", "2024-01-01", "completed", 1, "2024-01-01T12:00:00"),
        (3, 11, "8.0", "2024-01-02", "completed", 2, "2024-01-02T12:00:00"),
    ]
    crm = spark.createDataFrame(
        [(10, "Ann", "a@x.org", "Rome"), (10, "Ann", "a@x.org", "Rome"), (11, "Bob", None, "Oslo")],
        "customer_id long, name string, email string, city string",
    ).selectExpr("*", "CAST(NULL AS string) AS signup_date")
    analytics = spark.createDataFrame(
        [(1, "2024-01-01", "2", "10.0", "5.0")],
        "store_id long, date string, total_customers string, total_revenue string, avg_transaction string",
    )
    got = billing.trust_score(crm, _billing_rows(spark, rows), analytics).first()
    # One e-mail and one amount of 2 * 3 + 4 fields are missing; one row of each feed is a repeat.
    assert got.completeness == pytest.approx(1 - 2 / 10)
    assert got.uniqueness == pytest.approx(1 - 2 / 7)
    # One of four rows is an orphan; the analytics system misses one of two store-days.
    assert got.consistency == pytest.approx(1 - (1 / 4 + 1 / 2) / 2)
    # Two days are too few to tell a drift.
    assert got.stability is None
    w = billing.TRUST_WEIGHTS
    parts = {"completeness": got.completeness, "uniqueness": got.uniqueness, "consistency": got.consistency}
    assert got.score == pytest.approx(100 * sum(w[k] * v for k, v in parts.items()) / sum(w[k] for k in parts))
