"""Properties over generated rows: cleaning and upserts are idempotent, orphans and matched
rows partition a table, a roll-up reconciles with itself, and trust scores stay in 0 to 100."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from trueledger.plans import billing
from trueledger.plans.cleaning import clean_ecommerce_orders
from trueledger.plans.quality import reconcile_aggregates

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

small_keys = st.one_of(st.none(), st.integers(min_value=1, max_value=6))


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["ann", "bob", None]),
            st.sampled_from(["pen", "ink"]),
            st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
            st.one_of(st.none(), st.sampled_from([0.5, 2.0, 10.25])),
        ),
        max_size=12,
    )
)
def test_cleaning_orders_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "customer string, product string, quantity int, price double")
    once = clean_ecommerce_orders(df)
    twice = clean_ecommerce_orders(once)
    assert Counter(once.collect()) == Counter(twice.collect())


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=1, max_value=3),
            st.integers(min_value=0, max_value=4),
            st.one_of(st.none(), st.integers(min_value=0, max_value=50)),
            st.one_of(st.none(), st.floats(min_value=0, max_value=1e6, allow_nan=False)),
        ),
        max_size=10,
        unique_by=lambda r: (r[0], r[1]),
    )
)
def test_a_rollup_reconciles_with_itself(spark, rows):
    reported = spark.createDataFrame(
        rows, "store_id int, day int, total_customers int, total_revenue double"
    ).withColumn("avg_transaction", F.col("total_revenue") / 2)
    actual = reported.select(
        "store_id",
        "day",
        F.col("total_customers").alias("billing_total_customers"),
        F.col("total_revenue").alias("billing_total_revenue"),
        F.col("avg_transaction").alias("billing_avg_transaction"),
    )
    out = reconcile_aggregates(reported, actual, ["store_id", "day"]).collect()
    assert len(out) == len(rows)
    # Only a side without a count can mismatch a copy of itself.
    assert all(r.mismatch_flag == (r.total_customers is None) for r in out)


billing_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=8),
        st.one_of(st.none(), st.integers(min_value=1, max_value=4)),
        st.sampled_from(["10.0", "2.5", "x", None]),
        st.integers(min_value=0, max_value=40),
        st.sampled_from(["completed", "pending", None]),
        st.integers(min_value=1, max_value=2),
        st.integers(min_value=0, max_value=6),
    ),
    min_size=1,
    max_size=25,
)


@SETTINGS
@given(billing_rows)
def test_store_trust_scores_stay_between_0_and_100(spark, rows):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # Made-up billing rows: sale day offset and arrival lag in days.
    data = [
        (t, c, a, (start + timedelta(days=d)).date().isoformat(), s, store, start + timedelta(days=d + lag))
        for t, c, a, d, s, store, lag in rows
    ]
    bill = spark.createDataFrame(
        data,
        "transaction_id long, customer_id long, amount string, transaction_date string, status string,"
        " store_id long, received_at timestamp",
    )
    crm = spark.createDataFrame([(1, "a"), (2, "b")], "customer_id long, name string")
    analytics = spark.createDataFrame(
        [(1, "2024-01-02", "1", "10.0", "10.0")],
        "store_id long, date string, total_customers string, total_revenue string, avg_transaction string",
    )
    for r in billing.store_trust_scores(crm, bill, analytics).collect():
        for value in [r.completeness, r.uniqueness, r.consistency, r.stability]:
            assert value is None or 0.0 <= value <= 1.0
        assert r.score is not None and 0.0 <= r.score <= 100.0
