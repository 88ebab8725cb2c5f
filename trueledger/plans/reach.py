"""Distinct paying customers of any period, from stored daily summaries.

A distinct count can't be added up over days or stores: who buys twice would count twice. So the job keeps a
HyperLogLog sketch of the customers per store and sale day. Sketches of any days and stores merge into
one, whose estimate counts every customer once. A sketch has a fixed size, however many customers it has
seen, and billing is read only to make the summaries, never to answer a question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.functions import COMPLETED, parse_iso_date
from trueledger.plans.feeds import read_feed
from trueledger.session import job_root
from trueledger.sources import LayerStore

PERIODS = ["month", "quarter", "year"]
#: Logarithm of a sketch's size: estimates are off by about 1.6 %, and a sketch takes at most 4 KB.
PRECISION = 12


def daily_customer_sketches(billing: DataFrame) -> DataFrame:
    """One sketch of the paying customers per store and sale day, with at least one completed sale."""
    sales = billing.select("store_id", parse_iso_date("transaction_date").alias("sale_day"), "customer_id", "status")
    sales = sales.where((F.col("status") == COMPLETED) & F.col("sale_day").isNotNull())
    return sales.groupBy("store_id", "sale_day").agg(F.hll_sketch_agg("customer_id", PRECISION).alias("customers"))


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers per calendar month, quarter and year: per store, and of all stores
    together, where ``store_id`` is null."""
    merged = F.hll_union_agg("customers").alias("customers")
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("sale_day", p).alias("period_start")) for p in PERIODS])
    stores = sketches.select("store_id", F.explode(starts).alias("p"), "customers").select("p.*", "store_id", "customers")
    stores = stores.groupBy("period", "period_start", "store_id").agg(merged)
    overall = stores.groupBy("period", "period_start").agg(merged)
    both = stores.unionByName(overall.withColumn("store_id", F.lit(None).cast(stores.schema["store_id"].dataType)))
    return both.select("period", "period_start", "store_id", F.hll_sketch_estimate("customers").alias("customers"))


def customer_reach_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Renews the stored summaries and answers all periods from them."""
    store = LayerStore(root or job_root(spark, "customer_reach", data_dir))
    store.write(daily_customer_sketches(read_feed(spark, data_dir, "billing")), "gold", "daily_customer_sketches")
    return customer_reach(store.read(spark, "gold", "daily_customer_sketches"))


# Exact counts, which the estimates are held against.
EXACT_CUSTOMER_REACH_SQL = """
WITH sales AS (
  SELECT store_id, customer_id, TRY_CAST(transaction_date AS DATE) AS d FROM billing_txns
  WHERE status = 'completed' AND regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
periods AS (
  SELECT p AS period, date_trunc(p, d)::DATE AS period_start, store_id, customer_id
  FROM sales, (VALUES ('month'), ('quarter'), ('year')) AS v(p) WHERE d IS NOT NULL)
SELECT period, period_start, store_id, COUNT(DISTINCT customer_id) FROM periods
GROUP BY GROUPING SETS ((period, period_start, store_id), (period, period_start))
"""
