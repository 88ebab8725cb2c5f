"""Shifts in what customers spend per transaction, by store.

``store_sale_value_changes`` finds when a store's usual sale moved to a new level for good.
``amount_shape_drift`` compares whole distributions of amounts, so it also sees a shift that leaves
mean and spread as they were, such as one busy price range splitting into a cheap and a dear one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.operators.levels import level_changes
from trueledger.operators.sketches import largest_share_difference
from trueledger.plans.billing import completed_sales
from trueledger.plans.feeds import clean_billing, money_sum, read_feed
from trueledger.session import cut_lineage

#: Size of the sketches: ranks are off by about 0.3 %.
SKETCH = 2000


def weekly_sale_values(billing: DataFrame) -> DataFrame:
    """Mean completed sale per store and week, weeks beginning on Monday; weeks without sales are left out."""
    week = F.to_date(F.date_trunc("week", "transaction_date")).alias("week")
    return completed_sales(billing).groupBy("store_id", week).agg((money_sum("amount") / F.count("*")).alias("value"))


def store_sale_value_changes(billing: DataFrame) -> DataFrame:
    """One row per lasting change of a store's mean sale: the Monday it began, and level and number
    of weeks of the runs before and after it. A task holds one store's weeks, never its sales."""

    def changes(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week", ignore_index=True)
        edges = [0, *level_changes(weeks["value"].to_numpy()), len(weeks)]
        runs = [weeks.iloc[a:b] for a, b in zip(edges, edges[1:])]
        return pd.DataFrame(
            [(new["store_id"].iloc[0], new["week"].iloc[0], old["value"].mean(), new["value"].mean(), len(old), len(new)) for old, new in zip(runs, runs[1:])],
            columns=["store_id", "changed_on", "level_before", "level_after", "weeks_before", "weeks_after"],
        )

    result = "store_id bigint, changed_on date, level_before double, level_after double, weeks_before int, weeks_after int"
    return weekly_sale_values(billing).groupBy("store_id").applyInPandas(changes, result)


def amount_shape_drift(billing: DataFrame, days: int = 90, least: float = 0.1) -> DataFrame:
    """Per store and period of ``days`` days, counted back from the latest day (period 0), the largest
    difference between this period's and the previous one's share of rows up to any amount.

    It counts as drift above ``least`` and above what chance explains at 99 % certainty in so few
    rows. The oldest period is left out unless the data cover all its days. Billing is read once,
    into one sketch of fixed size per store and day; periods merge those.
    """
    rows = clean_billing(billing).where(F.col("transaction_date").isNotNull() & F.col("amount").isNotNull())
    sketch = F.kll_sketch_agg_double("amount", F.lit(SKETCH)).alias("sketch")
    daily = cut_lineage(rows.groupBy("store_id", "transaction_date").agg(F.count("*").alias("row_count"), sketch))
    last, first = (daily.agg(f("transaction_date")).scalar() for f in (F.max, F.min))
    period = F.floor(F.datediff(last, "transaction_date") / days).cast("int")
    whole = F.floor((F.datediff(last, first) + 1) / days)
    merged = F.kll_merge_agg_double("sketch", F.lit(SKETCH)).alias("sketch")
    periods = daily.withColumn("period", period).where(F.col("period") < whole).groupBy("store_id", "period")
    periods = cut_lineage(periods.agg(F.sum("row_count").alias("row_count"), merged))
    older = periods.select("store_id", (F.col("period") - 1).alias("period"), F.col("row_count").alias("older_row_count"), F.col("sketch").alias("older_sketch"))
    both = periods.join(older, ["store_id", "period"]).withColumn("distance", largest_share_difference("sketch", "older_sketch"))
    chance = 1.63 * F.sqrt(1 / F.col("row_count") + 1 / F.col("older_row_count"))
    drift = (F.col("distance") > least) & (F.col("distance") > chance)
    return both.select("store_id", "period", "row_count", "older_row_count", "distance", drift.alias("is_drift"))


def store_sale_value_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_sale_value_changes(read_feed(spark, data_dir, "billing"))


def amount_shape_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_shape_drift(read_feed(spark, data_dir, "billing"))


# Exact distances, which those from sketches are held against.
EXACT_AMOUNT_SHAPE_DRIFT_SQL = """
WITH rows AS (
  SELECT store_id, TRY_CAST(transaction_date AS DATE) AS d, TRY_CAST(amount AS DOUBLE) AS a FROM billing_txns
  WHERE regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
valid AS (SELECT * FROM rows WHERE d IS NOT NULL AND a IS NOT NULL),
bounds AS (SELECT MAX(d) AS last, MIN(d) AS first FROM valid),
dealt AS (SELECT store_id, a, (last - d) // 90 AS period FROM valid, bounds WHERE (last - d) // 90 < (last - first + 1) // 90),
sides AS (SELECT store_id, period, a, 1 AS new, 0 AS old FROM dealt UNION ALL SELECT store_id, period - 1, a, 0, 1 FROM dealt),
amounts AS (SELECT store_id, period, a, SUM(new) AS new, SUM(old) AS old FROM sides GROUP BY ALL),
upto AS (
  SELECT store_id, period, SUM(new) OVER w AS new, SUM(old) OVER w AS old, SUM(new) OVER g AS news, SUM(old) OVER g AS olds
  FROM amounts WINDOW w AS (PARTITION BY store_id, period ORDER BY a), g AS (PARTITION BY store_id, period))
SELECT store_id, period, MAX(news)::BIGINT AS row_count, MAX(olds)::BIGINT AS older_row_count, MAX(abs(new / news - old / olds)) AS distance
FROM upto WHERE news > 0 AND olds > 0 GROUP BY store_id, period
"""
