"""What the CRM knew and when: every state a customer has had, and revenue by the city a
customer lived in on the day of the sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueledger.functions import COMPLETED, clean_text, month_start, utc_date
from trueledger.operators.merge import latest_per_key, nulls_lowest
from trueledger.operators.windows import global_row_number
from trueledger.plans.crm import COMPARED_FIELDS, RESOLVE_DUPLICATE_CUSTOMERS_SQL, read_updates, resolve_duplicate_customers
from trueledger.plans.feeds import clean_billing, money_sum, read_feed
from trueledger.session import job_root
from trueledger.sources import LayerStore


def delivered_states(crm: DataFrame, updates: DataFrame) -> DataFrame:
    """Per customer, the master's state with ``valid_from`` null and the state after each instant
    of change. Of several changes at one instant, the greatest batch counts, then the greatest values."""
    first = resolve_duplicate_customers(crm).select(
        "customer_id", F.lit(None).cast("timestamp").alias("valid_from"), *COMPARED_FIELDS
    )
    changes = latest_per_key(
        updates, ["customer_id", "updated_at"], nulls_lowest(["batch_id", *COMPARED_FIELDS]), ["customer_id", "updated_at", *COMPARED_FIELDS]
    )
    return first.unionByName(changes.withColumnRenamed("updated_at", "valid_from"))


def customer_history(crm: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per customer and state, numbered in time, with the span in which it held.

    A change that leaves all values as they were starts no new state. Neighbouring states meet
    by joining on the customer and the number, so a customer with very many changes is spread
    over tasks like any others.
    """
    in_time = [F.col("valid_from").asc_nulls_first()]
    states = delivered_states(crm, updates).withColumn("_state", F.struct(*COMPARED_FIELDS))
    numbered = global_row_number(states, in_time, "version", ["customer_id"])
    before = numbered.select("customer_id", (F.col("version") + 1).alias("version"), F.col("_state").alias("_before"))
    changed = F.col("_before").isNull() | (F.col("_state") != F.col("_before"))
    starts = numbered.join(before, ["customer_id", "version"], "left").filter(changed)
    starts = global_row_number(starts.select("customer_id", "valid_from", *COMPARED_FIELDS), in_time, "version", ["customer_id"])
    following = starts.select("customer_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return starts.join(following, ["customer_id", "version"], "left").select(
        "customer_id", "version", *COMPARED_FIELDS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def revenue_by_city_at_sale(billing: DataFrame, crm: DataFrame, updates: DataFrame) -> DataFrame:
    """Completed revenue, transactions and customers per month and city, the city being the
    customer's at the end of the day of the sale (UTC).

    Sales are summed and changes reduced to one row per customer and day first. A customer's
    days then stand in one sequence, in which each day of sales takes the city set last; its
    length depends on the number of days, not on the number of sales.
    """
    sales = clean_billing(billing).filter(
        (F.col("status") == COMPLETED) & F.col("amount").isNotNull() & F.col("transaction_date").isNotNull()
    )
    sold = sales.groupBy("customer_id", F.col("transaction_date").alias("day")).agg(
        money_sum("amount").alias("revenue"), F.count("*").alias("transactions")
    )
    since = F.coalesce(utc_date("valid_from"), F.lit("0001-01-01").cast("date"))
    moves = latest_per_key(
        delivered_states(crm, updates).withColumn("day", since), ["customer_id", "day"], [F.col("valid_from")], ["customer_id", "day", "city"]
    ).select("customer_id", "day", F.struct("city").alias("_set"))
    days = Window.partitionBy("customer_id").orderBy("day", F.col("_set").isNull())
    city = F.last("_set", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, 0))
    placed = sold.unionByName(moves, allowMissingColumns=True).withColumn("_at", city).filter(F.col("transactions").isNotNull())
    return placed.groupBy(month_start("day").alias("month"), clean_text("_at.city").alias("city")).agg(
        money_sum("revenue").alias("revenue"),
        F.sum("transactions").alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
    )


# ---------------------------------------------------------------------------------------
# Queries over a data folder
# ---------------------------------------------------------------------------------------


def customer_history_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stores the history of all customers, replacing the previous one, and returns it."""
    store = LayerStore(root or job_root(spark, "customer_history", data_dir))
    store.write(customer_history(read_feed(spark, data_dir, "crm"), read_updates(spark, data_dir)), "gold", "customer_history")
    return store.read(spark, "gold", "customer_history")


def revenue_by_city_at_sale_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_city_at_sale(
        read_feed(spark, data_dir, "billing"), read_feed(spark, data_dir, "crm"), read_updates(spark, data_dir)
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names)
# ---------------------------------------------------------------------------------------

_HISTORY = f"""
master AS ({RESOLVE_DUPLICATE_CUSTOMERS_SQL}),
changes AS (SELECT * FROM crm_updates WHERE customer_id IS NOT NULL QUALIFY row_number() OVER (
  PARTITION BY customer_id, updated_at ORDER BY batch_id DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
  city DESC NULLS LAST, signup_date DESC NULLS LAST) = 1),
states AS (SELECT customer_id, NULL::TIMESTAMPTZ AS valid_from, name, email, city, signup_date FROM master
  UNION ALL SELECT customer_id, updated_at, name, email, city, signup_date FROM changes),
compared AS (SELECT *, lag((name, email, city, signup_date)) OVER w AS earlier, row_number() OVER w AS n
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)),
history AS (SELECT customer_id, (row_number() OVER w)::INT AS version, name, email, city, signup_date, valid_from,
    lead(valid_from) OVER w AS valid_to
  FROM compared WHERE n = 1 OR (name, email, city, signup_date) IS DISTINCT FROM earlier
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST))
"""

CUSTOMER_HISTORY_SQL = f"WITH {_HISTORY} SELECT *, valid_to IS NULL AS is_current FROM history"

REVENUE_BY_CITY_AT_SALE_SQL = f"""
WITH {_HISTORY},
sales AS (SELECT customer_id, TRY_CAST(amount AS DOUBLE) AS a,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(transaction_date AS DATE) END AS d
  FROM billing_txns WHERE status = 'completed')
SELECT date_trunc('month', d)::DATE AS month,
  CASE WHEN trim(h.city) NOT IN ('UNKNOWN', 'XX_CITY', 'N/A', 'NULL', '') THEN trim(h.city) END AS city,
  SUM(a::DECIMAL(38, 6))::DOUBLE AS revenue, COUNT(*) AS transactions, COUNT(DISTINCT s.customer_id) AS customers
FROM sales s LEFT JOIN history h ON s.customer_id = h.customer_id
  AND (h.valid_from IS NULL OR h.valid_from < (d + 1)::TIMESTAMPTZ)
  AND (h.valid_to IS NULL OR h.valid_to >= (d + 1)::TIMESTAMPTZ)
WHERE d IS NOT NULL AND a IS NOT NULL GROUP BY 1, 2
"""
