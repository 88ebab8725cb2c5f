"""E-commerce order analytics: spend per customer, revenue per product, monthly active
customers, monthly cohort retention and spend tiers.

All start from the cleaned orders (missing quantity and price as 0, repeated rows removed).
Cohorts are computed on distinct (customer, month) pairs, a map-side reduced shuffle, so a
customer with many orders in a month is one row. Spend tiers use a distributed NTILE
(:func:`trueledger.operators.windows.global_ntile`) instead of a one-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.functions import month_start
from trueledger.operators.windows import global_ntile
from trueledger.plans.cleaning import CLEAN_ECOMMERCE_SQL, clean_ecommerce_orders
from trueledger.plans.feeds import money_sum
from trueledger.sources import read_table


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ecommerce_orders(read_table(spark, data_dir, "ecommerce_orders"))


def customer_spend(orders: DataFrame) -> DataFrame:
    """Total spend per customer value (exact match, null as its own row)."""
    return orders.groupBy(F.col("customer").alias("Customer")).agg(money_sum("TotalAmount").alias("TotalSpend"))


def product_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per product, highest first."""
    return (
        orders.groupBy(F.col("product").alias("Product"))
        .agg(money_sum("TotalAmount").alias("Revenue"))
        .orderBy(F.col("Revenue").desc_nulls_last(), F.col("Product").asc_nulls_last())
    )


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Distinct non-null customers per calendar month (null dates form one null month)."""
    return (
        orders.groupBy(month_start("order_date").alias("Month"))
        .agg(F.count_distinct("customer").alias("ActiveCustomers"))
        .orderBy(F.col("Month").asc_nulls_last())
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per first-order month (cohort) and months since it: active customers of the cohort,
    cohort size and their ratio."""
    active = (
        orders.filter(F.col("customer").isNotNull() & F.col("order_date").isNotNull())
        .select("customer", month_start("order_date").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer").agg(F.min("month").alias("cohort"))
    tagged = active.join(first, "customer").withColumn(
        "months_since", F.months_between("month", "cohort").cast("int")
    )
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = tagged.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"))
    return counts.join(sizes, "cohort").select(
        "cohort",
        "months_since",
        "active",
        "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def cohort_revenue_retention(orders: DataFrame) -> DataFrame:
    """Per first-order month (cohort) and months since it: the cohort's spend in that month,
    its spend in its first month, and their ratio (null when the first month's spend is 0),
    the revenue counterpart of :func:`cohort_retention`.

    Orders are reduced to one row per customer and month first (combined map-side), so a
    customer with many orders is one row per month in the joins.
    """
    monthly = (
        orders.filter(F.col("customer").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer", month_start("order_date").alias("month"))
        .agg(F.sum(F.col("TotalAmount").cast("decimal(38,6)")).alias("_spend"))
    )
    first = monthly.groupBy("customer").agg(F.min("month").alias("cohort"))
    per_month = (
        monthly.join(first, "customer")
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
        .agg(F.sum("_spend").cast("double").alias("revenue"))
    )
    base = per_month.filter(F.col("months_since") == 0).select("cohort", F.col("revenue").alias("cohort_revenue"))
    return per_month.join(base, "cohort").select(
        "cohort",
        "months_since",
        "revenue",
        "cohort_revenue",
        F.try_divide(F.col("revenue"), F.col("cohort_revenue")).alias("revenue_retention"),
    )


def spend_tiers(orders: DataFrame, tiers: int = 4) -> DataFrame:
    """Customers split into ``tiers`` equal-as-possible groups by total spend (tier 1
    highest, ties by customer), earlier tiers taking the extra customers."""
    totals = (
        orders.filter(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(money_sum("TotalAmount").alias("total_spend"))
    )
    order = [F.col("total_spend").desc_nulls_last(), F.col("customer").asc()]
    return global_ntile(totals, order, tiers, "tier").select("customer", "total_spend", "tier")


def customer_spend_tiers_by_month(orders: DataFrame, tiers: int = 4) -> DataFrame:
    """Per calendar month, customers split into ``tiers`` spend tiers of that month (tier 1
    highest, ties by customer, earlier tiers taking the extra customers), with the tier the
    customer had in the previous calendar month (null when it did not order then).

    ``month, customer, monthly_spend, tier, previous_tier``. The tiers of all months come from
    one distributed NTILE partitioned by month; the previous tier is an equi-join of the tiers
    with themselves shifted by one month, so no customer's history passes through one task.
    """
    monthly = (
        orders.filter(F.col("customer").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"), "customer")
        .agg(money_sum("TotalAmount").alias("monthly_spend"))
    )
    order = [F.col("monthly_spend").desc_nulls_last(), F.col("customer").asc()]
    tiered = global_ntile(monthly, order, tiers, "tier", partition_by=["month"]).select(
        "month", "customer", "monthly_spend", "tier"
    )
    earlier = tiered.select(
        F.add_months("month", 1).alias("month"), "customer", F.col("tier").alias("previous_tier")
    )
    return tiered.join(earlier, ["month", "customer"], "left").select(
        "month", "customer", "monthly_spend", "tier", "previous_tier"
    )


def customer_spend_query(spark, data_dir):
    return customer_spend(read_orders(spark, data_dir))


def product_revenue_query(spark, data_dir):
    return product_revenue(read_orders(spark, data_dir))


def monthly_active_customers_query(spark, data_dir):
    return monthly_active_customers(read_orders(spark, data_dir))


def cohort_retention_query(spark, data_dir):
    return cohort_retention(read_orders(spark, data_dir))


def cohort_revenue_retention_query(spark, data_dir):
    return cohort_revenue_retention(read_orders(spark, data_dir))


def spend_tiers_query(spark, data_dir):
    return spend_tiers(read_orders(spark, data_dir))


def customer_spend_tiers_by_month_query(spark, data_dir):
    return customer_spend_tiers_by_month(read_orders(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names)
# ---------------------------------------------------------------------------------------

_CLEAN = f"({CLEAN_ECOMMERCE_SQL})"

CUSTOMER_SPEND_SQL = f"""
SELECT customer AS Customer, SUM(TotalAmount::DECIMAL(38, 6))::DOUBLE AS TotalSpend FROM {_CLEAN} GROUP BY customer
"""

PRODUCT_REVENUE_SQL = f"""
SELECT product AS Product, SUM(TotalAmount::DECIMAL(38, 6))::DOUBLE AS Revenue FROM {_CLEAN} GROUP BY product
ORDER BY Revenue DESC NULLS LAST, Product NULLS LAST
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS Month, COUNT(DISTINCT customer) AS ActiveCustomers
FROM {_CLEAN} GROUP BY 1 ORDER BY 1 NULLS LAST
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer, date_trunc('month', order_date)::DATE AS month FROM {_CLEAN}
           WHERE customer IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer, MIN(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1),
t AS (SELECT f.cohort, date_diff('month', f.cohort, a.month)::INTEGER AS months_since, COUNT(*) AS active
      FROM a JOIN f ON a.customer = f.customer GROUP BY 1, 2)
SELECT t.cohort, t.months_since, t.active, s.cohort_size, t.active / s.cohort_size AS retention
FROM t JOIN s ON t.cohort = s.cohort
"""

SPEND_TIERS_SQL = f"""
WITH t AS (SELECT customer, SUM(TotalAmount::DECIMAL(38, 6))::DOUBLE AS total_spend FROM {_CLEAN}
           WHERE customer IS NOT NULL GROUP BY 1)
SELECT customer, total_spend, (ntile(4) OVER (ORDER BY total_spend DESC NULLS LAST, customer ASC))::INTEGER AS tier
FROM t
"""

CUSTOMER_SPEND_TIERS_BY_MONTH_SQL = f"""
WITH m AS (SELECT date_trunc('month', order_date)::DATE AS month, customer,
                  SUM(TotalAmount::DECIMAL(38, 6))::DOUBLE AS monthly_spend
           FROM {_CLEAN} WHERE customer IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, NTILE(4) OVER (PARTITION BY month ORDER BY monthly_spend DESC NULLS LAST, customer ASC) AS tier FROM m)
SELECT t.month, t.customer, t.monthly_spend, t.tier, p.tier AS previous_tier
FROM t LEFT JOIN t AS p ON p.customer = t.customer AND (p.month + INTERVAL 1 MONTH)::DATE = t.month
"""

COHORT_REVENUE_RETENTION_SQL = f"""
WITH a AS (SELECT customer, date_trunc('month', order_date)::DATE AS month, SUM(TotalAmount::DECIMAL(38, 6)) AS spend
           FROM {_CLEAN} WHERE customer IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer, MIN(month) AS cohort FROM a GROUP BY 1),
t AS (SELECT f.cohort, date_diff('month', f.cohort, a.month)::INTEGER AS months_since, SUM(a.spend)::DOUBLE AS revenue
      FROM a JOIN f ON a.customer = f.customer GROUP BY 1, 2),
b AS (SELECT cohort, revenue AS cohort_revenue FROM t WHERE months_since = 0)
SELECT t.cohort, t.months_since, t.revenue, b.cohort_revenue,
       CASE WHEN b.cohort_revenue <> 0 THEN t.revenue / b.cohort_revenue END AS revenue_retention
FROM t JOIN b ON t.cohort = b.cohort
"""
