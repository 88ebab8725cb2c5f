"""Cleaning and export jobs for the smaller feeds: the scraped product catalog, the price
list, the employee list, the flat sales export and the e-commerce order export.

Each job is a chain of DataFrame transformations ending in a sink; deduplication is a
``dropDuplicates`` (a shuffle with map-side pre-deduplication) and every derived column is a
native expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trueledger.functions import discounted_price, line_total, parse_price
from trueledger.operators.profile import describe_numeric
from trueledger.operators.rows import add_constant, derive_columns, drop_null_rows, fill_nulls, rename_columns
from trueledger.session import job_root
from trueledger.sources import csv_sink, parquet_sink, read_table

def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Distinct catalog rows with ``final_price`` parsed to a number and the price implied by
    the discount appended as ``calculated_final_price`` (the stated price is kept)."""
    return catalog.dropDuplicates().withColumns(
        {
            "final_price": parse_price("final_price"),
            "calculated_final_price": discounted_price("initial_price", "discount"),
        }
    )


def catalog_price_check(catalog: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Distinct catalog rows whose stated final price differs from ``initial × (1 − discount
    / 100)`` by more than ``tolerance``."""
    rows = catalog.dropDuplicates().select(
        "product_id",
        "initial_price",
        "discount",
        parse_price("final_price").alias("final_price"),
        (F.col("initial_price") * (1 - F.col("discount") / 100)).alias("_expected"),
    )
    return rows.filter(
        F.col("final_price").isNotNull()
        & F.col("_expected").isNotNull()
        & (F.abs(F.col("final_price") - F.col("_expected")) > tolerance)
    ).select(
        "product_id",
        "initial_price",
        "discount",
        "final_price",
        F.round("_expected", 2).alias("expected_price"),
        (F.col("final_price") - F.round("_expected", 2)).alias("gap"),
    )


def describe_catalog(catalog: DataFrame) -> DataFrame:
    """Summary statistics of rating, parsed final price and discount over distinct rows."""
    rows = catalog.dropDuplicates().select("rating", parse_price("final_price").alias("final_price"), "discount")
    return describe_numeric(rows, ["rating", "final_price", "discount"])


def category_price_stats(price_list: DataFrame) -> DataFrame:
    """Complete, distinct priced items per category: count and mean, minimum and maximum of
    the undiscounted price (the 10% discount price is derived but not summarised)."""
    items = drop_null_rows(price_list).dropDuplicates()
    items = rename_columns(items, {"item": "product"})
    items = derive_columns(items, {"discount_price": F.col("price") * 0.9})
    return items.groupBy(F.col("category").alias("Category")).agg(
        F.count(F.lit(1)).alias("TotalItems"),
        F.avg("price").alias("AvgPrice"),
        F.min("price").alias("MinPrice"),
        F.max("price").alias("MaxPrice"),
    )


# Label written to every row of the employee export.
EMPLOYEE_CONSTANT = "constant_value"


def employee_bonus(employees: DataFrame) -> tuple[DataFrame, Observation]:
    """Employees over 25 with ``emp_salary``, a 10% ``bonus`` and ``constant_col``, incomplete
    rows dropped. The observation reports the row count before nulls were dropped; it is
    filled by the first action on the returned frame (no extra scan)."""
    obs = Observation("employee_bonus")
    kept = employees.filter(F.col("age") > 25)
    kept = rename_columns(kept, {"salary": "emp_salary"})
    kept = derive_columns(kept, {"bonus": F.col("emp_salary") * 0.1})
    kept = add_constant(kept, "constant_col", EMPLOYEE_CONSTANT)
    kept = kept.observe(obs, F.count(F.lit(1)).alias("rows_before_null_drop"))
    return drop_null_rows(kept).select("id", "name", "age", "emp_salary", "bonus", "constant_col"), obs


SALES_EXPORT_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "region",
    "category",
    "product_id",
    "sales",
    "quantity",
    "discount",
    "profit",
]


def clean_sales(raw: DataFrame) -> DataFrame:
    """Missing numbers as 0, chosen columns, repeated lines removed, exact line total."""
    filled = fill_nulls(raw, {"sales": 0, "quantity": 0, "discount": 0, "profit": 0})
    lines = filled.select(*SALES_EXPORT_COLUMNS).dropDuplicates()
    return lines.withColumn("total_amount", line_total("sales", F.col("quantity").cast("decimal(10,0)")))


def clean_ecommerce_orders(orders: DataFrame) -> DataFrame:
    """Missing quantity and price as 0, repeated rows removed (after filling), order total."""
    filled = fill_nulls(orders, {"quantity": 0, "price": 0.0})
    return filled.dropDuplicates().withColumn("TotalAmount", line_total("quantity", "price"))


# ---------------------------------------------------------------------------------------
# Queries over a data folder
# ---------------------------------------------------------------------------------------


def export(rows: DataFrame, base: str, name: str) -> DataFrame:
    """Stores ``rows`` as Parquet, writes the CSV export from there, and returns the stored rows,
    so that the cleaning runs once."""
    parquet_sink(rows, f"{base}/{name}_parquet")
    stored = rows.sparkSession.read.parquet(f"{base}/{name}_parquet")
    csv_sink(stored, f"{base}/{name}_csv", header=True)
    return stored


def catalog_clean_export_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Exports the cleaned catalog, all its columns and the calculated price, and returns it."""
    base = root or job_root(spark, "catalog_clean_export", data_dir)
    return export(clean_catalog(read_table(spark, data_dir, "catalog_products")), base, "catalog_clean")


def catalog_price_check_query(spark, data_dir):
    return catalog_price_check(read_table(spark, data_dir, "catalog_products"))


def describe_numeric_query(spark, data_dir):
    return describe_catalog(read_table(spark, data_dir, "catalog_products"))


def category_price_stats_query(spark, data_dir):
    return category_price_stats(read_table(spark, data_dir, "price_list"))


def employee_bonus_export_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Writes the employee bonus rows as header-less CSV and as Parquet, and stores the row
    count taken before nulls were dropped; returns the rows read back from Parquet."""
    base = root or job_root(spark, "employee_bonus_export", data_dir)
    rows, obs = employee_bonus(read_table(spark, data_dir, "employees"))
    parquet_sink(rows, f"{base}/employee_bonus_parquet")
    stored = spark.read.parquet(f"{base}/employee_bonus_parquet")
    csv_sink(stored, f"{base}/employee_bonus_csv", header=False)
    counted = obs.get["rows_before_null_drop"]
    spark.createDataFrame([(int(counted),)], "rows_before_null_drop bigint").write.mode("overwrite").parquet(
        f"{base}/employee_bonus_report"
    )
    return stored


def sales_clean_export_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Exports the cleaned sales lines as CSV with a header and returns them."""
    base = root or job_root(spark, "sales_clean_export", data_dir)
    return export(clean_sales(read_table(spark, data_dir, "retail_orders")), base, "sales_clean")


def ecommerce_clean_export_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Exports the cleaned e-commerce orders as CSV with a header and returns them."""
    base = root or job_root(spark, "ecommerce_clean_export", data_dir)
    return export(clean_ecommerce_orders(read_table(spark, data_dir, "ecommerce_orders")), base, "ecommerce_clean")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names)
# ---------------------------------------------------------------------------------------

_PRICE = "TRY_CAST(replace(replace(replace(final_price, '₹', ''), ',', ''), '\"', '') AS DOUBLE)"

CATALOG_CLEAN_EXPORT_SQL = f"""
SELECT * REPLACE ({_PRICE} AS final_price), initial_price - initial_price * discount / 100 AS calculated_final_price
FROM (SELECT DISTINCT * FROM catalog_products)
"""

CATALOG_PRICE_CHECK_SQL = f"""
WITH r AS (SELECT product_id, initial_price, discount, {_PRICE} AS final_price,
                  initial_price * (1 - discount / 100) AS e
           FROM (SELECT DISTINCT * FROM catalog_products))
SELECT product_id, initial_price, discount, final_price, round(e, 2) AS expected_price,
       final_price - round(e, 2) AS gap
FROM r WHERE final_price IS NOT NULL AND e IS NOT NULL AND abs(final_price - e) > 0.01
"""

DESCRIBE_NUMERIC_SQL = f"""
WITH r AS (SELECT rating, {_PRICE} AS final_price, discount FROM (SELECT DISTINCT * FROM catalog_products)),
s AS (SELECT
  COUNT(rating)::DOUBLE AS c1, AVG(rating) AS m1, STDDEV_SAMP(rating) AS s1, MIN(rating) AS n1,
  quantile_cont(rating, 0.25) AS a1, quantile_cont(rating, 0.5) AS b1, quantile_cont(rating, 0.75) AS d1, MAX(rating) AS x1,
  COUNT(final_price)::DOUBLE AS c2, AVG(final_price) AS m2, STDDEV_SAMP(final_price) AS s2, MIN(final_price) AS n2,
  quantile_cont(final_price, 0.25) AS a2, quantile_cont(final_price, 0.5) AS b2, quantile_cont(final_price, 0.75) AS d2,
  MAX(final_price) AS x2,
  COUNT(discount)::DOUBLE AS c3, AVG(discount) AS m3, STDDEV_SAMP(discount) AS s3, MIN(discount) AS n3,
  quantile_cont(discount, 0.25) AS a3, quantile_cont(discount, 0.5) AS b3, quantile_cont(discount, 0.75) AS d3,
  MAX(discount) AS x3 FROM r)
SELECT 'count' AS stat, c1 AS rating, c2 AS final_price, c3 AS discount FROM s UNION ALL
SELECT 'mean', m1, m2, m3 FROM s UNION ALL SELECT 'std', s1, s2, s3 FROM s UNION ALL
SELECT 'min', n1, n2, n3 FROM s UNION ALL SELECT '25%', a1, a2, a3 FROM s UNION ALL
SELECT '50%', b1, b2, b3 FROM s UNION ALL SELECT '75%', d1, d2, d3 FROM s UNION ALL
SELECT 'max', x1, x2, x3 FROM s
"""

CATEGORY_PRICE_STATS_SQL = """
SELECT category AS Category, COUNT(*) AS TotalItems, AVG(price) AS AvgPrice, MIN(price) AS MinPrice,
       MAX(price) AS MaxPrice
FROM (SELECT DISTINCT * FROM price_list WHERE item IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
      AND NOT isnan(price))
GROUP BY category
"""

EMPLOYEE_BONUS_EXPORT_SQL = """
SELECT id, name, age, salary AS emp_salary, salary * 0.1 AS bonus, 'constant_value' AS constant_col
FROM employees WHERE age > 25 AND id IS NOT NULL AND name IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)
"""

SALES_CLEAN_EXPORT_SQL = """
SELECT *, sales * quantity AS total_amount FROM (
  SELECT DISTINCT order_id, order_date, customer_id, customer_name, region, category, product_id,
         COALESCE(sales, 0) AS sales, COALESCE(quantity, 0) AS quantity, COALESCE(discount, 0) AS discount,
         COALESCE(profit, 0) AS profit
  FROM retail_orders)
"""

CLEAN_ECOMMERCE_SQL = """
SELECT *, quantity * price AS TotalAmount FROM (
  SELECT DISTINCT customer, product, order_date, COALESCE(quantity, 0) AS quantity, COALESCE(price, 0) AS price
  FROM ecommerce_orders)
"""

ECOMMERCE_CLEAN_EXPORT_SQL = CLEAN_ECOMMERCE_SQL
