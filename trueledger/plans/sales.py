"""Sales analytics over the flat sales export.

The export is normalised into three distinct projections: ``customers`` (C), ``products``
(P) and ``order lines`` (O). Dimensions are not unique: a customer seen in two cities has
two C rows, so a join to C repeats (or, when the join comes before the sum, multiplies) a
customer's figures; the reports keep that behaviour on purpose and join whatever dimension
they are given.

Scale notes:
- money is summed as decimal, so totals are exact and independent of partitioning;
- customer totals are aggregated before they meet C wherever the report allows, and a
  total read twice (for a mean and for the rows above it) is stored once;
- whole-table ranks use :func:`trueledger.operators.windows.global_rank` instead of a window
  without partitioning (which would run in one task), and top-k reports plan as
  ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueledger.functions import month_start
from trueledger.operators.profile import null_profile
from trueledger.operators.topk import bottom_k, most_frequent, preview, top_k
from trueledger.operators.windows import global_rank, global_row_number
from trueledger.session import cut_lineage, job_root, run_concurrently
from trueledger.sources import LayerStore, read_table

ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_id",
    "sales",
    "quantity",
    "discount",
    "profit",
]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment", "city", "state", "region", "country"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category"]


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_orders")


def order_lines(raw: DataFrame) -> DataFrame:
    """O: distinct order lines; lines differing only in ``row_id`` count once."""
    return raw.select(*ORDER_COLUMNS).distinct()


def customers(raw: DataFrame) -> DataFrame:
    """C: distinct customer rows, one per location a customer was seen at."""
    return raw.select(*CUSTOMER_COLUMNS).distinct()


def products(raw: DataFrame) -> DataFrame:
    """P: distinct product rows, one per name a product was seen under."""
    return raw.select(*PRODUCT_COLUMNS).distinct()


def normalize_sales(raw: DataFrame) -> dict[str, DataFrame]:
    """The three tables of the normalised sales model."""
    return {"customers": customers(raw), "products": products(raw), "orders": order_lines(raw)}


def dec_sum(c: str) -> Column:
    """Exact decimal sum of a money column."""
    return F.sum(c)


def customer_totals(o: DataFrame) -> DataFrame:
    """Per customer id of O: distinct orders, total sales and total profit."""
    return o.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        dec_sum("sales").alias("total_sales"),
        dec_sum("profit").alias("total_profit"),
    )


def _mean_total(totals: DataFrame) -> DataFrame:
    """One row: the mean of the non-null customer totals, as an exact decimal quotient."""
    return totals.agg((F.sum("total_sales") / F.count("total_sales")).alias("_avg"))


def above_average_members(o: DataFrame, c: DataFrame) -> DataFrame:
    """C rows of customers whose total sales exceed the mean customer total."""
    totals = cut_lineage(o.groupBy("customer_id").agg(dec_sum("sales").alias("total_sales")))
    above = totals.filter(F.col("total_sales") > _mean_total(totals).scalar())
    return c.join(above.select("customer_id"), "customer_id", "inner").select(
        "customer_id", "customer_name", "segment", "region"
    )


def sales_vs_average(o: DataFrame) -> DataFrame:
    """Each line against the mean line sales, largest gap first."""
    mean = o.agg(F.sum("sales").cast("double") / F.count("sales")).scalar()
    return (
        o.select(
            "order_id",
            "customer_id",
            "sales",
            F.round(mean, 2).alias("avg_order_sales"),
            F.round(F.col("sales").cast("double") - mean, 2).alias("diff_from_avg"),
        )
        .orderBy(F.col("diff_from_avg").desc_nulls_last())
    )


def sums_per_attributes(o: DataFrame, attributes: DataFrame, key: str, names: list[str]) -> DataFrame:
    """``total_sales`` per ``key`` and ``names``, as if every line were joined to its attribute rows.

    Lines are summed per key first, with partial sums in every task, and each sum counts once per
    attribute row. So a key that holds a large share of all lines never meets in one task.
    """
    sums = o.groupBy(key).agg(dec_sum("sales").alias("_sum"))
    rows = attributes.groupBy(key, *names).agg(F.count("*").cast("decimal(10,0)").alias("_rows"))
    return sums.join(rows, key).select(key, *names, (F.col("_sum") * F.col("_rows")).cast("decimal(20,2)").alias("total_sales"))


def top_product_per_category(o: DataFrame, p: DataFrame) -> DataFrame:
    """The best-selling product of each category (ties kept) from O joined to P."""
    totals = sums_per_attributes(o, p, "product_id", ["category"]).filter(F.col("total_sales").isNotNull())
    totals = totals.select("category", "product_id", "total_sales")
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc())
    return totals.withColumn("_r", F.rank().over(w)).filter("_r = 1").drop("_r")


def customer_sales_summary(o: DataFrame, c: DataFrame) -> DataFrame:
    """Per C row of a customer with lines: orders, sales and profit, by sales descending."""
    return (
        customer_totals(o)
        .join(c, "customer_id", "inner")
        .select("customer_name", "segment", "region", "total_orders", "total_sales", "total_profit")
        .orderBy(F.col("total_sales").desc_nulls_last())
    )


def largest_order_per_customer(o: DataFrame, c: DataFrame, k: int = 20) -> DataFrame:
    """Each customer's largest order value (sum of its lines), top ``k`` C rows."""
    per_order = o.groupBy("customer_id", "order_id").agg(dec_sum("sales").alias("_v"))
    per_customer = per_order.groupBy("customer_id").agg(F.max("_v").alias("max_order_value"))
    joined = per_customer.join(c, "customer_id", "inner").select("customer_name", "region", "max_order_value")
    return top_k(joined, "max_order_value", k, ["customer_name", "region"])


def rank_lines_per_customer(o: DataFrame) -> DataFrame:
    """Numbers each customer's lines 1, 2, 3 … by sales descending with a total tie order.

    The numbering runs as a range sort on (customer, sales, ties) with per-partition offsets,
    so a customer holding a large share of all lines is numbered by many tasks at once.
    """
    ties = ["order_id", "order_date", "product_id", "ship_date", "quantity", "discount", "profit", "ship_mode"]
    order = [F.col("sales").desc_nulls_last(), *[F.col(x).asc_nulls_last() for x in ties]]
    lines = o.select("customer_id", "sales", *ties)
    numbered = global_row_number(lines, order, "order_rank", partition_by=["customer_id"])
    return numbered.select("customer_id", "order_id", "order_date", "sales", "order_rank")


def rank_customers(o: DataFrame, c: DataFrame) -> DataFrame:
    """Sums the lines of O joined to C (lines of customers with several C rows count several
    times) per (customer id, name, segment) and ranks all groups with and without gaps."""
    totals = sums_per_attributes(o, c, "customer_id", ["customer_name", "segment"])
    ranked = global_rank(totals, "total_sales", rank_name="sales_rank", dense_name="sales_dense_rank")
    return ranked.select("customer_name", "segment", "total_sales", "sales_rank", "sales_dense_rank")


def rank_customers_by_region(o: DataFrame, c: DataFrame) -> DataFrame:
    """Sums the lines of O joined to C per (customer id, name, region) and ranks within region."""
    totals = sums_per_attributes(o, c, "customer_id", ["customer_name", "region"])
    ranked = global_rank(totals, "total_sales", partition_by=["region"], rank_name="region_rank", dense_name=None)
    return ranked.select("customer_name", "region", "total_sales", "region_rank")


def customer_leaderboard(o: DataFrame, c: DataFrame) -> DataFrame:
    """Sums and ranks customers first, then attaches every C row of each customer."""
    ranked = global_rank(customer_totals(o), "total_sales", rank_name="sales_rank", dense_name="sales_dense_rank")
    return (
        ranked.join(c, "customer_id", "inner")
        .select(
            "sales_rank",
            "customer_name",
            "segment",
            "region",
            "total_orders",
            "total_sales",
            "total_profit",
            "sales_dense_rank",
        )
        .orderBy("sales_rank", F.col("customer_name").asc_nulls_last())
    )


def _customer_rows_with_totals(o: DataFrame, c: DataFrame) -> DataFrame:
    totals = o.groupBy("customer_id").agg(dec_sum("sales").alias("total_sales"))
    return totals.join(c, "customer_id", "inner").select("customer_name", "segment", "region", "total_sales")


def top_customers(o: DataFrame, c: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` C rows with the highest customer totals."""
    return top_k(_customer_rows_with_totals(o, c), "total_sales", k, ["customer_name", "segment", "region"])


def bottom_customers(o: DataFrame, c: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` C rows of ordering customers with the lowest totals (null totals last)."""
    return bottom_k(_customer_rows_with_totals(o, c), "total_sales", k, ["customer_name", "segment", "region"])


def single_order_customers(o: DataFrame, c: DataFrame) -> DataFrame:
    """(name, segment, region) groups of O joined to C with exactly one distinct order.

    Lines are reduced to one row per customer and order before they meet the customers.
    """
    return (
        o.select("customer_id", "order_id").distinct()
        .join(c.select("customer_id", "customer_name", "segment", "region").distinct(), "customer_id")
        .groupBy("customer_name", "segment", "region")
        .agg(F.count_distinct("order_id").alias("order_count"))
        .filter(F.col("order_count") == 1)
        .orderBy(F.col("region").asc_nulls_last(), F.col("customer_name").asc_nulls_last())
    )


def above_average_margin(o: DataFrame, c: DataFrame) -> DataFrame:
    """Customers above the mean customer total, with the margin, by sales descending."""
    totals = cut_lineage(o.groupBy("customer_id").agg(dec_sum("sales").alias("total_sales")))
    mean = _mean_total(totals).scalar()
    above = totals.filter(F.col("total_sales") > mean)
    return (
        above.join(c, "customer_id", "inner")
        .select(
            "customer_name",
            "segment",
            "region",
            "total_sales",
            F.round(F.col("total_sales") - mean, 2).cast("double").alias("above_avg_by"),
        )
        .orderBy(F.col("total_sales").desc_nulls_last())
    )


def monthly_sales_trend(o: DataFrame) -> DataFrame:
    """Per calendar month of order date: sales, profit, lines and distinct orders."""
    return (
        o.groupBy(month_start("order_date").alias("month"))
        .agg(
            dec_sum("sales").alias("total_sales"),
            dec_sum("profit").alias("total_profit"),
            F.count(F.lit(1)).alias("order_lines"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy(F.col("month").asc_nulls_last())
    )


def category_kpis(raw: DataFrame) -> DataFrame:
    """Per product category: sales, profit, margin and distinct lines."""
    product_category = raw.groupBy("product_id").agg(F.min("category").alias("category"))
    lines = order_lines(raw).join(product_category, "product_id", "left")
    return lines.groupBy("category").agg(
        dec_sum("sales").alias("total_sales"),
        dec_sum("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("lines"),
    ).select(
        "category",
        "total_sales",
        "total_profit",
        F.when(F.col("total_sales") != 0, F.col("total_profit").cast("double") / F.col("total_sales").cast("double")).alias(
            "profit_margin"
        ),
        "lines",
    )


# Categories of the export and the column each gets in the region × category table.
PIVOT_CATEGORIES = {"Furniture": "furniture", "Office Supplies": "office_supplies", "Technology": "technology"}


def region_category_pivot(raw: DataFrame) -> DataFrame:
    """Total sales per region (rows) and category (columns), plus the region total.

    The categories are listed, so the cross-tabulation is one conditional aggregation pass
    with a fixed output schema and no job to discover the pivot values.
    """
    lines = raw.filter(F.col("category").isNotNull())
    return lines.groupBy("region").agg(
        *[F.sum(F.when(F.col("category") == cat, F.col("sales"))).alias(name) for cat, name in PIVOT_CATEGORIES.items()],
        F.sum("sales").alias("total"),
    )


SUBTOTAL_LEVELS = {"region": "all_regions", "category": "all_categories", "segment": "all_segments"}


def sales_subtotals(raw: DataFrame) -> DataFrame:
    """Sales, profit, lines and customers of every combination of region, category and segment, with
    subtotals on every level, from one scan.

    A flag tells a column that stands for all values from a null in the data. Lines are first summed per
    combination and customer, so the eight levels are built from these sums, not from the lines.
    """
    keys = list(SUBTOTAL_LEVELS)
    sums = [dec_sum("sales").alias("sales"), dec_sum("profit").alias("profit"), F.count("*").alias("lines")]
    per_customer = raw.select(*ORDER_COLUMNS, *keys).distinct().groupBy(*keys, "customer_id").agg(*sums)
    return per_customer.cube(*keys).agg(
        *[(F.grouping(key) == 1).alias(flag) for key, flag in SUBTOTAL_LEVELS.items()],
        dec_sum("sales").cast("decimal(20,2)").alias("total_sales"),
        dec_sum("profit").cast("decimal(20,2)").alias("total_profit"),
        F.sum("lines").alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
    )


def region_category_filter(raw: DataFrame) -> DataFrame:
    """West-region lines in Furniture or Technology, compared exactly (pushed to the scan)."""
    return raw.filter((F.col("region") == "West") & F.col("category").isin("Furniture", "Technology")).select(
        "row_id", "order_id", "order_date", "customer_id", "region", "category", "product_id", "sales"
    )


def sales_totals(raw: DataFrame) -> DataFrame:
    """Whole-table totals and means of sales and profit, with row counts."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        dec_sum("sales").alias("total_sales"),
        dec_sum("profit").alias("total_profit"),
        (F.sum("sales").cast("double") / F.count("sales")).alias("avg_sales"),
        (F.sum("profit").cast("double") / F.count("profit")).alias("avg_profit"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
    )


# Declared staging table: column, type and, for text, its maximum length in characters.
STAGING_COLUMNS = [
    ("row_id", "int", None),
    ("order_id", "string", 20),
    ("order_date", "date", None),
    ("ship_date", "date", None),
    ("ship_mode", "string", 50),
    ("customer_id", "string", 20),
    ("customer_name", "string", 100),
    ("segment", "string", 50),
    ("country", "string", 50),
    ("city", "string", 50),
    ("state", "string", 50),
    ("postal_code", "string", 10),
    ("region", "string", 20),
    ("product_id", "string", 20),
    ("category", "string", 50),
    ("sub_category", "string", 50),
    ("product_name", "string", 255),
    ("sales", "decimal(10,2)", None),
    ("quantity", "int", None),
    ("discount", "decimal(5,2)", None),
    ("profit", "decimal(10,2)", None),
]


def staging_violations(raw: DataFrame) -> Column:
    """Names of the staging-type violations of a row (empty when the row fits)."""
    checks = []
    for name, dtype, length in STAGING_COLUMNS:
        c = F.col(name)
        if length is not None:
            bad = F.char_length(c) > length
        else:
            bad = c.isNotNull() & c.try_cast(dtype).isNull()
        checks.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(f"{name}: does not fit {dtype}" + (f"({length})" if length else ""))))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def retail_staging_load(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits the export into rows that fit the typed staging table (cast to its types) and
    rejected rows with their reasons."""
    checked = raw.withColumn("_violations", staging_violations(raw))
    fit = checked.filter(F.size("_violations") == 0).select(
        *[F.col(n).try_cast(t).alias(n) if length is None else F.col(n) for n, t, length in STAGING_COLUMNS]
    )
    rejected = checked.filter(F.size("_violations") > 0).select(
        *raw.columns, F.array_join("_violations", "; ").alias("reason")
    )
    return fit, rejected


def order_enrichment(raw: DataFrame) -> DataFrame:
    """Order lines with one customer row and one product row attached, plus unit price,
    shipping days and line margin."""
    o = order_lines(raw)
    cust = (
        raw.select("customer_id", "customer_name", "segment", "region")
        .distinct()
        .groupBy("customer_id")
        .agg(
            F.min_by(
                F.struct("customer_name", "segment", "region"),
                F.struct(
                    F.col("customer_name").isNull(), F.col("customer_name"),
                    F.col("segment").isNull(), F.col("segment"),
                    F.col("region").isNull(), F.col("region"),
                ),
            ).alias("_c")
        )
    )
    prod = (
        raw.select(*PRODUCT_COLUMNS)
        .distinct()
        .groupBy("product_id")
        .agg(
            F.min_by(
                F.struct("product_name", "category", "sub_category"),
                F.struct(
                    F.col("product_name").isNull(), F.col("product_name"),
                    F.col("category").isNull(), F.col("category"),
                    F.col("sub_category").isNull(), F.col("sub_category"),
                ),
            ).alias("_p")
        )
    )
    return enrich_orders(
        o,
        cust.select("customer_id", "_c.customer_name", "_c.segment", "_c.region"),
        prod.select("product_id", "_p.product_name", "_p.category"),
    )


def enrich_orders(o: DataFrame, c: DataFrame, p: DataFrame) -> DataFrame:
    """Order lines ``o`` with customer attributes from ``c`` and product attributes from
    ``p`` (each at most one row per id) attached, plus unit price, shipping days and margin.

    Lines whose customer or product is unknown are kept with null attributes.
    """
    sales = F.col("sales").cast("double")
    return (
        o.join(c, "customer_id", "left")
        .join(p, "product_id", "left")
        .select(
            "order_id",
            "customer_id",
            "product_id",
            "customer_name",
            "segment",
            "region",
            "product_name",
            "category",
            F.when(F.col("quantity") != 0, sales / F.col("quantity")).alias("unit_price"),
            F.datediff("ship_date", "order_date").alias("ship_days"),
            F.when(sales != 0, F.col("profit").cast("double") / sales).alias("line_margin"),
        )
    )


def retail_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Lines delivered more than once (exact copies or re-sent under a new row id), with the
    number of copies and their row ids."""
    rest = [c for c in raw.columns if c != "row_id"]
    return (
        raw.groupBy(*rest)
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("row_id")).alias("row_ids"))
        .filter(F.col("copies") > 1)
        .select("order_id", "product_id", "customer_id", "sales", "copies", "row_ids")
    )


def retail_preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines by row id."""
    cols = ["row_id", "order_id", "order_date", "customer_name", "product_name", "sales"]
    return preview(raw.select(*cols), n, ["row_id"])


def most_frequent_products(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names on the most lines, ties by name."""
    return most_frequent(raw, "product_name", k)


def products_bought_together(lines: DataFrame) -> DataFrame:
    """One row per pair of products that share an order: how many orders hold both, the share of
    either product's orders that hold the other too, and ``lift``, how much more often they meet
    than by chance."""
    baskets = lines.select("order_id", "product_id").distinct()
    orders = baskets.groupBy("product_id").count()
    a, b = [baskets.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab"]
    together = (
        a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    )
    for side in "ab":
        together = together.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("count").alias(f"_{side}")), f"product_{side}")
    total = lines.select(F.count_distinct("order_id")).scalar()
    return together.select(
        "product_a",
        "product_b",
        "orders_together",
        (F.col("orders_together") / F.col("_a")).alias("confidence_a_b"),
        (F.col("orders_together") / F.col("_b")).alias("confidence_b_a"),
        (F.col("orders_together") * total.cast("double") / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"),
    )


# ---------------------------------------------------------------------------------------
# Queries over a data folder
# ---------------------------------------------------------------------------------------


def _oc(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_sales(spark, data_dir)
    return order_lines(raw), customers(raw)


def sales_normalize_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stores customers, products and order lines (dropped and recreated on rerun) and
    returns the stored order lines."""
    store = LayerStore(root or job_root(spark, "sales_normalize", data_dir))
    # The three tables are independent projections: written as concurrent jobs.
    run_concurrently(
        [lambda n=name, d=table: store.write(d, "sales", n) for name, table in normalize_sales(read_sales(spark, data_dir)).items()]
    )
    return store.read(spark, "sales", "orders")


def above_average_customers_query(spark, data_dir):
    return above_average_members(*_oc(spark, data_dir))


def sales_vs_average_query(spark, data_dir):
    return sales_vs_average(order_lines(read_sales(spark, data_dir)))


def top_product_per_category_query(spark, data_dir):
    raw = read_sales(spark, data_dir)
    return top_product_per_category(order_lines(raw), products(raw))


def customer_sales_summary_query(spark, data_dir):
    return customer_sales_summary(*_oc(spark, data_dir))


def largest_order_per_customer_query(spark, data_dir):
    return largest_order_per_customer(*_oc(spark, data_dir))


def rank_lines_per_customer_query(spark, data_dir):
    return rank_lines_per_customer(order_lines(read_sales(spark, data_dir)))


def rank_customers_query(spark, data_dir):
    return rank_customers(*_oc(spark, data_dir))


def rank_customers_by_region_query(spark, data_dir):
    return rank_customers_by_region(*_oc(spark, data_dir))


def customer_leaderboard_query(spark, data_dir):
    return customer_leaderboard(*_oc(spark, data_dir))


def top_customers_query(spark, data_dir):
    return top_customers(*_oc(spark, data_dir))


def bottom_customers_query(spark, data_dir):
    return bottom_customers(*_oc(spark, data_dir))


def single_order_customers_query(spark, data_dir):
    return single_order_customers(*_oc(spark, data_dir))


def above_average_margin_query(spark, data_dir):
    return above_average_margin(*_oc(spark, data_dir))


def monthly_sales_trend_query(spark, data_dir):
    return monthly_sales_trend(order_lines(read_sales(spark, data_dir)))


def category_kpis_query(spark, data_dir):
    return category_kpis(read_sales(spark, data_dir))


def region_category_pivot_query(spark, data_dir):
    return region_category_pivot(read_sales(spark, data_dir))


def sales_subtotals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_subtotals(read_sales(spark, data_dir))


def region_category_filter_query(spark, data_dir):
    return region_category_filter(read_sales(spark, data_dir))


def sales_totals_query(spark, data_dir):
    return sales_totals(read_sales(spark, data_dir))


def retail_staging_load_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Writes the staging table and the quarantine of rejected rows; returns the staging table."""
    store = LayerStore(root or job_root(spark, "retail_staging_load", data_dir))
    fit, rejected = retail_staging_load(read_sales(spark, data_dir))
    # Independent tables: written as concurrent jobs.
    run_concurrently(
        [
            lambda: store.write(fit, "staging", "retail_orders"),
            lambda: store.write(rejected, "quarantine", "retail_orders"),
        ]
    )
    return store.read(spark, "staging", "retail_orders")


def order_enrichment_query(spark, data_dir):
    return order_enrichment(read_sales(spark, data_dir))


def retail_duplicate_lines_query(spark, data_dir):
    return retail_duplicate_lines(read_sales(spark, data_dir))


def retail_preview_query(spark, data_dir):
    return retail_preview(read_sales(spark, data_dir))


def most_frequent_products_query(spark, data_dir):
    return most_frequent_products(read_sales(spark, data_dir))


def null_profile_query(spark, data_dir):
    return null_profile(read_sales(spark, data_dir))


def products_bought_together_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_bought_together(read_table(spark, data_dir, "retail_orders"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names)
# ---------------------------------------------------------------------------------------

_O = """(SELECT DISTINCT order_id, order_date, ship_date, ship_mode, customer_id, product_id,
        sales, quantity, discount, profit FROM retail_orders)"""
_C = """(SELECT DISTINCT customer_id, customer_name, segment, city, state, region, country FROM retail_orders)"""
_P = """(SELECT DISTINCT product_id, product_name, category, sub_category FROM retail_orders)"""
_TOT = f"(SELECT customer_id, SUM(sales) AS total_sales FROM {_O} GROUP BY customer_id)"

SALES_NORMALIZE_SQL = f"SELECT * FROM {_O}"

ABOVE_AVERAGE_CUSTOMERS_SQL = f"""
WITH t AS {_TOT}
SELECT c.customer_id, c.customer_name, c.segment, c.region FROM {_C} c JOIN t ON c.customer_id = t.customer_id
WHERE t.total_sales > (SELECT AVG(total_sales) FROM t)
"""

SALES_VS_AVERAGE_SQL = f"""
WITH o AS {_O}, m AS (SELECT SUM(sales)::DOUBLE / COUNT(sales) AS m FROM o)
SELECT order_id, customer_id, sales, round(m, 2) AS avg_order_sales, round(sales::DOUBLE - m, 2) AS diff_from_avg
FROM o, m
"""

TOP_PRODUCT_PER_CATEGORY_SQL = f"""
WITH t AS (SELECT p.category, o.product_id, SUM(o.sales) AS total_sales
           FROM {_O} o JOIN {_P} p ON o.product_id = p.product_id GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY total_sales DESC) AS r FROM t WHERE total_sales IS NOT NULL)
SELECT category, product_id, total_sales FROM r WHERE r = 1
"""

CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH t AS (SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders, SUM(sales) AS total_sales,
                  SUM(profit) AS total_profit FROM {_O} GROUP BY customer_id)
SELECT c.customer_name, c.segment, c.region, t.total_orders, t.total_sales, t.total_profit
FROM t JOIN {_C} c ON t.customer_id = c.customer_id
"""

LARGEST_ORDER_PER_CUSTOMER_SQL = f"""
WITH v AS (SELECT customer_id, order_id, SUM(sales) AS v FROM {_O} GROUP BY 1, 2),
m AS (SELECT customer_id, MAX(v) AS max_order_value FROM v GROUP BY 1)
SELECT c.customer_name, c.region, m.max_order_value FROM m JOIN {_C} c ON m.customer_id = c.customer_id
ORDER BY max_order_value DESC NULLS LAST, customer_name ASC NULLS LAST, region ASC NULLS LAST LIMIT 20
"""

RANK_LINES_PER_CUSTOMER_SQL = f"""
SELECT customer_id, order_id, order_date, sales,
  (row_number() OVER (PARTITION BY customer_id ORDER BY sales DESC NULLS LAST, order_id ASC NULLS LAST,
     order_date ASC NULLS LAST, product_id ASC NULLS LAST, ship_date ASC NULLS LAST, quantity ASC NULLS LAST,
     discount ASC NULLS LAST, profit ASC NULLS LAST))::INTEGER AS order_rank
FROM {_O}
"""

RANK_CUSTOMERS_SQL = f"""
WITH t AS (SELECT o.customer_id, c.customer_name, c.segment, SUM(o.sales) AS total_sales
           FROM {_O} o JOIN {_C} c ON o.customer_id = c.customer_id GROUP BY 1, 2, 3)
SELECT customer_name, segment, total_sales,
       (rank() OVER (ORDER BY total_sales DESC NULLS LAST))::INTEGER AS sales_rank,
       (dense_rank() OVER (ORDER BY total_sales DESC NULLS LAST))::INTEGER AS sales_dense_rank
FROM t
"""

RANK_CUSTOMERS_BY_REGION_SQL = f"""
WITH t AS (SELECT o.customer_id, c.customer_name, c.region, SUM(o.sales) AS total_sales
           FROM {_O} o JOIN {_C} c ON o.customer_id = c.customer_id GROUP BY 1, 2, 3)
SELECT customer_name, region, total_sales,
       (rank() OVER (PARTITION BY region ORDER BY total_sales DESC NULLS LAST))::INTEGER AS region_rank
FROM t
"""

CUSTOMER_LEADERBOARD_SQL = f"""
WITH t AS (SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders, SUM(sales) AS total_sales,
                  SUM(profit) AS total_profit FROM {_O} GROUP BY customer_id),
r AS (SELECT *, (rank() OVER (ORDER BY total_sales DESC NULLS LAST))::INTEGER AS sales_rank,
              (dense_rank() OVER (ORDER BY total_sales DESC NULLS LAST))::INTEGER AS sales_dense_rank FROM t)
SELECT r.sales_rank, c.customer_name, c.segment, c.region, r.total_orders, r.total_sales, r.total_profit,
       r.sales_dense_rank
FROM r JOIN {_C} c ON r.customer_id = c.customer_id
ORDER BY sales_rank, customer_name
"""

TOP_CUSTOMERS_SQL = f"""
SELECT c.customer_name, c.segment, c.region, t.total_sales FROM {_TOT} t JOIN {_C} c ON t.customer_id = c.customer_id
ORDER BY total_sales DESC NULLS LAST, customer_name ASC NULLS LAST, segment ASC NULLS LAST, region ASC NULLS LAST
LIMIT 10
"""

BOTTOM_CUSTOMERS_SQL = f"""
SELECT c.customer_name, c.segment, c.region, t.total_sales FROM {_TOT} t JOIN {_C} c ON t.customer_id = c.customer_id
ORDER BY total_sales ASC NULLS LAST, customer_name ASC NULLS LAST, segment ASC NULLS LAST, region ASC NULLS LAST
LIMIT 10
"""

SINGLE_ORDER_CUSTOMERS_SQL = f"""
SELECT c.customer_name, c.segment, c.region, COUNT(DISTINCT o.order_id) AS order_count
FROM {_O} o JOIN {_C} c ON o.customer_id = c.customer_id
GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT o.order_id) = 1
"""

ABOVE_AVERAGE_MARGIN_SQL = f"""
WITH t AS {_TOT}, a AS (SELECT AVG(total_sales) AS a FROM t)
SELECT c.customer_name, c.segment, c.region, t.total_sales, round(t.total_sales - a.a, 2)::DOUBLE AS above_avg_by
FROM t JOIN {_C} c ON t.customer_id = c.customer_id, a
WHERE t.total_sales > a.a
"""

MONTHLY_SALES_TREND_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS month, SUM(sales) AS total_sales, SUM(profit) AS total_profit,
       COUNT(*) AS order_lines, COUNT(DISTINCT order_id) AS orders
FROM {_O} GROUP BY 1
"""

CATEGORY_KPIS_SQL = f"""
WITH pc AS (SELECT product_id, MIN(category) AS category FROM retail_orders GROUP BY 1)
SELECT pc.category, SUM(o.sales) AS total_sales, SUM(o.profit) AS total_profit,
       CASE WHEN SUM(o.sales) <> 0 THEN SUM(o.profit)::DOUBLE / SUM(o.sales)::DOUBLE END AS profit_margin,
       COUNT(*) AS lines
FROM {_O} o LEFT JOIN pc ON o.product_id = pc.product_id GROUP BY 1
"""

REGION_CATEGORY_PIVOT_SQL = """
SELECT region,
       SUM(sales) FILTER (WHERE category = 'Furniture') AS furniture,
       SUM(sales) FILTER (WHERE category = 'Office Supplies') AS office_supplies,
       SUM(sales) FILTER (WHERE category = 'Technology') AS technology,
       SUM(sales) AS total
FROM retail_orders WHERE category IS NOT NULL GROUP BY region
"""

SALES_SUBTOTALS_SQL = """
SELECT region, category, segment, GROUPING(region) = 1 AS all_regions, GROUPING(category) = 1 AS all_categories,
       GROUPING(segment) = 1 AS all_segments, SUM(sales) AS total_sales, SUM(profit) AS total_profit,
       COUNT(*) AS lines, COUNT(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, quantity, discount, profit,
             region, category, segment FROM retail_orders)
GROUP BY CUBE (region, category, segment)
"""

REGION_CATEGORY_FILTER_SQL = """
SELECT row_id, order_id, order_date, customer_id, region, category, product_id, sales FROM retail_orders
WHERE region = 'West' AND category IN ('Furniture', 'Technology')
"""

SALES_TOTALS_SQL = """
SELECT COUNT(*) AS total_rows, SUM(sales) AS total_sales, SUM(profit) AS total_profit,
       SUM(sales)::DOUBLE / COUNT(sales) AS avg_sales, SUM(profit)::DOUBLE / COUNT(profit) AS avg_profit,
       COUNT(*) FILTER (WHERE sales IS NULL) AS null_sales
FROM retail_orders
"""

RETAIL_STAGING_LOAD_SQL = """
SELECT row_id::INTEGER AS row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
       country, city, state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity,
       discount, profit
FROM retail_orders
WHERE (row_id IS NULL OR row_id BETWEEN -2147483648 AND 2147483647)
  AND COALESCE(length(order_id) <= 20, true) AND COALESCE(length(ship_mode) <= 50, true)
  AND COALESCE(length(customer_id) <= 20, true) AND COALESCE(length(customer_name) <= 100, true)
  AND COALESCE(length(segment) <= 50, true) AND COALESCE(length(country) <= 50, true)
  AND COALESCE(length(city) <= 50, true) AND COALESCE(length(state) <= 50, true)
  AND COALESCE(length(postal_code) <= 10, true) AND COALESCE(length(region) <= 20, true)
  AND COALESCE(length(product_id) <= 20, true) AND COALESCE(length(category) <= 50, true)
  AND COALESCE(length(sub_category) <= 50, true) AND COALESCE(length(product_name) <= 255, true)
"""

ORDER_ENRICHMENT_SQL = f"""
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name NULLS LAST,
              segment NULLS LAST, region NULLS LAST) AS rn
           FROM (SELECT DISTINCT customer_id, customer_name, segment, region FROM retail_orders)) WHERE rn = 1),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST,
              category NULLS LAST, sub_category NULLS LAST) AS rn
           FROM (SELECT DISTINCT product_id, product_name, category, sub_category FROM retail_orders)) WHERE rn = 1)
SELECT o.order_id, o.customer_id, o.product_id, c.customer_name, c.segment, c.region, p.product_name, p.category,
       CASE WHEN o.quantity <> 0 THEN o.sales::DOUBLE / o.quantity END AS unit_price,
       date_diff('day', o.order_date, o.ship_date)::INTEGER AS ship_days,
       CASE WHEN o.sales <> 0 THEN o.profit::DOUBLE / o.sales::DOUBLE END AS line_margin
FROM {_O} o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN p ON o.product_id = p.product_id
"""

RETAIL_DUPLICATE_LINES_SQL = """
SELECT order_id, product_id, customer_id, sales, COUNT(*) AS copies, list_sort(list_distinct(list(row_id))) AS row_ids
FROM retail_orders
GROUP BY order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state,
         postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit
HAVING COUNT(*) > 1
"""

RETAIL_PREVIEW_SQL = """
SELECT row_id, order_id, order_date, customer_name, product_name, sales FROM retail_orders ORDER BY row_id LIMIT 10
"""

MOST_FREQUENT_PRODUCTS_SQL = """
SELECT product_name, COUNT(*) AS count FROM retail_orders GROUP BY 1 ORDER BY count DESC, product_name LIMIT 5
"""

NULL_PROFILE_SQL = """
WITH n AS (SELECT COUNT(*) AS rows FROM retail_orders),
u AS (UNPIVOT (SELECT
   COUNT(*) FILTER (WHERE row_id IS NULL) AS row_id, COUNT(*) FILTER (WHERE order_id IS NULL) AS order_id,
   COUNT(*) FILTER (WHERE order_date IS NULL) AS order_date, COUNT(*) FILTER (WHERE ship_date IS NULL) AS ship_date,
   COUNT(*) FILTER (WHERE ship_mode IS NULL) AS ship_mode, COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
   COUNT(*) FILTER (WHERE customer_name IS NULL) AS customer_name, COUNT(*) FILTER (WHERE segment IS NULL) AS segment,
   COUNT(*) FILTER (WHERE country IS NULL) AS country, COUNT(*) FILTER (WHERE city IS NULL) AS city,
   COUNT(*) FILTER (WHERE state IS NULL) AS state, COUNT(*) FILTER (WHERE postal_code IS NULL) AS postal_code,
   COUNT(*) FILTER (WHERE region IS NULL) AS region, COUNT(*) FILTER (WHERE product_id IS NULL) AS product_id,
   COUNT(*) FILTER (WHERE category IS NULL) AS category, COUNT(*) FILTER (WHERE sub_category IS NULL) AS sub_category,
   COUNT(*) FILTER (WHERE product_name IS NULL) AS product_name, COUNT(*) FILTER (WHERE sales IS NULL) AS sales,
   COUNT(*) FILTER (WHERE quantity IS NULL) AS quantity, COUNT(*) FILTER (WHERE discount IS NULL) AS discount,
   COUNT(*) FILTER (WHERE profit IS NULL) AS profit FROM retail_orders)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, null_count, round(100.0 * null_count / n.rows, 2) AS null_pct FROM u, n
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM retail_orders),
n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS t
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, t AS orders_together, t / na.n AS confidence_a_b, t / nb.n AS confidence_b_a,
  t * (SELECT COUNT(DISTINCT order_id) FROM b)::DOUBLE / (na.n * nb.n) AS lift
FROM p JOIN n na ON product_a = na.product_id JOIN n nb ON product_b = nb.product_id
"""
