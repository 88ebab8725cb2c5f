"""Products that customers buy after which others, in two or three steps.

Sequences are built up: only products that enough customers buy can be part of a frequent pair, and
only frequent pairs can be part of a frequent sequence of three. For each customer a pair keeps the
earliest day on which its second step can have been taken, which is all that a third step needs to
know. Rows per customer thus depend on the number of frequent products, not on the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.session import cut_lineage
from trueledger.sources import read_table


def frequent_purchase_sequences(lines: DataFrame, customers: int = 1000, share: float = 0.1) -> DataFrame:
    """Sequences of two or three products, each bought on a later day than the one before, that at
    least ``customers`` customers follow, or ``share`` of all customers if that is fewer.

    ``confidence`` is the share that goes on to the last product among the customers who follow the
    sequence up to it; ``lift`` sets that against the share of all customers who buy the product.
    """
    every = lines.agg(F.count_distinct("customer_id")).scalar()
    enough = F.col("customers") >= F.least(F.lit(float(customers)), every * F.lit(share))
    bought = lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    days = bought.groupBy("customer_id", "product_id").agg(F.collect_set("order_date").alias("days"))
    buyers = cut_lineage(days.groupBy("product_id").agg(F.count("*").alias("customers")).where(enough))
    frequent = days.join(buyers.select("product_id"), "product_id").select("customer_id", "product_id", "days", F.array_max("days").alias("last"))

    first = frequent.select("customer_id", F.col("product_id").alias("step_1"), F.array_min("days").alias("began"))
    second = frequent.withColumnRenamed("product_id", "step_2")
    taken = F.array_min(F.filter("days", lambda day: day > F.col("began"))).alias("taken")
    steps = first.join(second, "customer_id").where(F.col("began") < F.col("last")).select("customer_id", "step_1", "step_2", taken, "last")
    pairs = cut_lineage(steps.groupBy("step_1", "step_2").agg(F.count("*").alias("customers")).where(enough))
    steps = cut_lineage(steps.join(pairs.select("step_1", "step_2"), ["step_1", "step_2"]))

    # joined by customer and middle product, so that a customer who buys everything is spread over many tasks
    onward = steps.select("customer_id", "step_2", "step_1", "taken").join(
        steps.select("customer_id", F.col("step_1").alias("step_2"), F.col("step_2").alias("step_3"), F.col("last").alias("until")), ["customer_id", "step_2"]
    )
    triples = onward.where(F.col("taken") < F.col("until")).groupBy("step_1", "step_2", "step_3").agg(F.count("*").alias("customers")).where(enough)

    before = pairs.select("step_1", "step_2", F.col("customers").alias("before"))
    triples = triples.join(before, ["step_1", "step_2"]).withColumn("product_id", F.col("step_3"))
    before = buyers.select(F.col("product_id").alias("step_1"), F.col("customers").alias("before"))
    pairs = pairs.join(before, "step_1").withColumns({"step_3": F.lit(None).cast("string"), "product_id": F.col("step_2")})
    found = triples.unionByName(pairs).join(buyers.withColumnRenamed("customers", "buyers"), "product_id")
    confidence = F.col("customers") / F.col("before")
    return found.select("step_1", "step_2", "step_3", "customers", confidence.alias("confidence"), (confidence * every / F.col("buyers")).alias("lift"))


def frequent_purchase_sequences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_purchase_sequences(read_table(spark, data_dir, "retail_orders"))


FREQUENT_PURCHASE_SEQUENCES_SQL = """
WITH b AS (SELECT DISTINCT customer_id AS c, product_id AS p, order_date AS d FROM retail_orders
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL),
n AS (SELECT COUNT(DISTINCT customer_id) AS every FROM retail_orders),
one AS (SELECT p, COUNT(DISTINCT c) AS customers FROM b GROUP BY p),
early AS (SELECT x.c, x.p AS p1, y.p AS p2, MIN(y.d) AS d
          FROM (SELECT c, p, MIN(d) AS d FROM b GROUP BY c, p) x JOIN b y ON x.c = y.c AND y.d > x.d GROUP BY ALL),
two AS (SELECT p1, p2, COUNT(*) AS customers FROM early GROUP BY ALL),
three AS (SELECT p1, p2, y.p AS p3, COUNT(*) AS customers
          FROM early JOIN (SELECT c, p, MAX(d) AS d FROM b GROUP BY c, p) y ON y.c = early.c AND y.d > early.d GROUP BY ALL),
found AS (
  SELECT p1, p2, NULL AS p3, two.customers, two.customers / one.customers AS confidence, p2 AS latest FROM two JOIN one ON p = p1
  UNION ALL SELECT p1, p2, p3, three.customers, three.customers / two.customers, p3 FROM three JOIN two USING (p1, p2))
SELECT p1 AS step_1, p2 AS step_2, p3 AS step_3, found.customers, confidence, confidence * every / one.customers AS lift
FROM found JOIN one ON one.p = latest, n WHERE found.customers >= LEAST(1000, every / 10)
"""
