import os

import pytest
from conftest import assert_matches_sql, assert_same_rows, rows_of_spark

from trueledger.plans import cleaning, ecommerce

PLAIN = [
    (cleaning, "catalog_price_check"),
    (cleaning, "describe_numeric"),
    (cleaning, "category_price_stats"),
    (ecommerce, "customer_spend"),
    (ecommerce, "product_revenue"),
    (ecommerce, "monthly_active_customers"),
    (ecommerce, "cohort_retention"),
    (ecommerce, "spend_tiers"),
    (ecommerce, "customer_spend_tiers_by_month"),
    (ecommerce, "cohort_revenue_retention"),
]
EXPORTS = ["catalog_clean_export", "employee_bonus_export", "sales_clean_export", "ecommerce_clean_export"]


@pytest.mark.parametrize("module,name", PLAIN)
def test_query_matches_sql(spark, sf001, module, name):
    df = getattr(module, f"{name}_query")(spark, sf001)
    assert_matches_sql(df, sf001, getattr(module, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", EXPORTS)
def test_export_matches_sql_and_writes(spark, sf001, scratch_dir, name):
    df = getattr(cleaning, f"{name}_query")(spark, sf001, root=scratch_dir)
    assert_matches_sql(df, sf001, getattr(cleaning, f"{name.upper()}_SQL"))
    (exported,) = [d for d in os.listdir(scratch_dir) if d.endswith("_csv")]
    header = name != "employee_bonus_export"
    back = spark.read.schema(df.schema).csv(f"{scratch_dir}/{exported}", header=header, escape='"', multiLine=True)
    # Spark's reader takes an empty text for a null
    plain = lambda rows: [tuple(None if v == "" else v for v in r) for r in rows]
    assert_same_rows(plain(rows_of_spark(back)), plain(rows_of_spark(df)))


def test_csv_keeps_spaces_quotes_line_breaks_and_nulls(spark, scratch_dir):
    from trueledger.sources import csv_sink

    rows = [("a ", 1), (" b", 2), ('say "hi", now', 3), ("two\nlines", 4), (None, 5), ("", 6)]
    csv_sink(spark.createDataFrame(rows, "text string, n int"), f"{scratch_dir}/out")
    back = spark.read.schema("text string, n int").csv(f"{scratch_dir}/out", header=True, escape='"', multiLine=True)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == [*rows[:5], (None, 6)]
    lines = "".join(r[0] + "\n" for r in spark.read.text(f"{scratch_dir}/out").collect())
    assert "\n,5\n" in lines
    assert '"",6' in lines  # the file itself tells an empty text from a null


def test_only_finite_decimal_numbers_are_amounts_and_huge_ones_are_summed(spark):
    from pyspark.sql import functions as F

    from trueledger.functions import parse_double, parse_price
    from trueledger.plans.feeds import money_sum

    texts = ["1.5", "-2", " 3e2 ", ".5", "NaN", "inf", "12d", "1f", "1e999", "", "1,000", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(parse_double("t"), parse_price("t")).collect()]
    assert [r[0] for r in got] == [1.5, -2.0, 300.0, 0.5, *[None] * 8]
    assert got[4][1] is None and got[10][1] == 1000.0
    sums = spark.createDataFrame([("a", 1e40), ("a", 0.25), ("b", 0.1), ("b", 0.2), ("c", None)], "k string, x double")
    assert {r.k: r.s for r in sums.groupBy("k").agg(money_sum("x").alias("s")).collect()} == {"a": 1e40, "b": 0.3, "c": None}


def test_employee_export_reports_count_before_null_drop(spark, sf001, scratch_dir):
    rows = cleaning.employee_bonus_export_query(spark, sf001, root=scratch_dir).count()
    report = spark.read.parquet(f"{scratch_dir}/employee_bonus_report").first()[0]
    csv_rows = spark.read.csv(f"{scratch_dir}/employee_bonus_csv").count()
    assert report >= rows == csv_rows


def test_monthly_tiers_match_window_ntile_and_previous_month(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [(f"c{i}", "2024-01-10", 1, float(10 * i)) for i in range(1, 6)]
    rows += [("c1", "2024-02-03", 1, 500.0), ("c2", "2024-02-04", 2, 1.0), ("c9", "2024-02-05", 1, 3.0)]
    rows += [("c2", "2024-04-01", 1, 9.0), (None, "2024-01-10", 1, 99.0), ("c3", None, 1, 99.0)]
    rows += [("c5", "2024-01-10", 1, 50.0)]  # an exact repeat, removed by the cleaning
    orders = spark.createDataFrame(rows, "customer string, order_date string, quantity int, price double").withColumn(
        "order_date", F.to_date("order_date")
    )
    got = {(str(r.month), r.customer): (r.monthly_spend, r.tier, r.previous_tier)
           for r in ecommerce.customer_spend_tiers_by_month(cleaning.clean_ecommerce_orders(orders)).collect()}
    assert got[("2024-01-01", "c5")] == (50.0, 1, None)
    assert [got[("2024-01-01", c)][1] for c in ["c5", "c4", "c3", "c2", "c1"]] == [1, 1, 2, 3, 4]
    assert got[("2024-02-01", "c1")] == (500.0, 1, 4)
    assert got[("2024-02-01", "c2")] == (2.0, 3, 3)
    assert got[("2024-02-01", "c9")] == (3.0, 2, None)
    assert got[("2024-04-01", "c2")] == (9.0, 1, None)
    assert len(got) == 9
    monthly = cleaning.clean_ecommerce_orders(orders).filter("customer IS NOT NULL AND order_date IS NOT NULL").groupBy(
        F.trunc("order_date", "month").alias("m"), "customer"
    ).agg(F.sum("TotalAmount").alias("s"))
    want = monthly.select("m", "customer", F.ntile(4).over(Window.partitionBy("m").orderBy(F.desc("s"), "customer")).alias("t"))
    assert {(str(r.m), r.customer): r.t for r in want.collect()} == {k: v[1] for k, v in got.items()}


def test_cohort_revenue_adds_up_to_dated_spend(spark, sf001):
    from pyspark.sql import functions as F

    out = ecommerce.cohort_revenue_retention_query(spark, sf001)
    assert all(r.revenue_retention in (1.0, None) for r in out.filter("months_since = 0").collect())
    total = out.agg(F.sum("revenue")).first()[0]
    orders = ecommerce.read_orders(spark, sf001).filter("customer IS NOT NULL AND order_date IS NOT NULL")
    assert abs(total - orders.agg(F.sum("TotalAmount")).first()[0]) < 1e-6 * max(1.0, abs(total))
