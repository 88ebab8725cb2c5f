"""Generic operators on small rows built here, including nulls, repeats and ties; results
are compared with plain Spark windows, NumPy or brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trueledger.functions import (
    exceeds_tolerance,
    nullify_placeholders,
    parse_double,
    parse_int_via_double,
    parse_iso_date,
    parse_price,
    percent_of,
    relative_diff,
    utc_date,
)
from trueledger.operators import profile, rows, sketches, topk, windows
from trueledger.operators.graph import connected_components


def test_parsers_turn_junk_into_null(spark):
    df = spark.createDataFrame(
        [("31.08", "2024-02-29", "12.0", '"₹3,995.00"'), ("1,234.50", "2024-02-30", "n/a", '"₹--"'),
         ("abc", "01/14/2024", None, None), ("", "not-a-date", "3.7", '"₹1,675.00"'), (None, None, "-2", "")],
        "amount string, d string, n string, price string",
    )
    out = df.select(
        parse_double("amount").alias("a"), parse_iso_date("d").alias("d"),
        parse_int_via_double("n").alias("n"), parse_price("price").alias("p"),
    ).collect()
    assert [r.a for r in out] == [31.08, None, None, None, None]
    assert [str(r.d) if r.d else None for r in out] == ["2024-02-29", None, None, None, None]
    assert [r.n for r in out] == [12, None, None, 3, -2]
    assert [r.p for r in out] == [3995.0, None, None, 1675.0, None]


def test_placeholders_match_exactly(spark):
    df = spark.createDataFrame([("UNKNOWN",), ("unknown",), (" N/A",), ("N/A",), ("",), ("NULL",), ("Oslo",), (None,)], "c string")
    assert [r[0] for r in df.select(nullify_placeholders("c")).collect()] == [None, "unknown", " N/A", None, None, None, "Oslo", None]


def test_tolerance_and_differences(spark):
    df = spark.createDataFrame([(102.0, 100.0), (103.0, 100.0), (500.0, 0.0), (None, 10.0)], "a double, b double")
    out = df.select(
        relative_diff("a", "b").alias("d"), exceeds_tolerance([relative_diff("a", "b")], 0.02).alias("f"),
        percent_of("a", "b").alias("p"),
    ).collect()
    assert [r.f for r in out] == [False, True, False, False]
    assert out[2].d is None and out[2].p is None
    assert out[1].p == 103.0


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(1_704_153_600_000_000 - 1,)], "m long").select(F.timestamp_micros("m").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert str(df.select(utc_date("ts")).first()[0]) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(7)
    data = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, 1.0, 2.0, 2.0, 3.5] + [float(rng.randint(0, 40))])) for i in range(400)]
    data += [(1000 + i, "a", 7.0) for i in range(150)]
    return spark.createDataFrame(data, "id long, g string, v double")


def test_global_rank_equals_window_rank(spark, scores):
    got = windows.global_rank(scores, "v", rank_name="r", dense_name="d").select("id", "r", "d")
    w = Window.orderBy(F.col("v").desc_nulls_last())
    want = scores.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_partitioned_global_rank_equals_window_rank(spark, scores):
    got = windows.global_rank(scores, "v", descending=False, partition_by=["g"], rank_name="r", dense_name="d")
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_last())
    want = scores.select("id", "g", "v", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"))
    assert sorted(got.select("id", "g", "v", "r", "d").collect()) == sorted(want.collect())


def test_global_row_number_and_ntile(spark, scores):
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = windows.global_ntile(scores, order, 4, "t").select("id", "t")
    want = scores.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("t"))
    assert sorted(got.collect()) == sorted(want.collect())
    rn = windows.global_row_number(scores, order, "rn").select("id", "rn")
    assert sorted(rn.collect()) == sorted(scores.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect())


def test_grouped_row_number_splits_a_hot_group(spark, scores):
    # Group "a" holds most rows; with adaptive coalescing off the range sort spreads it over
    # several partitions, so the numbering must be stitched across tasks.
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = windows.global_row_number(scores, order, "rn", partition_by=["g"]).select("id", "g", "rn")
        rows_out = got.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = scores.select("id", "g", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("rn"))
    assert sorted(rows_out, key=repr) == sorted(want.collect(), key=repr)
    assert got.schema["rn"].dataType.simpleString() == "int"


def test_exact_quantiles_match_numpy(spark, scores):
    got = {(r.column, r.q): r.value for r in profile.exact_quantiles(scores, ["v", "id"], [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    vals = [r.v for r in scores.collect() if r.v is not None]
    for q in [0.0, 0.25, 0.5, 0.9, 1.0]:
        assert got[("v", q)] == pytest.approx(float(np.quantile(vals, q)))
    assert profile.exact_quantiles(spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double"), ["x"], [0.25, 0.5, 0.75]).orderBy("q").select("value").collect() == [(1.75,), (3.0,), (5.5,)]


def test_describe_numeric_handles_empty_column(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    out = {r.stat: (r.a, r.b) for r in profile.describe_numeric(df, ["a", "b"]).collect()}
    assert out["count"] == (2.0, 0.0) and out["mean"] == (2.0, None) and out["50%"] == (2.0, None)


def test_null_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([("", None), (" ", 1), (None, 2)], "s string, n int")
    out = {r.column_name: (r.null_count, r.null_pct) for r in profile.null_profile(df).collect()}
    assert out == {"s": (1, 33.33), "n": (1, 33.33)}


def _components_brute_force(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("n", a)), find(("e", b))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(("n", a)), set()).add(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(i, f"e{rng.randint(0, 60)}") for i in range(120)] + [(i, f"e{i % 7}") for i in range(0, 120, 11)]
    edges += [(i, f"chain{i}") for i in range(200, 230)] + [(i + 1, f"chain{i}") for i in range(200, 230)]
    nodes = spark.createDataFrame([(a,) for a, _ in edges] + [(999,)], "n long").distinct()
    got = {r.n: r.component for r in connected_components(nodes, spark.createDataFrame(edges, "n long, e string"), "n", "e").collect()}
    want = _components_brute_force(edges)
    want[999] = 999
    assert got == want


def test_heavy_hitters_and_sketches(spark):
    data = [(1,)] * 300 + [(2,)] * 12 + [(None,)] * 50 + [(i,) for i in range(10, 700)]
    df = spark.createDataFrame(data, "c long")
    hh = {r.c: r.est_rows for r in sketches.heavy_hitters(df, "c", 0.01).collect()}
    assert hh == {1: 300, 2: 12}
    est = sketches.approx_distinct_by(df.withColumn("g", F.lit(1)), ["g"], "c").first()[1]
    assert abs(est - 692) <= 0.15 * 692
    q = sketches.approx_quantiles_by(df.withColumn("g", F.lit(1)), ["g"], "c", [0.5], ["p50"]).first().p50
    assert q is not None


def test_row_and_table_operators(spark):
    df = spark.createDataFrame([(1, None, 2.5), (1, None, 2.5), (30, "x", None)], "age int, name string, pay double")
    assert rows.drop_null_rows(df).count() == 0
    filled = rows.fill_nulls(df, {"name": "?", "pay": 0})
    assert filled.filter("name IS NULL OR pay IS NULL").count() == 0 and dict(filled.dtypes)["pay"] == "double"
    assert rows.rename_columns(df, {"pay": "salary", "missing": "x"}).columns == ["age", "name", "salary"]


def test_top_and_bottom_rows(spark):
    df = spark.createDataFrame([("W", "A", 1), ("W", "B", 2), ("E", "A", 5), ("E", None, 9)], "r string, c string, v int")
    assert [r.v for r in topk.top_k(df, "v", 2).collect()] == [9, 5]
    assert [r.v for r in topk.bottom_k(df, "v", 1).collect()] == [1]
    assert topk.most_frequent(df, "r", 1).collect()[0]["count"] == 2


def test_layer_round_trip_replaces_whole(spark, scratch_dir):
    from trueledger.sources import LayerStore

    store = LayerStore(f"{scratch_dir}/layers")
    store.write(spark.createDataFrame([(1, "a"), (2, None)], "k int, v string"), "bronze", "t")
    store.write(spark.createDataFrame([(3, "c")], "k int, v string"), "bronze", "t")
    assert store.read(spark, "bronze", "t").collect() == [(3, "c")]


def test_enrich_orders_keeps_lines_with_unknown_keys(spark):
    from trueledger.plans.sales import enrich_orders

    o = spark.createDataFrame(
        [("O1", "C1", "P1", 10.0, 2, 1.0, "2024-01-01", "2024-01-04"),
         ("O2", "C9", "P9", 0.0, 0, 0.0, "2024-01-02", None)],
        "order_id string, customer_id string, product_id string, sales double, quantity int, profit double,"
        " order_date string, ship_date string",
    ).withColumns({"order_date": F.to_date("order_date"), "ship_date": F.to_date("ship_date")})
    c = spark.createDataFrame([("C1", "Ann", "Consumer", "West")], "customer_id string, customer_name string, segment string, region string")
    p = spark.createDataFrame([("P1", "Chair", "Furniture")], "product_id string, product_name string, category string")
    out = {r.order_id: r for r in enrich_orders(o, c, p).collect()}
    assert (out["O1"].customer_name, out["O1"].category, out["O1"].unit_price, out["O1"].ship_days, out["O1"].line_margin) == ("Ann", "Furniture", 5.0, 3, 0.1)
    assert (out["O2"].customer_name, out["O2"].product_name, out["O2"].unit_price, out["O2"].ship_days, out["O2"].line_margin) == (None, None, None, None, None)


def test_run_concurrently_keeps_order_and_raises(spark):
    from trueledger.session import run_concurrently

    jobs = [lambda n=n: spark.range(n).count() for n in [5, 0, 12]]
    assert run_concurrently(jobs) == [5, 0, 12]

    def failing():
        raise ValueError("made-up failure for the test")

    with pytest.raises(ValueError):
        run_concurrently([lambda: spark.range(3).count(), failing])
