"""Plan shape: no batch job evaluates Python per row or per batch, and top-k reports keep only
each task's best rows before the exchange."""

from __future__ import annotations

import inspect

import pytest

from trueledger.plans import billing, catalog, cleaning, ecommerce, history, ledger, quality, sales

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]

MODULES_WITH_QUERIES = [billing, catalog, cleaning, ecommerce, history, ledger, quality, sales]
QUERIES = sorted(
    (module.__name__.rsplit(".", 1)[-1], name)
    for module in MODULES_WITH_QUERIES
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.endswith("_query") and fn.__module__ == module.__name__
)
MODULES = {m.__name__.rsplit(".", 1)[-1]: m for m in MODULES_WITH_QUERIES}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", QUERIES)
def test_no_python_evaluation(spark, sf0001, module, name):
    plan = _plan(getattr(MODULES[module], name)(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("name", ["top_customers_query", "bottom_customers_query", "largest_order_per_customer_query"])
def test_top_k_is_take_ordered(spark, sf0001, name):
    assert "TakeOrderedAndProject" in _plan(getattr(sales, name)(spark, sf0001))


def test_rankings_sum_lines_before_joining(spark):
    from trueledger.plans import sales

    lines = spark.createDataFrame([(1, 2.0)] * 6 + [(2, 5.0)], "customer_id long, sales double").selectExpr("customer_id", "CAST(sales AS decimal(10,2)) AS sales")
    people = spark.createDataFrame([(1, "Ann", "a"), (1, "Ann", "a"), (1, "Ann", "b"), (2, "Bob", "a")], "customer_id long, customer_name string, segment string")
    totals = sales.sums_per_attributes(lines, people, "customer_id", ["customer_name", "segment"])
    got = {(r.customer_name, r.segment): float(r.total_sales) for r in totals.collect()}
    assert got == {("Ann", "a"): 24.0, ("Ann", "b"): 12.0, ("Bob", "a"): 5.0}
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
