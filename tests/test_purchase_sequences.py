"""Purchase sequences against reference SQL and a count by hand."""

from datetime import date
from itertools import permutations, product

import pytest
from conftest import assert_matches_sql

from trueledger.plans import purchase_sequences as sequences


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sequences_match_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_matches_sql(sequences.frequent_purchase_sequences_query(spark, data), data, sequences.FREQUENT_PURCHASE_SEQUENCES_SQL)


def test_steps_lie_on_later_days(spark):
    bought = {"ann": "ab|c|a", "ben": "a|b|bc", "cat": "c|b", "dan": "d"}
    lines = [(who, what, date(2024, 1, day)) for who, days in bought.items() for day, items in enumerate(days.split("|"), 1) for what in items]
    df = spark.createDataFrame(lines * 2, "customer_id string, product_id string, order_date date")
    got = {(r.step_1, r.step_2, r.step_3): (r.customers, r.confidence, r.lift) for r in sequences.frequent_purchase_sequences(df, customers=1).collect()}
    follows = lambda days, steps: any(all(s in days[i] for s, i in zip(steps, at)) for at in permutations(range(len(days)), len(steps)) if list(at) == sorted(at))
    count = lambda steps: sum(follows(days.split("|"), steps) for days in bought.values())
    wanted = {(*s, None)[:3]: count(s) for k in (2, 3) for s in product("abcd", repeat=k) if count(s)}
    assert {steps: values[0] for steps, values in got.items()} == wanted
    assert got["a", "b", "c"] == (1, 1.0, 4 / 3) and got["b", "c", None] == (2, 2 / 3, 8 / 9)
