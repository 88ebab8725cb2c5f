"""Changes of level and shape in billing amounts, against brute force and exact SQL."""

from datetime import date, timedelta

import numpy as np
import pytest
from conftest import rows_of_spark, rows_of_sql

from trueledger.operators.levels import level_changes
from trueledger.plans import store_shifts


def every_division(n, shortest=4, begin=0):
    yield []
    for cut in range(begin + shortest, n - shortest + 1):
        for later in every_division(n, shortest, cut):
            yield [cut, *later]


def test_level_changes_equal_brute_force():
    draw = np.random.default_rng(1)
    for case in range(60):
        n = int(draw.integers(1, 19))
        x = draw.integers(0, 4, n) * 1.0 + np.where(np.arange(n) >= draw.integers(0, n + 1), draw.integers(0, 9), 0)
        price = 3 * np.mean(np.diff(x) ** 2) / 2 * np.log(n) if n > 1 else 0
        cost = lambda cuts: sum(((r - r.mean()) ** 2).sum() for r in np.split(x, cuts)) + price * len(cuts)
        best = min(every_division(n), key=lambda cuts: (round(cost(cuts), 7), len(cuts), cuts))
        assert level_changes(x) == best, (case, x)
    assert level_changes(np.full(50, 0.1)) == []


def billing(spark, rows):
    return spark.createDataFrame([(i, s, str(a), d.isoformat(), "completed") for i, (s, a, d) in enumerate(rows)],
                                 "transaction_id long, store_id long, amount string, transaction_date string, status string")


def test_a_lasting_rise_of_sales_is_dated(spark):
    monday = date(2024, 1, 1)
    rows = [(1, 10 + week % 2 + 20 * (week >= 12), monday + timedelta(7 * week + day)) for week in range(20) for day in (0, 6)]
    got = store_shifts.store_sale_value_changes(billing(spark, rows + [(2, 5, monday)])).collect()
    assert [tuple(row) for row in got] == [(1, monday + timedelta(84), 10.5, 30.5, 12, 8)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shape_distances_are_near_the_exact_ones(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    found = {row[:4]: row[4:] for row in rows_of_spark(store_shifts.amount_shape_drift_query(spark, data))}
    exact = {row[:4]: row[4] for row in rows_of_sql(data, store_shifts.EXACT_AMOUNT_SHAPE_DRIFT_SQL)}
    assert found.keys() == exact.keys() and exact
    assert [k for k, d in exact.items() if abs(found[k][0] - d) > 0.02] == []


def test_a_split_price_range_is_drift_though_mean_and_spread_stay(spark):
    latest = date(2024, 6, 28)
    older = [(1, a, latest - timedelta(90 + i % 90)) for i, a in enumerate([0, 10, 10, 20] * 200)]
    spread = 50**0.5
    newer = [(1, a, latest - timedelta(i % 90)) for i, a in enumerate([10 - spread, 10 + spread] * 400)]
    row = store_shifts.amount_shape_drift(billing(spark, older + newer)).first()
    assert row.period == 0 and row.is_drift and abs(row.distance - 0.25) < 0.02
