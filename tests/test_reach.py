"""Customer counts of periods from daily sketches, against exact counts."""

import pytest
from conftest import rows_of_spark, rows_of_sql

from trueledger.plans import reach


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_near_the_exact_counts(spark, data_root, scratch_dir, folder):
    data = f"{data_root}/{folder}"
    found = {row[:3]: row[3] for row in rows_of_spark(reach.customer_reach_query(spark, data, root=scratch_dir))}
    exact = {row[:3]: row[3] for row in rows_of_sql(data, reach.EXACT_CUSTOMER_REACH_SQL)}
    assert found.keys() == exact.keys()
    assert [k for k, n in exact.items() if abs(found[k] - n) > max(1, 0.1 * n)] == []


def test_customers_count_once_over_days_and_stores(spark):
    sales = [(1, 7, "2024-01-01"), (1, 7, "2024-01-31"), (2, 7, "2024-03-31"), (2, 8, "2024-04-01"), (3, None, "2024-04-01"), (3, 9, "2024-02-30")]
    billing = spark.createDataFrame([(*s, "completed") for s in sales], "store_id long, customer_id long, transaction_date string, status string")
    got = {(r.period, r.period_start.isoformat(), r.store_id): r.customers for r in reach.customer_reach(reach.daily_customer_sketches(billing)).collect()}
    assert got["month", "2024-01-01", 1] == got["quarter", "2024-01-01", None] == 1
    assert got["year", "2024-01-01", 2] == got["year", "2024-01-01", None] == 2
    assert got["month", "2024-04-01", 3] == 0 and ("month", "2024-02-01", 3) not in got
