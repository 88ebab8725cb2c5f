"""The ledger, the CRM history, the catalog attributes and the CSV load: reference SQL on the
given tables, and small cases worked out by hand."""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql

from trueledger.plans import catalog, deliveries, history, ledger, sales
from trueledger.sources import LayerStore, csv_sink


@pytest.mark.parametrize("module,name", [
    (ledger, "billing_ledger"), (history, "customer_history"), (history, "revenue_by_city_at_sale"),
    (catalog, "catalog_attributes"), (catalog, "catalog_discount_outliers"), (sales, "products_bought_together"),
])
def test_matches_reference_sql(spark, sf001, module, name):
    assert_matches_sql(getattr(module, f"{name}_query")(spark, sf001), sf001, getattr(module, f"{name.upper()}_SQL"))


BILLING = "transaction_id long, customer_id long, amount string, transaction_date string, status string, store_id long, received_at string"


def billing_rows(spark, rows):
    return spark.createDataFrame(rows, BILLING).selectExpr("* EXCEPT (received_at)", "CAST(received_at AS timestamp) AS received_at")


def crm_rows(spark, cities):
    rows = [(i, "Ann", None, "2024-01-01", city, None) for i, city in cities]
    return spark.createDataFrame(rows, "customer_id long, name string, email string, signup_date string, city string, phone string")


def updates_rows(spark, rows):
    made = [(1, i, "Ann", None, city, "2024-01-01", at) for i, city, at in rows]
    schema = "batch_id long, customer_id long, name string, email string, city string, signup_date string, updated_at string"
    return spark.createDataFrame(made, schema).selectExpr("* EXCEPT (updated_at)", "CAST(updated_at AS timestamp) AS updated_at")


def test_an_unusable_latest_version_is_quarantined(spark):
    rows = [
        (1, 7, "5.0", "2024-01-01", " Completed", 1, "2024-01-01 10:00:00"),
        (1, 7, "5.0", "2024-01-01", " Completed", 1, "2024-01-01 10:00:00"),
        (1, 7, "6.0", "2024-01-01", "completed", 1, "2024-01-01 09:00:00"),
        (2, 8, "5.0", "2024-01-01", "pending", 1, "2024-01-01 10:00:00"),
        (2, 8, "NaN", "2024-02-30", "lost", 1, "2024-01-02 10:00:00"),
    ]
    latest = ledger.latest_versions(billing_rows(spark, rows))
    kept, quarantined = ledger.billing_ledger(latest, crm_rows(spark, [(8, "Oslo"), (None, "Bonn")]))
    assert [(r.transaction_id, r.amount, r.status, r.customer_known, r.versions, r.first_received_at.hour) for r in kept.collect()] == [
        (1, 5.0, "completed", False, 2, 9)
    ]
    assert [(r.transaction_id, r.amount, r.reason) for r in quarantined.collect()] == [(2, "NaN", "amount,transaction_date,status")]


def test_history_ignores_changes_that_change_nothing(spark):
    crm = crm_rows(spark, [(1, "Oslo")])
    changes = [(1, "Oslo", "2024-01-05"), (1, "Bonn", "2024-01-06"), (1, "Bonn", "2024-01-07"), (1, None, "2024-01-08"), (2, "Rom", "2024-01-09"), (None, "x", "2024-01-09")]
    found = history.customer_history(crm, updates_rows(spark, changes)).orderBy("customer_id", "version").collect()
    day = lambda t: t and t.day
    assert [(r.customer_id, r.version, r.city, day(r.valid_from), day(r.valid_to), r.is_current) for r in found] == [
        (1, 1, "Oslo", None, 6, False), (1, 2, "Bonn", 6, 8, False), (1, 3, None, 8, None, True), (2, 1, "Rom", 9, None, True)
    ]


def test_a_sale_counts_for_the_city_at_the_end_of_its_day(spark):
    crm = crm_rows(spark, [(1, "Oslo ")])
    changes = [(1, "Bonn", "2024-01-02 23:59:59"), (1, "Rom", "2024-01-04 00:00:00"), (2, "Kiel", "2024-01-03 00:00:00")]
    sold = [(1, "2024-01-01"), (1, "2024-01-02"), (1, "2024-01-03"), (1, "2024-01-04"), (2, "2024-01-02"), (None, "2024-01-02")]
    rows = [(k, c, "1.0", d, "completed", 1, "2024-01-09 00:00:00") for k, (c, d) in enumerate(sold)]
    found = history.revenue_by_city_at_sale(billing_rows(spark, rows), crm, updates_rows(spark, changes)).collect()
    assert {r.city: (r.revenue, r.transactions, r.customers) for r in found} == {
        "Oslo": (1.0, 1, 1), "Bonn": (2.0, 2, 1), "Rom": (1.0, 1, 1), None: (2.0, 2, 1)
    }


def test_cells_that_are_not_the_expected_json_are_set_aside(spark):
    # made-up cells, some of them damaged on purpose
    rows = [
        (1, '{"a": "x\ny", "b": null, "n": 1.50}', '[{"name": " é"}, {"url": "u"}]', "[]"),
        (2, '{"a": "x"', '{"name": "H"}', '["p", "q"]'),
        (3, '{"a": "x"} more', "  ", None),
    ]
    cells = spark.createDataFrame(rows, "product_id long, product_details string, breadcrumbs string, delivery_options string")
    whole = cells.selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in ["amount_of_stars", "product_specifications", "more_offers", "sizes"]])
    found, unread = catalog.catalog_attributes(whole.union(whole))
    assert sorted(tuple(r)[:4] + (r["value"],) for r in found.collect()) == sorted([
        (1, "product_details", 1, "a", "x\ny"), (1, "product_details", 2, "b", None), (1, "product_details", 3, "n", "1.50"),
        (1, "breadcrumbs", 1, " é", None), (1, "breadcrumbs", 2, None, "u"),
        (2, "delivery_options", 1, "p", None), (2, "delivery_options", 2, "q", None),
    ], key=lambda r: (r[0], r[1], r[2]))
    assert {(r.product_id, r.cell) for r in unread.collect()} == {(2, "product_details"), (2, "breadcrumbs"), (3, "product_details")}


def test_rows_with_a_misfit_are_rejected_as_delivered(spark, scratch_dir):
    rows = [
        (1, "2024-01-01", "12.0", "5", ' a,"b"\n '), (1, "2024-02-30", "12.5", " 5", "x"),
        (2, None, None, "1e3", ""), (2, None, None, "NaN", None), (2, None, None, "", None),
    ]
    table = spark.createDataFrame(rows, "store_id long, date string, total_customers string, total_revenue string, note string")
    csv_sink(table, f"{scratch_dir}/csv")
    report = deliveries.load_deliveries(spark, {"analytics": f"{scratch_dir}/csv"}, f"{scratch_dir}/load")
    assert {r.column: tuple(r)[2:] for r in report.collect()} == {
        "store_id": (0, 0, 2, 3), "date": (3, 1, 2, 3), "total_customers": (3, 1, 2, 3), "total_revenue": (0, 3, 2, 3), "note": (2, 0, 2, 3)
    }
    store = LayerStore(f"{scratch_dir}/load")
    loaded = store.read(spark, "typed", "analytics").orderBy("store_id").collect()
    assert [(r.total_customers, r.total_revenue, r.note) for r in loaded] == [(12, 5.0, ' a,"b"\n '), (None, 1000.0, "")]
    rejected = store.read(spark, "rejected", "analytics").collect()
    assert {(r.total_revenue, tuple(r.misfit_columns)) for r in rejected} == {
        (" 5", ("date", "total_customers", "total_revenue")), ("NaN", ("total_revenue",)), ("", ("total_revenue",))
    }


def test_products_meet_once_per_order(spark):
    lines = spark.createDataFrame([("o1", "a"), ("o1", "a"), ("o1", "B"), ("o2", "a"), ("o3", "a"), ("o3", "B"), ("o4", "c")], "order_id string, product_id string")
    assert [tuple(r) for r in sales.products_bought_together(lines).collect()] == [("B", "a", 2, 1.0, 2 / 3, 2 * 4 / 6)]
