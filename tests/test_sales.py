import pytest
from conftest import assert_matches_sql, assert_same_rows, rows_of_spark, rows_of_sql

from trueledger.plans import sales

CASES = [
    "above_average_customers",
    "sales_vs_average",
    "top_product_per_category",
    "customer_sales_summary",
    "largest_order_per_customer",
    "rank_lines_per_customer",
    "rank_customers",
    "rank_customers_by_region",
    "customer_leaderboard",
    "top_customers",
    "bottom_customers",
    "single_order_customers",
    "above_average_margin",
    "monthly_sales_trend",
    "category_kpis",
    "region_category_pivot",
    "region_category_filter",
    "sales_subtotals",
    "sales_totals",
    "order_enrichment",
    "retail_duplicate_lines",
    "retail_preview",
    "most_frequent_products",
    "null_profile",
]


@pytest.mark.parametrize("name", CASES)
def test_sales_query_matches_sql(spark, sf001, name):
    df = getattr(sales, f"{name}_query")(spark, sf001)
    assert_matches_sql(df, sf001, getattr(sales, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["sales_normalize", "retail_staging_load"])
def test_stored_sales_tables_match_sql(spark, sf001, scratch_dir, name):
    df = getattr(sales, f"{name}_query")(spark, sf001, root=scratch_dir)
    assert_matches_sql(df, sf001, getattr(sales, f"{name.upper()}_SQL"))


def test_ordered_reports_keep_their_order(spark, sf001):
    df = sales.customer_leaderboard_query(spark, sf001)
    assert_same_rows(rows_of_spark(df), rows_of_sql(sf001, sales.CUSTOMER_LEADERBOARD_SQL), ordered=False)
    ranks = [r.sales_rank for r in df.collect()]
    assert ranks == sorted(ranks)


def test_subtotals_add_up_and_keep_nulls_apart(spark, data_root):
    """On data with null regions, every level adds up to the grand total."""
    df = sales.sales_subtotals_query(spark, f"{data_root}/odd")
    assert_matches_sql(df, f"{data_root}/odd", sales.SALES_SUBTOTALS_SQL)
    levels = {}
    for r in df.collect():
        level = (r.all_regions, r.all_categories, r.all_segments)
        before = levels.get(level, (0, 0, 0))
        levels[level] = tuple(a + b for a, b in zip(before, (r.total_sales or 0, r.total_profit or 0, r.lines)))
    assert len(levels) == 8 and len(set(levels.values())) == 1


@pytest.mark.parametrize("name", ["top_product_per_category", "rank_customers", "rank_customers_by_region", "sales_subtotals"])
def test_money_totals_have_two_decimals(spark, sf0001, name):
    assert dict(getattr(sales, f"{name}_query")(spark, sf0001).dtypes)["total_sales"] == "decimal(20,2)"
