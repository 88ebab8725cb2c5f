"""Loading the operational feeds from CSV deliveries into typed tables.

The types are either declared or found from the values. With declared types, a row in which any value does not fit its declared type is rejected whole. It is kept with the
values as delivered and the names of the misfit columns, so that nothing is lost or guessed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.functions import parse_exactly
from trueledger.operators.types import infer_types, parse_strictly
from trueledger.session import run_concurrently
from trueledger.sources import LayerStore, csv_scan_quoted

# Declared types of the delivered columns; a column that is not listed stays text.
DECLARED_TYPES = {
    "crm": {"customer_id": "bigint", "signup_date": "date"},
    "billing": {
        "transaction_id": "bigint", "customer_id": "bigint", "amount": "double", "transaction_date": "date",
        "store_id": "bigint", "received_at": "timestamp",
    },
    "analytics": {
        "store_id": "bigint", "date": "date", "total_customers": "int", "total_revenue": "double", "avg_transaction": "double",
    },
}


def split_misfits(delivered: DataFrame, types: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """The typed rows, and the rejected rows as delivered with their ``misfit_columns``."""
    typed = {c: parse_exactly(c, types.get(c, "string")) for c in delivered.columns}
    misfits = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & typed[c].isNull(), F.lit(c)) for c in types if c in typed]))
    loaded = delivered.filter(F.size(misfits) == 0).select(*[typed[c].alias(c) for c in delivered.columns])
    return loaded, delivered.withColumn("misfit_columns", misfits).filter(F.size("misfit_columns") > 0)


def load_report(dataset: str, loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per delivered column, how many rows have a null or a misfit, beside the feed's totals."""

    def figures(rows: DataFrame, is_loaded: bool) -> DataFrame:
        misfit = lambda c: F.lit(False) if is_loaded else F.array_contains("misfit_columns", c)
        one = rows.agg(
            F.count("*").alias("_rows"),
            *[F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.count_if(misfit(c)).alias("misfits")).alias(c) for c in loaded.columns],
        )
        none = F.lit(0).cast("long")
        totals = [F.col("_rows") if is_loaded else none, none if is_loaded else F.col("_rows")]
        return one.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"{c}.nulls"), F.col(f"{c}.misfits"), totals[0].alias("rows_loaded"), totals[1].alias("rows_rejected"))
            for c in loaded.columns
        ])))

    both = figures(loaded, True).unionByName(figures(rejected, False))
    sums = [F.sum(c).alias(c) for c in ["nulls", "misfits", "rows_loaded", "rows_rejected"]]
    return both.groupBy(F.lit(dataset).alias("dataset"), "column").agg(*sums)


def load_deliveries(spark: SparkSession, deliveries: Mapping[str, str], root: str) -> DataFrame:
    """Loads the CSV delivery of each feed (feed name to path) into ``root``, replacing the
    previous tables, and reports nulls and misfits per column from what was stored."""
    store = LayerStore(root)

    def load(feed: str, path: str) -> DataFrame:
        loaded, rejected = split_misfits(csv_scan_quoted(spark, path), DECLARED_TYPES[feed])
        store.write(loaded, "typed", feed)
        store.write(rejected, "rejected", feed)
        return load_report(feed, store.read(spark, "typed", feed), store.read(spark, "rejected", feed))

    reports = run_concurrently([lambda f=f, p=p: load(f, p) for f, p in deliveries.items()])
    return reduce(DataFrame.unionByName, reports)


def load_with_inferred_types(spark: SparkSession, deliveries: Mapping[str, str], root: str) -> DataFrame:
    """Finds the narrowest type that fits every value of each column of the CSV deliveries (feed name to
    path), and loads each feed with these types into ``root``, replacing the previous tables.

    Returns, per feed, column and type, how many values don't fit and the smallest of them.
    """
    store = LayerStore(root)

    def load(feed: str, path: str) -> DataFrame:
        delivered = csv_scan_quoted(spark, path)
        store.write(infer_types(delivered), "types", feed)
        found = store.read(spark, "types", feed)
        types = {r.column: r.type for r in found.where("inferred").collect()}  # one row per column
        store.write(delivered.select(*[parse_strictly(F.col(c), types[c]).alias(c) for c in delivered.columns]), "inferred", feed)
        return found.select(F.lit(feed).alias("dataset"), "*")

    reports = run_concurrently([lambda f=f, p=p: load(f, p) for f, p in deliveries.items()])
    return reduce(DataFrame.unionByName, reports)
