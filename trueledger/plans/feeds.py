"""The three operational feeds (CRM, billing, analytics): contracts, readers and cleaners.

A cleaner keeps every row and every column; it only types and nulls values. Bad values
become null rather than failing the job, so they are counted by the completeness checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from trueledger.functions import (
    PLACEHOLDER_VALUES,
    nullify_placeholders,
    parse_double,
    parse_int_via_double,
    parse_iso_date,
)
from trueledger.sources import read_table

# Stored table name of each feed in a data folder.
FEED_TABLES = {"crm": "crm_accounts", "billing": "billing_txns", "analytics": "analytics_daily"}

# Column names each feed agreed to deliver (the contract the drift check compares against).
EXPECTED_COLUMNS = {
    "crm": ["customer_id", "name", "email", "signup_date", "city"],
    "billing": ["transaction_id", "customer_id", "amount", "transaction_date", "status"],
    "analytics": ["date", "total_customers", "total_revenue", "avg_transaction"],
}

# Delivered types of the contract columns, used to add a missing column as typed nulls.
DELIVERED_SCHEMAS = {
    "crm": StructType(
        [
            StructField("customer_id", LongType()),
            StructField("name", StringType()),
            StructField("email", StringType()),
            StructField("signup_date", StringType()),
            StructField("city", StringType()),
        ]
    ),
    "billing": StructType(
        [
            StructField("transaction_id", LongType()),
            StructField("customer_id", LongType()),
            StructField("amount", StringType()),
            StructField("transaction_date", StringType()),
            StructField("status", StringType()),
        ]
    ),
    "analytics": StructType(
        [
            StructField("date", StringType()),
            StructField("total_customers", StringType()),
            StructField("total_revenue", StringType()),
            StructField("avg_transaction", StringType()),
        ]
    ),
}

BILLING_COLUMNS = ["transaction_id", "customer_id", "amount", "transaction_date", "status", "store_id", "received_at"]


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The delivered table of ``feed`` ('crm', 'billing' or 'analytics') in ``data_dir``."""
    return read_table(spark, data_dir, FEED_TABLES[feed])


def clean_crm(df: DataFrame) -> DataFrame:
    """``signup_date`` to a date (``yyyy-MM-dd``, else null); exact placeholders in ``city``
    and ``email`` to null (``unknown`` and `` N/A`` are kept)."""
    return df.withColumns(
        {
            "signup_date": parse_iso_date("signup_date"),
            "city": nullify_placeholders("city", PLACEHOLDER_VALUES),
            "email": nullify_placeholders("email", PLACEHOLDER_VALUES),
        }
    )


def clean_billing(df: DataFrame) -> DataFrame:
    """``amount`` to double and ``transaction_date`` to a date; ``status`` untouched, so only
    exactly ``completed`` counts as completed downstream."""
    return df.withColumns(
        {"amount": parse_double("amount"), "transaction_date": parse_iso_date("transaction_date")}
    )


def clean_analytics(df: DataFrame) -> DataFrame:
    """``date`` to a date, ``total_customers`` to int through double (``'12.0'`` gives 12),
    revenue and average to double (``'n/a'`` gives null)."""
    return df.withColumns(
        {
            "date": parse_iso_date("date"),
            "total_customers": parse_int_via_double("total_customers"),
            "total_revenue": parse_double("total_revenue"),
            "avg_transaction": parse_double("avg_transaction"),
        }
    )


CLEANERS = {"crm": clean_crm, "billing": clean_billing, "analytics": clean_analytics}


def money_sum(c: str) -> F.Column:
    """Sum of a double money column, accumulated exactly as decimal and returned as double,
    so the result does not depend on the order in which partitions are combined. Amounts of
    10^15 or more, which could overflow the decimal sum, are added as doubles."""
    fits = F.abs(c) < 1e15
    exact = F.sum(F.when(fits, F.col(c)).cast("decimal(38,6)")).cast("double")
    huge = F.sum(F.when(~fits, F.col(c)))
    return F.when(huge.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + huge)
