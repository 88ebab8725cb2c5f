"""Customers that are probably the same person, though ids and e-mails may differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueledger.functions import PLACEHOLDER_VALUES
from trueledger.operators.linkage import probable_matches

FIELDS = ["name", "email", "city", "signup_date", "phone"]


def probable_same_customers(persons: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of ``persons`` (one row per ``customer_id``) that match with a probability of at least
    ``least``. Values are compared without outer spaces and case; placeholders are no evidence."""
    value = lambda field: F.lower(F.trim(field))
    known = {f: F.when(~value(f).isin([p.lower() for p in PLACEHOLDER_VALUES]), value(f)) for f in FIELDS}
    records = persons.select("customer_id", *[column.alias(f) for f, column in known.items()])
    found = probable_matches(records, "customer_id", "name", ["city", "signup_date"], ["phone", "email"], least)
    return found.withColumnsRenamed({"a": "customer_a", "b": "customer_b"})
