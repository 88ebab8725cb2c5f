"""Sorts, limits and top-k.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps only its own
best ``k`` rows and one final task merges them, so a top-k never sorts the whole table.
Ties at the cut are settled by appending the remaining columns to the ordering, which makes
the result deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tie_breakers(df: DataFrame, order_cols: Sequence[str], tie_cols: Sequence[str] | None) -> list[Column]:
    cols = tie_cols if tie_cols is not None else [c for c in df.columns if c not in order_cols]
    return [F.col(c).asc_nulls_last() for c in cols]


def top_k(df: DataFrame, col: str, k: int, tie_cols: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``col`` (nulls last), ties broken by ``tie_cols``."""
    return df.orderBy(F.col(col).desc_nulls_last(), *_tie_breakers(df, [col], tie_cols)).limit(k)


def bottom_k(df: DataFrame, col: str, k: int, tie_cols: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` rows with the smallest ``col`` (nulls last), ties broken by ``tie_cols``."""
    return df.orderBy(F.col(col).asc_nulls_last(), *_tie_breakers(df, [col], tie_cols)).limit(k)


def preview(df: DataFrame, n: int, order: Sequence[str], tail: bool = False) -> DataFrame:
    """First ``n`` rows by the columns in ``order`` (ascending), or the last ``n`` with ``tail``."""
    keys = [F.col(c).desc_nulls_first() if tail else F.col(c).asc_nulls_last() for c in order]
    return df.orderBy(*keys).limit(n)


def most_frequent(df: DataFrame, col: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of ``col`` with their ``count``, ties by value."""
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(col).asc_nulls_last())
        .limit(k)
    )
