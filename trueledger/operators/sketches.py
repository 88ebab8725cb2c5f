"""Approximate aggregates with bounded memory per group.

- distinct counts: HyperLogLog++ (``approx_count_distinct``), a fixed number of registers
  per group whatever the cardinality;
- quantiles: the Greenwald-Khanna summary behind ``percentile_approx``;
- heavy hitters: Spark's frequent-items summary (Karp, Schenker and Papadimitriou), which
  keeps at most ``1 / support`` counters per task and never misses an item above the
  support; the candidates (a list of at most ``1 / support`` values, so a bounded broadcast)
  are then counted exactly in a second pass;
- distances between distributions: KLL quantile sketches, which can be stored and merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, rsd: float = 0.02, name: str = "approx_distinct") -> DataFrame:
    """Estimated number of distinct non-null ``col`` values per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias(name))


def approx_quantiles_by(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    qs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of ``col`` per group; the rank error is at most ``n / accuracy``."""
    arr = F.percentile_approx(F.col(col), list(qs), accuracy).alias("_q")
    out = df.filter(F.col(col).isNotNull()).groupBy(*keys).agg(arr)
    return out.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, min_share: float, support: float | None = None, name: str = "est_rows") -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of all rows, with their row counts.

    Nulls are ignored for membership but count in the total. ``support`` (default
    ``min_share / 2``) sets the summary size.
    """
    support = support if support is not None else min_share / 2
    candidates = (
        df.select(col)
        .filter(F.col(col).isNotNull())
        .stat.freqItems([col], support)
        .select(F.explode(f"{col}_freqItems").alias(col))
        .distinct()
    )
    total = df.agg(F.count(F.lit(1))).scalar()
    counted = (
        df.select(col)
        .join(F.broadcast(candidates), col, "left_semi")
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
    )
    return counted.filter(F.col(name) >= total * F.lit(min_share)).select(col, name)


def largest_share_difference(sketch: str, other: str, places: int = 250) -> Column:
    """Largest difference between two KLL sketches' shares of values up to any value: 0 for equal
    distributions, 1 for separate ones. Each sketch is read at ``places`` evenly spaced quantiles,
    which is off by at most half a place."""
    ranks = F.lit([(i + 0.5) / places for i in range(places)])
    values, others = (F.kll_sketch_get_quantile_double(s, ranks) for s in (sketch, other))
    upto = lambda own, value: F.size(F.filter(own, lambda x: x <= value))
    apart = lambda own: F.transform(F.concat(own["a"], own["b"]), lambda v: F.abs(upto(own["a"], v) - upto(own["b"], v)))
    # bound to a variable, so that the quantiles are taken from the sketches once
    return F.array_max(F.flatten(F.transform(F.array(F.struct(values.alias("a"), others.alias("b"))), apart))) / places
