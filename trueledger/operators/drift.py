"""Drift detection over time: daily volume outliers and shifts in a value's distribution.

Both start from one aggregation pass that reduces the rows to a few figures per day
(:func:`daily_moments`); the windowed and per-period steps then run over a calendar of days
whose length is set by the date range, not by the data volume, and both drifts can share the
same daily figures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trueledger.session import cut_lineage


def daily_moments(df: DataFrame, date_col: str, value_col: str | None = None) -> DataFrame:
    """One pass over the rows: per non-null date, ``row_count`` and, for ``value_col``,
    ``n_values`` (non-null values), ``mean_value`` and ``m2_value`` (sum of squared
    deviations from the day's mean). Everything downstream works on these few rows per day;
    days combine exactly into periods with the parallel-variance rule."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if value_col is not None:
        v = F.col(value_col).cast("double")
        aggs += [
            F.count(v).alias("n_values"),
            F.avg(v).alias("mean_value"),
            (F.var_pop(v) * F.count(v)).alias("m2_value"),
        ]
    # A few rows per day, read several times downstream: stored once so the rows are scanned once.
    return cut_lineage(df.filter(F.col(date_col).isNotNull()).groupBy(F.col(date_col).alias("date")).agg(*aggs))


def fill_calendar(
    daily: DataFrame, value_cols: Sequence[str], partition_by: Sequence[str] = (), date_col: str = "date"
) -> DataFrame:
    """Per ``partition_by`` group, one row for every day from the group's first to its last
    day in ``daily``, with ``value_cols`` taken from ``daily`` and 0 on days it lacks.

    ``daily`` holds at most one row per group and day. Rows with a null group key or date
    are left out. The calendar grows with groups × days, not with the rows behind ``daily``.
    """
    groups = list(partition_by)
    keyed = daily.filter(F.col(date_col).isNotNull())
    for g in groups:
        keyed = keyed.filter(F.col(g).isNotNull())
    bounds = keyed.groupBy(*groups).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    calendar = bounds.filter(F.col("_lo").isNotNull()).select(
        *groups, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(date_col)
    )
    joined = calendar.join(keyed.select(*groups, date_col, *value_cols), [*groups, date_col], "left")
    return joined.select(*groups, date_col, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in value_cols])


def rolling_zscore(
    df: DataFrame,
    value_col: str,
    partition_by: Sequence[str] = (),
    date_col: str = "date",
    window: int = 30,
    z_threshold: float = 3.0,
    flag: str = "is_drift",
) -> DataFrame:
    """Scores each row of a gap-free daily series against the ``window`` rows before it in
    its ``partition_by`` group: ``window_mean``, ``window_std`` (sample), ``z = (value − mean)
    / std`` (null when the deviation is 0) and ``flag`` when ``|z| > z_threshold`` or, with a
    zero deviation, when the value differs from the mean. Rows without a full window are not
    returned.

    The window is partitioned by group and ordered by day, so a task holds one group's days;
    the series has one row per day, however many rows were aggregated into each day.
    """
    groups = list(partition_by)
    w = Window.partitionBy(*groups).orderBy(date_col).rowsBetween(-window, -1)
    scored = df.select(
        *groups,
        date_col,
        value_col,
        F.avg(value_col).over(w).alias("window_mean"),
        F.stddev_samp(value_col).over(w).alias("window_std"),
        F.count(F.lit(1)).over(w).alias("_n"),
    ).filter(F.col("_n") == window)
    v = F.col(value_col)
    z = F.when(F.col("window_std") != 0, (v - F.col("window_mean")) / F.col("window_std"))
    return scored.select(
        *groups,
        date_col,
        value_col,
        "window_mean",
        "window_std",
        z.alias("z"),
        F.when(F.col("window_std") == 0, v != F.col("window_mean")).otherwise(F.abs(z) > z_threshold).alias(flag),
    )


def daily_counts_on_calendar(daily: DataFrame) -> DataFrame:
    """Rows per day on a gap-free calendar from the first to the last day of ``daily``
    (``date, row_count``); a day without rows counts 0."""
    filled = fill_calendar(daily.select("date", "row_count"), ["row_count"])
    return filled.withColumn("row_count", F.col("row_count").cast("long"))


def volume_drift(df: DataFrame, date_col: str, window: int = 30, z_threshold: float = 3.0) -> DataFrame:
    """Scores each day with ``window`` earlier calendar days against their counts; see
    :func:`volume_drift_from_daily`."""
    return volume_drift_from_daily(daily_moments(df, date_col), window, z_threshold)


def volume_drift_from_daily(daily: DataFrame, window: int = 30, z_threshold: float = 3.0) -> DataFrame:
    """``z = (count − mean) / std`` over the previous ``window`` days (the day itself
    excluded), null when the sample deviation is 0; ``is_drift`` when ``|z| > z_threshold``
    or, with a zero deviation, when the count differs from the mean. Days without a full
    window are not returned.
    """
    # The calendar spans the data's date range (days, not rows), so one ordered window is small.
    return rolling_zscore(daily_counts_on_calendar(daily), "row_count", window=window, z_threshold=z_threshold)


def _shift_pct(new: Column, old: Column) -> Column:
    return F.try_divide(F.abs(new - old), F.abs(old)) * 100


def distribution_drift(
    df: DataFrame,
    date_col: str,
    value_col: str,
    days: int = 90,
    mean_pct: float = 15.0,
    std_pct: float = 25.0,
) -> DataFrame:
    """Shifts in the mean or spread of ``value_col`` between periods of ``days`` days; see
    :func:`distribution_drift_from_daily`. Rows without a value are ignored."""
    rows = df.filter(F.col(value_col).isNotNull())
    return distribution_drift_from_daily(daily_moments(rows, date_col, value_col), days, mean_pct, std_pct)


def distribution_drift_from_daily(
    daily: DataFrame, days: int = 90, mean_pct: float = 15.0, std_pct: float = 25.0
) -> DataFrame:
    """Compares the mean and sample deviation between consecutive periods of ``days`` days
    counted back from the latest day with values (period 0 is the newest).

    ``daily`` holds per-day ``n_values, mean_value, m2_value``. The oldest period is dropped
    when it covers fewer than ``days`` days of the data's span. One row per period that has
    an older neighbour: ``period, period_start, period_end, row_count, mean_amount,
    std_amount, mean_shift_pct, std_shift_pct, is_drift``.
    """
    valued = daily.filter(F.col("n_values") > 0).select("date", "n_values", "mean_value", "m2_value")
    # Scalar subqueries over the same daily rows; Spark merges them into one.
    bounds = {"_last": valued.agg(F.max("date")).scalar(), "_first": valued.agg(F.min("date")).scalar()}
    tagged = valued.withColumns(bounds).withColumn("period", F.floor(F.datediff("_last", "date") / days).cast("int"))
    # Parallel-variance rule: period M2 = Σ day M2 + Σ n_day·mean_day² − n·mean², one pass.
    stats = (
        tagged.groupBy("period", "_last", "_first")
        .agg(
            F.sum("n_values").alias("row_count"),
            F.sum(F.col("n_values") * F.col("mean_value")).alias("_s1"),
            F.sum(F.col("n_values") * F.col("mean_value") * F.col("mean_value")).alias("_s2"),
            F.sum("m2_value").alias("_m2w"),
        )
        .withColumn("mean_amount", F.col("_s1") / F.col("row_count"))
        .withColumn("_m2", F.greatest(F.col("_m2w") + F.col("_s2") - F.col("row_count") * F.pow("mean_amount", 2), F.lit(0.0)))
        .withColumn("std_amount", F.when(F.col("row_count") > 1, F.sqrt(F.col("_m2") / (F.col("row_count") - 1))))
    )
    oldest = F.floor(F.datediff("_last", "_first") / days).cast("int")
    covered = F.datediff(F.date_sub("_last", F.col("period") * days), "_first") + 1
    kept = stats.filter((F.col("period") < oldest) | (covered >= days))
    # A handful of periods (the date span over ``days``): one ordered window is small.
    older = Window.orderBy(F.col("period").desc())
    paired = kept.select(
        "*",
        F.lag("period").over(older).alias("_old_period"),
        F.lag("mean_amount").over(older).alias("_old_mean"),
        F.lag("std_amount").over(older).alias("_old_std"),
    ).filter(F.col("_old_period") == F.col("period") + 1)
    mean_shift = _shift_pct(F.col("mean_amount"), F.col("_old_mean"))
    std_shift = _shift_pct(F.col("std_amount"), F.col("_old_std"))
    return paired.select(
        "period",
        F.date_sub("_last", F.col("period") * days + (days - 1)).alias("period_start"),
        F.date_sub("_last", F.col("period") * days).alias("period_end"),
        "row_count",
        "mean_amount",
        "std_amount",
        mean_shift.alias("mean_shift_pct"),
        std_shift.alias("std_shift_pct"),
        (F.coalesce(mean_shift > mean_pct, F.lit(False)) | F.coalesce(std_shift > std_pct, F.lit(False))).alias(
            "is_drift"
        ),
    )
