"""Profiling operators: missing values, summary statistics and table shape.

Each profile is one aggregation pass over the table followed by an unpivot of its one row,
so its cost is one scan however many columns are profiled. Exact quartiles are computed as a
distributed sort over the distinct values (see :func:`exact_quantiles`) rather than by
buffering every value of a column in one aggregation buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from trueledger.operators.windows import ordered_prefix


def null_profile(df: DataFrame, places: int = 2) -> DataFrame:
    """One row per column: ``column_name``, ``null_count`` and ``null_pct`` of all rows.

    Only SQL nulls count; an empty or blank string is a value.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)]
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"), F.col("_rows").alias("_rows"))
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*structs))).select(
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        F.round(F.try_divide(F.col("null_count") * 100.0, F.col("_rows")), places).alias("null_pct"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: ``position``, ``column_name``, ``data_type``,
    ``non_null`` and ``total_rows``."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(c)).alias(f"non_null_{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"non_null_{i}").alias("non_null"),
            F.col("_rows").alias("total_rows"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*structs)))


def exact_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float], label: str = "stat") -> DataFrame:
    """Exact linearly interpolated quantiles (the value at position ``q × (n − 1)`` of the
    sorted non-null values) of several columns, as a long table ``column, q, value``.

    The columns are stacked, reduced to distinct values with their counts, and numbered by a
    distributed sort; each requested position is then located by a range test against a
    broadcast table of at most ``2 × len(qs) × len(cols)`` positions.
    """
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols]))
    ).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    numbered = ordered_prefix(counts, [F.col("value").asc()], partition_by=["column"], weight="_n")
    totals = numbered.select("column", F.col("_group_weight").alias("_total")).distinct()
    pos = totals.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs]))).withColumn(
        "_pos", F.col("q") * (F.col("_total") - 1)
    )
    pos = pos.select(
        "column", "q", "_pos",
        F.inline(F.array(
            F.struct(F.lit("lo").alias("_side"), F.floor("_pos").alias("_k")),
            F.struct(F.lit("hi").alias("_side"), F.ceil("_pos").alias("_k")),
        )),
    )
    hits = numbered.alias("v").join(
        F.broadcast(pos.alias("p")),
        (F.col("v.column") == F.col("p.column"))
        & (F.col("v._before") <= F.col("p._k"))
        & (F.col("p._k") < F.col("v._before") + F.col("v._n")),
        "inner",
    ).select(F.col("p.column").alias("column"), "p.q", "p._pos", "p._side", F.col("v.value").alias("value"))
    paired = hits.groupBy("column", "q", "_pos").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("value"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("value"))).alias("_hi"),
    )
    return paired.select(
        "column", "q",
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("_pos") - F.floor("_pos"))).alias("value"),
    )


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``count, mean, std, min, 25%, 50%, 75%, max`` per column, one row per statistic.

    ``std`` is the sample standard deviation; quartiles interpolate linearly; NaN and null
    are skipped; a column without values gives nulls (count 0).
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    cols = list(cols)
    base = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    clean = {c: F.when(~F.isnan(c), F.col(c)) for c in cols}
    base = base.withColumns(clean)
    moments = base.agg(
        *[
            agg.alias(f"{name}|{c}")
            for c in cols
            for name, agg in [
                ("count", F.count(c).cast("double")),
                ("mean", F.avg(c)),
                ("std", F.stddev_samp(c)),
                ("min", F.min(c)),
                ("max", F.max(c)),
            ]
        ]
    )
    names = ["count", "mean", "std", "min", "max"]
    stat_rows = moments.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("stat"), *[F.col(f"`{name}|{c}`").alias(c) for c in cols])
                    for name in names
                ]
            )
        )
    )
    quartiles = exact_quantiles(base, cols, [0.25, 0.5, 0.75])
    labels = F.create_map(F.lit(0.25), F.lit("25%"), F.lit(0.5), F.lit("50%"), F.lit(0.75), F.lit("75%"))
    qwide = (
        quartiles.withColumn("stat", labels[F.col("q")])
        .groupBy("stat")
        .pivot("column", cols)
        .agg(F.first("value"))
    )
    spark = df.sparkSession
    all_q = spark.createDataFrame([("25%",), ("50%",), ("75%",)], "stat string")
    qwide = all_q.join(qwide, "stat", "left").select("stat", *[F.col(c).cast("double").alias(c) for c in cols])
    order = {"count": 0, "mean": 1, "std": 2, "min": 3, "25%": 4, "50%": 5, "75%": 6, "max": 7}
    out = stat_rows.unionByName(qwide)
    rank = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return out.orderBy(rank[F.col("stat")])
