"""Row numbers, ranks and tiles over whole tables and over groups of any size.

A window without ``PARTITION BY`` runs in a single task. For whole-table ranks this module
therefore uses a distributed method instead:

1. sort by the ranking key (a range-partitioned shuffle whose boundaries come from sampling,
   so every task receives a similar share and equal keys stay together);
2. number rows inside each sorted partition with ``monotonically_increasing_id`` (partition
   number in the high bits, position in the low bits) and store that numbering reliably, so
   every later use sees the same partitions;
3. total each partition (one small row per partition), turn the totals into offsets, and add
   the offset of a row's partition to its position.

Ranks with ties are computed on the distinct values with their multiplicities, so a value
held by a third of all rows is one row in the sort, and the ranks are joined back on the value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trueledger.session import cut_lineage

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def sort_key(col: str, descending: bool = False, nulls_last: bool = True) -> Column:
    c = F.col(col)
    if descending:
        return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def ordered_prefix(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Adds ``_index`` (rows before this one), ``_before`` (sum of ``weight`` over rows
    before this one), ``_group_rows`` and ``_group_weight`` (rows and weight of the group) in
    ``order`` within each
    ``partition_by`` group, computed without funnelling any group through one task.
    """
    groups = list(partition_by)
    sorted_df = df.orderBy(*[F.col(g).asc_nulls_last() for g in groups], *order)
    numbered = cut_lineage(sorted_df.withColumn("_mid", F.monotonically_increasing_id()))
    numbered = numbered.withColumns(
        {"_pid": F.shiftright("_mid", _POS_BITS), "_pos": F.col("_mid").bitwiseAND(F.lit(_POS_MASK))}
    )
    w_val = F.col(weight) if weight else F.lit(1)
    # Per (partition, group): how many rows and how much weight it holds.
    parts = numbered.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_pn"), F.sum(w_val).alias("_pw"), F.min("_pos").alias("_p0")
    )
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_pid",
        *groups,
        "_p0",
        F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_pw").over(before), F.lit(0)).alias("_off_w"),
        F.sum("_pn").over(Window.partitionBy(*groups)).alias("_group_rows"),
        F.sum("_pw").over(Window.partitionBy(*groups)).alias("_group_weight"),
    )
    o = offsets.alias("_o")
    if not groups:
        # One row per sorted partition: bounded by the partition count, not by the data.
        o = F.broadcast(o)
    nb = numbered.alias("_nb")
    cond = [F.col("_nb._pid") == F.col("_o._pid")] + [F.col(f"_nb.{g}").eqNullSafe(F.col(f"_o.{g}")) for g in groups]
    joined = nb.join(o, cond, "inner").select("_nb.*", "_o._p0", "_o._off_n", "_o._off_w", "_o._group_rows", "_o._group_weight")
    local_index = F.col("_pos") - F.col("_p0")
    if weight:
        lw = Window.partitionBy("_pid", *groups).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
        local_before = F.coalesce(F.sum(F.col(weight)).over(lw), F.lit(0))
    else:
        local_before = local_index
    return joined.withColumns(
        {"_index": F.col("_off_n") + local_index, "_before": F.col("_off_w") + local_before}
    ).drop("_mid", "_pid", "_pos", "_p0", "_off_n", "_off_w")


def global_rank(
    df: DataFrame,
    col: str,
    descending: bool = True,
    nulls_last: bool = True,
    partition_by: Sequence[str] = (),
    rank_name: str = "rank",
    dense_name: str | None = "dense_rank",
    materialize: bool = True,
) -> DataFrame:
    """``rank`` (with gaps) and ``dense_rank`` of ``col`` over the whole table, or within
    ``partition_by`` groups, as distributed jobs.

    Ranks are computed once per distinct value (with its row count as weight) and joined back
    null-safely on the value; adaptive execution broadcasts the rank table when it is small
    and otherwise sort-merges with skew splitting. With ``materialize`` the input (typically
    an aggregate) is stored once, since it is read twice.
    """
    groups = list(partition_by)
    if materialize:
        # The input is read twice (value counts, then the join back); store it once.
        df = cut_lineage(df)
    counts = df.groupBy(*groups, col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = ordered_prefix(counts, [sort_key(col, descending, nulls_last)], groups, weight="_n")
    ranked = ranked.drop("_group_rows", "_group_weight").select(
        *groups,
        col,
        (F.col("_before") + 1).cast("int").alias(rank_name),
        *([(F.col("_index") + 1).cast("int").alias(dense_name)] if dense_name else []),
    )
    keys = [*groups, col]
    r = ranked.alias("_r")
    d = df.alias("_d")
    cond = [F.col(f"_d.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    extra = [F.col(f"_r.{rank_name}")] + ([F.col(f"_r.{dense_name}")] if dense_name else [])
    return d.join(r, cond, "inner").select(*[F.col(f"_d.{c}") for c in df.columns], *extra)


def global_row_number(
    df: DataFrame, order: Sequence[Column], name: str = "row_number", partition_by: Sequence[str] = ()
) -> DataFrame:
    """1, 2, 3 … over the whole table, or within each ``partition_by`` group, in ``order``;
    ``order`` should be total (no ties).

    Unlike a plain window, a group is not sent whole to one task: the range sort splits a
    group that holds a large share of the rows across many partitions. Only the groups at the
    edges of a partition can go on in another, so only they get offsets: at most two small
    rows per partition, however many groups there are.
    """
    groups = list(partition_by)
    if not groups:
        numbered = ordered_prefix(df, order)
        return numbered.withColumn(name, (F.col("_index") + 1).cast("int")).drop(
            "_index", "_before", "_group_rows", "_group_weight"
        )
    placed = df.orderBy(*[F.col(g).asc_nulls_last() for g in groups], *order)
    placed = cut_lineage(placed.withColumn("_mid", F.monotonically_increasing_id()))
    placed = placed.withColumns({"_pid": F.shiftright("_mid", _POS_BITS), "_group": F.struct(*groups)})
    edges = placed.groupBy("_pid").agg(F.min_by("_group", "_mid").alias("_a"), F.max_by("_group", "_mid").alias("_b"))
    edges = edges.select(F.explode(F.array("_a", "_b")).alias("_edge")).distinct()
    shares = placed.join(F.broadcast(edges), F.col("_group") == F.col("_edge"), "left_semi")
    earlier = Window.partitionBy("_og").orderBy("_op").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        shares.groupBy(F.col("_pid").alias("_op"), F.col("_group").alias("_og"))
        .count()
        .select("_op", "_og", F.sum("count").over(earlier).alias("_offset"))
        .filter(F.col("_offset").isNotNull())
    )
    local = F.row_number().over(Window.partitionBy("_pid", *groups).orderBy("_mid"))
    same = (F.col("_pid") == F.col("_op")) & (F.col("_group") == F.col("_og"))
    joined = placed.withColumn("_local", local).join(F.broadcast(offsets), same, "left")
    return joined.select(*df.columns, (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("int").alias(name))


def global_ntile(
    df: DataFrame, order: Sequence[Column], n: int, name: str = "ntile", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Splits rows of the whole table, or of each ``partition_by`` group, in ``order`` into
    ``n`` tiles as equal as possible, earlier tiles taking the extra rows (the SQL ``NTILE``
    rule), without a single-task window."""
    numbered = ordered_prefix(df, order, partition_by)
    q = F.floor(F.col("_group_rows") / n)
    r = F.col("_group_rows") - q * n
    idx = F.col("_index")
    big = r * (q + 1)
    tile = F.when(idx < big, F.floor(idx / (q + 1)) + 1).otherwise(r + F.floor((idx - big) / q) + 1)
    return numbered.withColumn(name, tile.cast("int")).drop("_index", "_before", "_group_rows", "_group_weight")
