"""Finding the types of text columns in one pass over the data.

Every value is tested against all types, and each type keeps the number of its misfits and the smallest
of them. Such figures merge in any order, so the result does not depend on how rows are split into
files and tasks, and no second pass or sample is needed.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trueledger.functions import parse_iso_date

#: Types from narrow to wide. Every value is a string.
TYPES = ["int", "bigint", "double", "date", "timestamp", "boolean", "string"]

# All patterns span the whole text, so that outer spaces and line ends fit none of them.
_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_TIME_OF_DAY = r"\A([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?Z?)?\z"


def parse_strictly(c: Column, type_name: str) -> Column:
    """Text to one of ``TYPES``; null unless the whole text is such a value.

    Integers are an optional sign and digits. Times are a date, alone or followed by ``T`` or a space and a
    time of day, and count as UTC.
    """
    if type_name == "string":
        return c
    if type_name in ("int", "bigint"):
        return F.when(c.rlike(_INTEGER), c.try_cast(type_name))
    if type_name == "timestamp":
        day, time = F.substring(c, 1, 10), F.substring(c, 11, 64)
        clock = F.when(time == "", "T00:00:00").otherwise(F.rtrim(time, F.lit("Z")))
        known = time.rlike(_TIME_OF_DAY) & parse_iso_date(day).isNotNull()
        return F.when(known, F.concat(day, clock, F.lit("Z")).try_cast("timestamp"))
    if type_name == "boolean":
        return F.when(F.lower(c).isin("true", "false"), F.lower(c) == "true")
    if type_name == "date":
        return F.when(F.length(c) == 10, parse_iso_date(c))
    number = c.try_cast("double")
    return F.when(c.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def infer_types(texts: DataFrame) -> DataFrame:
    """Per column and type: ``misfits``, the ``smallest_misfit`` in code-point order, and whether the type
    is ``inferred``, the narrowest without misfits. Nulls fit every type; a column without values is a string."""
    cells = F.array(*[F.struct(F.lit(k).alias("_n"), F.col(f"`{c}`").alias("text")) for k, c in enumerate(texts.columns)])
    judged = texts.select(F.explode(cells).alias("_c")).select("_c.*").where(F.col("text").isNotNull())
    # One bit per type that the value does not fit: at most 64 groups per column leave a task.
    misfit = [F.when(parse_strictly(F.col("text"), t).isNull(), 1 << k).otherwise(0) for k, t in enumerate(TYPES[:-1])]
    groups = judged.groupBy("_n", reduce(add, misfit).alias("_bits")).agg(F.count("*").alias("_rows"), F.min("text").alias("_text"))

    every = [(n, c, k, t) for n, c in enumerate(texts.columns) for k, t in enumerate(TYPES)]
    asked = texts.sparkSession.createDataFrame(every, "_n int, column string, _k int, type string")
    wrong = F.expr("_bits & shiftleft(1, _k)") != 0
    figures = asked.join(groups, "_n", "left").groupBy("_n", "column", "_k", "type").agg(
        F.coalesce(F.sum(F.when(wrong, F.col("_rows"))), F.lit(0)).alias("misfits"),
        F.min(F.when(wrong, F.col("_text"))).alias("smallest_misfit"),
        F.count("_rows").alias("_groups"),
    )
    first = F.min(F.when(F.col("misfits") == 0, F.col("_k"))).over(Window.partitionBy("_n"))
    found = F.when(F.col("_groups") == 0, len(TYPES) - 1).otherwise(first)
    return figures.select("column", "type", "misfits", "smallest_misfit", (F.col("_k") == found).alias("inferred"))
