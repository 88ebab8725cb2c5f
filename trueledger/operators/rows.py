"""Row-level operators: projection, filtering, renaming, derived columns, null handling."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns; a name that is absent is ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Adds or replaces computed columns in one projection."""
    return df.withColumns(dict(exprs))


def add_constant(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Adds a literal column."""
    return df.withColumn(name, F.lit(value))


def drop_null_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drops rows with a null (or NaN) in any column of ``subset`` (all columns by default)."""
    return df.na.drop(how="any", subset=subset)


def fill_nulls(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replaces nulls column by column, keeping each column's type."""
    exprs = {}
    for name, value in values.items():
        dtype = df.schema[name].dataType
        exprs[name] = F.coalesce(F.col(name), F.lit(value).cast(dtype))
    return df.withColumns(exprs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Adds every column of ``schema`` missing from ``df`` as typed nulls; keeps the rest.

    A column that differs from one of ``schema`` in case only is that column under another
    spelling: it gets the name of ``schema`` and keeps its values.
    """
    names = {f.name.lower(): f.name for f in schema.fields if f.name not in df.columns}
    df = df.withColumnsRenamed({c: names[c.lower()] for c in df.columns if c.lower() in names})
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
    return df.withColumns(missing) if missing else df
