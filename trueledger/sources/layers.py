"""Layered table storage: raw → bronze → silver → gold, plus findings and snapshots.

Each dataset of a layer is a folder under a caller-supplied root that has room for two versions.
A write replaces a table whole: it fills the place that is not in use and then, in one step, names it
as the current one. Until then, and after a write that fails, readers get the previous table.
Who still reads that table has until the second write after it. One job writes a table at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trueledger.sources.published import publish, published

#: The file that names the current version of a table.
CURRENT = "_current"


@dataclass(frozen=True)
class LayerStore:
    """Paths and I/O for the layered tables under ``root``."""

    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> str:
        """Replaces the table ``layer/name`` with ``df`` and returns where it is stored."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        folder = self.path(layer, name)
        version = "b" if published(df.sparkSession, f"{folder}/{CURRENT}") == "a" else "a"
        writer.parquet(f"{folder}/{version}")
        publish(df.sparkSession, f"{folder}/{CURRENT}", version)
        return f"{folder}/{version}"

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        folder = self.path(layer, name)
        version = published(spark, f"{folder}/{CURRENT}")
        if version is None:
            raise FileNotFoundError(f"no table has been written to {folder}")
        return spark.read.parquet(f"{folder}/{version}")

    def exists(self, spark: SparkSession, layer: str, name: str) -> bool:
        """True once the table has been written completely."""
        return published(spark, f"{self.path(layer, name)}/{CURRENT}") is not None
