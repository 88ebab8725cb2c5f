"""A table that arrives in many small batches and is merged into one per month, without a break for readers.

Every Spark write into ``arrived`` adds batches: one, or one per folder of a partitioned write. They count
as soon as the write is complete. A compaction merges the batches that wait, and the earlier merged batches of
the months they touch, into one batch per month of arrival. Then it publishes, in one step, a list of
the merged batches that count and of the arrivals they hold. Readers therefore see every row exactly once,
before, during and after it, and a run that stops changes nothing until the next one does its work again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.functions import utc_date
from trueledger.sources.published import complete_folders, publish, published, remove_folder, subfolders


class BatchTable:
    """The batches under ``root``, dated by the timestamp column ``arrival``. One compaction runs at a time."""

    def __init__(self, spark: SparkSession, root: str, arrival: str):
        self.spark, self.root, self.arrival = spark, root.rstrip("/"), arrival
        self._written: set[str] = set()

    @property
    def month(self) -> Column:
        return F.date_format(F.trunc(utc_date(self.arrival), "month"), "yyyy-MM-dd")

    def add(self, rows: DataFrame, batch: Column | None = None) -> None:
        """Appends rows as one batch, or as one per value of ``batch``."""
        name = f"arrived/{uuid.uuid4().hex}"
        if batch is None:
            rows.write.parquet(f"{self.root}/{name}")
        else:
            rows.withColumn("_batch", batch).write.partitionBy("_batch").parquet(f"{self.root}/{name}")
        self._written.add(name)

    def _state(self) -> dict:
        """``months``: the merged batch of each month, and how many batches it holds; ``merged``: arrivals in them."""
        return json.loads(published(self.spark, f"{self.root}/_merged") or '{"months": {}, "merged": []}')

    def _waiting(self, state: dict, arrived: list[str]) -> list[str]:
        """Folders of the arrivals that no merged batch holds."""
        for name in set(arrived) - set(state["merged"]):
            parts = subfolders(self.spark, f"{self.root}/arrived/{name}")
            yield from (f"arrived/{name}/{part}" for part in parts or [""])

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{f}".rstrip("/") for f in folders])

    def read(self) -> DataFrame:
        """All rows, each as often as it arrived."""
        # Arrivals are listed first: what a compaction merges in between is then in the newer state.
        arrived = complete_folders(self.spark, f"{self.root}/arrived")
        state = self._state()
        return self._read([*(m["folder"] for m in state["months"].values()), *self._waiting(state, arrived)])

    def compact(self) -> None:
        """Merges the waiting batches into one per month; months without new rows stay as they are."""
        arrived, state = complete_folders(self.spark, f"{self.root}/arrived"), self._state()
        waiting = sorted(self._waiting(state, arrived))
        if not waiting:
            return
        new = self._read(waiting)
        folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
        counts = new.groupBy(self.month.alias("month")).agg(F.count_distinct(folder).alias("batches")).collect()  # one row a month
        months, target = dict(state["months"]), f"merged/{uuid.uuid4().hex}"
        older = [months[r.month]["folder"] for r in counts if r.month in months]
        rows = self._read([*waiting, *older]).withColumn("_month", self.month)
        # By time of arrival, so that a month is written by as many tasks as its size asks for.
        rows = rows.repartitionByRange("_month", self.arrival).sortWithinPartitions("_month", self.arrival)
        rows.write.partitionBy("_month").parquet(f"{self.root}/{target}")
        for r in counts:
            earlier = months.get(r.month, {"batches": 0})["batches"]
            months[r.month] = {"folder": f"{target}/_month={r.month}", "batches": earlier + r.batches}
        publish(self.spark, f"{self.root}/_merged", json.dumps({"months": months, "merged": arrived}))
        self._written.update(m["folder"] for m in months.values() if m["folder"].startswith(target))

    def remove_merged(self) -> None:
        """Removes batches that a merged one has replaced, as far as this object wrote them.

        Call it once no reader is left that began before the compaction. Batches of other writers no longer
        count either, and stay for their owners to remove.
        """
        state = self._state()
        used = {m["folder"] for m in state["months"].values()}
        merged = {f"arrived/{name}" for name in state["merged"]}
        for name in sorted(self._written):
            if name in merged or (name.startswith("merged/") and name not in used):
                remove_folder(self.spark, f"{self.root}/{name}")
                self._written.discard(name)

    def summary(self) -> DataFrame:
        """Per month of arrival: the batches merged into it, its rows, and its first and last arrival."""
        batches = [(month, m["batches"]) for month, m in self._state()["months"].items()]
        merged = self.spark.createDataFrame(batches, "_month string, batches long")
        rows = self.read().groupBy(self.month.alias("_month")).agg(
            F.count("*").alias("rows"), F.min(self.arrival).alias(f"first_{self.arrival}"), F.max(self.arrival).alias(f"last_{self.arrival}")
        )
        return rows.join(merged, "_month").select(F.to_date("_month").alias("month"), "batches", "rows", f"first_{self.arrival}", f"last_{self.arrival}")
