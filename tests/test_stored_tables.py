"""Stored tables that are replaced or merged stay whole, also when a run fails on the way."""

import os
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from trueledger.sources import LayerStore
from trueledger.sources import batches
from trueledger.sources.batches import BatchTable


def test_a_failed_write_leaves_the_previous_table(spark, scratch_dir):
    store, failing = LayerStore(scratch_dir), F.raise_error(F.lit("stop"))
    assert not store.exists(spark, "silver", "t")
    with pytest.raises(Exception, match="stop"):
        store.write(spark.range(3).select(failing.cast("long").alias("id")), "silver", "t")
    assert not store.exists(spark, "silver", "t")
    for size in (3, 5, 2):
        store.write(spark.range(size), "silver", "t")
        with pytest.raises(Exception, match="stop"):
            store.write(spark.range(9).select(F.when(F.col("id") > 7, failing).otherwise(F.col("id")).cast("long").alias("id")), "silver", "t")
        assert store.exists(spark, "silver", "t") and store.read(spark, "silver", "t").count() == size


def rows(spark, *arrivals):
    return spark.createDataFrame([(k, datetime(2024, *t, tzinfo=timezone.utc)) for k, t in enumerate(arrivals)], "id long, at timestamp")


def content(table):
    return Counter(map(tuple, table.read().collect()))


def test_compaction_keeps_every_row_once(spark, scratch_dir, monkeypatch):
    table = BatchTable(spark, scratch_dir, "at")
    table.add(rows(spark, (1, 1), (1, 1), (1, 31, 23, 59), (2, 1)).union(rows(spark, (1, 1))), batch=F.to_date("at"))
    table.add(rows(spark, (2, 3), (3, 1)))
    want = content(table)
    assert sum(want.values()) == 7

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:  # all is merged, but the run ends before it says so
        patched.setattr(batches, "publish", stop)
        with pytest.raises(RuntimeError):
            table.compact()
    assert content(table) == want
    table.compact()
    assert content(table) == want
    table.remove_merged()
    assert content(table) == want and os.listdir(f"{scratch_dir}/arrived") == []
    months = {(r.month.month, r.batches, r.rows) for r in table.summary().collect()}
    assert months == {(1, 2, 4), (2, 2, 2), (3, 1, 1)}


def test_a_second_compaction_touches_only_months_with_new_rows(spark, scratch_dir):
    table = BatchTable(spark, scratch_dir, "at")
    table.add(rows(spark, (1, 1), (2, 1)))
    table.compact()
    first = table._state()
    table.compact()
    assert table._state() == first
    other = BatchTable(spark, scratch_dir, "at")  # another writer, whose files are not removed here
    other.add(rows(spark, (2, 5)))
    want = content(table)
    table.compact()
    table.remove_merged()
    assert content(table) == want and sum(want.values()) == 3
    assert table._state()["months"]["2024-01-01"] == first["months"]["2024-01-01"]
    assert table._state()["months"]["2024-02-01"]["batches"] == 2
    assert len([f for f in os.listdir(f"{scratch_dir}/arrived")]) == 1
