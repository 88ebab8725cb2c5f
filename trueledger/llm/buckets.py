"""Comparing the members of buckets: splitting large buckets, reading whole ones, grouping links.

Candidate searches put rows in buckets and compare the rows of each. A bucket may hold a third
of all rows, so large ones are dealt out as tiles: pairs of chunks that separate tasks compare.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = ["_low", "_high"]


def tiled(entries: DataFrame, keys: list[str], member: str, most: int) -> DataFrame:
    """``entries`` with its chunk, ``own``, and tile numbers ``_low`` and ``_high``; each tile holds
    about ``2 * most`` rows.

    A bucket (a value of ``keys``) of more than ``most`` rows is cut into chunks by the hash of
    ``member``, and each row goes to every tile that joins its chunk with another or itself.
    So any two members of a bucket meet in at least one tile.
    """
    large = entries.groupBy(*keys).count().where(F.col("count") > most)
    chunks = large.select(*keys, F.ceil(F.col("count") / most).cast("int").alias("_chunks"))
    count = F.coalesce("_chunks", F.lit(1))
    return (
        entries.join(chunks, keys, "left")
        .withColumn("own", F.pmod(F.xxhash64(member), count).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), count - 1)))
        .withColumns({"_low": F.least("own", "_other"), "_high": F.greatest("own", "_other")})
        .drop("_chunks", "_other")
    )


def gathered(entries: DataFrame, keys: list[str]) -> DataFrame:
    """``entries`` with the rows of each bucket next to each other in one partition."""
    return entries.repartition(*keys).sortWithinPartitions(*keys)


def whole_buckets(frames: Iterable[pd.DataFrame], keys: list[str], rows: int = 1024) -> Iterator[pd.DataFrame]:
    """Cuts sorted batches anew into frames of whole buckets, ``rows`` rows or a little more each."""
    rest = pd.DataFrame()
    for frame in chain(frames, [None]):
        table = rest if frame is None else pd.concat([rest, frame], ignore_index=True)
        if table.empty:
            continue
        values = table[keys].to_numpy()
        ends = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        begin = 0
        for end in ends.tolist():
            if end - begin >= rows:
                yield table.iloc[begin:end]
                begin = end
        rest = table.iloc[begin:]
    if len(rest):
        yield rest


def linked_groups(near: np.ndarray) -> Iterator[np.ndarray]:
    """Index arrays of the groups of two or more rows that links join; ``near`` is a symmetric
    bit matrix, 8 columns to a byte, lowest bit first."""
    unseen = np.full(near.shape[1], 255, np.uint8)
    for row in np.flatnonzero(near.any(axis=1)).tolist():
        if not unseen[row >> 3] >> (row & 7) & 1:
            continue
        unseen[row >> 3] &= ~np.uint8(1 << (row & 7))
        members, front = [np.array([row])], np.array([row])
        while len(front):
            reached = np.bitwise_or.reduce(near[front], axis=0) & unseen
            unseen &= ~reached
            front = np.flatnonzero(np.unpackbits(reached, bitorder="little"))
            members.append(front)
        yield np.concatenate(members)
