"""Near-duplicate vectors of equal labels by cross-polytope hashing.

A vector is rotated at random (three rounds of sign flips and fast Hadamard transforms) and
hashed to the nearest corner of the cross-polytope: its largest component, with the sign. Each of
several tables joins one or more such hashes to a bucket. A vector is also put in the buckets of
its next best corners (multiprobe), so few tables suffice. Pairs that meet in a bucket are
verified by the cosine of the original vectors.

Equal vectors are one class with a weight, so copies are not compared with each other. Pairs are
counted where they meet first, and only counts and links to a hub leave a bucket, never all its
pairs.

Vectors that are null, zero or hold a component that is null or not finite, and rows without an id
or a label, link with nothing and stay. Vectors of different lengths link with nothing either.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.llm.buckets import TILE, gathered, linked_groups, tiled, whole_buckets
from trueledger.llm.vectors import usable
from trueledger.operators.graph import connected_components
from trueledger.session import cut_lineage
from trueledger.sources import read_table

PROBES = 3
#: A bucket with more vectors is compared by several tasks.
BUCKET_ROWS = 1024


def rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random rotation of each row: sign flips and a fast Hadamard transform, three times."""
    for flips in signs:
        x = x * flips
        half = 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
            half *= 2
    return x


def tables_for(hashes: int) -> int:
    """Tables that let over 99.9 % of the pairs with a cosine of 0.93 meet."""
    return 3 << hashes - 1


def bucket_codes(vectors: np.ndarray, hashes: int, seed: int = 0) -> np.ndarray:
    """``PROBES`` buckets per table for each row; ``hashes`` corners make up a bucket."""
    tables = tables_for(hashes)
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    draw, rows = np.random.default_rng(seed), np.arange(len(vectors))
    codes = np.zeros((len(vectors), tables, PROBES), np.int64)
    for table in range(tables):
        changes, losses = [], []
        for place in range(hashes):
            y = rotated(padded, draw.choice([-1.0, 1.0], size=(3, size)))
            order = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :PROBES]
            scores = np.abs(np.take_along_axis(y, order, 1))
            corners = (2 * order + (np.take_along_axis(y, order, 1) < 0)) * (2 * size) ** place
            codes[:, table] += corners[:, :1]
            changes.append(corners[:, 1:] - corners[:, :1])
            losses.append(scores[:, :1] - scores[:, 1:])
        # the cheapest single changes of a corner give the further buckets
        best = np.argsort(np.concatenate(losses, axis=1), axis=1, kind="stable")[:, : PROBES - 1]
        codes[:, table, 1:] += np.concatenate(changes, axis=1)[rows[:, None], best]
    return codes


def compared(block: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of a block of whole buckets: ``node``, its ``links`` counted here, and its ``hub``."""
    vectors = np.stack(block["vector"]).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    bucket = block.groupby(["label", "size", "table", "code", *TILE]).ngroup().to_numpy()
    near = (vectors @ vectors.T >= least) & (bucket[:, None] == bucket)
    np.fill_diagonal(near, False)
    nodes, weights, own = (block[c].to_numpy() for c in ("node", "copies", "own"))
    # two chunks of a large bucket are compared with each other here, and each with itself elsewhere
    across = block["_low"].to_numpy() != block["_high"].to_numpy()
    near &= ~(across[:, None] & (own[:, None] == own))
    left, right = np.nonzero(near)
    links = np.zeros(len(block), np.int64)
    codes = np.stack(block["codes"]).reshape(len(block), -1, PROBES)
    codes = codes + np.arange(codes.shape[1])[:, None] * (1 << 56)
    here = block["table"].to_numpy() * (1 << 56) + block["code"].to_numpy()
    for at in range(0, len(left), 50_000):
        i, j = left[at : at + 50_000], right[at : at + 50_000]
        shared = codes[i][:, :, :, None] == codes[j][:, :, None, :]
        first = np.where(shared.any(axis=3), codes[i], np.iinfo(np.int64).max).min(axis=(1, 2))
        counted = first == here[i]
        np.add.at(links, i[counted], weights[j[counted]])
    hubs = nodes.copy()
    for members in linked_groups(np.packbits(near, axis=1, bitorder="little")):
        hubs[members] = nodes[members].min()
    found = near.any(axis=1)
    return pd.DataFrame({"node": nodes[found], "links": links[found], "hub": hubs[found]})


def vector_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``n_links``, the other
    rows of its label with a cosine of ``least`` or more; ``component_id``, the smallest id that
    links lead to; and ``kept``, true for that id's row."""
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    linkable = usable("vector") & F.col("vec_id").isNotNull()
    able = rows.where(linkable & F.col("label").isNotNull())
    classes = cut_lineage(able.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    hashes, most = 1, classes.count()
    while most > 512 * 128**hashes and hashes < 5:  # buckets stay small as the table grows
        hashes += 1

    @F.pandas_udf("array<bigint>")
    def buckets(batch: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(batch), index=batch.index, dtype=object)
        for _, same in batch.groupby(batch.map(len)):
            out[same.index] = pd.Series(list(bucket_codes(np.stack(same).astype(float), hashes).reshape(len(same), -1)), index=same.index)
        return out

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_buckets(frames, keys + TILE):
            yield compared(block, least)

    keys = ["label", "size", "table", "code"]
    hashed = classes.withColumns({"codes": buckets("vector"), "size": F.size("vector")})
    entries = hashed.select("*", F.posexplode("codes").alias("at", "code")).withColumn("table", F.floor(F.col("at") / PROBES)).drop("at")
    tiles = gathered(tiled(entries, keys, "node", BUCKET_ROWS), keys + TILE)
    found = cut_lineage(tiles.mapInPandas(compare, "node bigint, links bigint, hub bigint"))
    groups = connected_components(found.select("node").distinct(), found.select("node", "hub"), "node", "hub")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.join(links, "node", "left").join(groups, "node", "left")
    result = rows.withColumn("able", linkable).join(known.withColumn("able", F.lit(True)), ["able", "label", "vector"], "left")
    component = F.coalesce("component", "node", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def vector_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all vectors of equal labels, at a cosine of 0.93 or more."""
    return vector_duplicates(read_table(spark, data_dir, "embeddings"), least=0.93)
