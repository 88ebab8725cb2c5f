"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become codes of 256 bits: the signs of their components after rotations that are learned
so that signs lose little (iterative quantisation). Codes are split into substrings of 16 bits,
and each substring is indexed. Two codes within ``r`` bits must agree within ``r / 16`` bits in
some substring, so probing the entries near each substring of a query finds every code within
the radius; those are ranked again by the distance of the original vectors. The radius is the
one that covers nearly all true neighbours in the sample that the rotations are learned from.
It grows for a query with fewer than ``k`` codes within it, so that every query gets ``k``
neighbours where there are as many.

The indexed vectors are dealt into blocks, each with its own index, and every group of queries
visits every block. Vectors that are null, zero, hold a component that is null or not finite, or
are not of the usual length take no part, neither as queries nor as neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueledger.llm.vectors import of_one_length
from trueledger.sources import read_table

BITS, SUBSTRING = 256, 16
#: Most vectors that the rotations and the radius are learned from.
SAMPLE = 10_000
#: Indexed vectors in a block, and queries in a group.
BLOCK, GROUP = 8192, 16_384


@dataclass
class BinaryCodes:
    """Learned rotations, and the radius that covers the neighbours of the sample."""

    mean: np.ndarray
    rotations: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.rotations > 0, axis=1).view(np.uint16)


def differing(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Number of bits in which each code differs from one."""
    return np.bitwise_count(codes.view(np.uint64) ^ code.view(np.uint64)).sum(axis=1, dtype=np.int64)


def learn(sample: np.ndarray, k: int, cover: float = 0.98, rounds: int = 15, seed: int = 0) -> BinaryCodes:
    """Learns rotations by iterative quantisation, then the radius that covers ``cover`` of the
    ``k`` nearest neighbours within the sample."""
    draw, dims = np.random.default_rng(seed), sample.shape[1]
    mean = sample.mean(axis=0)
    centred, parts = sample - mean, []
    for _ in range(-(-BITS // dims)):
        turn = np.linalg.qr(draw.normal(size=(dims, dims)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ turn))
            turn = left @ right
        parts.append(turn)
    codes = BinaryCodes(mean, np.concatenate(parts, axis=1)[:, :BITS])
    packed, seen = codes.encode(sample), []
    for row in draw.permutation(len(sample))[:200]:
        apart = ((sample - sample[row]) ** 2).sum(axis=1)
        apart[row] = np.inf
        nearest = np.argsort(apart)[: min(k, len(sample) - 1)]
        seen.append(differing(packed[nearest], packed[row]))
    seen = np.concatenate(seen)
    codes.radius = int(np.quantile(seen, cover)) if len(seen) else BITS
    return codes


class SubstringIndex:
    """The codes of a block, indexed by each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.entries = [np.unique(codes[:, j], return_inverse=True) for j in range(codes.shape[1])]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes within ``radius`` bits of one."""
        share, more = divmod(radius, len(self.entries))
        found = np.zeros(len(self.codes), bool)
        for j, (values, rows) in enumerate(self.entries):
            near = np.bitwise_count(values ^ code[j]) <= (share if j <= more else share - 1)
            found |= near[rows]
        rows = np.flatnonzero(found)
        return rows[differing(self.codes[rows], code) <= radius]


def nearest_in_block(queries: pd.DataFrame, block: pd.DataFrame, codes: BinaryCodes, k: int) -> pd.DataFrame:
    """The ``k`` nearest ids of a block for each query."""
    vectors, ids = np.stack(block["vector"]).astype(float), block["id"].to_numpy()
    index, found = SubstringIndex(codes.encode(vectors)), []
    wanted = np.stack(queries["vector"]).astype(float)
    for query, vector, code in zip(queries["id"].tolist(), wanted, codes.encode(wanted)):
        radius = codes.radius
        while True:
            rows = index.within(code, radius)
            rows = rows[ids[rows] != query]
            if len(np.unique(ids[rows])) >= k or radius >= BITS:
                break
            radius = min(BITS, radius + SUBSTRING)
        apart = np.sqrt(((vectors[rows] - vector) ** 2).sum(axis=1))
        order = np.lexsort((ids[rows], apart))
        # an id that occurs on several rows counts once, by its nearest
        best = order[np.sort(np.unique(ids[rows][order], return_index=True)[1])[:k]]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows][best], "score": apart[best]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row that ``is_query`` holds for, its ``k``
    nearest other rows by Euclidean distance; equal distances are ranked by id. Rows that share an
    id count as one, at the smallest distance between any of them."""
    usable = of_one_length(vectors.where(F.col(id).isNotNull()), vector)
    rows = usable.select(F.col(id).cast("bigint").alias("id"), F.col(vector).alias("vector"), is_query.alias("asked"))
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    spark, result = vectors.sparkSession, "query_id bigint, vec_id bigint, score double"
    if len(sample) < 2:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    codes = learn(np.stack(sample).astype(float), k)
    total, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    blocks, groups = math.ceil(total / BLOCK), max(1, math.ceil(asked / GROUP))

    def dealt(own: str, count: int, other: str, others: int) -> DataFrame:
        split = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)))
        return split.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))))

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if block.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(queries, block, codes, k)

    keys = ["block", "group"]
    indexed, queries = dealt("block", blocks, "group", groups), dealt("group", groups, "block", blocks).where("asked")
    found = indexed.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, result)
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
