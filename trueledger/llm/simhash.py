"""Near-duplicate documents by SimHash: one 64-bit fingerprint per document, linked when few
bits differ.

Two fingerprints that differ in at most ``radius`` bits agree on at least one of
``radius + 1`` blocks of bits, on two of ``radius + 2`` and so on. Fingerprints are put in a
bucket for every such choice of blocks. Buckets are compared bit-sliced: plane ``b`` holds bit
``b`` of all fingerprints, 64 to a machine word, and the differing bits of many pairs are
counted at once with carry-save counters. Rows whose pairs have all passed the radius are
abandoned.

Defined results for odd input: a null or blank text has fingerprint zero; documents with fewer
words than a shingle are hashed whole; rows with a null id are dropped, and repeated ids count
as copies; columns other than the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.llm.buckets import TILE, gathered, linked_groups, tiled, whole_buckets
from trueledger.operators.graph import connected_components
from trueledger.session import cut_lineage
from trueledger.sources import read_table

SEED = 42
#: A bucket with more fingerprints is compared by several tasks.
BUCKET_ROWS = 2048


def simhash(text: str | None, words: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if over half the shingle hashes have it set."""
    tokens = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = [0, *ends[:-1].tolist()]
    shingles = zip(starts, (ends[min(words, len(tokens)) - 1 :] - 1).tolist())
    count, ones = 0, np.zeros(64, np.int64)
    while hashes := [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in islice(shingles, 255 * 256)]:
        count += len(hashes)
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        full = len(bits) // 255 * 255  # a byte holds the sum of 255 bits
        ones += bits[:full].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[full:].sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, words: int = 4) -> Column:
    """SimHash of the whole text over shingles of ``words`` words, as a signed bigint."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return hashed(text)


def near_codes(codes: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix, 8 columns to a byte, of the other codes within ``radius`` bits of each code."""
    n = len(codes)
    bits = np.unpackbits(codes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-n // 64) * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view(np.uint64)
    flips = np.where(bits.astype(bool), ~np.uint64(0), np.uint64(0))

    rows = np.arange(n)
    past = np.zeros((n, planes.shape[1]), np.uint64)
    past[rows, rows >> 6] = np.uint64(1) << (rows & 63).astype(np.uint64)  # not with itself
    if n & 63:
        past[:, -1] |= ~np.uint64(0) << np.uint64(n & 63)
    counters = [np.zeros_like(past) for _ in range(radius.bit_length())]
    for b in range(0, 64, 2):
        one, two = (planes[k] ^ flips[rows, k, None] for k in (b, b + 1))
        half = one ^ two
        carry = (one & two) | (half & counters[0]) if counters else one | two
        if counters:
            counters[0] ^= half
        for counter in counters[1:]:
            counter ^= carry
            carry &= ~counter
        past |= carry
        if b % 8 == 6:
            more, same = np.zeros_like(past), ~np.uint64(0)
            for k in reversed(range(len(counters))):
                if radius >> k & 1:
                    same = same & counters[k]
                else:
                    more |= same & counters[k]
                    same = same & ~counters[k]
            past |= more
            alive = (past != ~np.uint64(0)).any(axis=1)
            if not alive.all():
                rows, past, counters = rows[alive], past[alive], [c[alive] for c in counters]
                if not len(rows):
                    break
    near = np.zeros((n, planes.shape[1]), np.uint64)
    near[rows] = ~past
    return near.view(np.uint8)


def blocks_for(codes: int, radius: int, bucket: int = 512) -> int:
    """How many blocks two near codes are made to share so that a bucket of evenly spread codes
    holds ``bucket`` of them at most; four blocks serve 10^12 codes."""
    return next((k for k in range(1, 4) if codes >> 64 * k // (radius + k) <= bucket), 4)


def linked(codes: DataFrame, radius: int) -> DataFrame:
    """Links ``node, hub`` that join codes within ``radius`` bits; ``codes`` has distinct values
    of ``fingerprint`` and an id, ``node``, for each. A hub is the smallest node of a group."""
    shared = blocks_for(codes.count(), radius)
    edges = np.linspace(0, 64, radius + shared + 1).astype(int)
    masks = [
        sum((1 << int(edges[k + 1])) - (1 << int(edges[k])) for k in chosen)
        for chosen in combinations(range(radius + shared), shared)
    ]
    keys = ["choice", "shared"]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = codes.select("node", "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias(*keys))

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_buckets(frames, keys + TILE):
            nodes = block["node"].to_numpy()
            for members in linked_groups(near_codes(block["fingerprint"].to_numpy(), radius)):
                group = nodes[members]
                yield pd.DataFrame({"node": group, "hub": group.min()})

    tiles = tiled(entries, keys, "fingerprint", BUCKET_ROWS)
    return gathered(tiles, keys + TILE).mapInPandas(compare, "node bigint, hub bigint").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``, the smallest
    id that links of ``radius`` differing bits or fewer lead to, its own included."""
    hashed = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("bigint").alias("doc_id"), fingerprint(text, words).alias("fingerprint"))
    hashed = cut_lineage(hashed)
    codes = cut_lineage(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    links = cut_lineage(linked(codes, radius))
    found = connected_components(links.select("node").distinct(), links, "node", "hub")
    groups = codes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, 4 bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
