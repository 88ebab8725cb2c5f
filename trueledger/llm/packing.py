"""Packing documents into as few training sequences as possible: vector best-fit.

A sequence has room for so many tokens, documents and so much attention cost (the sum of the
squared lengths). Pieces are placed longest first; each goes to the sequence that it leaves
with the smallest norm of residual capacities, among those where it fits in every respect.

All pieces of one length are alike, so the plan is made from the number of pieces per length,
which is at most one row per token of a sequence however large the corpus is. Sequences with
equal contents are handled as one run. The pieces are then numbered per length where they lie
and look their places up in the plan; no piece moves and no group is gathered.

Defined results for odd input: a null text is empty and still gets its end id; repeated
documents are packed as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from trueledger.llm.word_ids import WordIds, reused, tokenizer_json
from trueledger.session import cut_lineage
from trueledger.sources import read_table

PIECES = "doc_id string, piece int, start bigint, length bigint, ids_crc32 bigint, part int, place bigint"
PLAN = "length bigint, first bigint, last bigint, sequence bigint, each bigint, used bigint"


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, tokens: int) -> DataFrame:
    """Encodes each text, appends ``end_id`` and cuts it into pieces of at most ``tokens`` ids.

    ``part`` and ``place`` number the pieces of each length within a partition.
    """

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = reused(WordIds, tokenizer), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), np.zeros(tokens + 1, np.int64)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = memoryview(words.encode(text) + end)
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    own = ids[at : at + 4 * tokens]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, int(seen[length])))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    # as text, since pandas rounds large numbers that stand next to a null
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, PIECES)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def best_fit(counts: dict[int, int], tokens: int, documents: int | None = None, attention: int | None = None) -> list[tuple[int, ...]]:
    """Plans sequences for ``counts`` pieces of each length.

    Rows are (length, first, last, sequence, each, used): the pieces numbered ``first`` up to
    ``last`` go to consecutive sequences from ``sequence`` on, ``each`` to one, after ``used``
    tokens that are there already.
    """
    room = np.array([tokens, documents or tokens, attention or tokens**2], np.int64)
    free = np.zeros((0, 3), np.int64)  # residual capacities of each run of equal sequences
    runs = np.zeros((0, 2), np.int64)  # its first sequence and how many there are
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, left = np.array([length, 1, length * length], np.int64), counts[length]
        if (need > room).any():
            raise ValueError(f"a piece of {length} tokens fits in no sequence")
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                best = fits[(((free[fits] - need) / room) ** 2).sum(axis=1).argmin()]
                own, (sequence, several) = free[best], runs[best].tolist()
                free, runs = np.delete(free, best, 0), np.delete(runs, best, 0)
            else:
                own, sequence = room, opened
                several = -(-left // int((room // need).min()))
                opened += several
            each = int((own // need).min())
            full = min(several, left // each)
            rest = (left - full * each) if full < several else 0
            put = full * each + rest
            first = counts[length] - left
            plan.append((length, first, first + put, sequence, each, int(tokens - own[0])))
            after = [(own - each * need, sequence, full), (own - rest * need, sequence + full, 1 if rest else 0)]
            after.append((own, sequence + full + (1 if rest else 0), several - full - (1 if rest else 0)))
            after = [x for x in after if x[2] and (x[0] > 0).all()]
            free = np.vstack([free, *[x[0][None] for x in after]])
            runs = np.vstack([runs, *[np.array([x[1:]]) for x in after]])
            left -= put
    return plan


def pack(pieces: DataFrame, tokens: int, documents: int | None = None, attention: int | None = None) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that carry ``length``, ``part`` and ``place``.

    A sequence holds at most ``tokens`` tokens, ``documents`` pieces and ``attention`` as the
    sum of squared lengths; a limit left out never binds.
    """
    per_part = cut_lineage(pieces.groupBy("part", "length").agg(F.count("*").alias("pieces")))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part")) - F.col("pieces")
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(best_fit(counts, tokens, documents, attention), PLAN)
    numbered = (
        pieces.join(per_part.select("part", "length", before.alias("before")), ["part", "length"])
        .withColumn("number", F.col("before") + F.col("place"))
        .alias("p")
    )
    within = (F.col("p.length") == F.col("q.length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last"))
    step = F.col("number") - F.col("first")
    placed = numbered.join(F.broadcast(plan).alias("q"), within)  # the plan's size doesn't depend on the corpus
    return placed.select(
        *[F.col(f"p.{c}") for c in pieces.columns if c not in ("part", "place")],
        (F.col("sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
        (F.col("used") + step % F.col("each") * F.col("p.length")).alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, tokens: int = 4096) -> DataFrame:
    """One row per piece of every document, with its sequence and its offset there."""
    return pack(cut_lineage(cut_pieces(docs, tokenizer, end_id, tokens)), tokens)


def packed_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer_json("word_bpe_49k.json"))
