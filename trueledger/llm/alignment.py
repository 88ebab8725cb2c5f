"""Alignment of two tokenizers' tokens over the same texts.

Tokens of the two tokenizers overlap where they share bytes, and chains of overlaps group them between
the places where both end a token. To label the groups of many texts at once, every token points to
the token of the other side that it overlaps farthest to the right; one that ends together with its
partner is terminal. Doubling these pointers, for all tokens in one array operation, leads each to the
terminal token of its group within a logarithmic number of steps.

Across the corpus, linked pairs of ids are counted. Texts are aligned in chunks, and a chunk sends each
pair once, however many of its texts hold it. So frequent pairs are small before they are shuffled, and each
chunk gets back the counts of its own pairs only.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueledger.llm.bpe import ForcedBoundaryBpe
from trueledger.llm.piece_bpe import PieceBpe, piece_model
from trueledger.llm.word_ids import reused, tokenizer_json
from trueledger.session import run_root
from trueledger.sources import read_table

#: Characters of the texts that are aligned together; a longer text is a chunk of its own.
CHUNK = 4_000_000


class PlainByteBpe(ForcedBoundaryBpe):
    """Takes the strings of special tokens in a text as plain text."""

    made = (None,)

    def __init__(self, tokenizer: str):
        super().__init__(tokenizer)
        self.special = {}


def groups_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers, from 0 and ascending, of two rows of tokens that cover the same bytes.

    The arguments are the places where the tokens end.
    """
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    terminal = b_ends[over_a] == a_ends
    own = np.arange(len(a_ends))
    successor = np.concatenate([np.where(terminal, own, over_a + len(a_ends)), over_b])
    while True:
        farther = successor[successor]
        if np.array_equal(farther, successor):
            break
        successor = farther
    group = (np.cumsum(terminal) - 1)[successor]
    return group[: len(a_ends)], group[len(a_ends) :]


def links_of(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of overlapping tokens, in order."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), "right")
    count = np.searchsorted(b_ends, a_ends) - first + 1
    before = np.cumsum(count) - count
    return np.repeat(np.arange(len(a_ends)), count), np.arange(count.sum()) - np.repeat(before - first, count)


class Aligner:
    """Encodes texts by both tokenizers and aligns them."""

    def __init__(self, byte_tokenizer: str, model: bytes):
        self.a, self.b = PlainByteBpe(byte_tokenizer), PieceBpe(model)
        a_bytes = [self.a.tokens.get(k, b"") for k in range(max(self.a.tokens) + 1)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (a_bytes, self.b.bytes))
        self.b_sizes[self.b.library.unk_id()] = 0
        self.width = len(self.b.bytes)
        #: Ids as text, with the mark that follows them: A within and at the end of a group, then B likewise.
        self.spelled = np.array([f"{k}{mark}" for side, marks in ((a_bytes, ",|"), (self.b.bytes, ",;")) for mark in marks for k in range(len(side))], "S")

    def encoded(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text on both sides; none where the tokens don't spell the text.

        Both encoders spell every character by its own bytes or, where they can't, by fewer. So the
        tokens spell a text exactly if they are as long.
        """
        if text:
            a, b = (np.frombuffer(ids, "<u4") for ids in (self.a.encode(" " + text), self.b.encode(text)))
            if self.a_sizes[a].sum() == self.b_sizes[b].sum() == 1 + len(text.encode()):
                return a, b
        return np.empty(0, "<u4"), np.empty(0, "<u4")

    def aligned(self, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
        """Figures of each text, and the distinct linked pairs of ids in all of them with their counts.

        ``links`` holds the places of a text's linked pairs among the distinct ones, as 32-bit integers.
        """
        rows = [self.encoded(t) for t in texts]
        a, b = (np.concatenate([row[side] for row in rows]).astype(np.int64) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_to, b_to = (np.cumsum([len(row[side]) for row in rows]) for side in (0, 1))
        a_group, b_group = groups_of(a_ends, b_ends) if len(a) else (a, b)
        left, right = links_of(a_ends, b_ends) if len(a) else (a, b)
        pairs, places, times = np.unique(a[left] * self.width + b[right], return_inverse=True, return_counts=True)
        link_to, group_to = np.searchsorted(left, a_to), np.concatenate([[0], a_group + 1])[a_to]

        # Tokens in the order in which groups are written: those of A, then those of B.
        groups = np.arange(group_to[-1] if len(rows) else 0)
        a_last, b_last = np.searchsorted(a_group, groups, "right"), np.searchsorted(b_group, groups, "right")
        marks = np.empty(len(a) + len(b), np.int64)
        a_marks, b_marks = a.copy(), b + 2 * len(self.a_sizes)
        a_marks[a_last - 1] += len(self.a_sizes)
        b_marks[b_last - 1] += self.width
        marks[np.arange(len(a)) + np.concatenate([[0], b_last])[a_group]] = a_marks
        marks[np.arange(len(b)) + a_last[b_group]] = b_marks

        figures = {name: [] for name in ("n_a", "n_b", "n_groups", "n_links", "groups", "links")}
        begin = (0, 0, 0, 0)
        for end in zip(a_to.tolist(), b_to.tolist(), group_to.tolist(), link_to.tolist()):
            counts = [e - s for s, e in zip(begin, end)]
            for name, count in zip(figures, counts):
                figures[name].append(count)
            written = self.spelled[marks[begin[0] + begin[1] : end[0] + end[1]]].tobytes().translate(None, b"\0")
            figures["groups"].append(sha256(written[:-1]).hexdigest() if written else "")
            figures["links"].append(np.sort(places[begin[3] : end[3]].astype("<i4")).tobytes())
            begin = end
        return figures, pairs, times


def chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cuts batches before the text that would take them over ``size`` characters."""
    for batch in batches:
        begin = held = 0
        for k, length in enumerate(pa.compute.utf8_length(batch["text"]).to_pylist()):
            if held and held + (length or 0) > size:
                yield batch.slice(begin, k - begin)
                begin, held = k, 0
            held += length or 0
        if batch.num_rows > begin:
            yield batch.slice(begin)


FIGURES = "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


def aligned_texts(docs: DataFrame, key: str, byte_tokenizer: str, model: bytes, folder: str) -> DataFrame:
    """Aligns the tokens of each ``text`` and counts linked pairs of ids over all of them.

    Returns the ``key`` with ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (digest of the groups),
    ``n_best`` (links whose pair is the most frequent of its B id) and ``count_sum`` (counts of the pairs
    of all links). The text is encoded once; the links are kept in ``folder``, new for each run.
    Texts that are null, empty or not spelled by their tokens have no tokens and no groups. Repeated rows
    count each time; an empty table gives no rows.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part = reused(Aligner, byte_tokenizer, model), TaskContext.get().partitionId()
        for number, batch in enumerate(chunks(batches, CHUNK)):
            figures, pairs, times = aligner.aligned(batch["text"].to_pylist())
            rest = [None] * (batch.num_rows - 1)
            yield pa.RecordBatch.from_pydict(
                {key: batch[key], "chunk": [(part << 32) + number] * batch.num_rows, **figures}
                | {"pairs": pa.array([pairs, *rest], pa.list_(pa.int64())), "times": pa.array([times, *rest], pa.list_(pa.int64()))}
            )

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(key, "text").mapInArrow(align, f"`{key}` {kind}, chunk long, {FIGURES}, pairs array<long>, times array<long>")
    found.write.option("compression", "zstd").parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)

    pairs = stored.where(F.col("pairs").isNotNull()).select(F.col("chunk").alias("into"), F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "_p"))
    pairs = pairs.select("into", "place", F.col("_p.pairs").alias("pair"), F.col("_p.times").alias("times"))
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair") % len(reused(PieceBpe, model).bytes)))
    counts = counts.select("pair", "count", (F.col("count") == highest).alias("best"))
    known = pairs.join(counts, "pair").select("into", "place", "count", "best")

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("place")
        count, best = known["count"].to_numpy(), known["best"].to_numpy()
        links = [np.frombuffer(row, "<i4") for row in rows["links"].to_pylist()]
        sums = {"n_best": [int(best[k].sum()) for k in links], "count_sum": [int(count[k].sum()) for k in links]}
        return pa.table({name: rows[name] for name in rows.column_names if name not in ("chunk", "links")} | sums)

    figures = stored.drop("pairs", "times").groupBy("chunk").cogroup(known.groupBy("into"))
    return figures.applyInArrow(
        add_up, f"`{key}` {kind}, {FIGURES.removesuffix(', links binary')}, n_best long, count_sum long"
    )


def document_alignment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in each document."""
    docs = read_table(spark, data_dir, "documents")
    found = aligned_texts(
        docs, "doc_id", tokenizer_json("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model"), run_root(spark, "document_alignment")
    )
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
