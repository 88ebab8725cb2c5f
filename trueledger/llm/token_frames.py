"""Token files from which single documents can be read: one zstandard frame per document.

A file is a sequence of independent frames, each the ids of one document as little-endian
unsigned 32-bit integers, followed by a seek table in the public seekable format of zstandard:
for every frame its compressed and plain size and a checksum of its content. Any zstandard tool
can unpack the whole file; a reader that wants a few documents fetches and unpacks only those.
The last frame before the table is skipped by other tools and holds the documents' ids.

Files are in ascending order of document id, within and between files. Defined results for odd
input: a null text has only the end id; rows without an id are left out, since no reader could
ask for them; rows that repeat an id are all written, next to each other.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueledger.llm.storage import created, opened
from trueledger.llm.word_ids import WordIds, reused, tokenizer_json
from trueledger.session import run_root
from trueledger.sources import read_table

#: Numbers of the seekable format: its table, its last four bytes, and a free kind of skipped frame.
TABLE, LAST, IDS = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50
CHECKED = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])
#: Bytes fetched at once when neighbouring documents are read.
FETCH = 8 << 20


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to an open file; ``close`` adds the ids and the seek table."""

    def __init__(self, file):
        self.file, self.entries, self.ids = file, [], []
        self.pack = zstandard.ZstdCompressor(level=3, write_checksum=True).compress

    def add(self, doc_id: int, tokens: bytes) -> None:
        frame = self.pack(tokens)
        self.file.write(frame)
        self.entries.append((len(frame), len(tokens), checksum(tokens)))
        self.ids.append(doc_id)

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        self.file.write(struct.pack("<II", IDS, len(ids)) + ids)
        entries = np.array([*self.entries, (len(ids) + 8, 0, checksum(b""))], ENTRY)
        footer = struct.pack("<IBI", len(entries), CHECKED, LAST)
        self.file.write(struct.pack("<II", TABLE, entries.nbytes + len(footer)) + entries.tobytes() + footer)
        self.file.close()


class FrameReader:
    """The documents of one file: their ids and token counts from its table, tokens on request."""

    def __init__(self, uri: str):
        self.file = opened(uri)
        size = self.file.size()
        count, _, last = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if last != LAST:
            raise ValueError(f"{uri} has no seek table")
        table = np.frombuffer(self.file.read_at(count * ENTRY.itemsize, size - 9 - count * ENTRY.itemsize), ENTRY)
        self.frames = table[:-1]
        self.ends = np.cumsum(self.frames["packed"], dtype=np.int64)
        begin = int(self.ends[-1]) if len(self.ends) else 0
        self.ids = np.frombuffer(self.file.read_at(int(table[-1]["packed"]) - 8, begin + 8), "<i8")
        self.unpack = zstandard.ZstdDecompressor().decompress

    def read(self, places: Iterable[int]) -> Iterator[bytes]:
        """Tokens of the documents at ascending ``places``; neighbours are fetched together."""
        places = np.fromiter(places, np.int64)
        starts = self.ends - self.frames["packed"]
        while len(places):
            begin = int(starts[places[0]])
            near = max(1, int(np.searchsorted(self.ends[places], begin + FETCH, "right")))
            held = self.file.read_at(int(self.ends[places[near - 1]]) - begin, begin)
            for k in places[:near]:
                content = self.unpack(held[int(starts[k]) - begin : int(self.ends[k]) - begin])
                if checksum(content) != self.frames["check"][k]:
                    raise ValueError(f"the frame of document {self.ids[k]} is damaged")
                yield content
            places = places[near:]


def write_frames(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encodes all documents, writes them to files in ``folder`` and returns the table of files.

    One row per file: ``part`` (its rank), ``file``, ``documents`` and ``tokens``. The table is
    stored in ``folder`` as well; files that it doesn't name are left over from repeated tasks.
    """

    def write(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = reused(WordIds, tokenizer), np.array([end_id], "<u4").tobytes()
        part, writer, tokens = TaskContext.get().partitionId(), None, 0
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"].tolist(), frame["text"]):
                if writer is None:
                    uri, file = created(folder, part, "zst")
                    writer = FrameWriter(file)
                ids = words.encode(text) + end
                writer.add(doc_id, ids)
                tokens += len(ids) // 4
        if writer:
            writer.close()
            yield pd.DataFrame({"part": [part], "file": uri, "documents": len(writer.ids), "tokens": tokens})

    ordered = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(write, "part int, file string, documents bigint, tokens bigint").write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_frames(files: DataFrame) -> DataFrame:
    """All documents of the files: ``doc_id``, ``start`` (tokens of all documents before it) and ``ids``."""

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for uri, start in zip(frame["file"], frame["start"].tolist()):
                reader = FrameReader(uri)
                sizes = reader.frames["plain"].astype(np.int64) // 4
                starts = start + np.cumsum(sizes) - sizes
                for at in range(0, len(sizes), 1000):
                    rows = range(at, min(at + 1000, len(sizes)))
                    yield pd.DataFrame({"doc_id": reader.ids[at : rows.stop], "start": starts[at : rows.stop], "ids": list(reader.read(rows))})

    # one row per file: small enough to be summed up in one task
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    placed = files.select("file", before.alias("start"))
    return placed.repartition(max(1, files.count())).mapInPandas(read, "doc_id bigint, start bigint, ids binary")


def token_frames_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus to token files and returns, from them, each document's place and checksum."""
    docs = read_table(spark, data_dir, "documents")
    files = write_frames(docs, run_root(spark, "token_frames"), tokenizer_json("word_bpe_49k.json"), end_id=2)
    length = F.expr("octet_length(ids) div 4")
    return read_frames(files).select("doc_id", "start", length.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
