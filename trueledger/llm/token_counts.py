"""Token counts of documents in flat token files that have no index.

Such a file is all documents' ids in a row, each document closed by an end-of-document id, the
form that training jobs map into memory. Blocks of a file are scanned side by side for the end
id. Where a document runs across blocks, its count needs the last end before the block: a prefix
scan over the blocks of a file gives it, and the number of documents before the block as well.

Defined results for odd input: ids after the last end count as a document of their own; an
empty file has none; a null text is a document of no tokens. The end id can't occur within a
document, since strings of special tokens are encoded as ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trueledger.llm.storage import created, opened
from trueledger.llm.word_ids import WordIds, reused, tokenizer_json
from trueledger.session import run_root
from trueledger.sources import read_table

#: Ids per block.
BLOCK = 4 << 20


def write_flat(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Writes all documents as flat files of 16-bit ids and returns which document lies where.

    One row per document: ``file``, ``place`` (from 0) and ``doc_id``, stored in ``folder``.
    """

    def write(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, file, place = reused(WordIds, tokenizer, False), None, 0
        for frame in frames:
            if file is None:
                uri, file = created(folder, TaskContext.get().partitionId(), "bin")
            for text in frame["text"]:
                ids = np.frombuffer(words.encode(text), "<u4")
                if len(ids) and ids.max() > 65535:
                    raise ValueError("the vocabulary is too large for 16-bit ids")
                file.write(np.append(ids, end_id).astype("<u2").tobytes())
            yield pd.DataFrame({"file": uri, "place": range(place, place + len(frame)), "doc_id": frame["doc_id"]})
            place += len(frame)
        if file:
            file.close()

    # ids as text, since pandas rounds large numbers that stand next to a null
    places = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(write, "file string, place bigint, doc_id string")
    places.withColumn("doc_id", F.col("doc_id").cast("bigint")).write.parquet(f"{folder}/places")
    return docs.sparkSession.read.parquet(f"{folder}/places")


def count_tokens(files: DataFrame, end_id: int, block: int = BLOCK) -> DataFrame:
    """``file, place, n_tokens`` of every document in the flat files named by ``files.file``.

    End ids are not counted.
    """

    def sizes(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(ids=[opened(uri).size() // 2 for uri in frame["file"]])

    def ends(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for uri, total, begin in zip(frame["file"], frame["ids"].tolist(), frame["begin"].tolist()):
                ids = np.frombuffer(opened(uri).read_at(2 * min(block, total - begin), 2 * begin), "<u2")
                found = begin + np.flatnonzero(ids == end_id)
                if begin + len(ids) == total and ids[-1] != end_id:
                    found = np.append(found, total)
                yield pd.DataFrame({"file": [uri], "begin": begin, "ends": [found]})

    known = files.select("file").distinct().mapInPandas(sizes, "file string, ids bigint").where("ids > 0")
    blocks = known.withColumn("begin", F.explode(F.sequence(F.lit(0), F.col("ids") - 1, F.lit(block))))
    scanned = blocks.repartition("file", "begin").mapInPandas(ends, "file string, begin bigint, ends array<bigint>")
    earlier = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    stitched = scanned.select(
        "file",
        "ends",
        F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("last"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
    )
    starts = F.concat(F.array("last"), F.col("ends"))
    return stitched.select("file", "before", F.posexplode(F.zip_with("ends", F.slice(starts, 1, F.size("ends")), lambda end, start: end - start - 1)).alias("at", "n_tokens")).select(
        "file", (F.col("before") + F.col("at")).alias("place"), "n_tokens"
    )


def document_token_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus to flat token files and counts each document's tokens from them."""
    end_id = 49407
    docs, folder = read_table(spark, data_dir, "documents"), run_root(spark, "flat_tokens")
    places = write_flat(docs, folder, tokenizer_json("word_bpe_49k.json"), end_id)
    # Stored, the places look small, since file names repeat; a broadcast would unpack them all in memory.
    return count_tokens(places, end_id).join(places.hint("merge"), ["file", "place"]).select("doc_id", "file", "place", "n_tokens")
