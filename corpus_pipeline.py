"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept. Stages are stored as Parquet in
the shared folder of ``spark.checkpoint.dir``, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.llm import packing, quality, secret_scan, simhash
from trueledger.llm.word_ids import tokenizer_json
from trueledger.session import run_root
from trueledger.sources import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score("text", model) >= 0.3)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Rows without an id stay; rows that share an id are one document, kept or dropped together.
    """
    found = simhash.near_duplicates(docs, words=4, radius=4)
    copies = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets in the texts; every document stays."""
    hidden = docs.withColumn("text", secret_scan.redacted("text", secret_scan.fit(docs)))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of all documents into sequences of 4096."""
    return packing.packed_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the packed pieces."""
    docs, root = read_table(spark, sf_dir, "documents"), run_root(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
