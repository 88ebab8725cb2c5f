"""Quality of documents by a byte-level convolutional network.

The text's bytes run through learned filters of twelve bytes, placed every four bytes. The
largest response of each filter is taken per chunk of 1024 bytes; chunks overlap by half and
cover the whole document. A small output layer scores each chunk, and the mean over chunks
becomes one probability.

The network is trained on a bounded sample of labelled documents (``TRAIN_ROWS``), one random
chunk of each per pass. Scoring reads whole texts and nothing but the text.

Defined results for odd input: null and empty texts are scored as a chunk without bytes;
labels other than 0 and 1, and labels of unknown documents, are left out of training; with
no labelled document at all, every text scores 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.sources import read_table

STEP, HALF, DIMS, FILTERS, HIDDEN = 4, 512, 8, 32, 16
#: Most labelled documents that training uses, and the characters of each that it draws chunks from.
TRAIN_ROWS, TRAIN_CHARS = 8000, 4096
#: Bytes convolved at once; bounds memory for very long texts.
PART = 1 << 19
#: Fixed random features of the 256 byte values; the last row stands for no byte.
BYTES = np.vstack([np.random.default_rng(7).normal(size=(256, DIMS)), np.zeros((1, DIMS))]).astype(np.float32)


@dataclass
class QualityModel:
    """Weights of the network; arrays in the order of the layers."""

    weights: list[np.ndarray]

    def chunks(self, text: str | None) -> np.ndarray:
        """Filter responses of each chunk of a text."""
        data = np.frombuffer((text or "").encode(), np.uint8)
        filters, bias = self.weights[:2]
        halves = []
        for start in range(0, max(len(data), 1), PART):
            part = data[start : start + PART + 2 * STEP].astype(np.int16)
            size = -(-max(min(len(part), PART), 1) // HALF) * HALF + 2 * STEP
            x = BYTES[np.pad(part, (0, size - len(part)), constant_values=256)].reshape(-1, STEP * DIMS)
            y = x[:-2] @ filters[0]
            y += x[1:-1] @ filters[1]
            y += x[2:] @ filters[2]
            halves.append(y.reshape(-1, HALF // STEP, FILTERS).max(axis=1))
        pooled = np.maximum(np.concatenate(halves) + bias, 0)
        return np.maximum(pooled[:-1], pooled[1:]) if len(pooled) > 1 else pooled

    def score(self, text: str | None) -> float:
        """Probability that a text is of good quality."""
        _, _, inner, inner_bias, outer, outer_bias = self.weights
        hidden = np.maximum(self.chunks(text) @ inner + inner_bias, 0)
        return float(1 / (1 + np.exp(-np.clip((hidden @ outer).mean() + outer_bias[0], -30, 30))))


def untrained(seed: int = 0) -> QualityModel:
    draw = np.random.default_rng(seed)
    shapes = [(3, STEP * DIMS, FILTERS), (FILTERS,), (FILTERS, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
    scales = [(3 * STEP * DIMS) ** -0.5, 0, FILTERS**-0.5, 0, 0, 0]
    return QualityModel([(draw.normal(size=s) * k).astype(np.float32) for s, k in zip(shapes, scales)])


def train(texts: list[str], good: list[int], passes: int = 10, updates: int = 1000, batch: int = 64, seed: int = 0) -> QualityModel:
    """Fits the network by Adam on one random chunk of each text in every pass.

    Few texts are passed more than ``passes`` times, so that the weights get ``updates`` steps at least.
    Good and bad texts weigh the same in all, however rare one kind is.
    """
    model, draw = untrained(seed), np.random.default_rng(seed)
    data, labels = [np.frombuffer(t.encode(), np.uint8) for t in texts], np.array(good, np.float32)
    share = labels.mean() if 0 < labels.sum() < len(labels) else 0.5
    weigh = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    filters, bias, inner, inner_bias, outer, outer_bias = weights = model.weights
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    length, step = 2 * HALF + 2 * STEP, 0
    steps = -(-len(data) // batch)
    passes = max(passes, -(-updates // max(steps, 1))) if steps else 0
    total = passes * steps
    for _ in range(passes):
        order = draw.permutation(len(data))
        for begin in range(0, len(order), batch):
            rows = order[begin : begin + batch]
            ids = np.full((len(rows), length), 256)
            for k, row in enumerate(rows):
                at = int(draw.integers(0, max(len(data[row]) - 2 * HALF, 0) + 1))
                # some chunks are short, as short texts are
                size = length if draw.random() < 0.75 else int(draw.integers(16, HALF))
                piece = data[row][at : at + size]
                ids[k, : len(piece)] = piece
            x = BYTES[ids].reshape(len(rows), -1, STEP * DIMS)
            y = x[:, :-2] @ filters[0] + x[:, 1:-1] @ filters[1] + x[:, 2:] @ filters[2]
            best = y.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(y, best[:, None], 1)[:, 0] + bias, 0)
            hidden = np.maximum(pooled @ inner + inner_bias, 0)
            slope = (1 / (1 + np.exp(-(hidden @ outer + outer_bias[0]))) - labels[rows]) * weigh[rows] / len(rows)
            to_hidden = slope[:, None] * outer * (hidden > 0)
            to_pooled = to_hidden @ inner.T * (pooled > 0)
            # each filter learns from the place of its largest response
            seen = [np.einsum("bfd,bf->df", x[np.arange(len(rows))[:, None], best + k], to_pooled) for k in range(3)]
            slopes = [np.stack(seen), to_pooled.sum(0), pooled.T @ to_hidden, to_hidden.sum(0), hidden.T @ slope, slope.sum(keepdims=True)]
            step += 1
            rate = 0.01 * (1 - step / (total + 1))
            for w, g, (mean, square) in zip(weights, slopes, moments):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> QualityModel:
    """Trains on at most ``rows`` labelled documents, picked by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1).
    Only ``TRAIN_CHARS`` characters of each picked text, from a random place, reach the driver.
    """
    picked = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    picked = picked.orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    room = F.greatest(F.length("text") - TRAIN_CHARS, F.lit(0)) + 1
    piece = F.substring("text", F.pmod(F.xxhash64("doc_id", F.lit(1)), room).cast("int") + 1, F.lit(TRAIN_CHARS))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", piece.alias("piece"))  # docs may have a quality of their own
    found = texts.join(F.broadcast(picked), "doc_id")
    sample = found.toPandas().sort_values(["doc_id", "piece", "quality"])
    return train(sample["piece"].tolist(), sample["quality"].tolist())


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability of good quality of each whole text."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return scored(text)


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of the documents whose labels are never learned."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def document_quality_query(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, and the class it gives at ``threshold``."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
