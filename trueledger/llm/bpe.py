"""Byte-level BPE by forced-boundary splitting.

Merging never joins two symbols whose pair of neighbouring bytes occurs inside no token of the
vocabulary. Such pairs are certain cuts: the fragments between them are encoded independently
and their ids are put in a row. Since no token holds a white-space byte after another kind of
byte, a text falls apart into words at once; further cuts, such as between two accented letters,
lie within words. The tokenizer's merges run on each fragment by itself, and the ids of short words
are looked up when they are met again.

The ids and texts equal those of the ``tokenizers`` library for the same file: strings of
special tokens in a text become special tokens, and decoding keeps them. Null texts are empty.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trueledger.llm.word_ids import byte_letters, reused, tokenizer_json
from trueledger.sources import read_table

#: White space with what follows it up to the next white space: a cut before each is certain.
WORD = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
#: Other white space takes part in the tokenizer's rules for runs of white space, so texts that
#: hold it are split by those rules alone.
RARE_SPACE = re.compile(r"[^\S \t\n\r]")


class ForcedBoundaryBpe(dict):
    """Encoder and decoder for a byte-level tokenizer file; holds the ids of short words met so far."""

    #: Words kept, and their greatest length: texts without white space would fill the memory.
    MOST, LONGEST = 400_000, 64

    def __init__(self, tokenizer: str):
        super().__init__()
        spec = json.loads(tokenizer)
        vocabulary = spec["model"]["vocab"]
        #: Pairs of neighbouring bytes inside tokens; all others are certain cuts.
        self.inside = {token[k : k + 2] for token in vocabulary for k in range(len(token) - 1)}
        library = Tokenizer.from_str(tokenizer)
        self.rules, self.merge = library.pre_tokenizer.pre_tokenize_str, library.model.tokenize
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        self.any_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        letters = byte_letters()
        self.letters = str.maketrans({chr(b): letter for letter, b in letters.items()})
        self.tokens = {number: bytes(map(letters.__getitem__, token)) for token, number in vocabulary.items()}
        self.tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def fragments(self, piece: str) -> Iterator[str]:
        """Cuts a piece wherever two neighbouring bytes occur inside no token."""
        inside, start = self.inside, 0
        if not inside.issuperset(map(add, piece, piece[1:])):
            for k in range(1, len(piece)):
                if piece[k - 1 : k + 1] not in inside:
                    yield piece[start:k]
                    start = k
        yield piece[start:]

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ".,;:!?" and word[-2:-1].isalpha() and word[-2:] not in self.inside:
            ids = self[word[:-1]] + self[word[-1]]  # a word before a mark is often met without it, too
        else:
            if (word[1:] if word[0] == " " else word).isalpha():
                # letters after a space or none: the rules leave them whole
                pieces = [word.encode().decode("latin-1").translate(self.letters)]
            else:
                pieces = [piece for piece, _ in self.rules(word)]
            ids = array("I", [t.id for p in pieces for f in self.fragments(p) for t in self.merge(f)]).tobytes()
        if len(self) < self.MOST and len(word) <= self.LONGEST:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        parts = []
        for k, part in enumerate(self.any_special.split(text or "") if self.special else [text or ""]):
            if k % 2:
                parts.append(self.special[part])
            elif part:
                words = [part] if RARE_SPACE.search(part) else WORD.findall(part)
                parts += map(self.__getitem__, words)
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def encoded(text: Column | str, tokenizer: str) -> Column:
    """Token ids of each whole text, as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = reused(ForcedBoundaryBpe, tokenizer)
        for texts in batches:
            yield pd.Series([bpe.encode(t) for t in texts], dtype=object)

    return encode(text)


def decoded(ids: Column | str, tokenizer: str) -> Column:
    """The text that token ids stand for, special tokens included."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = reused(ForcedBoundaryBpe, tokenizer)
        for rows in batches:
            yield pd.Series([bpe.decode(r) for r in rows], dtype=object)

    return decode(ids)


def round_trip(text: Column | str, tokenizer: str) -> Column:
    """Token ids of each whole text and the text they decode to, as (ids, text).

    One worker per task does both, so that its memory holds one set of tables.
    """

    @F.pandas_udf("ids binary, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = reused(ForcedBoundaryBpe, tokenizer)
        for texts in batches:
            ids = [bpe.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "text": [bpe.decode(i) for i in ids]})

    return both(text)


def bpe_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of token ids, and digests of the ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", round_trip("text", tokenizer_json("byte_bpe_50k.json")).alias("r")).select("doc_id", "r.*")
    return found.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
