"""SentencePiece BPE by backtracking over longest matches.

A SentencePiece BPE model joins the neighbours whose union is the best-scored piece until none is
left. The result can be found without simulating that on the whole text: a row of pieces is
what merging gives exactly if every two neighbours, merged anew from their characters, give the same
two pieces again. So the encoder takes the longest piece that an Aho-Corasick automaton finds at a
place, falls back to shorter ones while it does not go with the piece before it, and steps back
where none does. A bit field marks the places that led nowhere, so none is tried twice.

No piece holds white space after another character, so texts are cut there, and the ids of short words
are looked up when they are met again. Characters without a piece become their UTF-8 bytes.
The ids and texts equal those of the ``sentencepiece`` library for the same model.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise
from math import inf

import pandas as pd
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trueledger.llm.word_ids import reused
from trueledger.sources import read_table

SPACE = "▁"
#: Spaces with what follows them up to the next space or line end.
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
MARKS = ".,;:!?%#\"')"
#: A text on which models that change their texts before encoding, or treat spaces in another way, differ.
PROBE = " Two  words,\tﬁve Å\n ▁é <s>"


def piece_model(name: str, folder: str | None = None) -> bytes:
    """The model file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``), to be sent to the executors."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Neighbours(dict):
    """Whether merging leaves two neighbouring pieces as they are, by the pair; holds the answers."""

    MOST = 400_000

    def __init__(self, costs: dict[str, float]):
        super().__init__()
        self.costs = costs

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging: best score first, then from the left."""
        parts, cost = list(text), self.costs
        joined = [cost.get(a + b, inf) for a, b in pairwise(parts)]
        while joined and (best := min(joined)) < inf:
            k = joined.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del joined[k]
            if k < len(joined):
                joined[k] = cost.get(parts[k] + parts[k + 1], inf)
            if k:
                joined[k - 1] = cost.get(parts[k - 1] + parts[k], inf)
        return parts

    def __missing__(self, pair: tuple[str, str]) -> bool:
        stays = self.merged("".join(pair)) == [*pair]
        if len(self) < self.MOST:
            self[pair] = stays
        return stays


class PieceBpe(dict):
    """Encoder and decoder for a SentencePiece BPE model; holds the ids of short words met so far."""

    #: Words kept, and their greatest length: texts without white space would fill the memory.
    MOST, LONGEST = 400_000, 64

    def __init__(self, model: bytes):
        super().__init__()
        self.library = library = SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        spelled = [library.id_to_piece(k) for k in every]
        self.bytes = [spelled[k].replace(SPACE, " ").encode() for k in every]
        self.byte_ids: dict[int, int] = {}
        costs: dict[str, float] = {}
        self.numbers: dict[str, int] = {}
        for k in every:
            if library.is_byte(k):
                value = int(spelled[k][1:-1], 16)
                self.bytes[k], self.byte_ids[value] = bytes([value]), k
            elif library.is_control(k):
                self.bytes[k] = b""
            elif library.is_unknown(k):
                self.bytes[k] = library.decode([k]).encode()
            else:
                costs[spelled[k]], self.numbers[spelled[k]] = -library.get_score(k), k
        self.fits = Neighbours(costs)
        self.found = Automaton()
        for piece in self.numbers:
            if self.fits.merged(piece) == [piece]:  # others never come out of merging
                self.found.add_word(piece, piece)
        self.found.make_automaton()
        #: The longest piece that a piece begins with, itself excluded.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.found), None) for p in self.found}
        letters = [p for p in self.numbers if len(p) == 1]
        self.unknown = re.compile(f"([^{re.escape(''.join(letters))}])")
        inside = {p[k : k + 2] for p in self.found for k in range(len(p) - 1)}
        #: Letters with a mark after them that no piece joins.
        self.apart = {a + b for a in letters if a.isalnum() for b in MARKS} - inside
        if "\n" in self.numbers or any(SPACE in piece.lstrip(SPACE) for piece in self.found) or self.ids(PROBE) != library.encode(PROBE):
            raise ValueError("the model joins words or changes its texts; they can't be encoded by word")

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text in which every character has one."""
        row, place = [], 0
        for _, piece in self.found.iter_long(text):  # the longest matches often go together throughout
            if row and not self.fits[row[-1], piece]:
                break
            row.append(piece)
            place += len(piece)
        longest = lambda start: next(self.found.iter_long(text, start))[1] if start < len(text) else None
        failed = bytearray(len(text) // 8 + 1)
        while place < len(text):
            while piece:
                end = place + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (not row or self.fits[row[-1], piece]):
                    break
                piece = self.shorter[piece]
            if piece:
                row.append(piece)
                place, piece = end, longest(end)
            else:
                failed[place >> 3] |= 1 << (place & 7)
                back = row.pop()
                place, piece = place - len(back), self.shorter[back]
        return row

    def __missing__(self, word: str) -> bytes:
        head = word.rstrip(MARKS)
        if head and word[len(head) - 1 : len(head) + 1] in self.apart:
            return self[head] + self[word[len(head) :]]  # a word before marks is often met without them, too
        ids = array("I")
        for k, part in enumerate(self.unknown.split(word)):
            if k % 2:
                ids.extend([self.byte_ids.get(b, self.library.unk_id()) for b in part.encode()])
            else:
                ids.extend(map(self.numbers.__getitem__, self.pieces(part)))
        if len(self) < self.MOST and len(word) <= self.LONGEST:
            self[word] = ids.tobytes()
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; null is empty."""
        return b"".join(map(self.__getitem__, WORD.findall(SPACE + text.replace(" ", SPACE)))) if text else b""

    def ids(self, text: str) -> list[int]:
        return memoryview(self.encode(text)).cast("I").tolist()

    def decode(self, ids: bytes) -> str:
        """The text of ids, without the space that encoding puts first."""
        numbers = memoryview(ids).cast("I")
        try:
            return b"".join(map(self.bytes.__getitem__, numbers)).decode().removeprefix(" ")
        except UnicodeDecodeError:  # byte pieces that are no text
            return self.library.decode(numbers.tolist())


def piece_round_trip(text: Column | str, model: bytes) -> Column:
    """Ids of each whole text between the begin and end id, and the text they decode to, as (ids, text).

    Null and empty texts have these two ids alone and decode to an empty text.
    """

    @F.pandas_udf("ids binary, text string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = reused(PieceBpe, model)
        begin, end = (k.to_bytes(4, "little") for k in (bpe.library.bos_id(), bpe.library.eos_id()))
        for texts in batches:
            ids = [begin + bpe.encode(t) + end for t in texts]
            yield pd.DataFrame({"ids": ids, "text": [bpe.decode(i) for i in ids]})

    return both(text)


def piece_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the text they decode to.

    Each row stands alone: repeated rows give repeated results, an empty table gives none, and
    further columns of the table are not read.
    """
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", piece_round_trip("text", piece_model("piece_bpe_32k.model")).alias("r")).select("doc_id", "r.*")
    return found.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
