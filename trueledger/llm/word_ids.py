"""Token ids of whole texts by a word tokenizer, with every distinct word encoded once.

For tokenizers that drop white space and never let a token cross it: the ids of a text are
then those of its words in a row. The words' ids are kept as bytes, so encoding a text is a
look-up and a join.
"""

from __future__ import annotations

import os
import unicodedata
from functools import reduce

import numpy as np
from pyspark import TaskContext
from tokenizers import Tokenizer


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``), as text.

    The text is sent to the executors, which need not reach the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes stand
    for themselves, the others follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def reused(kind: type, *args):
    """``kind(*args)``, or the one that an earlier task in this worker process made.

    Spark's Python workers outlive their tasks and keep the classes sent to them. An encoder that
    hangs on its class thus serves all tasks of a worker, with the words it has met.
    """
    if TaskContext.get() is None:
        return kind(*args)
    if getattr(kind, "made", (None,))[0] != args:
        kind.made = (args, kind(*args))
    return kind.made[1]


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, encoded on first use."""

    SPACE = "\n\t\r\f\v"
    MARKS = ".,;:!?"
    #: Words kept, and their greatest length. Frequent words are among the first; of the others few
    #: would be met again, and texts without white space would fill the memory.
    MOST, LONGEST = 500_000, 64

    def __init__(self, tokenizer: str, special: bool = True):
        """``special``: whether strings of special tokens in a text become those tokens."""
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = not special
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = self._ids
        if ids("a\nb c") != ids("a") + ids("b") + ids("c"):
            raise ValueError("the tokenizer keeps white space; its texts can't be encoded by word")
        self.letters = str.maketrans({chr(b): letter for letter, b in byte_letters().items()})
        self.folds = ids("Word") == ids("word")
        self.direct = self.folds and ids("wörd") == self._word_ids("wörd")
        self.splits = ids("word.") == ids("word") + ids(".")

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word_ids(self, word: str) -> bytes:
        """Ids of a lower-case word of letters, which the rules around the model leave as it is."""
        spelled = word.encode().decode("latin-1").translate(self.letters)
        return np.array([token.id for token in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if self.splits and word[-1:] and word[-1] in self.MARKS and word[-2:-1].lower().isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif self.direct and word.isalpha() and unicodedata.is_normalized("NFC", word) and "Σ" not in word:
            lower = word.lower()  # but for a final sigma, as the tokenizer does it
            ids = self._word_ids(word) if lower == word else self[lower]
        else:
            ids = self._ids(word)
        if len(self) < self.MOST and len(word) <= self.LONGEST:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; null is empty."""
        spaced = reduce(lambda t, c: t.replace(c, " "), self.SPACE, text or "")
        return b"".join(map(self.__getitem__, spaced.split(" ")))
