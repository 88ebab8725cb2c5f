"""Secrets in texts: three fixed rules, and a character convolutional network for the rest.

The rules find assignments to names such as ``password``, access keys and long hexadecimal
strings. Every other candidate, a run of 12 or more characters of the kind secrets are made of,
is judged by a small network from its characters and those around it; long plain words are among
the findings it learns to reject. The network looks at a candidate from every place where a secret
may start in it, and the highest score counts, so a key at the end of a long address is seen.
The network learns from labelled findings: a bounded sample of secrets and one of other candidates,
each drawn from all documents and labelled by the rules. Most secrets are shown to it without their
names, amid the words around some other candidate, and many as random keys of letters or of letters
and digits, so that it knows a secret by its own shape too; some plain words are shown in capitals.
Its scores are calibrated on findings kept back from training. One threshold is the highest that
still finds the wanted share of secrets without their names, even of the shortest random keys. A
second one, which masking uses, also limits the share of other candidates that are taken for secrets.

Positions are code points, ends exclusive. Defined results for odd input: null texts are
empty, an empty table gives an empty result, repeated rows are scanned each, and other columns of the
documents play no part; with too few findings to learn from, only the rules apply.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from string import ascii_letters, digits

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.sources import read_table

#: Rule, pattern, group that holds the secret, and its least length; kinds in order of rank.
RULES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
LEARNED = "learned"
KINDS = [*(rule[0] for rule in RULES), LEARNED]
SHORTEST = 12
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % SHORTEST)

BEFORE, INSIDE, AFTER = 24, 32, 8
WIDTH, DIMS, FILTERS = 5, 8, 24
#: Characters of random keys.
SPELLINGS = [np.frombuffer(letters.encode(), np.uint8) for letters in (ascii_letters, ascii_letters + digits)]
#: Windows that the network scores at a time.
VIEWS = 1024
#: Most findings that are learned from, half of them secrets.
SAMPLE_FINDINGS = 20_000
#: First filter position that reaches into the candidate.
SPLIT = BEFORE - WIDTH + 1
#: Each character as random numbers and its class: small letter, capital, digit or other sign.
CLASSES = np.array([[c.islower(), c.isupper(), c.isdigit(), not c.isalnum()] for c in map(chr, range(1, 128))])
LETTERS = np.vstack([np.zeros((1, DIMS + 4)), np.hstack([np.random.default_rng(5).normal(size=(127, DIMS)), CLASSES])]).astype(np.float32)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def rule_matches(text: str) -> list[tuple[int, int, str, int]]:
    """Matches of each rule, leftmost and not overlapping within a kind, as (start, end, kind,
    start of the secret itself); the secret ends with the match."""
    found = []
    for rank, (_, pattern, group, least) in enumerate(RULES):
        found += [(m.start(), rank, m.end(), m.start(group)) for m in pattern.finditer(text) if len(m.group(group)) >= least]
    return [(start, end, RULES[rank][0], secret) for start, rank, end, secret in sorted(found)]


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of each rule as (start, end, kind)."""
    return [match[:3] for match in rule_matches(text)]


def other_candidates(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Candidates in the text before, between and after the rules' matches."""
    runs, at = [], 0
    for start, end, _ in [*spans, (len(text), len(text), "")]:
        if at < start:
            runs += [m.span() for m in CANDIDATE.finditer(text, at, start)]
        at = max(at, end)
    return runs


def window(text: str, start: int, end: int) -> bytes:
    """The candidate and its surroundings in fixed places; characters beyond ASCII count as one."""
    parts = (text[max(start - BEFORE, 0) : start].rjust(BEFORE, "\0"), text[start : min(end, start + INSIDE)].ljust(INSIDE, "\0"), text[end : end + AFTER].ljust(AFTER, "\0"))
    return "".join(parts).encode("ascii", "replace")


def starts(start: int, end: int) -> range:
    """Places in a candidate where a secret may start."""
    return range(start, max(start, end - SHORTEST) + 1)


@dataclass
class SecretModel:
    """The network's weights, its calibration (slope and shift of the score) and two thresholds:
    ``threshold`` finds the wanted share of secrets, and at ``certain`` or above few other
    candidates are found besides."""

    weights: list[np.ndarray]
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5
    certain: float = 0.5

    def responses(self, windows: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Characters under each filter position, the filters' responses there, and each position's
        share in the candidate."""
        codes = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1) & 127
        x = np.lib.stride_tricks.sliding_window_view(LETTERS[codes], WIDTH, axis=1).reshape(len(windows), -1, LETTERS.shape[1] * WIDTH)
        share = (codes[:, BEFORE : BEFORE + INSIDE - WIDTH + 1] > 0) & (codes[:, BEFORE + WIDTH - 1 : BEFORE + INSIDE] > 0)
        return x, np.maximum(x @ self.weights[0] + self.weights[1], 0), (share / np.maximum(share.sum(axis=1, keepdims=True), 1)).astype(np.float32)

    def features(self, y: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Largest response before and from the candidate on, since what a word means depends on its
        place, and the mean response within it, since a key differs from a word throughout."""
        within = np.einsum("npf,np->nf", y[:, BEFORE : BEFORE + share.shape[1]], share)
        return np.concatenate([y[:, :SPLIT].max(axis=1), y[:, SPLIT:].max(axis=1), within], axis=1)

    def logit(self, windows: list[bytes]) -> np.ndarray:
        return self.features(*self.responses(windows)[1:]) @ self.weights[2] + self.weights[3][0]

    def score(self, windows: list[bytes]) -> np.ndarray:
        """Calibrated probability that each candidate is a secret."""
        if not windows:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logit(windows) + self.shift, -30, 30)))

    def highest(self, candidates: list[tuple[str, int, int]]) -> np.ndarray:
        """Highest score of each candidate (text, start, end) over all places in it."""
        best = np.zeros(len(candidates))
        views = ((row, window(text, at, end)) for row, (text, start, end) in enumerate(candidates) for at in starts(start, end))
        for part in batched(views, VIEWS):
            rows, windows = zip(*part)
            np.maximum.at(best, list(rows), self.score(list(windows)))
        return best


def inner(view: bytes) -> bytes:
    """What a window shows of its candidate."""
    return view[BEFORE : BEFORE + INSIDE].rstrip(b"\0")


def amid(found: bytes, other: bytes) -> bytes:
    """A finding in the middle of another window's surroundings."""
    return other[:BEFORE] + found.ljust(INSIDE, b"\0") + other[BEFORE + INSIDE :]


def random_key(longest: int, draw: np.random.Generator) -> bytes:
    """A random key of at most ``longest`` characters, of letters only or of letters and digits."""
    letters = SPELLINGS[draw.integers(len(SPELLINGS))]
    return letters[draw.integers(len(letters), size=draw.integers(SHORTEST, max(SHORTEST, longest) + 1))].tobytes()


def train(
    windows: list[bytes], secret: np.ndarray, recall: float = 0.98, false_share: float = 0.01, updates: int = 1200, seed: int = 0
) -> SecretModel | None:
    """Fits, calibrates and sets the thresholds; None with fewer than 20 findings of a class.

    Every update sees as many secrets as other candidates, however rare either is.
    """
    secret = np.asarray(secret, np.float32)
    if min(secret.sum(), len(secret) - secret.sum()) < 20:
        return None
    draw = np.random.default_rng(seed)
    learned, kept = [], []
    for rows in (np.flatnonzero(secret > 0), np.flatnonzero(secret == 0)):
        rows = draw.permutation(rows)
        kept.append(rows[: len(rows) // 4])
        learned.append(rows[len(rows) // 4 :])

    def secrets(rows: np.ndarray, others: np.ndarray, forms: np.ndarray) -> list[bytes]:
        """Secrets as they are (0, 1), without their names (2), or as random keys of any (3) or the least length (4)."""
        around = [windows[i] for i in draw.choice(others, len(rows))]
        spelled = lambda i, form: inner(windows[i]) if form == 2 else random_key(len(inner(windows[i])) if form == 3 else SHORTEST, draw)
        return [windows[i] if form < 2 else amid(spelled(i, form), other) for i, form, other in zip(rows, forms, around)]

    def rejected(rows: np.ndarray) -> list[bytes]:
        """Other candidates, a few of them in capitals or with one."""
        forms = draw.integers(12, size=len(rows))
        change = {0: bytes.upper, 1: bytes.capitalize}
        return [amid(change[form](inner(windows[i])), windows[i]) if form in change else windows[i] for i, form in zip(rows, forms)]

    size = LETTERS.shape[1] * WIDTH
    weights = [draw.normal(size=(size, FILTERS)) * 0.15, np.zeros(FILTERS), np.zeros(3 * FILTERS), np.zeros(1)]
    model = SecretModel([w.astype(np.float32) for w in weights])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    half, wanted = 32, np.repeat(np.float32([1, 0]), 32)
    for step in range(1, updates + 1):
        own = secrets(draw.choice(learned[0], half), learned[1], draw.integers(5, size=half)) + rejected(draw.choice(learned[1], half))
        x, y, share = model.responses(own)
        pooled = model.features(y, share)
        slope = (1 / (1 + np.exp(-(pooled @ model.weights[2] + model.weights[3][0]))) - wanted) / len(own)
        first, second, within = np.split(slope[:, None] * model.weights[2], 3, axis=1)
        back = np.zeros_like(y)
        back[:, BEFORE : BEFORE + share.shape[1]] = share[:, :, None] * within[:, None]
        row, column = np.ogrid[: len(own), :FILTERS]
        back[row, y[:, :SPLIT].argmax(axis=1), column] += first
        back[row, SPLIT + y[:, SPLIT:].argmax(axis=1), column] += second
        back *= y > 0
        flat = back.reshape(-1, FILTERS)
        slopes = [x.reshape(-1, size).T @ flat, flat.sum(axis=0), pooled.T @ slope, slope.sum(keepdims=True)]
        rate = 0.01 * (1 - step / (updates + 1))
        for w, g, (mean, square) in zip(model.weights, slopes, moments):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    # calibration: a logistic curve through the scores of findings kept back, all without names
    hidden = [secrets(draw.choice(kept[0], 1000), kept[1], np.full(1000, form)) for form in (2, 3, 4)]
    others = [windows[i] for i in kept[1]]
    logit = np.concatenate([model.logit(hidden[0]), model.logit(hidden[1]), model.logit(others)])
    truth = np.repeat([1.0, 0.0], [2000, len(others)])
    a = np.array([1.0, 0.0])
    inputs = np.stack([logit, np.ones_like(logit)], axis=1).astype(float)
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(inputs @ a, -30, 30)))
        slope = inputs.T @ (p - truth) / len(truth) + 0.001 * (a - [1.0, 0.0])
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs / len(truth) + 0.001 * np.eye(2)
        a -= 0.5 * np.linalg.solve(curve, slope)
    model.slope, model.shift = map(float, a)
    model.threshold = min(float(np.quantile(model.score(form), 1 - recall, method="lower")) for form in hidden)
    shown = [(view.replace(b"\0", b" ").decode("ascii"), BEFORE, BEFORE + len(inner(view))) for view in others]
    model.certain = max(model.threshold, float(np.nextafter(np.quantile(model.highest(shown), 1 - false_share, method="higher"), 2)))
    return model


def rejected_windows(text: str, start: int, end: int) -> Iterator[bytes]:
    """Windows of a candidate that holds no secret: at its start and at a place drawn by its text."""
    places = starts(start, end)
    for at in {start, places[zlib.crc32(text[start:end].encode()) % len(places)]}:
        yield window(text, at, end)


def labelled_findings(text: Column | str) -> Column:
    """Windows of all candidates of each text, and whether a rule matched them."""

    @F.pandas_udf("array<struct<window:binary,secret:boolean>>")
    def found(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            matches = rule_matches(text or "")
            others = [w for a, b in other_candidates(text or "", [m[:3] for m in matches]) for w in rejected_windows(text, a, b)]
            rows.append([{"window": window(text, a, b), "secret": True} for _, b, _, a in matches] + [{"window": w, "secret": False} for w in others])
        return pd.Series(rows)

    return found(text)


def fit(docs: DataFrame, findings: int = SAMPLE_FINDINGS) -> SecretModel | None:
    """Learns from at most ``findings`` different findings of all documents, half of them secrets.

    Findings of each class are dealt by hash into as many buckets as the sample may hold, and
    each bucket gives one, so rare secrets are kept however many other candidates there are.
    """
    found = docs.select(F.explode(labelled_findings("text")).alias("f")).select("f.*", F.xxhash64("f.window").alias("hash"))
    buckets = found.groupBy("secret", F.pmod("hash", F.lit(findings // 2)).alias("bucket"))
    table = buckets.agg(F.min_by("window", "hash").alias("window")).toPandas().sort_values(["secret", "bucket"])
    return train([bytes(w) for w in table["window"]], table["secret"].to_numpy(np.float32))


def all_spans(texts: pd.Series, model: SecretModel | None, certain: bool = False) -> list[list[tuple[int, int, str]]]:
    """Spans (start, end, kind) of each text by start, then kind; one call of the network for all.
    With ``certain``, the network adds only candidates that meet its stricter threshold."""
    spans = [rule_spans(t or "") for t in texts]
    if model:
        others = [(k, *span) for k, t in enumerate(texts) for span in other_candidates(t or "", spans[k])]
        scores = model.highest([(texts.iloc[k], a, b) for k, a, b in others])
        for (k, a, b), score in zip(others, scores):
            if score >= (model.certain if certain else model.threshold):
                spans[k].append((a, b, LEARNED))
    return [sorted(own, key=lambda s: (s[0], KINDS.index(s[2]))) for own in spans]


def secret_spans(text: Column | str, model: SecretModel | None) -> Column:
    """Secrets of each whole text as an array of (kind, start, end)."""

    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in own] for own in all_spans(texts, model)])

    return found(text)


def redacted(text: Column | str, model: SecretModel | None, mask: str = "[secret]") -> Column:
    """The text with ``mask`` in place of each certain secret; null stays null."""

    @F.pandas_udf("string")
    def hidden(texts: pd.Series) -> pd.Series:
        rows = []
        for text, spans in zip(texts, all_spans(texts, model, certain=True)):
            parts, at = [], 0
            for start, end, _ in spans:
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            rows.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(rows, dtype=object)

    return hidden(text)


def document_secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: matches of each rule, a digest of them, and all spans in order."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_spans("text", fit(docs)).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != LEARNED)
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(rule[0]) for rule in RULES], F.sha2(joined(base), 256).alias("base_sha256"), joined("found").alias("spans"))
