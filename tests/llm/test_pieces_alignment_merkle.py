"""SentencePiece encoding, token alignment and the Merkle manifest, against libraries and plain versions."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trueledger.llm import alignment, merkle, piece_bpe
from trueledger.llm.word_ids import byte_letters, tokenizer_json

LONG = "internationalisation" * 300
ODD = [None, "", " ", " \n ", "one", "A b\tc  d", "x " * 3000, LONG, "don't <s> <|endoftext|>! é漢\x85 Σ", "a▁b", "same same", "same same", "\n"]
# made up for the test: columns named like those that the operations add
CLASH = "doc_id long, text string, source string, lang string, n_chars int, ids string, chunk int, pairs int, leaf int, _tree int, root string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def ids_digest(ids):
    return hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


@pytest.fixture(scope="module")
def model():
    return piece_bpe.piece_model("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    texts = [*ODD, *("\n".join(draw.choices(["some words", "and others", "é漢", "..."], k=draw.randint(1, 9))) for _ in range(300))]
    return [(7 * k, text, draw.choice([None, "", "a", "é", "z"]), draw.choice([None, "en"]), k, *["clash", 1, 1, 1, 1, "clash"]) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folders(spark, rows, tmp_path_factory):
    """Data folders with these documents and with none."""
    top = tmp_path_factory.mktemp("documents")
    for name, content in (("full", rows), ("empty", [])):
        spark.createDataFrame(content, CLASH).write.parquet(f"{top}/{name}/documents.parquet")
    return {name: f"{top}/{name}" for name in ("full", "empty")}


def test_pieces_equal_the_library_on_random_texts(model):
    draw, own, library = random.Random(1), piece_bpe.PieceBpe(model), SentencePieceProcessor(model_proto=model)
    letters = [*"aetheinon   \n\t'=-_.,!09éçß漢ゼ😀́▁", "<s>", "<0x0A>", "    ", "ing", " the", "====", LONG[:37]]
    for _ in range(5000):
        text = "".join(draw.choices(letters, k=draw.randint(0, 25)))
        assert own.ids(text) == library.encode(text), text
        assert own.decode(own.encode(text)) == library.decode(library.encode(text))
    stray = np.array([5, 240, 13, 0, 400], "<u4")  # byte pieces that are no text, and the unknown id
    assert own.decode(stray.tobytes()) == library.decode(stray.tolist())


def test_piece_round_trips_equal_the_library(spark, folders, rows, model):
    library = SentencePieceProcessor(model_proto=model)
    want = []
    for row in rows:
        ids = library.encode(row[1] or "", add_bos=True, add_eos=True)
        want.append((row[0], len(ids), ids_digest(ids), digest(library.decode(ids))))
    assert sorted(map(tuple, piece_bpe.piece_round_trip_query(spark, folders["full"]).collect())) == want
    assert piece_bpe.piece_round_trip_query(spark, folders["empty"]).collect() == []


def plain_alignment(rows, model):
    """Groups and links by walking along both rows of tokens, as the query returns them."""
    byte, piece = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json")), SentencePieceProcessor(model_proto=model)
    byte.encode_special_tokens = True
    letters, links, groups, sizes = byte_letters(), {}, {}, {}
    for key, text in ((row[0], row[1]) for row in rows):
        links[key], groups[key], sizes[key] = [], [], (0, 0)
        if not text:
            continue
        found = byte.encode(" " + text, add_special_tokens=False)
        a = [(k, bytes(map(letters.__getitem__, t))) for k, t in zip(found.ids, found.tokens)]
        names = [(k, piece.id_to_piece(k)) for k in piece.encode(text)]
        b = [(k, bytes([int(t[1:-1], 16)]) if piece.is_byte(k) else t.replace("▁", " ").encode()) for k, t in names]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            continue
        owners = [[k for k, (_, t) in enumerate(side) for _ in t] for side in (a, b)]
        spans = list(dict.fromkeys(zip(*owners)))
        sizes[key], links[key] = (len(a), len(b)), [(a[i][0], b[j][0]) for i, j in spans]
        for n, (i, j) in enumerate(spans):
            if not n or (i != spans[n - 1][0] and j != spans[n - 1][1]):
                groups[key].append(({}, {}))
            groups[key][-1][0][i], groups[key][-1][1][j] = str(a[i][0]), str(b[j][0])
    counts, best = Counter(link for found in links.values() for link in found), defaultdict(int)
    for (_, right), count in counts.items():
        best[right] = max(best[right], count)
    for key, found in links.items():
        text = ";".join("|".join(",".join(side.values()) for side in group) for group in groups[key])
        most = sum(counts[link] == best[link[1]] for link in found)
        yield key, *sizes[key], len(groups[key]), len(found), most, sum(counts[link] for link in found), digest(text) if text else ""


def test_alignment_equals_a_walk_along_the_tokens(spark, folders, rows, model, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 500)
    want = sorted(plain_alignment(rows, model))
    assert sorted(map(tuple, alignment.document_alignment_query(spark, folders["full"]).collect())) == want
    assert sum(row[1] == 0 for row in want) == 3  # null, empty, and a text with the letter that stands for a space
    assert alignment.document_alignment_query(spark, folders["empty"]).collect() == []


def plain_tree(digests):
    """Root and, per leaf, the digests before and after it on each level."""
    nodes, proofs = [(d, [k]) for k, d in enumerate(digests)], [[] for _ in digests]
    while len(nodes) > 1:
        runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf].append(([d for d, _ in run[:k]], [d for d, _ in run[k + 1 :]]))
        nodes = [(digest(*[d for d, _ in run]), [leaf for _, leaves in run for leaf in leaves]) for run in runs]
    return nodes[0][0], proofs


def plain_manifest(rows):
    leaf = lambda row, text: digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], row[3], row[4], text)])
    sources = sorted({row[2] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted(row for row in rows if row[2] == s) for s in sources]
    trees = [plain_tree([leaf(row, row[1]) for row in group]) for group in members]
    root, above = plain_tree([subroot for subroot, _ in trees])
    for group, (subroot, proofs), rest in zip(members, trees, above):
        for row, proof in zip(group, proofs):
            text = row[1] and row[1].replace("\n", "") if zlib.crc32(str(row[0]).encode()) % 2 == 0 else row[1]
            node = leaf(row, text)
            for before, after in proof + rest:
                node = digest(*before, node, *after)
            siblings = digest(*[d for before, after in proof + rest for d in before + after])
            yield row[0], leaf(row, row[1]), subroot, root, siblings, node, node == root


@pytest.mark.parametrize("climb", [1, 5])
def test_manifest_equals_plain_trees(spark, folders, rows, monkeypatch, climb):
    monkeypatch.setattr(merkle, "CLIMB", climb)
    monkeypatch.setattr(merkle, "BLOCK", merkle.RUN**climb)
    want = sorted(plain_manifest(rows))
    assert sorted(map(tuple, merkle.document_manifest_query(spark, folders["full"]).collect())) == want
    assert {row[-1] for row in want} == {True, False}
    assert merkle.document_manifest_query(spark, folders["empty"]).collect() == []


def test_single_and_repeated_rows_have_places_of_their_own(spark):
    leaf = digest("x")
    one = spark.createDataFrame([(1, "a", leaf)], "k int, g string, d string")
    (row,) = merkle.with_proofs(one, "d", "g", ["k"]).collect()
    assert (row.subroot, row.root, row.proof) == (leaf, leaf, [])
    two = merkle.with_proofs(one.union(one), "d", "g", ["k"]).collect()
    assert sorted(r.proof for r in two) == [["." + leaf], [leaf + "."]] and {r.root for r in two} == {digest(leaf, leaf)}
