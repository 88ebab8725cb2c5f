"""Vector operations against brute force over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trueledger.llm import nearest, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def table():
    draw = np.random.default_rng(1)
    base = draw.normal(size=(400, 24))
    close = base[:100] + draw.normal(size=(100, 24)) * 0.2
    vectors = np.concatenate([base, close, base[:5], base[:5] * 2]).astype(np.float32)
    return vectors, np.arange(len(vectors)) % 3


def frame(spark, table):
    rows = [(k, v.tolist(), int(label)) for k, (v, label) in enumerate(zip(*table))]
    odd = [(1000, None, 1), (1001, [0.0] * 24, 1), (1002, [float("nan")] * 24, 1), (1003, rows[0][1], None), (1004, [1.0, None], 1), (1005, [], 1)]
    return spark.createDataFrame(rows + odd, SCHEMA)


@pytest.mark.parametrize("bucket", [1024, 20])
def test_linked_vectors_equal_brute_force(spark, table, monkeypatch, bucket):
    monkeypatch.setattr(vector_duplicates, "BUCKET_ROWS", bucket)
    vectors, labels = table
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    group = np.arange(len(vectors))
    for _ in range(20):
        group = np.array([group[own].min() for own in near])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates.vector_duplicates(frame(spark, table)).collect()}
    want = {k: (int(near[k].sum()) - 1, int(group[k]), bool(group[k] == k)) for k in range(len(vectors))}
    assert got == want | {k: (0, k, True) for k in range(1000, 1006)}


def test_neighbours_are_nearly_all_found(spark, table):
    vectors = table[0].astype(float)
    found = nearest.nearest_neighbours(frame(spark, table).where("vec_id != 1003"), F.col("vec_id") % 10 == 0, k=5).collect()
    hits = 0
    for query in range(0, len(vectors), 10):
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5] and query not in [r[1] for r in own]
        assert [r[2] for r in own] == pytest.approx([apart[r[1]] for r in own])
        apart[query] = np.inf
        hits += len({r[1] for r in own} & set(np.argsort(apart, kind="stable")[:5].tolist()))
    assert hits >= 0.9 * 5 * len(range(0, len(vectors), 10))
    few = nearest.nearest_neighbours(frame(spark, table).where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert nearest.nearest_neighbours(frame(spark, table).limit(0), F.lit(True)).count() == 0


def test_repeated_rows_take_no_ranks_from_other_neighbours(spark, table):
    once = frame(spark, table).where("vec_id < 200")
    ranked = lambda rows: sorted((r.query_id, r.rank, r.vec_id) for r in nearest.nearest_neighbours(rows, F.col("vec_id") == 7, k=10).collect())
    found = ranked(once.union(once))
    assert [r[1] for r in found] == list(range(1, 11)) and len({r[2] for r in found}) == 10


def test_substring_index_finds_every_code_within_the_radius():
    codes = np.random.default_rng(2).integers(0, 2**16, (300, 16)).astype(np.uint16)
    codes[100:] = codes[:200] ^ (np.random.default_rng(3).random((200, 16)) < 0.3).astype(np.uint16)
    index = nearest.SubstringIndex(codes)
    for radius in (0, 3, 17, 110, 256):
        want = np.flatnonzero(nearest.differing(codes, codes[5]) <= radius)
        assert index.within(codes[5], radius).tolist() == want.tolist()


def test_labels_may_be_text_and_rows_without_an_id_link_with_nothing(spark):
    rows = [(None, [1.0, 0.0], "a"), (2**60 + 1, [1.0, 0.01], "a"), (2**60 + 3, [1.0, 0.02], "a"), (7, [1.0, 0.0], "b"), (None, [1.0, 0.01], "a")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    got = [tuple(r) for r in vector_duplicates.vector_duplicates(vectors).orderBy("vec_id").collect()]
    first = 2**60 + 1
    assert got == [(None, 0, None, True)] * 2 + [(7, 0, 7, True), (first, 1, first, True), (first + 2, 1, first, False)]
