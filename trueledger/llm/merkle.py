"""A Merkle manifest of a data set: one digest for all rows, and a proof for each row.

Rows are the leaves of one tree per source, and the tops of these trees are the leaves of a last one.
Every three consecutive nodes become the digest of their digests in a row, until one node is left.

The trees are evaluated by time-forward processing. Nodes are labelled by level and place, so that a
node follows its children, and a priority queue ordered by these labels delivers digests to parents: its
head always holds the inputs of the next node. Once the top is known, the sweep runs backwards and hands
every node the rest of its proof, its siblings and those of its ancestors. A task holds the nodes of a
few levels only; between tasks the sorted shuffle is the queue. So a tree of any size is spread
over many tasks, and all but the lowest levels are tiny.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trueledger.operators.windows import ordered_prefix
from trueledger.session import cut_lineage
from trueledger.sources import read_table

#: Nodes that become one, and how many levels a task climbs.
RUN, CLIMB = 3, 5
BLOCK = RUN**CLIMB


def record_digest(*columns: Column) -> Column:
    """Digest of a record: each value as its UTF-8 length, ``:`` and the value, ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def inner_nodes(digests: Sequence[str], rows: int) -> Iterator[tuple[int, int, list[str]]]:
    """Level, place and inputs of the nodes above ``digests``, lowest label first.

    ``rows`` is the number of nodes on this level in the whole tree. The sweep ends at a single node
    when these are all of them, else ``CLIMB`` levels higher.
    """
    queue = [(1, k // RUN, k, digest) for k, digest in enumerate(digests)]  # in order, hence a heap
    level = 0
    while rows > 1 and level < CLIMB:
        level, rows = level + 1, -(-rows // RUN)
        while queue[0][0] == level:
            place, inputs = queue[0][1], []
            while queue and queue[0][:2] == (level, place):
                inputs.append(heappop(queue)[3])
            yield level, place, inputs
            heappush(queue, (level + 1, place // RUN, place, node_digest(inputs)))


def node_digest(inputs: list[str]) -> str:
    return sha256("".join(inputs).encode()).hexdigest()


def _up(block: pa.Table) -> pa.Table:
    """The one node that a block of neighbours comes down to."""
    block = block.sort_by("_place")
    rows, top = block["_rows"][0].as_py(), block["_digest"][0].as_py()
    for _, _, inputs in inner_nodes(block["_digest"].to_pylist(), rows):
        top = node_digest(inputs)
    node = {"_tree": block["_tree"][:1], "_place": block["_block"][:1], "_rows": [-(-rows // BLOCK)], "_digest": [top]}
    return pa.table(node)


def _down(block: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of a block with their proofs; ``above`` holds the proof of the node they come down to."""
    block = block.sort_by("_place")
    nodes = list(inner_nodes(block["_digest"].to_pylist(), block["_rows"][0].as_py()))
    proofs = {(nodes[-1][0] if nodes else 0, 0): above["_proof"][0].as_py()}
    for level, place, inputs in reversed(nodes):
        rest = proofs.pop((level, place))
        for k in range(len(inputs)):
            step = "".join([*inputs[:k], ".", *inputs[k + 1 :]])
            proofs[level - 1, RUN * place + k] = [step, *rest]
    found = pa.array([proofs[0, k] for k in range(len(block))], pa.list_(pa.string()))
    top = pa.array([above["_top"][0].as_py()] * len(block), pa.string())
    return block.append_column("_proof", found).append_column("_top", top)


def _levels(leaves: DataFrame, order: Sequence[str]) -> list[DataFrame]:
    """Stored nodes of all trees, from the leaves to the tops, ``CLIMB`` levels apart."""
    placed = ordered_prefix(leaves, [F.col(c).asc_nulls_first() for c in order], ["_tree"])
    placed = placed.withColumnsRenamed({"_index": "_place", "_group_rows": "_rows"}).drop("_before", "_group_weight")
    block = F.expr(f"_place div {BLOCK}")
    levels = [cut_lineage(placed.withColumn("_block", block))]
    most = levels[0].agg(F.max("_rows")).first()[0] or 1
    while most > 1:
        nodes = levels[-1].select("_tree", "_block", "_place", "_rows", "_digest").groupBy("_tree", "_block")
        nodes = nodes.applyInArrow(_up, "_tree string, _place long, _rows long, _digest string")
        levels.append(cut_lineage(nodes.withColumn("_block", block)))
        most = -(-most // BLOCK)
    return levels


def _proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their proofs, from the proofs of the tops (``_tree, _top, _proof``)."""
    above = tops.select("_tree", F.lit(0).cast("long").alias("_block"), "_top", "_proof")
    for nodes in reversed(levels):
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema), "_proof array<string>", "_top string"])
        pairs = nodes.groupBy("_tree", "_block").cogroup(above.groupBy("_tree", "_block"))
        found = pairs.applyInArrow(_down, schema)
        above = found.select("_tree", F.col("_place").alias("_block"), "_top", "_proof")
    return found


def with_proofs(leaves: DataFrame, digest: str, group: str, order: Sequence[str]) -> DataFrame:
    """Adds ``subroot`` (top of the row's group), ``root`` and ``proof`` to rows with a ``digest``.

    Leaves are in ``order`` within a group, nulls first, and groups by name, null first. A proof has one
    text per level: the inputs of the node above, with ``.`` in the row's own place. Rows that tie in
    ``order`` are ordered by digest. Each repeated row is a leaf of its own. An empty table stays empty.
    """
    # null sorts before every name, and the empty name before the others
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    levels = _levels(leaves.withColumns({"_tree": tree, "_digest": F.col(digest)}), [*order, digest])
    tops = levels[-1].select(F.lit("").alias("_tree"), F.col("_tree").alias("_name"), "_digest")
    last = _levels(tops, ["_name"])
    none = F.array().cast("array<string>")
    proven = _proven(last, last[-1].select("_tree", F.col("_digest").alias("_top"), none.alias("_proof")))
    root = last[-1].select("_digest").first()
    subroots = proven.select(F.col("_name").alias("_tree"), F.col("_digest").alias("_top"), "_proof")
    found = _proven(levels, subroots)
    return found.select(
        *leaves.columns, F.col("_top").alias("subroot"), F.lit(root and root[0]).alias("root"), F.col("_proof").alias("proof")
    )


def folded(digest: Column | str, proof: Column | str) -> Column:
    """The root that a row's digest leads to by its proof."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.replace(step, F.lit("."), node), 256))


def siblings_digest(proof: Column | str) -> Column:
    """Digest of the siblings in a proof, from the row's own up to those of its group."""
    return F.sha2(F.translate(F.array_join(proof, ""), ".", ""), 256)


def document_manifest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of ``documents`` by source, and whether it notices line breaks lost from half of the texts.

    The texts of documents whose id has an even checksum are verified without their line breaks; all others
    as they are. Nulls are values of their own, and further columns of the table are not read.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ["doc_id", "source", "lang", "n_chars"]]
    text = F.col("text")
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    seen = F.when(damaged, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    leaves = docs.select("doc_id", "source", record_digest(*fields, text).alias("leaf"), record_digest(*fields, seen).alias("_seen"))
    found = with_proofs(leaves, "leaf", "source", ["doc_id"]).withColumn("folded_root", folded("_seen", "proof"))
    return found.select(
        "doc_id", "leaf", "subroot", "root", siblings_digest("proof").alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
