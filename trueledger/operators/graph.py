"""Connected components of a bipartite graph as an iterative DataFrame job.

Records (ids) link to attributes (for example a normalised e-mail); two ids belong to one
component when a chain of shared attributes connects them. The graph is never expanded to
id–id pairs, which would be quadratic in the size of a shared attribute.

Each round propagates the smallest id label across the attribute nodes (a ``min`` aggregate,
combined map-side) and then jumps each label to its own label (pointer jumping), which halves
chain lengths. Labels are stored reliably every round, so plan size stays constant and a lost
executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trueledger.session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, attr: str, max_rounds: int = 64) -> DataFrame:
    """Component label (the smallest node id) of every node.

    ``nodes`` holds the distinct ids in column ``node``; ``edges`` holds ``(node, attr)``
    links with non-null values. Returns ``node, component``.
    """
    links = edges.select(node, attr).dropDuplicates()
    labels = cut_lineage(nodes.select(node).distinct().withColumn("component", F.col(node)))
    for _ in range(max_rounds):
        attr_label = links.join(labels, node).groupBy(attr).agg(F.min("component").alias("_al"))
        via_attr = links.join(attr_label, attr).groupBy(node).agg(F.min("_al").alias("_nl"))
        step = labels.join(via_attr, node, "left").select(
            node, F.least("component", F.coalesce("_nl", "component")).alias("component")
        )
        # Pointer jumping: adopt the label of the node named by the current label.
        jump = step.alias("a").join(
            step.select(F.col(node).alias("_target"), F.col("component").alias("_jl")).alias("b"),
            F.col("a.component") == F.col("b._target"),
            "left",
        )
        new_labels = cut_lineage(
            jump.select(F.col(f"a.{node}").alias(node), F.least("a.component", F.coalesce("_jl", "a.component")).alias("component"))
        )
        changed = new_labels.alias("n").join(labels.alias("o"), node).filter(F.col("n.component") != F.col("o.component"))
        labels = new_labels
        if changed.isEmpty():
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return labels
