"""Grouping entities linked through shared attributes: connected components.

Users and the addresses they share form a bipartite graph.  Labels start as
each user's own id; each round, every address takes the smallest label among
its users and every user takes the smallest label among its addresses, then
labels jump to the label of their label (shortcutting), which shortens long
chains.  Rounds stop when no label changes.  Each round is two shuffled
aggregations with map-side combine, so an address shared by a third of all
users is reduced before it reaches a task.

Iterations grow Spark lineage, so each round's labels are written as a table
into the cluster's shared checkpoint folder and read back; a lost executor
then recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import discard, materialize


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Component labels for ``node`` values linked through shared ``via`` values.

    ``edges`` holds ``(node, via)`` pairs; pairs with a null are ignored.
    Returns ``node, group_id, group_size`` where ``group_id`` is the smallest
    node of the component.  Labels only fall and stay inside their component,
    so the rounds end by themselves when none changes.
    """
    pairs = materialize(edges.select(F.col(node).alias("n"), F.col(via).alias("v")).dropna().distinct(),
                        "graph-edges")
    labels = materialize(pairs.select("n").distinct().select("n", F.col("n").alias("label"),
                                                             F.lit(True).alias("changed")), "graph-labels")
    while not labels.where("changed").isEmpty():
        via_label = pairs.join(labels, "n").groupBy("v").agg(F.min("label").alias("vl"))
        pulled = pairs.join(via_label, "v").groupBy("n").agg(F.min("vl").alias("pl"))
        stepped = labels.join(pulled, "n").select("n", F.col("label").alias("old"),
                                                  F.least("label", "pl").alias("label"))
        jump = stepped.select(F.col("n").alias("__n"), F.col("label").alias("__l"))
        shortcut = stepped.join(jump, stepped["label"] == jump["__n"]).select(
            "n", F.least("label", "__l").alias("label"), (F.least("label", "__l") != F.col("old")).alias("changed"))
        previous, labels = labels, materialize(shortcut, "graph-labels")
        discard(previous)
    discard(pairs)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("n").alias(node), F.col("label").alias("group_id"), "group_size")
