"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederflow.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (a, b): the smallest node it reaches.

    Every round points each node to the smallest of its neighbours and itself, follows the pointers
    two steps, and merges the nodes that then share a label. The edges between merged nodes go, so
    each round works on a smaller graph; rounds end when no edge is left. Each is written to the
    shared folder, so a lost executor costs no more than the round at hand.
    """
    left = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    labels = None
    while labels is None or not left.isEmpty():
        near = left.select("a", "b").union(left.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("to"))
        near = stored(near, "pointers")
        further = near.select(F.col("node").alias("to"), F.col("to").alias("next"))
        steps = stored(near.join(further, "to").select("node", F.col("next").alias("to")).join(further, "to").select(
            "node", F.col("next").alias("to")), "steps")
        labels = steps.select("node", F.col("to").alias("component")) if labels is None else stored(labels.join(
            steps.withColumnRenamed("node", "component"), "component", "left").select("node", F.coalesce("to", "component").alias("component")), "labels")
        a, b = (steps.select(F.col("node").alias(n), F.col("to").alias(f"new_{n}")) for n in "ab")
        merged = left.join(a, "a").join(b, "b").where("new_a <> new_b")
        left = stored(merged.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "edges")
    return labels
