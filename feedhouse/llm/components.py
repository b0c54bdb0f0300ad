"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.buffers import written


def components(links: DataFrame) -> DataFrame:
    """The component of each node in ``links`` (``a``, ``b``): columns ``node`` and ``component``, one of its nodes.

    Each round folds every node into the smallest of its neighbours and itself, and keeps only links between different
    nodes. The links shrink by a constant factor on average when names are spread like hashes. Rounds are written to
    the shared folder.
    """
    links, labels = written(links.where("a <> b").select("a", "b").distinct(), "links"), None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        folded = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "folded")
        left, right = (folded.select(F.col("node").alias(side), F.col("component").alias(f"new_{side}")) for side in "ab")
        links = written(links.join(left, "a").join(right, "b").where("new_a <> new_b")
                        .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
        labels = folded if labels is None else relabel(labels, folded)
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def relabel(labels: DataFrame, newer: DataFrame) -> DataFrame:
    """Carry labels on to the components that ``newer`` gives to them; nodes that only ``newer`` has are added."""
    step = newer.select(F.col("node").alias("component"), F.col("component").alias("later"))
    moved = labels.join(step, "component", "left").select("node", F.coalesce("later", "component").alias("component"))
    return written(moved.unionByName(newer.join(labels, "node", "left_anti").select("node", "component")), "labels")
