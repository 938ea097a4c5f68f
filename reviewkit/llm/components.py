"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.sources.tables import shared_work_dir


def label_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (columns a and b, of type long): node and component, its smallest node.

    Each round a node is merged into its smallest neighbour, or into that one's. Edges then join what
    is left, and those within one node go, so the graph shrinks by more than half a round if nodes are
    hash values; numbers that grow along a path would take many rounds. At the end the merges are
    followed back. Rounds are cut by checkpoints in the shared folder.
    """
    shared_work_dir(edges.sparkSession)
    ends = lambda table: table.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
    merges, left = [], ends(edges).checkpoint()
    while not merges or not left.isEmpty():
        # A node without smaller neighbours stays; it is a smaller neighbour itself.
        smallest = left.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("near"))
        further = smallest.select(F.col("node").alias("near"), F.col("near").alias("_next"))
        merged = smallest.join(further, "near", "left").select("node", F.coalesce("_next", "near").alias("component")).checkpoint()
        for end in ("a", "b"):
            target = merged.select(F.col("node").alias(end), "component")
            left = left.join(target, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
        left = ends(left).checkpoint()
        merges.append(merged)
    labels = merges.pop()
    for merged in reversed(merges):
        known = labels.select(F.col("node").alias("component"), F.col("component").alias("_last"))
        followed = merged.join(known, "component", "left").select("node", F.coalesce("_last", "component").alias("component"))
        # A node that others were merged into can be merged again; all its ways end alike.
        labels = followed.unionByName(labels).distinct()
    heads = labels.select(F.col("component").alias("node"), "component").distinct()
    return labels.unionByName(heads).checkpoint()
