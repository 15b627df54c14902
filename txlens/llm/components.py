"""Connected components of links between documents, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.scratch import Scratch


def smallest_reachable(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component): the smallest id that each end of a link (a, b) reaches, as a table of ``scratch``.

    Every round takes the smallest label among a node's neighbours and then
    the label of that label, so chains shorten by more than half.  Labels
    are a stored table and neighbours are aggregated before the shuffle, so
    a node with very many links does not fill one task.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = scratch.store(both.filter("a != b").distinct())
    labels = scratch.store(edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        near = edges.join(labels.select(F.col("node").alias("b"), "component"), "b")
        near = near.groupBy("a").agg(F.min("component").alias("near"))
        better = labels.join(near.withColumnRenamed("a", "node"), "node")
        better = better.select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        step = better.join(further, "component", "left")
        step = scratch.store(step.select("node", "old", F.least("component", "further").alias("component")))
        if step.filter("old != component").isEmpty():
            scratch.drop(step, edges)
            return labels
        scratch.drop(labels)
        labels = scratch.replace(step, step.select("node", "component"))
