"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for all nodes in ``links`` (a, b).

    Each round takes the smallest label among the neighbours and then follows
    the label's own label, so long chains shrink fast.  Labels are written to
    the shared folder in each round; only the number of changes reaches the
    driver.  Both inputs of every join are plain written tables, which lets
    adaptive execution split a node with very many links.
    """
    links = links.where("a is not null and b is not null and a <> b")
    both = staged(links.union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        near = staged(labels.union(near).groupBy("node").agg(F.min("component").alias("component")), "labels")
        further = near.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = staged(near.join(further, "component").select("node", F.col("further").alias("component")), "labels")
        changed = jumped.join(labels.withColumnRenamed("component", "before"), "node").where("component <> before")
        labels = jumped
        if changed.isEmpty():
            return labels
