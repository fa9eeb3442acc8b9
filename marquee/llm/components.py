"""Connected components of an edge table, by distributed label passing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import keep


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of `edges` (`a`, `b` of type long), as `node`
    and `root`. Each round links the larger neighbours of a node to its smallest one, and the
    smaller ones likewise, until only stars are left; the number of rounds grows with the
    logarithm of the longest chain. Partial aggregates keep a hub from landing in one task."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = keep(both.where("a != b").distinct(), "links")
    labels = keep(links.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node"), "labels")
    while True:
        # Every node hears the roots of its neighbours; so does its present root.
        heard = (links.join(labels.withColumnRenamed("node", "b"), "b")
                 .groupBy("a").agg(F.min("root").alias("heard")).withColumnRenamed("a", "node"))
        offered = labels.join(heard, "node").select("node", "root", F.least("root", "heard").alias("new"))
        offered = keep(offered, "offers")
        if offered.where("new < root").isEmpty():
            return labels
        lowered = (offered.select("node", "new").union(offered.select(F.col("root").alias("node"), "new"))
                   .groupBy("node").agg(F.min("new").alias("root")))
        # Jump to the root's own root.
        upper = lowered.select(F.col("node").alias("root"), F.col("root").alias("upper"))
        labels = keep(lowered.join(upper, "root").select("node", F.col("upper").alias("root")), "labels")
