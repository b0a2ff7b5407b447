"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stable


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for the nodes of ``links``, whose
    two columns name the ends of each link. Nodes without a link don't appear.

    Every round, each node takes the smallest label among its neighbours and then the label
    of that label, so the number of rounds grows with the logarithm of a chain's length.
    Minima are taken before rows are shuffled, so a node with very many links is no burden.
    """
    one, other = (F.col(c) for c in links.columns)
    links = links.select(one.alias("node"), other.alias("beside"))
    links = stable(links.distinct())
    # A node with several links keeps one, and its other neighbours link to that neighbour:
    # the same components, but many nodes' links to a few others become few.
    least = links.groupBy("node").agg(F.min("beside").alias("least"))
    moved = links.join(least, "node").where("beside != least").select("beside", "least")
    links = least.union(moved).toDF("node", "beside")
    links = stable(links.union(links.select("beside", "node")).distinct())
    labels = stable(links.groupBy("node").agg(F.min("beside").alias("label")).select("node", F.least("node", "label").alias("label")))
    while True:
        seen = links.join(labels.withColumnRenamed("node", "beside"), "beside").groupBy("node").agg(F.min("label").alias("seen"))
        hop = labels.join(seen, "node").select("node", F.col("label").alias("old"), F.least("label", "seen").alias("hop"))
        ahead = labels.select(F.col("node").alias("hop"), F.col("label").alias("ahead"))
        found = stable(hop.join(ahead, "hop").select("node", "old", F.least("hop", "ahead").alias("label")))
        labels = found.select("node", "label")
        if found.where(F.col("old") != F.col("label")).isEmpty():
            return labels.withColumnRenamed("label", "component")
