"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for every node with a link: root is the smallest node it can reach.

    Each pass gives a node the smallest root among itself and its neighbours, then the root of that root,
    so the number of passes grows with the logarithm of the longest chain in usual graphs. A pass joins and
    aggregates; no neighbour list is ever gathered. Links with a null end and links to oneself are ignored.
    """
    links = links.where(F.col(a) != F.col(b))
    both = stored(links.select(F.col(a).alias("node"), F.col(b).alias("other"))
                  .union(links.select(F.col(b).alias("node"), F.col(a).alias("other"))).distinct(), "links")
    roots = stored(both.groupBy("node").agg(F.min("other").alias("other"))
                   .select("node", F.least("node", "other").alias("root")), "roots")
    while True:
        near = (both.join(roots.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("root").alias("near")))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("mid"))
        jump = roots.select(F.col("node").alias("mid"), F.col("root").alias("far"))
        after = stored(lower.join(jump, "mid").select("node", "old", F.least("mid", "far").alias("root")), "roots")
        roots = after.select("node", "root")
        if after.where(F.col("old") != F.col("root")).isEmpty():
            return roots
