"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parlance.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's smallest node.

    Each step gives a node the smallest root among its neighbours' and then
    follows that root's own root, so labels travel twice as far every step.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct())
    roots = materialize(both.groupBy("node").agg(F.min("other").alias("other"))
                        .select("node", F.least("node", "other").alias("root")))
    while True:
        near = both.join(roots.withColumnRenamed("node", "other"), "other").select("node", "root")
        lowest = near.union(roots).groupBy("node").agg(F.min("root").alias("root"))
        jumps = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
        moved = materialize(
            lowest.join(jumps, "root").select("node", F.least("root", "further").alias("next"))
            .join(roots, "node").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("changed")))
        roots = moved.select("node", "root")
        if moved.where("changed").isEmpty():
            return roots
