"""Connected components of a graph of links, by contraction on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwise.llm.checkpoints import saved


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root` (the component's smallest node) for all nodes of `links` (a, b).

    In each round every node joins its smallest neighbour if that is smaller than itself, and links
    inside what has joined are dropped. At least one end of every link goes, so chains and stars of any
    size take few rounds. Without links the result is empty.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    roots = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = saved(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
        if roots is None:
            roots = parents
        else:
            moved = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = saved(roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        up = parents.select(F.col("node"), "root")
        links = saved(
            links.join(up.withColumnsRenamed({"node": "a", "root": "u"}), "a")
            .join(up.withColumnsRenamed({"node": "b", "root": "v"}), "b")
            .where("u != v")
            .select(F.greatest("u", "v").alias("a"), F.least("u", "v").alias("b"))
            .distinct()
        )
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
