"""Groups of values that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_the_top(parents: DataFrame) -> DataFrame:
    """`parents` (node, root) with every root followed to the end of its chain.

    Each step doubles how far a node sees, so a chain of a thousand takes ten.
    """
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = parents.join(above, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")).checkpoint()
        parents = jumped.drop("moved")
        if jumped.filter("moved").isEmpty():
            return parents


def linked_groups(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest value of its group, for every value in `links` (a, b).

    Every value points to its smallest neighbour if that is smaller, and then to the end of the chain that
    these make. Links between different ends are the links of the next, smaller round.
    """
    links = links.distinct().checkpoint()
    groups = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node")).checkpoint()
    links = links.filter("a != b")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        tops = _to_the_top(smallest.select("node", F.least("node", "near").alias("root")).checkpoint())
        groups = groups.join(tops.toDF("root", "top"), "root", "left").select("node", F.coalesce("top", "root").alias("root")).checkpoint()
        moved = links.join(tops.toDF("a", "u"), "a").join(tops.toDF("b", "v"), "b")
        links = moved.filter("u != v").select(F.col("u").alias("a"), F.col("v").alias("b")).distinct().checkpoint()
    return groups
