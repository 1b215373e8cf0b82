"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.llm.staging import staged


def _hang_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them.

    The smallest neighbours are staged before the join, so that adaptive
    execution can split the rows of a node with very many neighbours.
    """
    if larger_only:
        links = edges.union(edges.select("b", "a"))
    else:
        links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = staged(links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "smallest")
    joined = links.join(smallest, "a")
    if larger_only:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), but for the roots
    themselves; a root is the smallest node of its component.

    Alternates the two star operations of Kiveris et al. (2014) until nothing
    changes. Each round is a few aggregations and joins; the number of rounds
    grows with the logarithm of the longest chain.
    """
    seen = None
    edges = staged(edges.select("a", "b").where("a != b").distinct(), "edges")
    while True:
        edges = staged(_hang_on_smallest(_hang_on_smallest(edges, True), False), "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
