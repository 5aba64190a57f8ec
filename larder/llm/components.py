"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Edges are re-hung in turns: first every larger neighbour of a node onto the node's smallest
    neighbour, then every smaller one. Both keep components whole, and they end, after about as
    many turns as the logarithm of the longest path, with each node hung on its smallest. Sums
    per node are formed before the shuffle, and joins may split a node with many edges.
    """
    # Edges always run from the larger node (a) to the smaller (b).
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        smallest = smallest.select("node", F.least("node", "low").alias("low"))
        large = (edges.join(smallest, F.col("b") == F.col("node"))
                 .select("a", F.col("low").alias("b")).distinct())
        low = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = (large.join(low, F.col("a") == F.col("node"))
                 .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a != b").distinct())
        edges = stored(small, "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
