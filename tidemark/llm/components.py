"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `component` (its least node) for every node in `links` (`a`, `b`); links to oneself are ignored.

    Every round hangs each node's greater neighbours, then its lesser ones, on the least of
    them, until all nodes hang on their component's least node.  A node may have a large share of
    all links: its least neighbour is joined by an aggregate in place of the grouping column, so that
    both sides are shuffled for the join and Spark can deal the node's links to several tasks.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("u").alias("node"), F.min("v").alias("m")).select(F.col("node").alias("u"), F.least("node", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("u").alias("node"), F.min("v").alias("m")).select(F.col("node").alias("u"), "m")
        hung = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        links = stored(hung.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if before == state:
            break
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
