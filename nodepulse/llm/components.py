"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nodepulse.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, of one orderable type).

    A component is named by its smallest node.  Each round links every node's
    larger neighbours, then its smaller ones, to the smallest it knows, until
    nothing changes; the number of rounds grows with the logarithm of the
    longest path.  Only counts reach the driver, and each round is written to
    the shared folder.  Links of a node to itself and repeated links are allowed.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        joined = both.join(least, "a")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(edges, "links")
    seen = None
    while True:
        edges = written(star(star(edges, True), False).where("a <> b").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen:
            break
        seen = state
    names = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
