"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): for every node of ``links`` (a, b) that is not the
    smallest of its component, the smallest one.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Components
    turn into stars around their smallest node in a number of rounds that
    grows with the logarithm of their size.
    """
    edges = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        larger = (both.where("root > node").join(smallest, "node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        smallest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = (larger.join(smallest, "node").where("root <> low").select(F.col("root").alias("node"), "low")
                   .union(smallest))
        edges = materialise(smaller.select("node", F.col("low").alias("root")).distinct(), "links")
        new_state = _state(edges)
        if new_state == state:
            return edges
        state = new_state


def _state(edges: DataFrame) -> tuple:
    """Count and order-free hash of the links, equal only if they are."""
    wide = F.xxhash64("node", "root").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(wide), F.sum(F.col("root").cast("decimal(20,0)"))).first())
