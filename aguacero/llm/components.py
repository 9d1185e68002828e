"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.llm.storage import stored


def _to_smallest(neighbours: DataFrame) -> DataFrame:
    """``u, v`` with the smallest of u and all its v beside each row.

    The minimum is a partial aggregate, so a node with very many neighbours sends one row per task.
    """
    least = neighbours.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return neighbours.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Each round first links the larger neighbours of every node to the smallest one, then the
    smaller ones, until only stars are left: a few rounds for near-duplicate groups, and at
    most about the squared logarithm of the node count.  Null ends and loops are ignored.
    """
    links = edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, seen = stored(links, "components"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        seen = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_smallest(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = stored(small.filter("u != v").distinct(), "components")
