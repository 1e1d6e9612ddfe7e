"""Connected components of a graph that is held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    `edges` has columns `a` and `b` of one sortable type; direction, repeats and
    self-links don't matter, and rows with a null end are ignored. Returns
    `node, component`, with component < node: the smallest node of a component,
    like one without links, has no row.

    This is distributed union-find in alternating rounds. In the first half of a
    round each node hands its larger neighbours to its smallest one; in the second,
    its smaller neighbours. Every round is two aggregations and two joins, so a hub
    with a third of all nodes is only counted and joined, never gathered in a list.
    The number of rounds grows with the logarithm of the longest chain of links.
    """
    links = _downward(edges.select(F.col("a").alias("node"), F.col("b").alias("up"))).checkpoint()
    while not _settled(links):
        both = links.union(links.select(F.col("up").alias("node"), F.col("node").alias("up")))
        least = both.groupBy("node").agg(F.least(F.min("up"), F.col("node")).alias("least"))
        large = both.where("up > node").join(least, "node").select(F.col("up").alias("node"), F.col("least").alias("up"))
        links = _downward(large)
        least = links.groupBy("node").agg(F.min("up").alias("least"))
        small = links.join(least, "node").select(F.col("up").alias("node"), F.col("least").alias("up"))
        links = _downward(small.union(least)).checkpoint()
    return links.withColumnRenamed("up", "component")


def _downward(links: DataFrame) -> DataFrame:
    return (
        links.where("node != up")
        .select(F.greatest("node", "up").alias("node"), F.least("node", "up").alias("up"))
        .distinct()
    )


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, and it leads to a node that has none."""
    ends = links.select("node", F.lit(1).alias("own"), F.lit(0).alias("inner")).union(
        links.select("up", F.lit(0), F.lit(1)).distinct()
    )
    return ends.groupBy("node").agg(F.sum("own").alias("own"), F.max("inner").alias("inner")).where(
        "own > 1 or own = 1 and inner = 1"
    ).isEmpty()
