"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b: bigint): its component's least node, as (node, root).

    Alternating stars: in turn every node links its larger neighbours, then its
    smaller ones and itself, to the least node around it. Each pass is an
    aggregate (added up before the shuffle) and a join, which Spark splits
    where one node has very many links. Components become stars within a
    number of passes that follows the logarithm of their length.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = links.checkpoint(), None
    while (now := _state(links)) != state:
        state = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("node"), F.least("a", "least").alias("least")
        )
        larger = links.join(least, F.col("b") == F.col("node")).select("a", F.col("least").alias("b"))
        # A node's own link to its least neighbour stays, so nothing is cut off.
        links = larger.union(least.select("node", "least")).where("a <> b").distinct().checkpoint()

        least = links.groupBy("a").agg(F.min("b").alias("node_least")).withColumnRenamed("a", "node")
        smaller = links.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("node_least").alias("b"))
        links = smaller.union(least.select("node", "node_least")).where("a <> b").distinct().checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Number and digest of the links; equal states mean equal links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
