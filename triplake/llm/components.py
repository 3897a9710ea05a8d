"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.frames import stored


def _nearest_smaller(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _towards_least_neighbour(links: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the least one of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    joined = both.join(_nearest_smaller(both), "a").where("b > a")
    return joined.select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _towards_least_smaller(links: DataFrame) -> DataFrame:
    """Join a node and its smaller neighbours to the least of them."""
    least = _nearest_smaller(links)
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def _settled(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, and that has none: each component is a star around its least id."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
    ends = ends.unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    found = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return found.where("smaller > 1 or (smaller = 1 and larger = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns ``a`` and ``b``) but the least of each component.

    Two steps in turn pull each node towards the least id it can reach, until
    every component is a star around its least id. That takes a number of
    turns that grows with the logarithm of the longest path, and none for links that are stars
    already. Each turn is written to the shared checkpoint folder.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct(), "links")
    while not _settled(links):
        links = stored(_towards_least_smaller(_towards_least_neighbour(links).distinct()).distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
