"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.tables import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to
    its least neighbour, then each node's smaller ones are.  Every component ends as a star
    around its least node, in a number of rounds that grows with the logarithm of its size,
    so long chains and hubs with very many links both finish.
    """
    links = settled(_tidy(edges.select("a", "b")))
    seen = None
    while (state := _state(links)) != seen:
        seen = state
        links = settled(_small_star(_large_star(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _tidy(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _tidy(moved.union(least.select("a", "least")))
