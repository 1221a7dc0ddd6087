"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillhouse.llm.storage import keep


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them and itself.

    With ``larger_only`` the neighbours above the node are tied, else those below it
    and the node. The smallest neighbour is found by an aggregate, which combines
    before it shuffles, and joined back: a node with very many neighbours is never
    gathered in one place.
    """
    both = edges if not larger_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    tied = both.join(smallest, "a")
    if larger_only:
        tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select("a", F.col("m").alias("b")))
    return tied.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, component).

    ``links`` has two columns of integer node ids. The edges are rewired in turn
    towards the smallest larger-side and smaller-side neighbour until every node
    points straight at the smallest of its component; the number of turns grows with
    the logarithm of the longest chain. Links of a node to itself and repeats do
    no harm; a table without links gives no rows.
    """
    a, b = links.columns
    edges = keep(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        edges = keep(_towards_smallest(_towards_smallest(edges, True), False), "links")
