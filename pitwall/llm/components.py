"""Connected components of an edge table, by alternating star contractions.

Every pass links each vertex's neighbours to the smallest vertex seen there, so
long chains halve and the edges end as stars around each component's smallest
vertex.  Minima are pre-aggregated before the shuffle and joined back.  A vertex with more than a thousandth of all
neighbours would still bring them into one task; there are fewer than a thousand such vertices, so their minima are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.store import stored


def _star(edges: DataFrame, larger_only: bool, total: int) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        both = both.filter("b < a")
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count("*").alias("n"))
    hot = F.broadcast(low.filter(F.col("n") * 1000 > total).drop("n"))
    linked = both.join(hot, "a").unionByName(both.join(hot, "a", "left_anti").join(low.drop("n"), "a"))
    if larger_only:
        moved = linked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))
    return moved.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, root)`` for every vertex of the integer edges ``(a, b)``; root is the component's smallest vertex.

    Loops and repeated edges are allowed and edges with a null end are ignored; a vertex
    whose only edges are loops has no row.
    """
    edges = stored(edges.select("a", "b").filter("a != b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        # each pass is stored, which keeps its plan small, and told how many rows it joins at most
        edges = stored(_star(edges, True, 2 * state[0]), "edges")
        edges = stored(_star(edges, False, state[0]), "edges")
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct())
