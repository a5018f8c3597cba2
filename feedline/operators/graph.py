"""Connected components of a large undirected graph.

Alternating stars: every node hands its neighbours to the smallest node it
knows, first to those larger than itself, then to those smaller. Chains
shorten geometrically, so even a long one takes few passes, and each pass is
aggregates and joins on the edge list, in which no node's neighbours are
gathered in one place. The edges of each pass are written to the session's
checkpoint folder, so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.session import checkpoint_root


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node with an edge, other than the roots.

    ``edges`` has columns ``a`` and ``b`` of one ordered type; repeated edges,
    loops and either direction are fine. ``root`` is the smallest node that
    can be reached.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a != b").select("a", "b").distinct().checkpoint(eager=True)
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        edges = _smaller_to_smallest(_larger_to_smallest(edges)).checkpoint(eager=True)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertex, component`` where component is the smallest vertex reachable.

    ``vertices`` has a ``vertex`` column; ``edges`` has ``src`` and ``dst``
    (undirected). Vertices without edges are their own component.
    """
    roots = component_roots(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    named = vertices.select("vertex").distinct().join(roots, F.col("vertex") == F.col("node"), "left")
    return named.select("vertex", F.coalesce("root", "vertex").alias("component"))
