"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: columns ``node`` and ``root``.

    ``edges`` has two columns of one type, ``a`` and ``b``; direction, repeats and
    loops don't matter. Nodes of one component, and only those, share a root.

    Each round puts the nodes in a new random order, sends every node to the first of its
    neighbours and itself, and on to that one's own choice, then keeps the edges between
    different choices. In a random order a fixed share of the nodes disappears in each
    round, whatever the graph looks like, so the rounds grow with the logarithm of the
    longest chain. Choices are aggregated before the shuffle, and every join has one row per
    node on one side, so a node with very many edges doesn't fill one task.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    roots, n_round = None, 0
    while not edges.isEmpty():
        n_round += 1
        placed = lambda node: F.struct(F.xxhash64(node, F.lit(n_round)).alias("place"), F.col(node).alias("up"))
        both = edges.union(edges.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min(placed("b")).alias("first"))
        step = step.select("node", F.least("first", placed("node"))["up"].alias("up"))
        above = step.select(F.col("node").alias("up"), F.col("up").alias("top"))
        step = stored(step.join(above, "up").select("node", F.col("top").alias("root")), "contraction")
        if roots is None:
            roots = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("new"))
            roots = roots.join(later, "root", "left").select("node", F.coalesce("new", "root").alias("root"))
        ends_a = step.select(F.col("node").alias("a"), F.col("root").alias("to_a"))
        ends_b = step.select(F.col("node").alias("b"), F.col("root").alias("to_b"))
        edges = stored(
            edges.join(ends_a, "a")
            .join(ends_b, "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(),
            "edges",
        )
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
