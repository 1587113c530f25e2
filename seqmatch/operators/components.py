"""Connected components of a distributed edge list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint()) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is named by its smallest node.

    Alternates two steps that hang every node's larger neighbours, then its
    smaller ones, on its smallest neighbour, until only stars are left.  That
    takes a number of rounds logarithmic in a component's size, and a node
    with very many edges is aggregated before it is shuffled.  ``keep`` writes
    each round's edges to shared storage and returns them read back.  Both
    sides of every join grow with the edges, so none is broadcast.
    """
    now = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a")).distinct())
    before = None
    while True:
        size = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                now.select("a", "a").distinct())
        before = size
        both = now.select("a", "b").union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least.hint("merge"), "a").select(F.col("root").alias("a"), "b").distinct()
        root = large.groupBy("b").agg(F.min("a").alias("root"))
        small = large.join(root.hint("merge"), "b").select(F.explode(F.array(
            F.struct(F.col("root").alias("a"), F.col("b")),
            F.struct(F.col("root").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.a", "e.b")
        now = keep(small.where("a <> b").distinct())
