"""Connected components of a large graph, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest node around: those above a node, or those below it and itself."""
    around = edges.union(edges.select("b", "a")) if larger else edges
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = around.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return moved.select("b", "least").union(least.select("a", "least")).toDF("a", "b").where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``: the smallest node it can reach.

    Each round writes its edges to the shared folder. The number of rounds
    grows with the logarithm of a component's diameter.
    """
    state = F.struct(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h"))
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    ordered = written(ordered, "edges")
    last = None
    while (now := ordered.select(state).first()) != last:
        last = now
        ordered = written(star(star(ordered, larger=True), larger=False), "edges")
    nodes = ordered.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(ordered.select("b", "b").distinct())
