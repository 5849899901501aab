"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candyflow.llm.texts import saved


def _towards_minimum(pairs: DataFrame, kept: DataFrame) -> DataFrame:
    """Links every ``kept`` neighbour ``v`` of a node ``u``, and ``u``, to the least of u's neighbours and u."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = kept.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.union(own).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is the component's least node.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then
    its smaller ones, to the least node it knows. Both are joins on the node, so a node with
    very many neighbours is split like any skewed join key, and every round ends in a
    checkpoint. Edges with a null end are ignored; a graph without edges gives no rows.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(edges.where("a != b and a is not null and b is not null").distinct())
    state = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _towards_minimum(both, both.where("v > u"))
        down = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        edges = saved(_towards_minimum(down, down))
        now = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
