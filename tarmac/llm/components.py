"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step on edges (high, low) with high > low.

    A node's centre is the smallest of itself and its neighbours (large star:
    all neighbours; small star: the smaller ones). Large star hangs the larger
    neighbours on the centre, small star the smaller ones and the node itself.
    The centre is found by a combinable minimum, so a node with millions of
    neighbours never has to list them in one place.
    """
    if large:
        ends = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        centre = ends.groupBy("node").agg(F.min("other").alias("centre")).select("node", F.least("node", "centre").alias("centre"))
        moved = ends.where("other > node").join(centre, "node").select(F.col("other").alias("high"), F.col("centre").alias("low"))
    else:
        centre = edges.groupBy("high").agg(F.min("low").alias("centre"))
        moved = edges.join(centre, "high").select(F.col("low").alias("high"), F.col("centre").alias("low")).unionByName(
            centre.select("high", F.col("centre").alias("low"))
        )
    return moved.where("high > low").distinct()


def _sum_of(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node reachable.

    Links of a node to itself, repeated links and links with a null end add
    nothing; no links give an empty result.
    """
    edges = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("a is not null and b is not null and a != b").distinct()
    edges = stored(edges, "links")
    before = _sum_of(edges)
    while before[0]:
        edges = stored(_star(_star(edges, large=True), large=False), "links")
        after = _sum_of(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
