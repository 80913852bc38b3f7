"""Connected components of a graph that no single machine holds.

Alternates two steps (Kiveris et al., "Connected Components in MapReduce and
Beyond"): every node links its larger neighbours to the smallest node near it,
then its smaller ones.  The edges turn into stars around the smallest node of
each component in a number of steps that grows with the logarithm of the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored

#: Parts that the neighbours of a node with very many of them are dealt to.
PARTS = 256


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame, count: int) -> DataFrame:
    near = _both_ways(edges)
    nodes = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"), F.count(F.lit(1)).alias("near"))
    # A node with more than a thousandth of all edges meets its neighbours in parts. There are at most 2,000 such nodes.
    crowded = nodes.where(F.col("near") > max(count // 1_000, 16)).select("u", F.lit(PARTS).alias("parts"))
    crowded = F.broadcast(stored(crowded, "component-centres"))
    part = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("v"), "parts")).otherwise(0).cast("int").alias("part")
    least = nodes.join(crowded, "u", "left").select(
        "u", "m", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    # One key of both columns: with two, rows could still be dealt by the node alone, as they already are on one side.
    spot = F.struct("u", "part").alias("spot")
    return near.where("v > u").join(crowded, "u", "left").select("u", "v", part).select("v", spot).join(
        least.select("m", spot), "spot").select(
        F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge of ``edges(u long, v long)``.

    ``component`` is the smallest node that can be reached.  Loops (u = v) and
    repeated edges are allowed; nodes without an edge to another node are left out.
    """
    edges = stored(edges.where("u <> v").select("u", "v").distinct(), "component-edges")
    before, count = None, edges.count()
    while True:
        edges = stored(_small_star(_large_star(edges, count)).where("u <> v").distinct(), "component-edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before, count = now, now[0]
