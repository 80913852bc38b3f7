"""Pairs of items that occur in the same groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of a group that one task pairs with the whole group.
BLOCK = 1_000


def pairs_in_common(members: DataFrame, group: str, item: str) -> DataFrame:
    """``(item, other, groups)``: ordered pairs of different items and in how many groups both occur.

    ``members`` holds each ``(group, item)`` once and is read several times, so
    store it first.  The items of a large group are dealt to several parts, each
    paired with the whole group by a task of its own; pairs are counted map-side
    before they are shuffled.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"),
                                       F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    shared = members.select(group, item).join(sizes, group)
    one = shared.select(group, item, F.pmod(F.xxhash64(item), "parts").cast("int").alias("part"))
    all_ = shared.select(group, F.col(item).alias("other"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return (one.join(all_, [group, "part"]).where(F.col(item) != F.col("other"))
            .groupBy(item, "other").agg(F.count(F.lit(1)).alias("groups")))
