"""Products that are often bought in the same order."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small
from marketlens.sources.store import TableStore

Tables = Mapping[str, DataFrame]


def products_bought_together(t: Tables, store: TableStore, least_orders: int = 2, least_share: float = 1e-5) -> DataFrame:
    """Sets of two or more products that lie whole in enough baskets, with their number of orders and lift.

    A basket holds an order's distinct products.  A set needs ``least_orders`` and
    ``least_share`` of all orders.  The share bounds the number of products that can
    be part of a set, and with it the frequent-pattern tree's header, by the mean
    basket size over the share, however many orders there are.  ``lift`` is the
    set's share of orders over the product of its products' shares.  Most orders
    hold one product: they count, but only the others are grown into trees.
    """
    spark = store.spark
    path = store.scratch("baskets")
    (t["order_item"].where("order_id IS NOT NULL").groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
     .write.parquet(path))
    baskets = spark.read.parquet(path)
    shared = baskets.where(F.size("products") > 1)
    orders, several = baskets.count(), shared.count()
    least = max(least_orders, ceil(orders * least_share))
    if several < least:
        return spark.createDataFrame([], "products array<string>, order_count bigint, lift double")

    single = (baskets.select(F.explode("products").alias("product")).groupBy("product")
              .agg((F.count(F.lit(1)) / orders).alias("share")).where(F.col("share") * orders > least - 0.5))
    # Half an order less than the limit, so that rounding of the share cannot raise it.
    frequent = FPGrowth(itemsCol="products", minSupport=(least - 0.5) / several).fit(shared).freqItemsets
    sets = frequent.where(F.size("items") > 1).select(F.array_sort("items").alias("products"), F.col("freq").alias("order_count"))
    chance = F.product("share")
    return (sets.select("*", F.explode("products").alias("product")).join(broadcast_if_small(single), "product")
            .groupBy("products", "order_count").agg((F.col("order_count") / orders / chance).alias("lift")))
