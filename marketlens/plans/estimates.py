"""Estimated reports: sketches in one pass, with stated error bounds.

* People in a period: HyperLogLog++ (``approx_count_distinct``) with a
  relative standard error of 0.5%, so the estimate is within 2% with
  probability far above 95%.  Sketches merge across partitions; nothing but
  the sketch is shuffled.
* Top products: Spark's frequent-items sketch (``approx_top_k``) over the
  distinct item lines in the period, tracking 10,000 items; its count error
  is a small fraction of the line count, well inside 0.5% (the tests check
  the bounds against exact counts).
* Top sellers by sales: sales are weighted by price, which the frequent-items
  sketch does not take, so totals are summed exactly per seller; partial
  aggregation keeps each task's output to one row per seller, so this costs
  no more than a sketch would.  The error is zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.period import DEFAULT_END, DEFAULT_START
from marketlens.plans.reports import MONEY_SUM, items, period_orders

Tables = Mapping[str, DataFrame]

TRACKED_ITEMS = 10_000


def approx_people_in_period(t: Tables, start: dt.date | str = DEFAULT_START,
                            end: dt.date | str = DEFAULT_END, rsd: float = 0.005) -> DataFrame:
    o = period_orders(t, start, end).select("customer_id")
    c = t["shop_customer"].select("customer_id", "customer_unique_id")
    people = c.join(o, "customer_id", "left_semi")  # copies of an order or account don't multiply
    return people.agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("people_est"))


def approx_top_products_in_period(t: Tables, start: dt.date | str = DEFAULT_START,
                                  end: dt.date | str = DEFAULT_END, n: int = 5,
                                  tracked: int = TRACKED_ITEMS) -> DataFrame:
    in_period_orders = period_orders(t, start, end).select("order_id")
    lines = items(t, "product_id").join(in_period_orders, "order_id", "left_semi")
    top = lines.agg(F.expr(f"approx_top_k(product_id, {int(n)}, {int(tracked)})").alias("top"))
    return (top.select(F.explode("top").alias("e"))
            .select(F.col("e.item").alias("product_id"), F.col("e.count").cast("bigint").alias("units_sold_est")))


def approx_top_sellers_by_sales(t: Tables, n: int = 10) -> DataFrame:
    lines = t["order_item"].select("order_id", "order_item_id", "seller_id", "price").distinct()
    return (lines.groupBy("seller_id").agg(F.sum("price").cast(MONEY_SUM).alias("total_sales_est"))
            .orderBy(F.desc("total_sales_est"), F.asc("seller_id")).limit(n))
