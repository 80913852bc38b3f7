"""Forecasts of how many items of each product category will be sold."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.period import as_date
from marketlens.operators.cleaning import distinct_by_key
from marketlens.operators.joins import broadcast_if_small
from marketlens.plans.reports import items, orders

Tables = Mapping[str, DataFrame]

#: Months that the trend of all sales is read from, and how much less each month further back tells of a category's share.
TREND_MONTHS, FADING = 12, 0.8


def monthly_demand(t: Tables) -> DataFrame:
    """Item lines sold per category and purchase month.

    Categories that differ in case and outer spaces only are one.  Lines of unknown
    orders are left out; those of unknown products belong to the NULL category.
    """
    products = distinct_by_key(t["product"].select("product_id", "product_category_name"), ["product_id"])
    month = F.trunc("order_purchase_timestamp", "month").alias("month")
    return (items(t, "product_id").join(orders(t, "order_purchase_timestamp"), "order_id")
            .groupBy("product_id", month).agg(F.count(F.lit(1)).alias("lines"))
            .join(broadcast_if_small(products), "product_id", "left")
            .groupBy(F.lower(F.trim("product_category_name")).alias("category"), "month").agg(F.sum("lines").alias("lines")))


def forecast_demand(demand: DataFrame, start: dt.date | str, months: int = 3) -> DataFrame:
    """``(category, month, forecast)`` for ``months`` months from ``start``, from the demand before it alone.

    Single categories sell too few items for a trend of their own.  All sales
    together follow a straight line through the last year; each category gets its
    share of it, in which recent months weigh more.
    """
    first = F.lit(as_date(start))
    age = F.months_between(first, "month").cast("int")
    past = demand.where(F.col("month") < first).withColumn("age", age)
    line = past.where(F.col("age") <= TREND_MONTHS).groupBy("age").agg(F.sum("lines").cast("double").alias("lines")).agg(
        F.regr_slope("lines", -F.col("age")).alias("slope"), F.regr_intercept("lines", -F.col("age")).alias("level"),
        F.avg("lines").alias("mean")).first()
    slope, level = (0.0, line["mean"] or 0.0) if line["slope"] is None else (line["slope"], line["level"])
    weights = past.groupBy("category").agg(F.sum(F.col("lines") * F.pow(F.lit(FADING), "age")).alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 1.0
    return weights.select("category", "weight", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")).select(
        "category", F.add_months(first, F.col("ahead")).alias("month"),
        (F.greatest(F.lit(0.0), F.lit(level) + F.lit(slope) * F.col("ahead")) * F.col("weight") / total).alias("forecast"))


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.category").eqNullSafe(F.col(f"{b}.category"))


def category_demand(demand: DataFrame, tested: dt.date | str = dt.date(2018, 11, 1), coming: dt.date | str = dt.date(2019, 2, 1),
                    months: int = 3) -> DataFrame:
    """Forecasts for the months from ``tested``, beside what was sold, and for those from ``coming``, not known yet.

    Each category with demand before ``tested`` has a row for every month.
    """
    known = forecast_demand(demand, tested, months)
    sold = known.alias("f").join(demand.alias("d"), _same("f", "d") & (F.col("f.month") == F.col("d.month")), "left").select(
        "f.category", "f.month", "f.forecast", F.coalesce("d.lines", F.lit(0)).cast("bigint").alias("actual"))
    old = known.select("category").distinct()
    later = forecast_demand(demand, coming, months).alias("f").join(old.alias("o"), _same("f", "o"), "left_semi")
    return sold.unionByName(later.withColumn("actual", F.lit(None).cast("bigint")))
