"""Monthly summaries of buyers and spending that answer for any span of months."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans.reports import customers, orders, payments_per_order
from marketlens.sources.store import TableStore

Tables = Mapping[str, DataFrame]

#: Sizes of the sketches: errors of about 0.8% in the number of people, and 0.2% of the orders in the median's place.
PEOPLE_BITS, SPEND_SIZE = 14, 2_000


def monthly_summaries(t: Tables) -> DataFrame:
    """Per purchase month a sketch of the people who ordered and one of their orders' totals.

    Both keep their size as orders grow, and both can be merged: a person who
    ordered in several months counts once.  Orders of unknown accounts count in the
    totals only, orders without payments among the people only.
    """
    o = orders(t, "customer_id", "order_purchase_timestamp").withColumn("month", F.trunc("order_purchase_timestamp", "month"))
    return (o.join(customers(t, "customer_unique_id"), "customer_id", "left").join(payments_per_order(t), "order_id", "left")
            .groupBy("month").agg(F.hll_sketch_agg("customer_unique_id", PEOPLE_BITS).alias("people"),
                                  F.kll_sketch_agg_double(F.col("total_paid").cast("double"), SPEND_SIZE).alias("spend"),
                                  F.count("total_paid").alias("paid_orders")))


def people_and_spend(summaries: DataFrame) -> DataFrame:
    """For every span of months with orders: estimates of the people who ordered and of the median order total.

    Reads nothing but the stored ``summaries``, a row per month.
    """
    months = F.array(*[F.lit(r["month"]) for r in summaries.select("month").orderBy("month").collect()]).cast("array<date>")
    spans = (summaries.withColumn("first_month", F.explode(F.filter(months, lambda m: m <= F.col("month"))))
             .withColumn("last_month", F.explode(F.filter(months, lambda m: m >= F.col("month")))))
    merged = spans.groupBy("first_month", "last_month").agg(
        F.hll_union_agg("people").alias("people"), F.sum("paid_orders").alias("paid_orders"),
        F.kll_merge_agg_double(F.when(F.col("paid_orders") > 0, F.col("spend"))).alias("spend"))
    median = F.when(F.col("paid_orders") > 0, F.kll_sketch_get_quantile_double("spend", F.lit(0.5)))
    return merged.select("first_month", "last_month", F.hll_sketch_estimate("people").cast("double").alias("people_est"),
                         median.alias("median_spend_est"))


def people_and_spend_for_any_months(t: Tables, store: TableStore) -> DataFrame:
    """Store the monthly summaries and answer every span of months from them."""
    return people_and_spend(store.write("monthly_summaries", monthly_summaries(t)))
