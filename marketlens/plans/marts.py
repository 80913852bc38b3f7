"""Wide tables for analysts: one row per sold item line, one per buyer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.period import whole_days
from marketlens.operators.cleaning import distinct_by_key
from marketlens.operators.dense_ids import add_dense_id
from marketlens.operators.joins import broadcast_if_small
from marketlens.plans.reports import MONEY_SUM, clean_reviews, customers, items, orders, payments_per_order

Tables = Mapping[str, DataFrame]


def sales_mart(t: Tables) -> DataFrame:
    """Each distinct item line with what is known of its order, buyer, seller, product and reviews.

    No line is dropped or doubled: reviews are averaged per order first, and what
    is missing stays NULL.  Orders, accounts and reviews are joined by shuffle on
    their unique keys; sellers and products, whose keys can be very frequent
    among the lines, are broadcast when a count shows them small.
    """
    scores = (clean_reviews(t, "order_id", "review_score").groupBy("order_id")
              .agg(F.avg(F.col("review_score").cast("decimal(20,0)")).alias("review_score")))
    o = (orders(t, "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
                "order_estimated_delivery_date")
         .withColumn("days_late", whole_days("order_delivered_customer_date", "order_estimated_delivery_date"))
         .join(customers(t, "customer_unique_id", "customer_state"), "customer_id", "left"))
    sellers = distinct_by_key(t["seller"].select("seller_id", "seller_state"), ["seller_id"])
    products = distinct_by_key(t["product"].select("product_id", "product_category_name"), ["product_id"])
    return (items(t, "product_id", "seller_id", "price", "freight_value")
            .join(o, "order_id", "left").join(scores, "order_id", "left")
            .join(broadcast_if_small(sellers), "seller_id", "left")
            .join(broadcast_if_small(products), "product_id", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "order_status",
                    "order_purchase_timestamp", "customer_unique_id", "customer_state", "seller_state",
                    "product_category_name", "days_late", "review_score"))


def buyers(t: Tables) -> DataFrame:
    """Per person with an order: time of the last one, number of orders, and total paid for them."""
    paid = orders(t, "customer_id", "order_purchase_timestamp").join(payments_per_order(t), "order_id", "left")
    return (paid.join(customers(t, "customer_unique_id"), "customer_id")
            .groupBy("customer_unique_id")
            .agg(F.max("order_purchase_timestamp").alias("last_purchase"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum("total_paid"), F.lit(0)).cast(MONEY_SUM).alias("total_spent")))


SCORED = {"recency_score": "last_purchase", "frequency_score": "order_count", "spending_score": "total_spent"}


def with_scores(people: DataFrame, scored: Mapping[str, str] = SCORED, groups: int = 5) -> DataFrame:
    """Add scores from 1 to ``groups`` that place each person among all by a column.

    A score is 1 plus the whole part of ``groups`` * (people strictly below) / (all
    people).  So the k-th step up is at the value that k/groups of the people
    don't exceed: those few values are found in a distributed sort, and each row
    is compared with them.  ``people`` is read several times and should be stored.
    """
    n = people.count()
    steps = sorted({-(-k * n // groups) for k in range(1, groups)}) if n else []
    for name, column in scored.items():
        score = F.lit(1)
        if n:
            ranked = add_dense_id(people.select(column), "_place", [F.asc_nulls_first(column)])
            # As text: a time taken to Python and back would pass through the machine's time zone.
            value_at = dict(ranked.where(F.col("_place").isin(steps)).select("_place", F.col(column).cast("string")).collect())
            for k in range(1, groups):
                above = F.col(column) > F.lit(value_at[-(-k * n // groups)]).cast(people.schema[column].dataType)
                score = score + F.when(above, 1).otherwise(0)
        people = people.withColumn(name, score.cast("int"))
    return people


# -- reference SQL (DuckDB) over the raw tables, for tests --------------------

SALES_MART_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_review),
rv AS (SELECT order_id, SUM(CAST(review_score AS BIGINT)) AS s, COUNT(review_score) AS n FROM r
       WHERE review_id IN (SELECT review_id FROM r GROUP BY review_id HAVING COUNT(*) = 1) GROUP BY order_id)
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, o.order_status,
       o.order_purchase_timestamp, c.customer_unique_id, c.customer_state, s.seller_state, p.product_category_name,
       CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                      CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS days_late,
       CAST(CAST((rv.s * 20000 + rv.n) // (2 * rv.n) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(24,4))
         AS review_score
FROM (SELECT DISTINCT * FROM order_item) i
LEFT JOIN (SELECT DISTINCT * FROM shop_order) o ON i.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT * FROM shop_customer) c ON o.customer_id = c.customer_id
LEFT JOIN (SELECT DISTINCT * FROM seller) s ON i.seller_id = s.seller_id
LEFT JOIN (SELECT DISTINCT * FROM product) p ON i.product_id = p.product_id
LEFT JOIN rv ON i.order_id = rv.order_id
"""

BUYER_SCORES_SQL = """
WITH pay AS (SELECT order_id, SUM(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payment) GROUP BY order_id),
b AS (SELECT c.customer_unique_id, MAX(o.order_purchase_timestamp) AS last_purchase, COUNT(*) AS order_count,
             CAST(COALESCE(SUM(pay.paid), 0) AS DECIMAL(22,2)) AS total_spent
      FROM (SELECT DISTINCT * FROM shop_order) o
      JOIN (SELECT DISTINCT * FROM shop_customer) c ON o.customer_id = c.customer_id
      LEFT JOIN pay ON o.order_id = pay.order_id GROUP BY c.customer_unique_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // COUNT(*) OVER () AS INTEGER) AS spending_score
FROM b
"""
