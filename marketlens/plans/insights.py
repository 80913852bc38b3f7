"""Order-health reports beside the eight standard ones.

They answer questions the standard reports hide: which orders the reports
drop for lack of items, payments or a review; whether payments match what
was bought; how late deliveries spread over states; and a per-seller and
per-person view of the same numbers.  Per-order sums are taken next to the
data, partitioned by order, so the joins between orders, items and payments
need no further shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.period import DEFAULT_END, DEFAULT_START
from marketlens.operators.cleaning import distinct_by_key, distinct_rows
from marketlens.functions.period import whole_days
from marketlens.plans.reports import (MONEY_SUM, avg_review_by_seller, clean_reviews, customers, items,
                                      orders, payments_per_order)

Tables = Mapping[str, DataFrame]


def seller_scorecard(t: Tables) -> DataFrame:
    """Per seller: item lines, total sales and the item-weighted mean review score."""
    sellers = distinct_rows(t["seller"].select("seller_id"))
    sales = items(t, "seller_id", "price").groupBy("seller_id").agg(F.count(F.lit(1)).alias("item_count"),
                                           F.sum("price").cast(MONEY_SUM).alias("total_sales"))
    reviews = avg_review_by_seller(t).select("seller_id", "avg_review_score")
    return (sellers.join(sales, "seller_id", "left").join(reviews, "seller_id", "left")
            .select("seller_id", F.coalesce("item_count", F.lit(0)).alias("item_count"),
                    "total_sales", "avg_review_score"))


def late_orders_by_state(t: Tables, start: dt.date | str = DEFAULT_START,
                         end: dt.date | str = DEFAULT_END) -> DataFrame:
    """Per state: delivered orders in a period, and how many came after the estimate."""
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    o = orders(t, "customer_id", "order_delivered_customer_date", "order_estimated_delivery_date",
               where=delivered.isNotNull() & estimated.isNotNull(), period=(start, end),
               by_order=False)
    return (o.join(customers(t, "customer_state"), "customer_id")
            .groupBy(F.col("customer_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count(F.when(delivered > estimated, True)).alias("late_orders")))


def _order_totals(t: Tables) -> DataFrame:
    """Per order_id: item_total, freight_total and paid_total (NULL without rows)."""
    lines = items(t, "price", "freight_value").groupBy("order_id").agg(
        F.sum("price").cast(MONEY_SUM).alias("item_total"),
        F.sum("freight_value").cast(MONEY_SUM).alias("freight_total"))
    paid = payments_per_order(t).select("order_id", F.col("total_paid").cast(MONEY_SUM).alias("paid_total"))
    return lines.join(paid, "order_id", "full")


def order_payment_reconciliation(t: Tables) -> DataFrame:
    """What each order's items and freight cost against what was paid for it."""
    o = distinct_by_key(t["shop_order"].select("order_id"), ["order_id"])
    totals = o.join(_order_totals(t), "order_id", "left")
    gap = (F.col("paid_total") - F.col("item_total") - F.col("freight_total")).cast("decimal(24,2)")
    return totals.select("order_id", "item_total", "freight_total", "paid_total", gap.alias("gap"))


def person_rollup(t: Tables) -> DataFrame:
    """Per person: accounts, orders, item spend and payments across all accounts."""
    per_order = orders(t, "customer_id").join(_order_totals(t), "order_id", "left")
    per_account = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_total").alias("items_total"),
        F.sum("paid_total").alias("paid_total"))
    accounts = customers(t, "customer_unique_id")
    return (accounts.join(per_account, "customer_id", "left")
            .groupBy("customer_unique_id")
            .agg(F.count("customer_id").alias("account_count"),
                 F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("order_count"),
                 F.sum("items_total").cast(MONEY_SUM).alias("items_total"),
                 F.sum("paid_total").cast(MONEY_SUM).alias("paid_total")))


def orders_missing_children(t: Tables) -> DataFrame:
    """Orders without item lines, payments or a review.

    The four tables' order ids are tagged by source and unioned, and one
    aggregation per order id tells which exist: a single shuffle of narrow
    rows, with copies folded before it by partial aggregation.
    """
    def tagged(name: str, flag: str) -> DataFrame:
        return t[name].select("order_id", F.lit(flag).alias("_src"))

    ids = (tagged("shop_order", "o").unionByName(tagged("order_item", "i"))
           .unionByName(tagged("order_payment", "p")).unionByName(tagged("order_review", "r"))
           .where(F.col("order_id").isNotNull()))
    flags = ids.groupBy("order_id").agg(
        *[F.max(F.col("_src") == s).alias(n) for s, n in
          (("o", "_is_order"), ("i", "has_items"), ("p", "has_payment"), ("r", "has_review"))])
    return (flags.where(F.col("_is_order") & ~(F.col("has_items") & F.col("has_payment") & F.col("has_review")))
            .select("order_id", "has_items", "has_payment", "has_review"))


def review_response_days_by_seller(t: Tables) -> DataFrame:
    """Per seller: reviews of its orders and the mean days until they were answered.

    Reviews are cleaned as for the review score (distinct rows, conflicting ids
    removed).  Each review counts once for every seller with an item line in
    the reviewed order.  Days are calendar days from creation to answer, over
    reviews with both dates; the mean has four decimals, rounded half up.
    """
    reviews = clean_reviews(t, "review_id", "order_id", "review_creation_date", "review_answer_timestamp")
    sellers_of_order = items(t, "seller_id").select("order_id", "seller_id").distinct()
    pairs = reviews.join(sellers_of_order, "order_id").select(
        "seller_id", "review_id", "order_id",
        whole_days("review_answer_timestamp", "review_creation_date").alias("days"))
    return (pairs.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 F.avg(F.col("days").cast("decimal(20,0)")).alias("avg_response_days")))


ANOMALIES = (
    ("carrier_before_purchase", "order_delivered_carrier_date", "order_purchase_timestamp"),
    ("delivered_before_carrier", "order_delivered_customer_date", "order_delivered_carrier_date"),
    ("delivered_before_purchase", "order_delivered_customer_date", "order_purchase_timestamp"),
)


def delivery_time_anomalies(t: Tables) -> DataFrame:
    """One row per order and backwards-running pair of its delivery timestamps."""
    hits = F.array(*[F.when(F.col(a) < F.col(b), F.lit(name)) for name, a, b in ANOMALIES])
    rows = (t["shop_order"]
            .select("order_id", "order_status", F.explode(hits).alias("anomaly"))
            .where(F.col("anomaly").isNotNull()))
    # Copies of an order give the same (order, anomaly, status); only the few
    # anomalous rows reach the shuffle that removes them.
    return rows.select("order_id", "anomaly", "order_status").distinct()


# -- reference SQL (DuckDB) over the raw tables, for tests --------------------

SELLER_SCORECARD_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_review),
clean AS (SELECT * FROM r WHERE review_id IS NULL OR review_id IN
          (SELECT review_id FROM r GROUP BY review_id HAVING COUNT(*) = 1)),
i AS (SELECT DISTINCT * FROM order_item),
rv AS (SELECT i.seller_id, SUM(CAST(c.review_score AS BIGINT)) AS s, COUNT(c.review_score) AS n
       FROM clean c JOIN i ON c.order_id = i.order_id GROUP BY i.seller_id),
sales AS (SELECT seller_id, COUNT(*) AS item_count, SUM(price) AS total_sales FROM i GROUP BY seller_id)
SELECT s.seller_id, COALESCE(sales.item_count, 0) AS item_count,
       CAST(sales.total_sales AS DECIMAL(22,2)) AS total_sales,
       CASE WHEN rv.n IS NULL OR rv.n = 0 THEN NULL ELSE
         CAST(CAST(sign(rv.s) * ((abs(rv.s) * 20000 + rv.n) // (2 * rv.n)) AS DECIMAL(38,0))
              * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(24,4)) END AS avg_review_score
FROM (SELECT DISTINCT seller_id FROM seller) s
LEFT JOIN sales ON s.seller_id = sales.seller_id
LEFT JOIN rv ON s.seller_id = rv.seller_id
"""

LATE_ORDERS_BY_STATE_SQL = """
SELECT c.customer_state AS state, COUNT(*) AS delivered_orders,
       COUNT(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders
FROM (SELECT DISTINCT * FROM shop_order) o
JOIN (SELECT DISTINCT * FROM shop_customer) c ON o.customer_id = c.customer_id
WHERE o.order_purchase_timestamp BETWEEN TIMESTAMP '2017-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00'
  AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY c.customer_state
"""

ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, SUM(price) AS item_total, SUM(freight_value) AS freight_total
           FROM (SELECT DISTINCT * FROM order_item) GROUP BY order_id),
p AS (SELECT order_id, SUM(payment_value) AS paid_total
      FROM (SELECT DISTINCT * FROM order_payment) GROUP BY order_id)
SELECT o.order_id, CAST(i.item_total AS DECIMAL(22,2)) AS item_total,
       CAST(i.freight_total AS DECIMAL(22,2)) AS freight_total,
       CAST(p.paid_total AS DECIMAL(22,2)) AS paid_total,
       CAST(p.paid_total - i.item_total - i.freight_total AS DECIMAL(24,2)) AS gap
FROM (SELECT DISTINCT order_id FROM shop_order) o
LEFT JOIN i ON o.order_id = i.order_id
LEFT JOIN p ON o.order_id = p.order_id
"""

PERSON_ROLLUP_SQL = """
WITH c AS (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customer),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_order),
i AS (SELECT order_id, SUM(price) AS t FROM (SELECT DISTINCT * FROM order_item) GROUP BY order_id),
p AS (SELECT order_id, SUM(payment_value) AS t FROM (SELECT DISTINCT * FROM order_payment) GROUP BY order_id),
po AS (SELECT c.customer_unique_id, o.order_id, i.t AS it, p.t AS pt
       FROM c JOIN o ON c.customer_id = o.customer_id
       LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id),
a AS (SELECT customer_unique_id, COUNT(DISTINCT customer_id) AS account_count FROM c GROUP BY 1),
s AS (SELECT customer_unique_id, COUNT(DISTINCT order_id) AS order_count,
             SUM(it) AS items_total, SUM(pt) AS paid_total FROM po GROUP BY 1)
SELECT a.customer_unique_id, a.account_count, COALESCE(s.order_count, 0) AS order_count,
       CAST(s.items_total AS DECIMAL(22,2)) AS items_total,
       CAST(s.paid_total AS DECIMAL(22,2)) AS paid_total
FROM a LEFT JOIN s ON a.customer_unique_id IS NOT DISTINCT FROM s.customer_unique_id
"""

ORDERS_MISSING_CHILDREN_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_order WHERE order_id IS NOT NULL)
SELECT o.order_id,
       EXISTS (SELECT 1 FROM order_item i WHERE i.order_id = o.order_id) AS has_items,
       EXISTS (SELECT 1 FROM order_payment p WHERE p.order_id = o.order_id) AS has_payment,
       EXISTS (SELECT 1 FROM order_review r WHERE r.order_id = o.order_id) AS has_review
FROM o
WHERE NOT (EXISTS (SELECT 1 FROM order_item i WHERE i.order_id = o.order_id)
       AND EXISTS (SELECT 1 FROM order_payment p WHERE p.order_id = o.order_id)
       AND EXISTS (SELECT 1 FROM order_review r WHERE r.order_id = o.order_id))
"""

DELIVERY_TIME_ANOMALIES_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_order)
SELECT order_id, 'carrier_before_purchase' AS anomaly, order_status FROM o
  WHERE order_delivered_carrier_date < order_purchase_timestamp
UNION ALL
SELECT order_id, 'delivered_before_carrier', order_status FROM o
  WHERE order_delivered_customer_date < order_delivered_carrier_date
UNION ALL
SELECT order_id, 'delivered_before_purchase', order_status FROM o
  WHERE order_delivered_customer_date < order_purchase_timestamp
"""

REVIEW_RESPONSE_DAYS_BY_SELLER_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_review),
clean AS (SELECT * FROM r WHERE review_id IS NULL OR review_id IN
          (SELECT review_id FROM r GROUP BY review_id HAVING COUNT(*) = 1)),
so AS (SELECT DISTINCT order_id, seller_id FROM order_item),
p AS (SELECT so.seller_id,
             CAST(date_diff('day', CAST(c.review_creation_date AS DATE),
                            CAST(c.review_answer_timestamp AS DATE)) AS BIGINT) AS days
      FROM clean c JOIN so ON c.order_id = so.order_id)
SELECT seller_id, COUNT(*) AS review_count,
       CASE WHEN COUNT(days) = 0 THEN NULL ELSE
         CAST(CAST(sign(SUM(days)) * ((abs(SUM(days)) * 20000 + COUNT(days)) // (2 * COUNT(days))) AS DECIMAL(38,0))
              * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(24,4)) END AS avg_response_days
FROM p GROUP BY seller_id
"""
