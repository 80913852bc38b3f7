"""Monthly and mix reports over the cleaned marketplace tables.

They extend the standard reports along the same lines: sales by product
category and purchase month, how orders are paid, and how deliveries compare
with their estimates month by month.  Months are 'yyyy-MM' of the purchase
time; text groups (category, payment type) are compared exactly and NULL is
a group of its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.period import whole_days
from marketlens.operators.cleaning import distinct_by_key
from marketlens.operators.joins import broadcast_if_small
from marketlens.plans.reports import MONEY_SUM, customers, items, orders

Tables = Mapping[str, DataFrame]


def purchase_month(column: str = "order_purchase_timestamp"):
    return F.date_format(column, "yyyy-MM")


def monthly_sales_by_category(t: Tables) -> DataFrame:
    """Item lines and sales per purchase month and product category.

    Lines of unknown orders drop out; lines of products missing from the
    product table fall in the NULL category.  The product table is a bounded
    reference table, broadcast after a size check.
    """
    lines = items(t, "product_id", "price").join(orders(t, "order_purchase_timestamp"), "order_id")
    categories = broadcast_if_small(distinct_by_key(
        t["product"].select("product_id", "product_category_name"), ["product_id"]))
    return (lines.join(categories, "product_id", "left")
            .groupBy(purchase_month().alias("purchase_month"),
                     F.col("product_category_name").alias("category"))
            .agg(F.count(F.lit(1)).alias("item_count"),
                 F.sum("price").cast(MONEY_SUM).alias("total_sales")))


def payment_mix(t: Tables) -> DataFrame:
    """Per payment type: payments, their total value and mean installments."""
    keys = ["order_id", "payment_sequential"]
    p = distinct_by_key(t["order_payment"].select(*keys, "payment_type", "payment_installments",
                                                  "payment_value"), keys)
    return (p.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("payment_value").cast(MONEY_SUM).alias("total_value"),
                 F.avg("payment_installments").alias("avg_installments")))


def delivery_performance_by_month(t: Tables) -> DataFrame:
    """Per purchase month: delivered orders, late ones, and mean days after the estimate.

    Counts orders with both a delivery and an estimated date; days are
    calendar days from the estimate to the delivery (negative when early),
    averaged to four decimals.
    """
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    o = orders(t, "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
               where=delivered.isNotNull() & estimated.isNotNull(), by_order=False)
    return (o.groupBy(purchase_month().alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count(F.when(delivered > estimated, True)).alias("late_orders"),
                 F.avg(whole_days(delivered, estimated).cast("decimal(20,0)")).alias("avg_days_vs_estimate")))


def repeat_buyers_by_state(t: Tables) -> DataFrame:
    """Per customer state: people who ordered from accounts there, and those with two or more orders.

    A person's orders are counted per state of the accounts that placed them,
    over distinct orders with a known account.  Orders per person and state
    are summed map-side first, so a very active person is no hot spot.
    """
    o = orders(t, "customer_id", by_order=False)
    c = customers(t, "customer_unique_id", "customer_state")
    per_person = (o.join(c, "customer_id")
                  .groupBy(F.col("customer_state").alias("state"), "customer_unique_id")
                  .agg(F.count(F.lit(1)).alias("_orders")))
    return (per_person.groupBy("state")
            .agg(F.count(F.lit(1)).alias("people"),
                 F.count(F.when(F.col("_orders") >= 2, True)).alias("repeat_people")))


# -- reference SQL (DuckDB) over the raw tables, for tests --------------------

MONTHLY_SALES_BY_CATEGORY_SQL = """
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, p.product_category_name AS category,
       COUNT(*) AS item_count, CAST(SUM(i.price) AS DECIMAL(22,2)) AS total_sales
FROM (SELECT DISTINCT * FROM order_item) i
JOIN (SELECT DISTINCT * FROM shop_order) o ON i.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT * FROM product) p ON i.product_id = p.product_id
GROUP BY 1, 2
"""

PAYMENT_MIX_SQL = """
SELECT payment_type, COUNT(*) AS payment_count, CAST(SUM(payment_value) AS DECIMAL(22,2)) AS total_value,
       AVG(payment_installments) AS avg_installments
FROM (SELECT DISTINCT * FROM order_payment) GROUP BY payment_type
"""

DELIVERY_PERFORMANCE_BY_MONTH_SQL = """
WITH d AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS m,
         CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                        CAST(order_delivered_customer_date AS DATE)) AS BIGINT) AS days,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM (SELECT DISTINCT * FROM shop_order)
  WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
SELECT m AS purchase_month, COUNT(*) AS delivered_orders, COUNT(*) FILTER (WHERE late) AS late_orders,
       CAST(CAST(sign(SUM(days)) * ((abs(SUM(days)) * 20000 + COUNT(*)) // (2 * COUNT(*))) AS DECIMAL(38,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(24,4)) AS avg_days_vs_estimate
FROM d GROUP BY m
"""

REPEAT_BUYERS_BY_STATE_SQL = """
WITH p AS (
  SELECT c.customer_state AS state, c.customer_unique_id, COUNT(*) AS n
  FROM (SELECT DISTINCT order_id, customer_id FROM shop_order) o
  JOIN (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM shop_customer) c
    ON o.customer_id = c.customer_id
  GROUP BY c.customer_state, c.customer_unique_id)
SELECT state, COUNT(*) AS people, COUNT(*) FILTER (WHERE n >= 2) AS repeat_people
FROM p GROUP BY state
"""
