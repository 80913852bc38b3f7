"""The eight marketplace reports.

Every report counts each distinct row of its inputs once.  The keyed
tables promise that rows with equal keys are exact copies, so a report
removes copies by key on a narrow projection: that gives the same rows as
deduplicating whole rows while shuffling only the columns the report needs,
and it leaves the rows partitioned by the key, never skewed, since the key
is unique among distinct rows.

Per-order totals are summed next to the data before the order joins, which
keeps fan-out small and lets partial aggregation absorb hot sellers,
products and people.  Top-n reports end in a bounded top-k (no full sort).
No join carries a broadcast hint: customers and orders grow together, and
adaptive execution broadcasts a side only when its measured size is small.

Money sums are decimal(22,2); averages of whole numbers are taken over
decimal(20,0) and so carry four decimals, rounded half up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.period import DEFAULT_END, DEFAULT_START, in_period, month_of, whole_days
from marketlens.operators.cleaning import distinct_by_key, unconflicted_columns

Tables = Mapping[str, DataFrame]
MONEY_SUM = "decimal(22,2)"


# -- shared inputs ----------------------------------------------------------

def items(t: Tables, *cols: str) -> DataFrame:
    """Distinct item lines with the given columns."""
    keys = ["order_id", "order_item_id"]
    return distinct_by_key(t["order_item"].select(*keys, *[c for c in cols if c not in keys]), keys)


def orders(t: Tables, *cols: str, where=None, period=None, by_order: bool = True) -> DataFrame:
    """Distinct orders (optionally filtered) with the given columns.

    ``period`` is a (start, end) pair of purchase dates.  ``by_order``
    leaves the rows partitioned by order id, for a following join on it;
    otherwise a plain hash distinct is cheaper.
    """
    o = t["shop_order"] if period is None else period_orders(t, *period)
    if where is not None:
        o = o.where(where)
    o = o.select("order_id", *[c for c in cols if c != "order_id"])
    return distinct_by_key(o, ["order_id"]) if by_order else o.distinct()


def customers(t: Tables, *cols: str) -> DataFrame:
    """Distinct customer accounts with the given columns."""
    return distinct_by_key(t["shop_customer"].select("customer_id", *cols), ["customer_id"])


def payments_per_order(t: Tables) -> DataFrame:
    """Total paid per order over distinct payment rows."""
    keys = ["order_id", "payment_sequential"]
    p = distinct_by_key(t["order_payment"].select(*keys, "payment_value"), keys)
    return p.groupBy("order_id").agg(F.sum("payment_value").alias("total_paid"))


def clean_reviews(t: Tables, *cols: str) -> DataFrame:
    """Columns of the distinct reviews, without any review id that sits on two distinct rows."""
    return unconflicted_columns(t["order_review"], "review_id", cols)


def period_filter(start, end):
    return in_period("order_purchase_timestamp", start, end)


# Partition column of orders written by purchase month.
MONTH_COLUMN = "purchase_month"


def period_orders(t: Tables, start, end) -> DataFrame:
    """Raw order rows purchased in a period.

    When the order table is stored partitioned by purchase month, the month
    range is added as a partition filter, so only those months are read.
    """
    o = t["shop_order"]
    if MONTH_COLUMN in o.columns:
        o = o.where(F.col(MONTH_COLUMN).between(month_of(start), month_of(end)))
    return o.where(period_filter(start, end))


# -- the reports ------------------------------------------------------------

def sales_by_seller(t: Tables) -> DataFrame:
    """Sum of item price per seller over all distinct item lines, highest first."""
    return (items(t, "seller_id", "price").groupBy("seller_id")
            .agg(F.sum("price").cast(MONEY_SUM).alias("total_sales"))
            .orderBy(F.desc("total_sales"), F.asc("seller_id")))


def top_customers_in_period(t: Tables, start: dt.date | str = DEFAULT_START,
                            end: dt.date | str = DEFAULT_END, n: int = 10) -> DataFrame:
    """The ``n`` people who spent most on item prices in a purchase period.

    People are ``customer_unique_id`` values (one person may own several
    accounts).  Orders without items or without a known account drop out.
    """
    per_order = items(t, "price").groupBy("order_id").agg(F.sum("price").alias("order_total"))
    spend = orders(t, "customer_id", period=(start, end)).join(per_order, "order_id")
    per_person = (spend.join(customers(t, "customer_unique_id"), "customer_id")
                  .groupBy("customer_unique_id")
                  .agg(F.count("order_id").alias("order_count"),
                       F.sum("order_total").cast(MONEY_SUM).alias("total_spent")))
    return (per_person.orderBy(F.desc("total_spent"), F.desc("order_count"),
                               F.asc("customer_unique_id")).limit(n))


def avg_review_by_seller(t: Tables) -> DataFrame:
    """Mean review score per seller, weighted by the seller's lines in the order."""
    pairs = clean_reviews(t, "order_id", "review_score").join(items(t, "seller_id"), "order_id")
    return (pairs.groupBy("seller_id")
            .agg(F.avg(F.col("review_score").cast("decimal(20,0)")).alias("avg_review_score"))
            .orderBy(F.desc_nulls_last("avg_review_score"), F.asc("seller_id")))


def orders_in_period(t: Tables, start: dt.date | str = DEFAULT_START,
                     end: dt.date | str = DEFAULT_END) -> DataFrame:
    """Every order in a period with its person, city, state and total paid, oldest first.

    Unpaid orders keep a NULL total; orders of unknown accounts drop out.
    """
    o = orders(t, "order_status", "order_purchase_timestamp", "customer_id", period=(start, end))
    paid = o.join(payments_per_order(t), "order_id", "left")
    c = customers(t, "customer_unique_id", "customer_city", "customer_state")
    return (paid.join(c, "customer_id")
            .select("order_id", "order_status", "order_purchase_timestamp", "customer_unique_id",
                    "customer_city", "customer_state",
                    F.col("total_paid").cast(MONEY_SUM).alias("total_paid"))
            .orderBy("order_purchase_timestamp", "order_id"))


def top_products_in_period(t: Tables, start: dt.date | str = DEFAULT_START,
                           end: dt.date | str = DEFAULT_END, n: int = 5) -> DataFrame:
    """The ``n`` products with the most item lines among orders in a period."""
    in_period_orders = period_orders(t, start, end).select("order_id")
    lines = items(t, "product_id").join(in_period_orders, "order_id", "left_semi")
    return (lines.groupBy("product_id").agg(F.count("product_id").alias("units_sold"))
            .orderBy(F.desc("units_sold"), F.asc("product_id")).limit(n))


def most_delayed_orders(t: Tables, start: dt.date | str = DEFAULT_START,
                        end: dt.date | str = DEFAULT_END, n: int = 10) -> DataFrame:
    """The ``n`` orders in a period delivered the most calendar days after the estimate."""
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    late = (period_orders(t, start, end)
            .where(delivered.isNotNull() & estimated.isNotNull() & (delivered > estimated))
            .select("order_id", estimated.alias("estimated_at"), delivered.alias("delivered_at"))
            .distinct())
    return (late.withColumn("days_late", whole_days("delivered_at", "estimated_at"))
            .orderBy(F.desc("days_late"), F.asc("order_id")).limit(n))


def top_customers_by_payment(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` people with the largest all-time payments."""
    per_account = orders(t, "customer_id").join(payments_per_order(t), "order_id")
    per_person = (per_account.join(customers(t, "customer_unique_id"), "customer_id")
                  .groupBy("customer_unique_id")
                  .agg(F.sum("total_paid").cast(MONEY_SUM).alias("total_spent")))
    return per_person.orderBy(F.desc("total_spent"), F.asc("customer_unique_id")).limit(n)


def delivery_days(t: Tables) -> DataFrame:
    """Delivered orders with carrier and delivery times, joined to the account's state."""
    carrier, delivered = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    o = orders(t, "customer_id", "order_delivered_carrier_date", "order_delivered_customer_date",
               where=carrier.isNotNull() & delivered.isNotNull(), by_order=False)
    return (o.join(customers(t, "customer_state"), "customer_id")
            .select(F.col("customer_state").alias("state"),
                    whole_days(delivered, carrier).alias("days")))


def avg_delivery_days_by_state(t: Tables) -> DataFrame:
    """Mean calendar days from carrier hand-over to delivery per state, slowest first."""
    return (delivery_days(t).groupBy("state")
            .agg(F.avg(F.col("days").cast("decimal(20,0)")).alias("avg_delivery_days"))
            .orderBy(F.desc_nulls_last("avg_delivery_days"), F.asc("state")))


# The reports by name, with the parameters each accepts.
REPORTS = {
    "sales_by_seller": sales_by_seller,
    "top_customers_in_period": top_customers_in_period,
    "avg_review_by_seller": avg_review_by_seller,
    "orders_in_period": orders_in_period,
    "top_products_in_period": top_products_in_period,
    "most_delayed_orders": most_delayed_orders,
    "top_customers_by_payment": top_customers_by_payment,
    "avg_delivery_days_by_state": avg_delivery_days_by_state,
}


# -- reference SQL (DuckDB) over the raw tables, for tests --------------------
# Averages over whole numbers are rounded half away from zero to four
# decimals with integer arithmetic, because DuckDB averages in double.

def _round4(s: str, n: str) -> str:
    return (f"CAST(CAST(sign({s}) * ((abs({s}) * 20000 + {n}) // (2 * {n})) AS DECIMAL(38,0))"
            f" * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(24,4))")


SALES_BY_SELLER_SQL = """
SELECT seller_id, CAST(SUM(price) AS DECIMAL(22,2)) AS total_sales
FROM (SELECT DISTINCT * FROM order_item)
GROUP BY seller_id
ORDER BY total_sales DESC, seller_id
"""

TOP_CUSTOMERS_IN_PERIOD_SQL = """
SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS order_count,
       CAST(SUM(i.price) AS DECIMAL(22,2)) AS total_spent
FROM (SELECT DISTINCT * FROM shop_order) o
JOIN (SELECT DISTINCT * FROM shop_customer) c ON o.customer_id = c.customer_id
JOIN (SELECT DISTINCT * FROM order_item) i ON o.order_id = i.order_id
WHERE o.order_purchase_timestamp BETWEEN TIMESTAMP '2017-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00'
GROUP BY c.customer_unique_id
ORDER BY total_spent DESC, order_count DESC, c.customer_unique_id
LIMIT 10
"""

AVG_REVIEW_BY_SELLER_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM order_review),
clean AS (
  SELECT * FROM r WHERE review_id IS NULL
     OR review_id IN (SELECT review_id FROM r GROUP BY review_id HAVING COUNT(*) = 1)),
pairs AS (
  SELECT i.seller_id, CAST(c.review_score AS BIGINT) AS score
  FROM clean c JOIN (SELECT DISTINCT * FROM order_item) i ON c.order_id = i.order_id)
SELECT seller_id,
       CASE WHEN COUNT(score) = 0 THEN NULL ELSE {_round4('SUM(score)', 'COUNT(score)')} END
         AS avg_review_score
FROM pairs GROUP BY seller_id
ORDER BY avg_review_score DESC NULLS LAST, seller_id
"""

ORDERS_IN_PERIOD_SQL = """
WITH p AS (SELECT order_id, SUM(payment_value) AS total_paid
           FROM (SELECT DISTINCT * FROM order_payment) GROUP BY order_id)
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, c.customer_unique_id,
       c.customer_city, c.customer_state, CAST(p.total_paid AS DECIMAL(22,2)) AS total_paid
FROM (SELECT DISTINCT * FROM shop_order) o
JOIN (SELECT DISTINCT * FROM shop_customer) c ON o.customer_id = c.customer_id
LEFT JOIN p ON o.order_id = p.order_id
WHERE o.order_purchase_timestamp BETWEEN TIMESTAMP '2017-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00'
ORDER BY o.order_purchase_timestamp, o.order_id
"""

TOP_PRODUCTS_IN_PERIOD_SQL = """
SELECT i.product_id, COUNT(i.product_id) AS units_sold
FROM (SELECT DISTINCT * FROM order_item) i
JOIN (SELECT DISTINCT * FROM shop_order) o ON i.order_id = o.order_id
WHERE o.order_purchase_timestamp BETWEEN TIMESTAMP '2017-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00'
GROUP BY i.product_id
ORDER BY units_sold DESC, i.product_id
LIMIT 5
"""

MOST_DELAYED_ORDERS_SQL = """
SELECT order_id, order_estimated_delivery_date AS estimated_at,
       order_delivered_customer_date AS delivered_at,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM shop_order)
WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
  AND order_delivered_customer_date > order_estimated_delivery_date
  AND order_purchase_timestamp BETWEEN TIMESTAMP '2017-01-01 00:00:00' AND TIMESTAMP '2018-12-31 00:00:00'
ORDER BY days_late DESC, order_id
LIMIT 10
"""

TOP_CUSTOMERS_BY_PAYMENT_SQL = """
SELECT c.customer_unique_id, CAST(SUM(p.payment_value) AS DECIMAL(22,2)) AS total_spent
FROM (SELECT DISTINCT * FROM shop_order) o
JOIN (SELECT DISTINCT * FROM shop_customer) c ON o.customer_id = c.customer_id
JOIN (SELECT DISTINCT * FROM order_payment) p ON o.order_id = p.order_id
GROUP BY c.customer_unique_id
ORDER BY total_spent DESC, c.customer_unique_id
LIMIT 10
"""

AVG_DELIVERY_DAYS_BY_STATE_SQL = f"""
WITH d AS (
  SELECT c.customer_state AS state,
         CAST(date_diff('day', CAST(o.order_delivered_carrier_date AS DATE),
                        CAST(o.order_delivered_customer_date AS DATE)) AS BIGINT) AS days
  FROM (SELECT DISTINCT * FROM shop_order) o
  JOIN (SELECT DISTINCT * FROM shop_customer) c ON o.customer_id = c.customer_id
  WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL)
SELECT state, {_round4('SUM(days)', 'COUNT(days)')} AS avg_delivery_days
FROM d GROUP BY state
ORDER BY avg_delivery_days DESC NULLS LAST, state
"""
