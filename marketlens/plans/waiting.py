"""How long customers wait for deliveries, with orders still on their way counted in."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.period import midnight, whole_days
from marketlens.plans.reports import customers, orders

Tables = Mapping[str, DataFrame]

#: Orders of these statuses will never be delivered.
GIVEN_UP = ("canceled", "cancelled", "unavailable")


def delivery_time_curves(t: Tables, until: dt.date | str = dt.date(2019, 1, 1)) -> DataFrame:
    """Per customer state and day with deliveries: the share of orders still waited for after that many days.

    Dropping orders that are on their way would make deliveries look faster than
    they are.  They count as waiting for as long as is known at ``until`` (the
    Kaplan-Meier estimate).  Orders are added up per state and day first; only
    those sums, a row per day at most, are put in order.
    """
    now = midnight(until)
    delivered = F.coalesce(F.col("order_delivered_customer_date") < now, F.lit(False))
    status = F.lower(F.trim("order_status"))
    o = orders(t, "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
               where=(F.col("order_purchase_timestamp") < now) & ~F.coalesce(status.isin(*GIVEN_UP), F.lit(False)))
    end = F.when(delivered, F.col("order_delivered_customer_date")).otherwise(now)
    waits = o.select("customer_id", F.greatest(whole_days(end, "order_purchase_timestamp"), F.lit(0)).alias("day"),
                     delivered.cast("int").alias("delivered"))
    days = waits.join(customers(t, "customer_state"), "customer_id", "left").groupBy("customer_state", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("delivered").alias("delivered"))
    state = Window.partitionBy("customer_state")
    left = 1 - F.col("delivered") / F.col("at_risk")
    return (days.withColumn("at_risk", F.sum("orders").over(state.orderBy(F.desc("day")))).where("delivered > 0")
            .select("customer_state", "day", "at_risk", "delivered",
                    F.product(left).over(state.orderBy("day")).alias("share_waiting")))


# -- reference SQL (DuckDB) over the raw tables, for tests --------------------

DELIVERY_TIME_CURVES_SQL = """
WITH o AS (
  SELECT customer_id, order_purchase_timestamp AS p, order_delivered_customer_date AS d,
         COALESCE(order_delivered_customer_date < TIMESTAMP '2019-01-01', FALSE) AS done
  FROM (SELECT DISTINCT * FROM shop_order)
  WHERE order_purchase_timestamp < TIMESTAMP '2019-01-01'
    AND lower(trim(order_status)) NOT IN ('canceled', 'cancelled', 'unavailable')),
w AS (
  SELECT c.customer_state, done,
         greatest(date_diff('day', CAST(p AS DATE), CASE WHEN done THEN CAST(d AS DATE) ELSE DATE '2019-01-01' END), 0) AS day
  FROM o LEFT JOIN (SELECT DISTINCT * FROM shop_customer) c ON o.customer_id = c.customer_id),
g AS (SELECT customer_state, day, COUNT(*) AS n, COUNT(*) FILTER (done) AS delivered FROM w GROUP BY ALL),
r AS (SELECT *, SUM(n) OVER (PARTITION BY customer_state ORDER BY day DESC) AS at_risk FROM g)
SELECT customer_state, CAST(day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY day) AS share_waiting
FROM r WHERE delivered > 0
"""
