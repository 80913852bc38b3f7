"""The reports as SQL: views and table functions for SQL-only callers.

``register_sql_reports`` exposes the tables as temporary views under their
own names, sales and average review by seller as views, the distance
function, and six table functions, so a SQL user can write, for example::

    SELECT * FROM top_products_in_period(DATE'2017-01-01', DATE'2018-12-31')
    SELECT * FROM avg_delivery_days_by_state()

Spark inlines the function bodies into the calling query, so they are
planned and optimised like any other SQL; they compute the same results as
the DataFrame reports in :mod:`marketlens.plans.reports`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.geo import register_sql_function
from marketlens.plans.views import register_report_views

_PERIOD = ("o.order_purchase_timestamp BETWEEN CAST(start_date AS TIMESTAMP_NTZ) "
           "AND CAST(end_date AS TIMESTAMP_NTZ)")

# Distinct rows of the keyed tables, projected to what the reports use.
_ORDERS = "(SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, " \
          "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date " \
          "FROM shop_order)"
_CUSTOMERS = "(SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state FROM shop_customer)"
_ITEMS = "(SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_item)"
_PAYMENTS = "(SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payment)"

TABLE_FUNCTIONS = {
    "top_customers_in_period": f"""
CREATE OR REPLACE TEMPORARY FUNCTION top_customers_in_period(start_date DATE, end_date DATE)
RETURNS TABLE (customer_unique_id STRING, order_count BIGINT, total_spent DECIMAL(22,2))
RETURN SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id),
              CAST(SUM(i.price) AS DECIMAL(22,2)) AS total_spent
FROM {_ORDERS} o JOIN {_CUSTOMERS} c ON o.customer_id = c.customer_id
JOIN {_ITEMS} i ON o.order_id = i.order_id
WHERE {_PERIOD}
GROUP BY c.customer_unique_id
ORDER BY total_spent DESC, COUNT(DISTINCT o.order_id) DESC, c.customer_unique_id LIMIT 10
""",
    "orders_in_period": f"""
CREATE OR REPLACE TEMPORARY FUNCTION orders_in_period(start_date DATE, end_date DATE)
RETURNS TABLE (order_id STRING, order_status STRING, order_purchase_timestamp TIMESTAMP_NTZ,
               customer_unique_id STRING, customer_city STRING, customer_state STRING,
               total_paid DECIMAL(22,2))
RETURN SELECT o.order_id, o.order_status, o.order_purchase_timestamp, c.customer_unique_id,
              c.customer_city, c.customer_state, CAST(p.total_paid AS DECIMAL(22,2))
FROM {_ORDERS} o JOIN {_CUSTOMERS} c ON o.customer_id = c.customer_id
LEFT JOIN (SELECT order_id, SUM(payment_value) AS total_paid FROM {_PAYMENTS} GROUP BY order_id) p
  ON o.order_id = p.order_id
WHERE {_PERIOD}
ORDER BY o.order_purchase_timestamp, o.order_id
""",
    "top_products_in_period": f"""
CREATE OR REPLACE TEMPORARY FUNCTION top_products_in_period(start_date DATE, end_date DATE)
RETURNS TABLE (product_id STRING, units_sold BIGINT)
RETURN SELECT i.product_id, COUNT(i.product_id) AS units_sold
FROM {_ITEMS} i LEFT SEMI JOIN (SELECT order_id FROM shop_order o WHERE {_PERIOD}) o ON i.order_id = o.order_id
GROUP BY i.product_id
ORDER BY units_sold DESC, i.product_id LIMIT 5
""",
    "most_delayed_orders": f"""
CREATE OR REPLACE TEMPORARY FUNCTION most_delayed_orders(start_date DATE, end_date DATE)
RETURNS TABLE (order_id STRING, estimated_at TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ, days_late INT)
RETURN SELECT order_id, estimated_at, delivered_at,
              datediff(CAST(delivered_at AS DATE), CAST(estimated_at AS DATE)) AS days_late
FROM (SELECT DISTINCT o.order_id, o.order_estimated_delivery_date AS estimated_at,
             o.order_delivered_customer_date AS delivered_at
      FROM shop_order o
      WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date AND {_PERIOD})
ORDER BY days_late DESC, order_id LIMIT 10
""",
    "top_customers_by_payment": f"""
CREATE OR REPLACE TEMPORARY FUNCTION top_customers_by_payment()
RETURNS TABLE (customer_unique_id STRING, total_spent DECIMAL(22,2))
RETURN SELECT c.customer_unique_id, CAST(SUM(p.payment_value) AS DECIMAL(22,2)) AS total_spent
FROM {_ORDERS} o JOIN {_CUSTOMERS} c ON o.customer_id = c.customer_id
JOIN {_PAYMENTS} p ON o.order_id = p.order_id
GROUP BY c.customer_unique_id
ORDER BY total_spent DESC, c.customer_unique_id LIMIT 10
""",
    "avg_delivery_days_by_state": f"""
CREATE OR REPLACE TEMPORARY FUNCTION avg_delivery_days_by_state()
RETURNS TABLE (state STRING, avg_delivery_days DECIMAL(24,4))
RETURN SELECT c.customer_state AS state,
              AVG(CAST(datediff(CAST(o.order_delivered_customer_date AS DATE),
                                CAST(o.order_delivered_carrier_date AS DATE)) AS DECIMAL(20,0)))
                AS avg_delivery_days
FROM {_ORDERS} o JOIN {_CUSTOMERS} c ON o.customer_id = c.customer_id
WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
GROUP BY c.customer_state
ORDER BY avg_delivery_days DESC NULLS LAST, state
""",
}


def register_sql_reports(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[str]:
    """Register table views, report views, the distance function and report functions.

    Returns the names of the registered report views and functions.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    names = register_report_views(tables)
    register_sql_function(spark)
    for name, ddl in TABLE_FUNCTIONS.items():
        spark.sql(ddl)
        names.append(name)
    return names
