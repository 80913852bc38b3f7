"""marketlens: marketplace order analytics on Apache Spark.

Cleans raw order-database extracts (orders, items, payments, reviews, customers,
products, sellers and locations), checks and carries keys across tables, and
runs sales, customer, review and delivery reports as Spark DataFrame plans.
"""

__version__ = "0.1.0"
