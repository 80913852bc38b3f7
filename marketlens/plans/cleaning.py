"""Restoring clean tables: exact copies out, conflicting review ids out.

The raw extracts repeat some rows exactly, and a few review ids sit on two
different reviews.  Cleaning keeps one copy of every distinct row in each
table, then removes every row of a conflicting review id (no survivor is
chosen, since nothing says which review is right).  The order matters: an
exact copy of a review must collapse before the conflict check, so that it
survives as one row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.model import TABLES
from marketlens.operators.cleaning import (conflicting_keys, distinct_rows,
                                           drop_conflicting_keys, key_repeats)
from marketlens.sources.store import TableStore

Tables = Mapping[str, DataFrame]


def cleaned(t: Tables, name: str) -> DataFrame:
    """The cleaned form of one table."""
    if name == "order_review":
        return drop_conflicting_keys(t[name], "review_id")
    return distinct_rows(t[name])


def duplicate_review_ids(t: Tables) -> DataFrame:
    """Review ids on two or more distinct rows, with that row count."""
    return conflicting_keys(t["order_review"], "review_id")


def drop_conflicting_review_ids(t: Tables) -> DataFrame:
    return drop_conflicting_keys(t["order_review"], "review_id")


def duplicate_item_keys(t: Tables) -> DataFrame:
    return key_repeats(t["order_item"], ["order_id", "order_item_id"])


def duplicate_payment_keys(t: Tables) -> DataFrame:
    return key_repeats(t["order_payment"], ["order_id", "payment_sequential"])


def row_counts(tables: Mapping[str, DataFrame], count_name: str = "row_count") -> DataFrame:
    """One row per table with its row count; the counts run as one job."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_name)).select(F.lit(name).alias("table_name"), count_name)
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row count per table, computed in one Spark job; a handful of numbers."""
    if not tables:
        return {}
    return {r["table_name"]: r["n"] for r in row_counts(tables, "n").collect()}


def summary(spark, rows: list[tuple], schema: str) -> DataFrame:
    """A small per-table report built from counted numbers."""
    return spark.createDataFrame(rows, schema)


def dedupe_table(t: Tables, store: TableStore, name: str) -> DataFrame:
    """Write the distinct rows of one table as its new version; return it read back."""
    return store.write(name, distinct_rows(t[name]))


def clean_tables(t: Tables, store: TableStore, names=TABLES) -> DataFrame:
    """Clean every table into ``store`` and report rows before and after.

    Each table is written in full before it replaces the old one.  When
    ``t`` reads from ``store`` itself, the job cleans in place; running it
    again changes nothing, and a run that stopped half-way is repaired and
    completed by the next.
    """
    rows_in = count_rows({n: t[n] for n in names})
    for name in names:
        store.stage(name, cleaned(t, name))
        store.swap(name)
    rows_out = count_rows(store.tables(names))
    return summary(store.spark, [(n, rows_in[n], rows_out[n]) for n in names],
                   "table_name string, rows_in bigint, rows_out bigint")


# -- reference SQL (DuckDB) over the raw tables, for tests --------------------

CLEANED_REVIEWS_SQL = """SELECT * FROM (SELECT DISTINCT * FROM order_review) r0
WHERE review_id IS NULL OR review_id IN (
  SELECT review_id FROM (SELECT DISTINCT * FROM order_review) GROUP BY review_id HAVING COUNT(*) = 1)"""


def cleaned_sql(name: str) -> str:
    """SQL for the cleaned form of one raw table."""
    return CLEANED_REVIEWS_SQL if name == "order_review" else f"SELECT DISTINCT * FROM {name}"


def with_cleaned(*names: str) -> str:
    """A WITH clause defining ``c_<name>`` as each cleaned table."""
    return "WITH " + ",\n".join(f"c_{n} AS ({cleaned_sql(n)})" for n in names)


DEDUPE_CUSTOMERS_SQL = "SELECT DISTINCT * FROM shop_customer"
DEDUPE_ORDERS_SQL = "SELECT DISTINCT * FROM shop_order"
DEDUPE_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_item"
DEDUPE_PAYMENTS_SQL = "SELECT DISTINCT * FROM order_payment"
DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM order_review"
DEDUPE_PRODUCTS_SQL = "SELECT DISTINCT * FROM product"
DEDUPE_SELLERS_SQL = "SELECT DISTINCT * FROM seller"
DEDUPE_GEO_LOCATIONS_SQL = "SELECT DISTINCT * FROM geo_location"

DUPLICATE_REVIEW_IDS_SQL = """
SELECT review_id, COUNT(*) AS row_count
FROM (SELECT DISTINCT * FROM order_review)
WHERE review_id IS NOT NULL
GROUP BY review_id HAVING COUNT(*) > 1
"""

DROP_CONFLICTING_REVIEW_IDS_SQL = CLEANED_REVIEWS_SQL


def _key_repeats_sql(table: str, k1: str, k2: str) -> str:
    return f"""
WITH k AS (SELECT {k1}, {k2}, COUNT(*) AS row_count FROM {table} GROUP BY {k1}, {k2} HAVING COUNT(*) > 1),
d AS (SELECT {k1}, {k2}, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY {k1}, {k2})
SELECT k.{k1}, k.{k2}, k.row_count, d.distinct_rows
FROM k JOIN d ON k.{k1} IS NOT DISTINCT FROM d.{k1} AND k.{k2} IS NOT DISTINCT FROM d.{k2}
"""


DUPLICATE_ITEM_KEYS_SQL = _key_repeats_sql("order_item", "order_id", "order_item_id")
DUPLICATE_PAYMENT_KEYS_SQL = _key_repeats_sql("order_payment", "order_id", "payment_sequential")

CLEAN_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT COUNT(*) FROM {n}) AS rows_in, "
    f"(SELECT COUNT(*) FROM ({cleaned_sql(n)})) AS rows_out" for n in TABLES)
