"""Jobs that repair kept tables: references that don't hold, cities spelled in several ways.

Every changed table is staged before any is replaced, and running a repair
again on its own result changes nothing.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.model import FOREIGN_KEYS, PRIMARY_KEYS
from marketlens.operators.cleaning import distinct_rows
from marketlens.operators.joins import broadcast_if_small
from marketlens.plans.cleaning import with_cleaned
from marketlens.sources.store import TableStore

Tables = Mapping[str, DataFrame]
QUARANTINE = "quarantined_"


# -- references ---------------------------------------------------------------

# Parents come before their children, so that a row taken out takes its own children along.
_REPAIR_ORDER = ("seller", "shop_customer", "shop_order", "order_item", "order_review")


def _with_broken_references(t: Tables, name: str) -> DataFrame:
    """The rows of a table with ``_broken``: the names of their references without a parent row."""
    rows, checks = t[name], []
    for fk in FOREIGN_KEYS:
        if fk.child == name:
            known = t[fk.parent].select(F.col(fk.parent_column).alias(fk.child_column), F.lit(True).alias(f"_{fk.name}"))
            rows = rows.join(broadcast_if_small(known.distinct()), fk.child_column, "left")
            checks.append(F.when(F.col(fk.child_column).isNotNull() & F.col(f"_{fk.name}").isNull(), F.lit(fk.name)))
    return rows.select(*t[name].columns, F.array_compact(F.array(*checks)).alias("_broken"))


def enforce_foreign_keys(t: Tables, store: TableStore) -> DataFrame:
    """Make all declared references hold in ``store``; one row per broken reference and child row.

    A zip prefix without locations is cleared.  An order, item line or review
    whose parent is missing, or was itself taken out, moves to the table
    ``quarantined_<name>`` with all its columns, beside rows quarantined earlier.
    ``t`` holds the cleaned tables and may be read from ``store`` itself.
    """
    spark, t, changed, found = store.spark, dict(t), {}, []
    for name in _REPAIR_ORDER:
        path = store.scratch(f"{name}_references")
        _with_broken_references(t, name).write.parquet(path)  # joined once, used for all that follows
        checked = spark.read.parquet(path)
        broken = F.size("_broken") > 0
        clears = [fk for fk in FOREIGN_KEYS if fk.child == name and fk.on_delete == "SET NULL"]
        if clears:
            kept = checked
            for fk in clears:
                kept = kept.withColumn(fk.child_column, F.when(~F.array_contains("_broken", fk.name), F.col(fk.child_column)))
        else:
            kept = checked.where(~broken)
            taken = checked.where(broken).drop("_broken")
            apart = QUARANTINE + name
            changed[apart] = (store.read(apart).unionByName(taken, allowMissingColumns=True)
                              if store.exists(apart) else taken)
        changed[name] = t[name] = kept.drop("_broken")
        found.append(checked.where(broken).select(
            F.explode("_broken").alias("constraint_name"), F.lit(name).alias("table_name"),
            F.concat_ws("/", *PRIMARY_KEYS[name]).alias("record_id"),
            F.lit("cleared" if clears else "quarantined").alias("action")))
    store.replace(changed)
    return reduce(DataFrame.unionByName, found)


# -- city names ------------------------------------------------------------------

# Table: (city column, state column).
CITY_COLUMNS = {"shop_customer": ("customer_city", "customer_state"),
                "seller": ("seller_city", "seller_state"),
                "geo_location": ("geolocation_city", "geolocation_state")}


def city_key(name: str) -> str:
    """What spellings of one city share: no case, accents or outer white space."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name.strip()) if not unicodedata.category(c).startswith("M"))
    return unicodedata.normalize("NFD", plain.casefold())


@F.pandas_udf(T.StructType().add("key", T.StringType()).add("spelling", T.StringType()))
def _spelling(names: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"key": names.map(city_key),
                         "spelling": names.map(lambda n: unicodedata.normalize("NFC", n.strip()))})


def city_names(t: Tables) -> DataFrame:
    """Per state and city as typed: the city's most frequent spelling, and the rows typed so.

    ``t`` holds distinct rows.  They are counted per typed name before any name is
    normalised, so Python sees each spelling once.
    """
    typed = [t[name].select(F.col(state).alias("state"), F.col(city).alias("typed_city"))
             for name, (city, state) in CITY_COLUMNS.items()]
    counts = (reduce(DataFrame.unionByName, typed).where(F.col("typed_city").isNotNull())
              .groupBy("state", "typed_city").agg(F.count(F.lit(1)).alias("row_count"))
              .withColumn("_s", _spelling("typed_city"))
              .select("state", "typed_city", "row_count", "_s.key", "_s.spelling"))
    best = (counts.groupBy("state", "key", "spelling").agg(F.sum("row_count").alias("n"))
            .groupBy(F.col("state").alias("_state"), F.col("key").alias("_key"))
            .agg(F.min(F.struct((-F.col("n")).alias("n"), "spelling"))["spelling"].alias("city_name")))
    return (counts.join(best, F.col("state").eqNullSafe(F.col("_state")) & (F.col("key") == F.col("_key")))
            .select("state", "typed_city", "city_name", "row_count"))


def harmonize_city_names(t: Tables, store: TableStore) -> DataFrame:
    """Write customers, sellers and locations with one name per city; returns the names."""
    t = {name: distinct_rows(t[name]) for name in CITY_COLUMNS}
    path = store.scratch("city_names")
    city_names(t).write.parquet(path)
    names = store.spark.read.parquet(path)
    lookup = broadcast_if_small(names.select(F.col("state").alias("_state"), "typed_city", "city_name"))
    changed = {}
    for name, (city, state) in CITY_COLUMNS.items():
        joined = t[name].join(lookup, F.col(state).eqNullSafe(F.col("_state")) & (F.col(city) == F.col("typed_city")), "left")
        changed[name] = joined.select(*[F.col("city_name").alias(c) if c == city else F.col(c) for c in t[name].columns])
    store.replace(changed)
    return names


# -- reference SQL (DuckDB) over the raw tables, for tests --------------------

ENFORCE_FOREIGN_KEYS_SQL = with_cleaned(
    "shop_customer", "shop_order", "order_item", "order_review", "product", "seller", "geo_location") + """,
o AS (SELECT * FROM c_shop_order WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM c_shop_customer)),
i AS (SELECT *, order_id || '/' || order_item_id AS record_id FROM c_order_item),
g AS (SELECT DISTINCT geolocation_zip_code_prefix AS z FROM c_geo_location WHERE geolocation_zip_code_prefix IS NOT NULL)
SELECT 'fk_seller_geo' AS constraint_name, 'seller' AS table_name, seller_id AS record_id, 'cleared' AS action
FROM c_seller WHERE seller_zip_code_prefix NOT IN (SELECT z FROM g)
UNION ALL SELECT 'fk_customer_geo', 'shop_customer', customer_id, 'cleared'
FROM c_shop_customer WHERE customer_zip_code_prefix NOT IN (SELECT z FROM g)
UNION ALL SELECT 'fk_order_customer', 'shop_order', order_id, 'quarantined'
FROM c_shop_order WHERE order_id NOT IN (SELECT order_id FROM o)
UNION ALL SELECT 'fk_order_item_order', 'order_item', record_id, 'quarantined'
FROM i WHERE order_id NOT IN (SELECT order_id FROM o)
UNION ALL SELECT 'fk_order_item_product', 'order_item', record_id, 'quarantined'
FROM i WHERE product_id NOT IN (SELECT product_id FROM c_product)
UNION ALL SELECT 'fk_order_item_seller', 'order_item', record_id, 'quarantined'
FROM i WHERE seller_id NOT IN (SELECT seller_id FROM c_seller)
UNION ALL SELECT 'fk_order_review_order', 'order_review', review_id, 'quarantined'
FROM c_order_review WHERE order_id NOT IN (SELECT order_id FROM o)
"""

CITY_NAMES_SQL = """
WITH typed AS (
  SELECT customer_state AS state, customer_city AS typed_city FROM (SELECT DISTINCT * FROM shop_customer)
  UNION ALL SELECT seller_state, seller_city FROM (SELECT DISTINCT * FROM seller)
  UNION ALL SELECT geolocation_state, geolocation_city FROM (SELECT DISTINCT * FROM geo_location)),
n AS (SELECT state, typed_city, COUNT(*) AS row_count, nfc_normalize(trim(typed_city)) AS spelling,
             lower(strip_accents(trim(typed_city))) AS k
      FROM typed WHERE typed_city IS NOT NULL GROUP BY state, typed_city),
s AS (SELECT state, k, spelling, SUM(row_count) AS total FROM n GROUP BY state, k, spelling),
b AS (SELECT *, row_number() OVER (PARTITION BY state, k ORDER BY total DESC, spelling) AS place FROM s)
SELECT n.state, n.typed_city, b.spelling AS city_name, n.row_count
FROM n JOIN b ON n.state IS NOT DISTINCT FROM b.state AND n.k = b.k WHERE b.place = 1
"""
