"""Shared test helpers: DuckDB over the raw tables, row normalisation, the hand dataset."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from marketlens.model import SCHEMAS, TABLES

D = decimal.Decimal


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def duck(sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{sf_dir}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(df_or_list):
    data = df_or_list.collect() if hasattr(df_or_list, "collect") else df_or_list
    return [tuple(norm(v) for v in r) for r in data]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def unordered(r):
    return sorted(r, key=_key)


def frame(spark, table: str, records: list[dict]):
    """A DataFrame of ``table``'s declared schema; unnamed columns are NULL."""
    schema = SCHEMAS[table]
    data = [tuple(rec.get(f.name) for f in schema.fields) for rec in records]
    return spark.createDataFrame(data, schema)


def hand_tables(spark) -> dict:
    """The five-order marketplace worked out by hand in the tests."""
    o = [("o1", "c1", "delivered", "2020-01-01 00:00", "2020-01-02 23:59", "2020-01-03 00:01", "2020-01-10 00:00"),
         ("o2", "c2", "delivered", "2020-01-15 12:00", "2020-01-18 08:00", "2020-01-20 15:00", "2020-01-20 00:00"),
         ("o3", "c3", "delivered", "2020-01-31 00:00", "2020-02-01 09:00", "2020-02-13 09:00", "2020-02-10 00:00"),
         ("o4", "c1", "delivered", "2020-01-31 00:01", "2020-02-05 10:00", "2020-02-07 10:00", "2020-02-02 00:00"),
         ("o5", "c4", "canceled", "2020-01-20 09:00", None, None, "2020-02-01 00:00")]
    def t(s):
        return ts(s) if s else None

    orders = [dict(order_id=a, customer_id=b, order_status=c, order_purchase_timestamp=t(d),
                   order_delivered_carrier_date=t(e), order_delivered_customer_date=t(f),
                   order_estimated_delivery_date=t(g)) for a, b, c, d, e, f, g in o]
    customers = [dict(customer_id=a, customer_unique_id=b, customer_zip_code_prefix=c, customer_city=d,
                      customer_state=e) for a, b, c, d, e in
                 [("c1", "u1", "100", "alpha", "SP"), ("c2", "u1", "100", "alpha", "SP"),
                  ("c3", "u2", "200", "beta", "RJ"), ("c4", "u3", None, "gamma", "MG")]]
    items = [dict(order_id=a, order_item_id=b, product_id=c, seller_id=d, price=D(e)) for a, b, c, d, e in
             [("o1", 1, "p1", "s1", "10.00"), ("o1", 2, "p1", "s1", "10.00"), ("o2", 1, "p2", "s1", "30.00"),
              ("o3", 1, "p1", "s2", "50.00"), ("o4", 1, "p2", "s2", "70.00")]]
    payments = [dict(order_id=a, payment_sequential=b, payment_value=D(c)) for a, b, c in
                [("o1", 1, "15.00"), ("o1", 2, "10.00"), ("o2", 1, "35.00"), ("o3", 1, "55.00"),
                 ("o4", 1, "75.00")]]
    reviews = [dict(review_id=a, order_id=b, review_score=c) for a, b, c in
               [("r1", "o1", 5), ("r1", "o1", 5), ("r2", "o2", 1), ("r3", "o3", 4), ("r9", "o3", 2),
                ("r9", "o4", 3)]]
    products = [dict(product_id=p) for p in ("p1", "p2", "p3")]
    sellers = [dict(seller_id=a, seller_zip_code_prefix=b) for a, b in [("s1", "100"), ("s2", "200"), ("s3", None)]]
    geo = [dict(geolocation_zip_code_prefix=a, geolocation_lat=D(b), geolocation_lng=D(c)) for a, b, c in
           [("100", "0", "-0.1"), ("100", "0", "0.1"), ("100", "0", "0.1"), ("200", "0", "1")]]
    return {"shop_order": frame(spark, "shop_order", orders),
            "shop_customer": frame(spark, "shop_customer", customers),
            "order_item": frame(spark, "order_item", items),
            "order_payment": frame(spark, "order_payment", payments),
            "order_review": frame(spark, "order_review", reviews),
            "product": frame(spark, "product", products),
            "seller": frame(spark, "seller", sellers),
            "geo_location": frame(spark, "geo_location", geo)}


def write_tables(tables: dict, folder: str) -> str:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
