"""Locations and distances: zip-prefix centroids, sellers near a point,
and seller-to-customer distance per item line.

A zip prefix is placed at the mean of its distinct (lat, lng) points;
city and state spellings are ignored, so a point typed twice with two
spellings counts once.  The location table is a bounded reference table (it
does not grow with orders), so its centroids are broadcast after a count
shows them small; item lines never shuffle on the hot seller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.geo import EARTH_RADIUS_KM, haversine_km
from marketlens.operators.cleaning import distinct_by_key, distinct_rows
from marketlens.operators.joins import broadcast_if_small
from marketlens.plans.reports import customers, items, orders

Tables = Mapping[str, DataFrame]


def zip_centroids(t: Tables) -> DataFrame:
    """One row per non-NULL prefix: centroid_lat, centroid_lng (double), point_count."""
    g = t["geo_location"]
    points = distinct_rows(
        g.where(F.col("geolocation_zip_code_prefix").isNotNull()
                & F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull())
        .select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                "geolocation_lat", "geolocation_lng"))
    return points.groupBy("zip_code_prefix").agg(
        F.avg("geolocation_lat").cast("double").alias("centroid_lat"),
        F.avg("geolocation_lng").cast("double").alias("centroid_lng"),
        F.count(F.lit(1)).alias("point_count"))


def _centroid_lookup(t: Tables) -> DataFrame:
    """Centroids, broadcast when a count shows them small."""
    return broadcast_if_small(zip_centroids(t).drop("point_count"))


def _as(lookup: DataFrame, prefix_name: str, lat: str, lng: str) -> DataFrame:
    return lookup.select(F.col("zip_code_prefix").alias(prefix_name),
                         F.col("centroid_lat").alias(lat), F.col("centroid_lng").alias(lng))


def located_sellers(t: Tables) -> DataFrame:
    """Distinct sellers with a known location: seller_id, lat, lng."""
    s = distinct_by_key(t["seller"].select("seller_id", "seller_zip_code_prefix"), ["seller_id"])
    return (s.join(_as(_centroid_lookup(t), "seller_zip_code_prefix", "lat", "lng"), "seller_zip_code_prefix")
            .select("seller_id", "lat", "lng"))


def sellers_within_radius(t: Tables, lat: float = -18.0, lng: float = -52.0,
                          radius_km: float = 1000.0) -> DataFrame:
    """Sellers whose rounded distance from (lat, lng) is at most ``radius_km``, nearest first."""
    s = located_sellers(t).withColumn("distance_km", haversine_km(F.lit(lat), F.lit(lng), "lat", "lng"))
    return (s.where(F.col("distance_km") <= F.lit(radius_km))
            .select("seller_id", "distance_km")
            .orderBy("distance_km", "seller_id"))


def best_covered_prefix(t: Tables):
    """The prefix with the most distinct points (ties: smallest prefix), as a Row."""
    return (zip_centroids(t).orderBy(F.desc("point_count"), F.asc("zip_code_prefix")).limit(1).first())


def sellers_within_radius_of_zip(t: Tables, prefix: str | None = None,
                                 radius_km: float = 100.0) -> DataFrame:
    """Sellers within ``radius_km`` of a prefix's centroid (default: the best-covered prefix).

    Only the centre's two coordinates come back to the driver.
    """
    centre = (best_covered_prefix(t) if prefix is None else
              zip_centroids(t).where(F.col("zip_code_prefix") == prefix).first())
    if centre is None:
        return located_sellers(t).select("seller_id", F.lit(None).cast("decimal(10,2)").alias("distance_km")).limit(0)
    return sellers_within_radius(t, centre["centroid_lat"], centre["centroid_lng"], radius_km)


def _cell(lat: str, lng: str, size_km: float) -> list:
    """Cube of side ``size_km`` that holds a point of the globe, as three whole numbers."""
    phi, theta = F.radians(lat), F.radians(lng)
    axes = (F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi))
    return [F.floor(axis * F.lit(EARTH_RADIUS_KM / size_km)) for axis in axes]


def sellers_near_customers(t: Tables, radius_km: float = 100.0) -> DataFrame:
    """Per customer zip prefix: the sellers whose rounded distance is at most ``radius_km``.

    Prefixes are matched before sellers.  The globe is cut into cubes as wide as
    the radius, so a point's neighbours lie in its own or the 26 adjoining cubes
    (near a pole or the date line too), and an equality join on the cube finds
    them all.  ``customer_count`` is the number of accounts with the prefix.
    """
    size = radius_km + 1.0  # room for rounding
    centroids = _centroid_lookup(t)
    c = (customers(t, "customer_zip_code_prefix").groupBy("customer_zip_code_prefix")
         .agg(F.count(F.lit(1)).alias("customer_count"))
         .join(_as(centroids, "customer_zip_code_prefix", "c_lat", "c_lng"), "customer_zip_code_prefix"))
    s = distinct_by_key(t["seller"].select("seller_id", "seller_zip_code_prefix"), ["seller_id"])
    places = (s.select("seller_zip_code_prefix").distinct()
              .join(_as(centroids, "seller_zip_code_prefix", "s_lat", "s_lng"), "seller_zip_code_prefix"))
    around = c
    for name, cell in zip("xyz", _cell("c_lat", "c_lng", size)):
        around = around.withColumn(name, F.explode(F.sequence(cell - 1, cell + 1)))
    for name, cell in zip("xyz", _cell("s_lat", "s_lng", size)):
        places = places.withColumn(name, cell)
    near = (around.join(places, ["x", "y", "z"])
            .withColumn("distance_km", haversine_km("c_lat", "c_lng", "s_lat", "s_lng"))
            .where(F.col("distance_km") <= F.lit(radius_km)))
    return near.join(s, "seller_zip_code_prefix").select(
        "customer_zip_code_prefix", "seller_id", "distance_km", "customer_count")


def item_shipping_distance(t: Tables) -> DataFrame:
    """Seller-to-customer distance for every distinct item line; no line is dropped.

    NULL when the order, the account, the seller, a prefix or its points are
    unknown.
    """
    lines = items(t, "seller_id")
    with_customer = lines.join(orders(t, "customer_id"), "order_id", "left")
    c = customers(t, "customer_zip_code_prefix")
    with_zip = with_customer.join(c, "customer_id", "left")
    s = broadcast_if_small(distinct_by_key(t["seller"].select("seller_id", "seller_zip_code_prefix"),
                                           ["seller_id"]))
    lookup = _centroid_lookup(t)
    placed = (with_zip.join(s, "seller_id", "left")
              .join(_as(lookup, "seller_zip_code_prefix", "s_lat", "s_lng"), "seller_zip_code_prefix", "left")
              .join(_as(lookup, "customer_zip_code_prefix", "c_lat", "c_lng"), "customer_zip_code_prefix", "left"))
    return placed.select("order_id", "order_item_id", "seller_id", "customer_id",
                         haversine_km("s_lat", "s_lng", "c_lat", "c_lng").alias("distance_km"))


def avg_shipping_distance_by_state(t: Tables) -> DataFrame:
    """Mean rounded line distance per customer state, over lines with a distance."""
    d = item_shipping_distance(t).where(F.col("distance_km").isNotNull())
    states = customers(t, "customer_state")
    return (d.join(states, "customer_id")
            .groupBy(F.col("customer_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("item_count"),
                 (F.sum("distance_km").cast("double") / F.count("distance_km")).alias("avg_distance_km")))


# -- reference SQL (DuckDB) over the raw tables, for tests --------------------

ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix,
       CAST(AVG(geolocation_lat) AS DOUBLE) AS centroid_lat,
       CAST(AVG(geolocation_lng) AS DOUBLE) AS centroid_lng,
       COUNT(*) AS point_count
FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng
      FROM geo_location
      WHERE geolocation_zip_code_prefix IS NOT NULL
        AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL)
GROUP BY geolocation_zip_code_prefix
"""

_CENTROIDS = ZIP_CENTROIDS_SQL.strip()


def _distance_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2))")
    ac = f"(CASE WHEN {a} < 0 THEN 0.0 WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"CAST(round(6371.0 * 2 * atan2(sqrt({ac}), sqrt(1 - {ac})), 2) AS DECIMAL(10,2))"


SELLERS_WITHIN_RADIUS_SQL = f"""
WITH c AS ({_CENTROIDS}),
s AS (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM seller),
d AS (SELECT s.seller_id, {_distance_sql('-18.0', '-52.0', 'c.centroid_lat', 'c.centroid_lng')} AS distance_km
      FROM s JOIN c ON s.seller_zip_code_prefix = c.zip_code_prefix)
SELECT seller_id, distance_km FROM d WHERE distance_km <= 1000
ORDER BY distance_km, seller_id
"""

SELLERS_WITHIN_RADIUS_OF_ZIP_SQL = f"""
WITH c AS ({_CENTROIDS}),
centre AS (SELECT * FROM c ORDER BY point_count DESC, zip_code_prefix LIMIT 1),
s AS (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM seller),
d AS (SELECT s.seller_id,
             {_distance_sql('centre.centroid_lat', 'centre.centroid_lng', 'c.centroid_lat', 'c.centroid_lng')} AS distance_km
      FROM s JOIN c ON s.seller_zip_code_prefix = c.zip_code_prefix, centre)
SELECT seller_id, distance_km FROM d WHERE distance_km <= 100
ORDER BY distance_km, seller_id
"""

ITEM_SHIPPING_DISTANCE_SQL = f"""
WITH c AS ({_CENTROIDS}),
i AS (SELECT DISTINCT order_id, order_item_id, seller_id FROM order_item),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_order),
cu AS (SELECT DISTINCT customer_id, customer_zip_code_prefix FROM shop_customer),
s AS (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM seller)
SELECT i.order_id, i.order_item_id, i.seller_id, o.customer_id,
       {_distance_sql('sc.centroid_lat', 'sc.centroid_lng', 'cc.centroid_lat', 'cc.centroid_lng')} AS distance_km
FROM i LEFT JOIN o ON i.order_id = o.order_id
LEFT JOIN cu ON o.customer_id = cu.customer_id
LEFT JOIN s ON i.seller_id = s.seller_id
LEFT JOIN c sc ON s.seller_zip_code_prefix = sc.zip_code_prefix
LEFT JOIN c cc ON cu.customer_zip_code_prefix = cc.zip_code_prefix
"""

AVG_SHIPPING_DISTANCE_BY_STATE_SQL = f"""
WITH d AS ({ITEM_SHIPPING_DISTANCE_SQL.strip()}),
cu AS (SELECT DISTINCT customer_id, customer_state FROM shop_customer)
SELECT cu.customer_state AS state, COUNT(*) AS item_count,
       CAST(AVG(d.distance_km) AS DOUBLE) AS avg_distance_km
FROM d JOIN cu ON d.customer_id = cu.customer_id
WHERE d.distance_km IS NOT NULL
GROUP BY cu.customer_state
"""

SELLERS_NEAR_CUSTOMERS_SQL = f"""
WITH c AS ({_CENTROIDS}),
cu AS (SELECT customer_zip_code_prefix, COUNT(*) AS customer_count FROM (SELECT DISTINCT * FROM shop_customer)
       GROUP BY customer_zip_code_prefix),
s AS (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM seller),
d AS (SELECT cu.customer_zip_code_prefix, s.seller_id,
             {_distance_sql('cc.centroid_lat', 'cc.centroid_lng', 'sc.centroid_lat', 'sc.centroid_lng')} AS distance_km,
             cu.customer_count
      FROM cu JOIN c cc ON cu.customer_zip_code_prefix = cc.zip_code_prefix, s
      JOIN c sc ON s.seller_zip_code_prefix = sc.zip_code_prefix)
SELECT * FROM d WHERE distance_km <= 100
"""
