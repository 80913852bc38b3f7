"""Great-circle distance as a column expression.

The haversine formula on a sphere of radius 6371 km, with inputs in degrees.
Everything is computed in double and rounded half up to two decimals once, at
the end; ``a`` is kept within [0, 1] so that rounding error cannot produce
the square root of a negative number.  Any NULL input gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
DISTANCE_TYPE = "decimal(10,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km_raw(lat1, lng1, lat2, lng2) -> Column:
    """Unrounded distance in km, as double."""
    p1 = F.radians(_col(lat1).cast("double"))
    p2 = F.radians(_col(lat2).cast("double"))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2).cast("double")) - F.radians(_col(lng1).cast("double"))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    # ``when`` rather than least/greatest, which would turn a NULL into a bound.
    a = F.when(a < 0, F.lit(0.0)).when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Distance in km rounded half up to two decimals, as decimal(10,2)."""
    return F.round(haversine_km_raw(lat1, lng1, lat2, lng2), 2).cast(DISTANCE_TYPE)


def with_distance_km(df, lat1, lng1, lat2, lng2, name: str = "distance_km"):
    """Add the rounded distance between two points of each row."""
    return df.withColumn(name, haversine_km(lat1, lng1, lat2, lng2))


# For SQL callers: a temporary SQL function that Spark inlines into the plan.
_A = ("POW(SIN((RADIANS(lat2) - RADIANS(lat1)) / 2), 2) + COS(RADIANS(lat1)) * COS(RADIANS(lat2))"
      " * POW(SIN((RADIANS(lon2) - RADIANS(lon1)) / 2), 2)")
_A_KEPT = f"(CASE WHEN {_A} < 0 THEN 0.0D WHEN {_A} > 1 THEN 1.0D ELSE {_A} END)"
HAVERSINE_SQL_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION haversine_distance(
    lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
RETURNS DECIMAL(10, 2)
RETURN CAST(ROUND(6371.0D * 2 * ATAN2(SQRT({_A_KEPT}), SQRT(1 - {_A_KEPT})), 2) AS DECIMAL(10, 2))
"""


def register_sql_function(spark) -> None:
    """Make ``haversine_distance(lat1, lon1, lat2, lon2)`` callable from SQL."""
    spark.sql(HAVERSINE_SQL_FUNCTION)
