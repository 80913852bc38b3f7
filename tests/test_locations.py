import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions.geo import haversine_km, register_sql_function
from marketlens.plans import locations
from tests.helpers import D, duck, hand_tables, rows, unordered

DISTANCES = [((0, 0), (0, 0), D("0.00")), ((0, 0), (0, 0.009), D("1.00")), ((0, 0), (0, 1), D("111.19")),
             ((-23.5505, -46.6333), (-22.9068, -43.1729), D("360.75")), ((0, 0), (0, 120), D("13343.39")),
             ((0, -90), (0, 90), D("20015.09")), ((None, 0), (0, 0), None)]


def test_known_distances(spark):
    def f(v):
        return None if v is None else float(v)

    data = [(f(a[0]), f(a[1]), f(b[0]), f(b[1])) for a, b, _ in DISTANCES]
    df = spark.createDataFrame(data, "lat1 double, lng1 double, lat2 double, lng2 double")
    got = [r[0] for r in df.select(haversine_km("lat1", "lng1", "lat2", "lng2")).collect()]
    assert got == [d for _, _, d in DISTANCES]


def test_sql_function_agrees(spark):
    register_sql_function(spark)
    got = spark.sql("SELECT haversine_distance(-23.5505, -46.6333, -22.9068, -43.1729), "
                    "haversine_distance(NULL, 0, 0, 0)").first()
    assert tuple(got) == (D("360.75"), None)


def test_radius_is_inclusive_and_sellers_without_location_are_left_out(spark):
    t = hand_tables(spark)
    assert rows(locations.sellers_within_radius(t, 0.0, 0.0, 100.0)) == [("s1", D("0.00"))]
    assert rows(locations.sellers_within_radius(t, 0.0, 0.0, 111.19)) == [("s1", D("0.00")), ("s2", D("111.19"))]


LOCATION_SQL = [
    (jobs.zip_centroids, locations.ZIP_CENTROIDS_SQL),
    (jobs.sellers_within_radius, locations.SELLERS_WITHIN_RADIUS_SQL),
    (jobs.sellers_within_radius_of_zip, locations.SELLERS_WITHIN_RADIUS_OF_ZIP_SQL),
    (jobs.item_shipping_distance, locations.ITEM_SHIPPING_DISTANCE_SQL),
    (jobs.avg_shipping_distance_by_state, locations.AVG_SHIPPING_DISTANCE_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", LOCATION_SQL, ids=[j.__name__ for j, _ in LOCATION_SQL])
def test_location_jobs_match_reference_sql(spark, sf001, job, sql):
    assert unordered(rows(job(spark, sf001))) == unordered(rows(duck(sf001).execute(sql).fetchall()))


def test_every_item_line_gets_a_row(spark, sf001):
    d = jobs.item_shipping_distance(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/order_item.parquet").select("order_id", "order_item_id").distinct()
    assert d.count() == lines.count()
    assert d.where(F.col("distance_km").isNotNull()).count() > 0
