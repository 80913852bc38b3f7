"""Demand forecasts: what they may know, their form, and their error on the last known months."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import demand
from tests.helpers import duck

LAST = dt.date(2018, 10, 1)


@pytest.fixture(scope="module")
def sold(spark, data_root):
    t = jobs.load_tables(spark, os.path.join(data_root, "sf0.1"), ["order_item", "shop_order", "product"])
    return jobs.new_store(spark, "demand").write("monthly_demand", demand.monthly_demand(t))


def test_demand_matches_sql(sold, data_root):
    expected = duck(os.path.join(data_root, "sf0.1")).execute("""
        SELECT lower(trim(p.product_category_name)), CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE), COUNT(*)
        FROM (SELECT DISTINCT * FROM order_item) i JOIN (SELECT DISTINCT * FROM shop_order) o USING (order_id)
        LEFT JOIN (SELECT DISTINCT * FROM product) p USING (product_id) GROUP BY ALL""").fetchall()
    assert sorted(map(tuple, sold.collect()), key=repr) == sorted(expected, key=repr)


def test_forecasts_beat_the_last_months_demand(sold):
    got = demand.category_demand(sold).collect()
    last = {r.category: r.lines for r in sold.where(F.col("month") == LAST).collect()}
    categories = {r.category for r in sold.where(F.col("month") <= LAST).collect()}
    assert len(got) == 6 * len(categories) and all(r.forecast >= 0 for r in got)
    known = [r for r in got if r.actual is not None]
    assert {r.month for r in known} == {dt.date(2018, 11, 1), dt.date(2018, 12, 1), dt.date(2019, 1, 1)}
    error = sum(abs(r.forecast - r.actual) for r in known)
    assert error < 0.95 * sum(abs(last.get(r.category, 0) - r.actual) for r in known)


def test_forecasts_depend_on_earlier_months_only(sold):
    later = sold.withColumn("lines", F.when(F.col("month") < dt.date(2018, 11, 1), F.col("lines")).otherwise(10 ** 6))
    rows = [sorted((r.category or "", r.month, round(r.forecast, 9)) for r in demand.forecast_demand(d, "2018-11-01").collect()) for d in (sold, later)]
    assert rows[0] == rows[1]


def test_one_month_and_no_past(spark):
    one = spark.createDataFrame([("a", dt.date(2020, 1, 1), 3), (None, dt.date(2020, 1, 1), 1)], "category string, month date, lines long")
    got = {(r.category, r.month.month): round(r.forecast, 9) for r in demand.forecast_demand(one, "2020-02-01", 2).collect()}
    assert got == {("a", 2): 3.0, ("a", 3): 3.0, (None, 2): 1.0, (None, 3): 1.0}
    assert demand.category_demand(one, "2020-01-01", "2020-02-01").isEmpty()
