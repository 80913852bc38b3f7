"""Wide tables, buyer scores, delivery risk and nearby sellers."""

import os
import time

import pytest

from marketlens import jobs
from marketlens.functions.period import midnight
from marketlens.plans import delivery_risk, locations, marts
from tests.helpers import D, duck, hand_tables, rows, ts, unordered

SQL = [(jobs.build_sales_mart, marts.SALES_MART_SQL), (jobs.score_buyers, marts.BUYER_SCORES_SQL),
       (jobs.sellers_near_customers, locations.SELLERS_NEAR_CUSTOMERS_SQL)]


@pytest.mark.parametrize("job,sql", SQL, ids=[j.__name__ for j, _ in SQL])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_jobs_match_reference_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert unordered(rows(job(spark, d))) == unordered(rows(duck(d).execute(sql).fetchall()))


def test_mart_by_hand(spark):
    got = marts.sales_mart(hand_tables(spark)).orderBy("order_id", "order_item_id").select(
        "order_id", "customer_unique_id", "days_late", "review_score")
    assert rows(got) == [("o1", "u1", -7, D("5.0000")), ("o1", "u1", -7, D("5.0000")), ("o2", "u1", 0, D("1.0000")),
                         ("o3", "u2", 3, D("4.0000")), ("o4", "u1", 5, None)]


def test_buyer_scores_by_hand(spark):
    got = marts.with_scores(marts.buyers(hand_tables(spark))).orderBy("customer_unique_id")
    assert rows(got) == [("u1", ts("2020-01-31 00:01"), 3, D("135.00"), 4, 4, 4),
                         ("u2", ts("2020-01-31 00:00"), 1, D("55.00"), 2, 1, 2),
                         ("u3", ts("2020-01-20 09:00"), 1, D("0.00"), 1, 1, 1)]
    assert marts.with_scores(got.where("false").drop(*marts.SCORED)).count() == 0


def test_buyer_scores_do_not_depend_on_the_machines_time_zone(spark, monkeypatch):
    people = marts.buyers(hand_tables(spark))
    expected = rows(marts.with_scores(people).orderBy("customer_unique_id"))
    with monkeypatch.context() as m:
        m.setenv("TZ", "America/Sao_Paulo")
        time.tzset()
        got = rows(marts.with_scores(people).orderBy("customer_unique_id"))
    time.tzset()
    assert got == expected


def test_nearby_sellers_across_the_date_line_and_the_pole(spark):
    t = hand_tables(spark)
    places = spark.createDataFrame(
        [("100", D("0"), D("179.9")), ("200", D("0"), D("-179.9"))],
        "geolocation_zip_code_prefix string, geolocation_lat decimal(18,15), geolocation_lng decimal(18,15)")
    found = locations.sellers_near_customers(t | {"geo_location": places})
    assert {(r.customer_zip_code_prefix, r.seller_id, r.customer_count) for r in found.collect()} == {
        ("100", "s1", 2), ("100", "s2", 2), ("200", "s1", 1), ("200", "s2", 1)}
    poles = places.selectExpr("geolocation_zip_code_prefix", "89.9BD as geolocation_lat", "geolocation_lng / 2 as geolocation_lng")
    assert locations.sellers_near_customers(t | {"geo_location": poles}).count() == 4
    assert rows(locations.sellers_near_customers(t).orderBy("seller_id")) == [("100", "s1", D("0.00"), 2), ("200", "s2", D("0.00"), 1)]


def test_delivery_risk_ranks_held_out_orders(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    scored = jobs.late_delivery_risk(spark, d)
    known = scored.where("was_late is not null").toPandas()
    late = known.was_late.astype(bool)
    order = known.late_probability.rank()
    share = (order[late].sum() - late.sum() * (late.sum() + 1) / 2) / (late.sum() * (~late).sum())
    assert share > 0.8
    past = duck(d).execute("SELECT avg(CAST(order_delivered_customer_date > order_estimated_delivery_date AS INT)) FROM "
                           "(SELECT DISTINCT * FROM shop_order) WHERE order_purchase_timestamp < '2018-10-01'").fetchone()[0]
    assert ((known.late_probability - late) ** 2).mean() < ((past - late) ** 2).mean()
    assert scored.where("late_probability is null or not late_probability between 0 and 1").count() == 0


def test_delivery_risk_with_no_or_one_sided_past(spark):
    t = hand_tables(spark)
    assert {r.late_probability for r in delivery_risk.late_delivery_risk(t, "2020-01-01").collect()} == {0.5}
    late = t["shop_order"].where("order_id != 'o1'")
    got = delivery_risk.late_delivery_risk({"shop_order": late}, "2020-01-31")
    assert got.count() == late.where(late.order_purchase_timestamp >= midnight("2020-01-31")).count() == 2
    assert {r.late_probability for r in got.collect()} == {1.0}
