"""Edge cases on small tables built here: empty inputs, NULL keys, orphans, negative durations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.model import SCHEMAS
from marketlens.plans import insights, keys, locations, reports
from tests.helpers import D, frame, hand_tables, rows, ts


@pytest.fixture(scope="module")
def empty(spark):
    return {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_reports_on_empty_tables_are_empty(empty, name):
    assert reports.REPORTS[name](empty).count() == 0


def test_other_plans_on_empty_tables(empty):
    assert insights.person_rollup(empty).count() == 0
    assert locations.item_shipping_distance(empty).count() == 0
    assert keys.primary_key_violations(empty).count() == 0
    assert {r.violations for r in keys.validate_constraints(empty).collect()} == {0}


def test_null_and_repeated_keys_are_both_reported(spark):
    t = hand_tables(spark)
    t["shop_customer"] = t["shop_customer"].unionByName(
        frame(spark, "shop_customer", [dict(customer_id=None, customer_unique_id="u9"),
                                       dict(customer_id="c1", customer_unique_id="u8")]))
    got = {(r.key_first, r.has_null): r.row_count
           for r in keys.primary_key_violations(t).where("table_name = 'shop_customer'").collect()}
    assert got == {(None, True): 1, ("c1", False): 2}


def test_orphan_item_counts_in_sales_but_not_in_period_reports(spark):
    t = hand_tables(spark)
    t["order_item"] = t["order_item"].unionByName(frame(spark, "order_item", [
        dict(order_id="o404", order_item_id=1, product_id="p3", seller_id="s3", price=D("99.00"))]))
    assert ("s3", D("99.00")) in rows(reports.sales_by_seller(t))
    products = [r[0] for r in rows(reports.top_products_in_period(t, dt.date(2020, 1, 1), dt.date(2020, 1, 31)))]
    assert "p3" not in products
    orphans = {r.fk_value for r in keys.foreign_key_orphans(t).where("constraint_name = 'fk_order_item_order'").collect()}
    assert orphans == {"o404"}


def test_negative_delivery_days_are_kept(spark):
    t = hand_tables(spark)
    # A made-up order delivered a day before it reached the carrier.
    t["shop_order"] = t["shop_order"].unionByName(frame(spark, "shop_order", [dict(
        order_id="o6", customer_id="c4", order_status="delivered",
        order_purchase_timestamp=ts("2020-01-05 10:00"), order_delivered_carrier_date=ts("2020-01-09 10:00"),
        order_delivered_customer_date=ts("2020-01-08 10:00"), order_estimated_delivery_date=ts("2020-01-20 00:00"))]))
    got = dict(rows(reports.avg_delivery_days_by_state(t)))
    assert got["MG"] == D("-1.0000")
    anomalies = {(r.order_id, r.anomaly) for r in insights.delivery_time_anomalies(t).collect()}
    assert ("o6", "delivered_before_carrier") in anomalies


def test_distance_is_null_when_a_point_is_missing(spark):
    t = hand_tables(spark)
    got = {r.seller_id: r.distance_km for r in
           locations.item_shipping_distance(t).select("seller_id", "distance_km").collect()}
    assert set(got) == {"s1", "s2"}
    located = locations.located_sellers(t).where(F.col("seller_id") == "s3").count()
    assert located == 0
