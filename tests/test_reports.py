import datetime as dt

import pytest

from marketlens import jobs
from marketlens.plans import reports
from tests.helpers import D, duck, hand_tables, rows, ts

START, END = dt.date(2020, 1, 1), dt.date(2020, 1, 31)

REPORT_SQL = [
    (jobs.sales_by_seller, reports.SALES_BY_SELLER_SQL),
    (jobs.top_customers_in_period, reports.TOP_CUSTOMERS_IN_PERIOD_SQL),
    (jobs.avg_review_by_seller, reports.AVG_REVIEW_BY_SELLER_SQL),
    (jobs.orders_in_period, reports.ORDERS_IN_PERIOD_SQL),
    (jobs.top_products_in_period, reports.TOP_PRODUCTS_IN_PERIOD_SQL),
    (jobs.most_delayed_orders, reports.MOST_DELAYED_ORDERS_SQL),
    (jobs.top_customers_by_payment, reports.TOP_CUSTOMERS_BY_PAYMENT_SQL),
    (jobs.avg_delivery_days_by_state, reports.AVG_DELIVERY_DAYS_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", REPORT_SQL, ids=[j.__name__ for j, _ in REPORT_SQL])
def test_report_matches_reference_sql_in_order(spark, sf001, job, sql):
    assert rows(job(spark, sf001)) == rows(duck(sf001).execute(sql).fetchall())


@pytest.fixture(scope="module")
def hand(spark):
    return hand_tables(spark)


def test_sales_by_seller_hand(hand):
    assert rows(reports.sales_by_seller(hand)) == [("s2", D("120.00")), ("s1", D("50.00"))]


def test_top_customers_groups_people_and_breaks_ties_by_order_count(hand):
    got = rows(reports.top_customers_in_period(hand, START, END))
    assert got == [("u1", 2, D("50.00")), ("u2", 1, D("50.00"))]


def test_avg_review_is_weighted_by_item_lines(hand):
    got = rows(reports.avg_review_by_seller(hand))
    assert got == [("s2", D("4.0000")), ("s1", D("3.6667"))]


def test_orders_in_period_keeps_unpaid_order_and_ends_at_midnight(hand):
    got = [(r[0], r[6]) for r in rows(reports.orders_in_period(hand, START, END))]
    assert got == [("o1", D("25.00")), ("o2", D("35.00")), ("o5", None), ("o3", D("55.00"))]


def test_top_products_counts_item_rows(hand):
    assert rows(reports.top_products_in_period(hand, START, END)) == [("p1", 3), ("p2", 1)]


def test_most_delayed_counts_calendar_days(hand):
    got = rows(reports.most_delayed_orders(hand, START, END))
    assert got == [("o3", ts("2020-02-10 00:00"), ts("2020-02-13 09:00"), 3),
                   ("o2", ts("2020-01-20 00:00"), ts("2020-01-20 15:00"), 0)]


def test_top_customers_by_payment_uses_payments(hand):
    assert rows(reports.top_customers_by_payment(hand)) == [("u1", D("135.00")), ("u2", D("55.00"))]


def test_avg_delivery_days_crosses_midnight_as_a_day(hand):
    got = rows(reports.avg_delivery_days_by_state(hand))
    assert got == [("RJ", D("12.0000")), ("SP", D("1.6667"))]


def test_reversed_period_returns_nothing(hand):
    assert reports.top_customers_in_period(hand, END, START).count() == 0
    assert reports.orders_in_period(hand, END, START).count() == 0


def test_repeated_rows_do_not_change_reports(spark, hand):
    doubled = {k: v.unionByName(v) for k, v in hand.items()}
    for name in ("sales_by_seller", "avg_review_by_seller", "top_customers_by_payment",
                 "avg_delivery_days_by_state"):
        build = reports.REPORTS[name]
        assert rows(build(doubled)) == rows(build(hand))


def test_sales_total_equals_all_distinct_item_prices(spark, sf001):
    t = {"order_item": spark.read.parquet(f"{sf001}/order_item.parquet")}
    total = sum(r[1] for r in reports.sales_by_seller(t).collect())
    expected = duck(sf001).execute("SELECT SUM(price) FROM (SELECT DISTINCT * FROM order_item)").fetchall()[0][0]
    assert total == expected


def test_result_does_not_depend_on_partition_count(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = rows(jobs.avg_review_by_seller(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert few == rows(jobs.avg_review_by_seller(spark, sf001))
