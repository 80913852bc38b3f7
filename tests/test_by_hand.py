"""Results of the smaller reports and key jobs, worked out by hand on five orders."""

import pytest

from marketlens import jobs
from marketlens.plans import insights, locations, trends, views
from tests.helpers import D, hand_tables, rows, unordered, write_tables

YEAR = ("2020-01-01", "2020-12-31")
REPORTS = {
    insights.seller_scorecard: [("s1", 3, D("50.00"), D("3.6667")), ("s2", 2, D("120.00"), D("4.0000")), ("s3", 0, None, None)],
    insights.order_payment_reconciliation: [
        ("o1", D("20.00"), None, D("25.00"), None), ("o2", D("30.00"), None, D("35.00"), None),
        ("o3", D("50.00"), None, D("55.00"), None), ("o4", D("70.00"), None, D("75.00"), None), ("o5", None, None, None, None)],
    insights.person_rollup: [("u1", 2, 3, D("120.00"), D("135.00")), ("u2", 1, 1, D("50.00"), D("55.00")), ("u3", 1, 1, None, None)],
    insights.orders_missing_children: [("o5", False, False, False)],
    insights.review_response_days_by_seller: [("s1", 2, None), ("s2", 1, None)],
    locations.avg_shipping_distance_by_state: [("RJ", 1, 0.0), ("SP", 4, 27.7975)],
    locations.sellers_within_radius_of_zip: [("s1", D("0.00"))],
    trends.monthly_sales_by_category: [("2020-01", None, 5, D("170.00"))],
    trends.payment_mix: [(None, 5, D("190.00"), None)],
    trends.delivery_performance_by_month: [("2020-01", 4, 3, D("0.2500"))],
    trends.repeat_buyers_by_state: [("MG", 1, 0), ("RJ", 1, 0), ("SP", 1, 1)],
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_report(spark, report):
    assert unordered(rows(report(hand_tables(spark)))) == unordered(REPORTS[report])


def test_period_reports(spark):
    t = hand_tables(spark)
    assert unordered(rows(insights.late_orders_by_state(t, *YEAR))) == [("RJ", 1, 1), ("SP", 3, 2)]
    assert rows(views.run_report(t, "top_products_in_period", *YEAR)) == [("p1", 3), ("p2", 2)]


KEY_JOBS = {
    jobs.rekey_customers: {("shop_customer", 2, 4), ("shop_order", 3, 5)},
    jobs.rekey_products: {("product", 3, 3), ("order_item", 5, 5)},
    jobs.rekey_sellers: {("seller", 1, 3), ("order_item", 3, 5)},
    jobs.rekey_zip_prefixes: {("geo_location", 0, 3), ("seller", 0, 3), ("shop_customer", 0, 4)},
    jobs.seller_delete_blockers: set(),  # the only seller without a location sold nothing
}


def test_key_jobs(spark, tmp_path):
    folder = write_tables(hand_tables(spark), str(tmp_path))
    for job, expected in KEY_JOBS.items():
        assert {tuple(r) for r in job(spark, folder).collect()} == expected, job.__name__


def test_review_texts_are_not_shuffled(spark, sf0001):
    for job in (jobs.avg_review_by_seller, jobs.seller_scorecard, jobs.review_response_days_by_seller):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        for line in plan.splitlines():
            if "HashAggregate" in line or "SortAggregate" in line:
                assert "review_comment_message" not in line.split("functions=")[0]
