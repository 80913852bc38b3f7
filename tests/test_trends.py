import os

import pytest

from marketlens import jobs
from marketlens.plans import trends
from tests.helpers import duck, rows, unordered

TREND_SQL = [(jobs.monthly_sales_by_category, trends.MONTHLY_SALES_BY_CATEGORY_SQL),
             (jobs.payment_mix, trends.PAYMENT_MIX_SQL),
             (jobs.delivery_performance_by_month, trends.DELIVERY_PERFORMANCE_BY_MONTH_SQL)]


@pytest.mark.parametrize("job,sql", TREND_SQL, ids=[j.__name__ for j, _ in TREND_SQL])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_trend_reports_match_reference_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert unordered(rows(job(spark, d))) == unordered(rows(duck(d).execute(sql).fetchall()))


def test_category_sales_add_up_to_sales_of_known_orders(spark, sf001):
    total = sum(r.total_sales for r in jobs.monthly_sales_by_category(spark, sf001).collect())
    expected = duck(sf001).execute(
        "SELECT SUM(price) FROM (SELECT DISTINCT * FROM order_item) WHERE order_id IN "
        "(SELECT order_id FROM shop_order)").fetchall()[0][0]
    assert total == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_review_response_days_match_reference_sql(spark, data_root, folder):
    from marketlens.plans import insights
    d = os.path.join(data_root, folder)
    got = jobs.review_response_days_by_seller(spark, d)
    assert unordered(rows(got)) == unordered(rows(duck(d).execute(insights.REVIEW_RESPONSE_DAYS_BY_SELLER_SQL).fetchall()))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_repeat_buyers_match_reference_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = jobs.repeat_buyers_by_state(spark, d)
    assert unordered(rows(got)) == unordered(rows(duck(d).execute(trends.REPEAT_BUYERS_BY_STATE_SQL).fetchall()))
