"""Hot keys: one order, one seller and one copied row each hold a large share of the rows.

The rows are made up for the test.  Results must equal a brute-force
computation in DuckDB over the same rows.
"""

import datetime as dt
import decimal

import pytest

from marketlens import jobs
from tests.helpers import duck, frame, rows, unordered, write_tables
from marketlens.plans import reports, insights

D = decimal.Decimal


@pytest.fixture(scope="module")
def hot(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot"))
    t0 = dt.datetime(2018, 3, 1, 10, 0)
    orders = [dict(order_id=f"o{i}", customer_id=f"c{i % 7}", order_status="delivered",
                   order_purchase_timestamp=t0 + dt.timedelta(hours=i),
                   order_delivered_carrier_date=t0 + dt.timedelta(days=1, hours=i),
                   order_delivered_customer_date=t0 + dt.timedelta(days=3, hours=i),
                   order_estimated_delivery_date=t0 + dt.timedelta(days=2)) for i in range(30)]
    items = []
    # Order o0 holds a third of all lines, all from the hot seller s0.
    for j in range(300):
        items.append(dict(order_id="o0", order_item_id=j + 1, product_id=f"p{j % 3}", seller_id="s0",
                          price=D("1.50")))
    for i in range(1, 30):
        for j in range(20):
            items.append(dict(order_id=f"o{i}", order_item_id=j + 1, product_id=f"p{(i + j) % 11}",
                              seller_id=f"s{j % 4}", price=D(f"{i}.{j:02d}")))
    # One row copied 250 times.
    items += [dict(order_id="o5", order_item_id=1, product_id="p5", seller_id="s0", price=D("5.00"))] * 250
    customers = [dict(customer_id=f"c{k}", customer_unique_id="u0" if k < 5 else f"u{k}",
                      customer_state="SP" if k % 2 else "RJ") for k in range(7)]
    payments = [dict(order_id=f"o{i}", payment_sequential=1, payment_value=D("10.00")) for i in range(30)] * 3
    reviews = [dict(review_id=f"r{i}", order_id=f"o{i}", review_score=1 + i % 5) for i in range(30)] * 2
    tables = {"shop_order": frame(spark, "shop_order", orders), "order_item": frame(spark, "order_item", items),
              "shop_customer": frame(spark, "shop_customer", customers),
              "order_payment": frame(spark, "order_payment", payments),
              "order_review": frame(spark, "order_review", reviews),
              "product": frame(spark, "product", [dict(product_id=f"p{k}") for k in range(11)]),
              "seller": frame(spark, "seller", [dict(seller_id=f"s{k}") for k in range(4)]),
              "geo_location": frame(spark, "geo_location", [dict(geolocation_zip_code_prefix="01000",
                                                                  geolocation_lat=D("-23.5"),
                                                                  geolocation_lng=D("-46.6"))])}
    write_tables({k: v.coalesce(1) for k, v in tables.items()}, folder)
    return folder


QUERIES = [(jobs.sales_by_seller, reports.SALES_BY_SELLER_SQL, True),
           (jobs.top_customers_in_period, reports.TOP_CUSTOMERS_IN_PERIOD_SQL, True),
           (jobs.avg_review_by_seller, reports.AVG_REVIEW_BY_SELLER_SQL, True),
           (jobs.top_products_in_period, reports.TOP_PRODUCTS_IN_PERIOD_SQL, True),
           (jobs.top_customers_by_payment, reports.TOP_CUSTOMERS_BY_PAYMENT_SQL, True),
           (jobs.avg_delivery_days_by_state, reports.AVG_DELIVERY_DAYS_BY_STATE_SQL, True),
           (jobs.order_payment_reconciliation, insights.ORDER_PAYMENT_RECONCILIATION_SQL, False),
           (jobs.person_rollup, insights.PERSON_ROLLUP_SQL, False)]


@pytest.mark.parametrize("job,sql,ordered", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_hot_keys_give_exact_results(spark, hot, job, sql, ordered):
    got, exp = rows(job(spark, hot)), rows(duck(hot).execute(sql).fetchall())
    if not ordered:
        got, exp = unordered(got), unordered(exp)
    assert got == exp
