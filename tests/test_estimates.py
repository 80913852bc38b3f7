from marketlens import jobs
from marketlens.plans import reports
from marketlens.sources.tables import load_tables


def test_people_estimate_within_two_percent(spark, sf001):
    est = jobs.approx_people_in_period(spark, sf001).first().people_est
    t = load_tables(spark, sf001, ("shop_order", "shop_customer"))
    o = t["shop_order"].where(reports.period_filter("2017-01-01", "2018-12-31"))
    true = o.join(t["shop_customer"], "customer_id").select("customer_unique_id").distinct().count()
    assert abs(est - true) <= 0.02 * true


def test_empty_period_gives_zero_people(spark, sf001):
    from marketlens.plans.estimates import approx_people_in_period
    t = load_tables(spark, sf001, ("shop_order", "shop_customer"))
    assert approx_people_in_period(t, "2030-01-01", "2030-12-31").first().people_est == 0.0


def test_top_products_estimate_within_bounds(spark, sf001):
    t = load_tables(spark, sf001, ("order_item", "shop_order"))
    exact = reports.top_products_in_period(t, n=10_000).collect()
    n = sum(r.units_sold for r in exact)
    counts = {r.product_id: r.units_sold for r in exact}
    c5 = exact[4].units_sold
    got = jobs.approx_top_products_in_period(spark, sf001).collect()
    assert 0 < len(got) <= 5
    for r in got:
        assert abs(r.units_sold_est - counts[r.product_id]) <= 0.005 * n
        assert counts[r.product_id] >= c5 - 0.01 * n
    must = {p for p, c in counts.items() if c > c5 + 0.01 * n}
    assert must <= {r.product_id for r in got}


def test_top_sellers_estimate_within_bounds(spark, sf001):
    exact = jobs.sales_by_seller(spark, sf001).collect()
    s = sum(r.total_sales for r in exact)
    totals = {r.seller_id: r.total_sales for r in exact}
    t10 = exact[9].total_sales
    for r in jobs.approx_top_sellers_by_sales(spark, sf001).collect():
        assert abs(r.total_sales_est - totals[r.seller_id]) <= s * 5 / 1000
        assert totals[r.seller_id] >= t10 - s / 100
