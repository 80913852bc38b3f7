import pytest

from marketlens.plans import reports
from marketlens.plans.sql_functions import TABLE_FUNCTIONS, register_sql_reports
from marketlens.sources.tables import load_tables
from tests.helpers import rows

CALLS = {
    "top_customers_in_period": "top_customers_in_period(DATE'2017-01-01', DATE'2018-12-31')",
    "orders_in_period": "orders_in_period(DATE'2017-01-01', DATE'2018-12-31')",
    "top_products_in_period": "top_products_in_period(DATE'2017-01-01', DATE'2018-12-31')",
    "most_delayed_orders": "most_delayed_orders(DATE'2017-01-01', DATE'2018-12-31')",
    "top_customers_by_payment": "top_customers_by_payment()",
    "avg_delivery_days_by_state": "avg_delivery_days_by_state()",
}


@pytest.fixture(scope="module")
def tables(spark, sf001):
    t = load_tables(spark, sf001)
    register_sql_reports(spark, t)
    return t


@pytest.mark.parametrize("name", sorted(TABLE_FUNCTIONS))
def test_sql_function_equals_dataframe_report(spark, tables, name):
    got = spark.sql(f"SELECT * FROM {CALLS[name]}")
    assert got.columns == reports.REPORTS[name](tables).columns
    assert rows(got) == rows(reports.REPORTS[name](tables))


def test_report_views_answer_plain_selects(spark, tables):
    got = spark.sql("SELECT * FROM sales_by_seller ORDER BY total_sales DESC, seller_id")
    assert rows(got) == rows(reports.sales_by_seller(tables))
