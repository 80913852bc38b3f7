"""Reports as named views and as calls by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketlens.functions.period import DEFAULT_END, DEFAULT_START
from marketlens.plans import reports

Tables = Mapping[str, DataFrame]

VIEWS = {"sales_by_seller": reports.sales_by_seller,
         "avg_review_by_seller": reports.avg_review_by_seller}


def register_report_views(t: Tables) -> list[str]:
    """Register sales and average review by seller as temporary views.

    Plain ``SELECT ... FROM sales_by_seller`` then works in the session; the
    views are lazy plans, recomputed on each query.
    """
    for name, build in VIEWS.items():
        build(t).createOrReplaceTempView(name)
    return list(VIEWS)


def sellers_from_views(spark) -> DataFrame:
    """An example query over the registered views."""
    return spark.sql(
        "SELECT s.seller_id, s.total_sales, r.avg_review_score "
        "FROM sales_by_seller s LEFT JOIN avg_review_by_seller r ON s.seller_id = r.seller_id")


PERIOD_REPORTS = {"top_customers_in_period", "orders_in_period", "top_products_in_period",
                  "most_delayed_orders"}


def run_report(t: Tables, name: str, start=None, end=None, **params) -> DataFrame:
    """Run one of the eight reports by name, with optional period bounds.

    Period reports take ``start`` and ``end`` dates (defaults 2017-01-01 to
    2018-12-31); the others take none, like procedures without arguments.
    """
    if name not in reports.REPORTS:
        raise KeyError(f"unknown report {name!r}; known: {', '.join(sorted(reports.REPORTS))}")
    build = reports.REPORTS[name]
    if name in PERIOD_REPORTS:
        return build(t, start or DEFAULT_START, end or DEFAULT_END, **params)
    if start is not None or end is not None:
        raise TypeError(f"report {name} takes no period")
    return build(t, **params)
