"""Plan shape: no Python in the hot path, no cartesian products, filters reach the scan."""

import re

import pytest

from marketlens import jobs

LAZY_JOBS = [jobs.sales_by_seller, jobs.top_customers_in_period, jobs.avg_review_by_seller,
             jobs.orders_in_period, jobs.top_products_in_period, jobs.most_delayed_orders,
             jobs.top_customers_by_payment, jobs.avg_delivery_days_by_state, jobs.item_shipping_distance,
             jobs.person_rollup, jobs.order_payment_reconciliation, jobs.orders_missing_children,
             jobs.duplicate_item_keys, jobs.validate_constraints]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_and_no_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_period_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(jobs.orders_in_period(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp), GreaterThanOrEqual(order_purchase_timestamp" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.sales_by_seller(spark, sf0001))
    assert "freight_value" not in plan and "shipping_limit_date" not in plan


def test_per_order_totals_join_without_another_shuffle(spark, sf0001):
    # Orders, item sums and payment sums are each partitioned by order id once;
    # the joins between them add no exchange on order id.
    plan = _plan(jobs.order_payment_reconciliation(spark, sf0001))
    single_key = re.findall(r"Exchange hashpartitioning\(order_id#\d+, \d+\)", plan)
    assert len(single_key) == 3


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_key_windows_or_forced_repartitions(spark, sf0001, job):
    # A hot key must never be gathered into one task by a window or a
    # repartition on that key; aggregations combine map-side instead.
    plan = _plan(job(spark, sf0001))
    assert "Window" not in plan
    assert "REPARTITION_BY_COL" not in plan
