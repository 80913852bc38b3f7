"""Baskets, waiting times, monthly summaries and comment search."""

import os
from collections import Counter, defaultdict
from itertools import combinations
from math import prod

import pytest

from marketlens import jobs
from marketlens.plans import baskets, comments, summaries, waiting
from tests.helpers import D, duck, frame, hand_tables, rows, ts, unordered

SQL = [(jobs.delivery_time_curves, waiting.DELIVERY_TIME_CURVES_SQL), (jobs.search_review_comments, comments.SEARCH_COMMENTS_SQL)]


@pytest.mark.parametrize("job,sql", SQL, ids=[j.__name__ for j, _ in SQL])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_jobs_match_reference_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    got = unordered(rows(job(spark, d)))
    assert got and got == unordered(rows(duck(d).execute(sql).fetchall()))


def plain_sets(lines, least):
    """Every set of two or more products by the number of baskets that hold it, with its lift."""
    held = defaultdict(set)
    for order, product in lines:
        held[order].add(product)
    single = Counter(p for b in held.values() for p in b)
    sets = Counter(c for b in held.values() for n in range(2, len(b) + 1)
                   for c in combinations(sorted(p for p in b if single[p] >= least), n))
    return {s: (k, round(k / len(held) / prod(single[p] / len(held) for p in s), 6)) for s, k in sets.items() if k >= least}


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_baskets_match_counting_every_set(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {tuple(r.products): (r.order_count, round(r.lift, 6)) for r in jobs.products_bought_together(spark, d).collect()}
    assert got == plain_sets(duck(d).execute("SELECT order_id, product_id FROM order_item").fetchall(), 2)


def test_larger_sets_and_limits_by_hand(spark):
    # Baskets made up for the test; o1 lists a product twice.
    held = {"o1": "aabcd", "o2": "abcd", "o3": "abc", "o4": "d", "o5": "e"}
    lines = [dict(order_id=o, order_item_id=i, product_id=p, seller_id="s", price=D("1.00")) for o, ps in held.items() for i, p in enumerate(ps)]
    t = {"order_item": frame(spark, "order_item", lines)}
    for least in (2, 3, 4):
        got = baskets.products_bought_together(t, jobs.new_store(spark, "baskets"), least).collect()
        expected = plain_sets([(r["order_id"], r["product_id"]) for r in lines], least)
        assert {tuple(r.products): (r.order_count, round(r.lift, 6)) for r in got} == expected
    assert baskets.products_bought_together({"order_item": t["order_item"].where("false")}, jobs.new_store(spark, "none")).isEmpty()


def test_waiting_by_hand(spark):
    t = hand_tables(spark)
    got = waiting.delivery_time_curves(t, "2020-02-06").orderBy("customer_state", "day")
    # SP: o1 after 2 days, o2 after 5, o4 still on its way after 6 days; o5 is canceled and o3 not delivered yet.
    assert rows(got) == [("SP", 2, 3, 1, 0.666667), ("SP", 5, 2, 1, 0.333333)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_summaries_stay_within_their_errors(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duck(d)
    bought = con.execute("""SELECT strftime(date_trunc('month', o.order_purchase_timestamp), '%Y-%m-%d'), c.customer_unique_id, p.paid
        FROM (SELECT DISTINCT * FROM shop_order) o LEFT JOIN (SELECT DISTINCT * FROM shop_customer) c USING (customer_id)
        LEFT JOIN (SELECT order_id, SUM(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payment) GROUP BY order_id) p
        USING (order_id)""").fetchall()
    got = jobs.people_and_spend_for_any_months(spark, d).collect()
    months = sorted({m for m, _, _ in bought})
    assert sorted((str(r.first_month), str(r.last_month)) for r in got) == [(a, b) for a in months for b in months if a <= b]
    for r in got:
        span = [(who, paid) for m, who, paid in bought if str(r.first_month) <= m <= str(r.last_month)]
        people, totals = len({w for w, _ in span if w}), [float(p) for _, p in span if p is not None]
        assert abs(r.people_est - people) <= 0.05 * people
        if totals:
            assert sum(x < r.median_spend_est for x in totals) <= 0.52 * len(totals)
            assert sum(x > r.median_spend_est for x in totals) <= 0.52 * len(totals)
        else:
            assert r.median_spend_est is None


def test_summaries_without_people_or_payments(spark):
    t = hand_tables(spark)
    t["shop_order"] = t["shop_order"].unionByName(frame(spark, "shop_order", [
        dict(order_id="o9", customer_id="nobody", order_purchase_timestamp=ts("2020-03-05 10:00"))]))
    got = summaries.people_and_spend_for_any_months(t, jobs.new_store(spark, "summaries")).orderBy("first_month", "last_month")
    assert [(r.first_month.month, r.last_month.month, r.people_est, r.median_spend_est) for r in got.collect()] == [
        (1, 1, 3.0, 35.0), (1, 3, 3.0, 35.0), (3, 3, 0.0, None)]


def test_comment_search_ignores_case_and_accents(spark):
    # Comments made up for the test.
    said = [("r1", "Não", "recebi o produto"), ("r2", None, "NAO RECEBI"), ("r3", "ótimo", None), ("r4", None, None), ("r5", "recebi", "cedo")]
    t = {"order_review": frame(spark, "order_review", [
        dict(review_id=a, order_id="o", review_score=1, review_comment_title=b, review_comment_message=c) for a, b, c in said])}
    store = jobs.new_store(spark, "comments")
    comments.index_comments(t, store)
    got = comments.search_comments(store, ["não recebi", "nao RECEBI", "ausente", "!"]).orderBy("search", "rank").collect()
    assert [(r.search, r.rank, r.review_id) for r in got] == [
        (s, i + 1, r) for s in ("nao RECEBI", "não recebi") for i, r in enumerate(["r2", "r1", "r5"])]
    assert comments.search_comments(store, []).isEmpty()
