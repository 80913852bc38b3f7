"""Pairs in common, seller centrality and product suggestions against plain Python."""

import os
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from marketlens import jobs
from marketlens.operators import pairs
from marketlens.plans import affinity
from tests.helpers import duck, hand_tables

BOUGHT = """SELECT DISTINCT customer_unique_id, {0}, order_purchase_timestamp < '2018-10-01' AS earlier
            FROM order_item JOIN shop_order USING (order_id) JOIN shop_customer USING (customer_id)"""


@pytest.mark.parametrize("block", [2, 1000])
def test_pairs_in_common(spark, monkeypatch, block):
    monkeypatch.setattr(pairs, "BLOCK", block)
    rng = random.Random(5)
    groups = {g: rng.sample("abcdefghijkl", rng.choice([1, 1, 2, 3, 12])) for g in range(40)}
    members = spark.createDataFrame([(g, i) for g, found in groups.items() for i in found], "g int, i string")
    expected = Counter(p for found in groups.values() for p in permutations(found, 2))
    assert {(r.i, r.other): r.groups for r in pairs.pairs_in_common(members, "g", "i").collect()} == expected


def test_centrality_is_the_long_run_share_of_a_walk(spark, sf001):
    got = {r.seller_id: r for r in jobs.rank_sellers_by_shared_buyers(spark, sf001).collect()}
    people = {}
    for person, seller, _ in duck(sf001).execute(BOUGHT.format("seller_id")).fetchall():
        people.setdefault(person, set()).add(seller)
    place = {s: i for i, s in enumerate(got)}
    weights = np.zeros((len(got), len(got)))
    for sellers in people.values():
        for a, b in permutations(sellers, 2):
            weights[place[a], place[b]] += 1
    total = weights.sum(axis=1, keepdims=True)
    chances = np.where(total > 0, 0.85 * weights / np.maximum(total, 1) + 0.15 / len(got), 1 / len(got))
    share = np.full(len(got), 1 / len(got))
    for _ in range(300):
        share = share @ chances
    assert np.allclose([r.centrality for r in got.values()], share, rtol=1e-7, atol=0)
    assert [r.linked_sellers for r in got.values()] == (weights > 0).sum(axis=1).tolist()


def test_sellers_without_links_are_ranked_alike(spark):
    t = hand_tables(spark)
    t["shop_order"] = t["shop_order"].where("order_id <> 'o4'")  # the only order that links two sellers
    got = affinity.rank_sellers_by_shared_buyers(t, jobs.new_store(spark, "ranks")).collect()
    assert sorted((r.seller_id, r.linked_sellers, r.centrality) for r in got) == [("s1", 0, 0.5), ("s2", 0, 0.5)]
    t["order_item"] = t["order_item"].where("false")
    assert affinity.rank_sellers_by_shared_buyers(t, jobs.new_store(spark, "ranks")).isEmpty()


def test_suggestions(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    earlier, later, buyers = {}, {}, Counter()
    for person, product, before in duck(folder).execute(BOUGHT.format("product_id")).fetchall():
        (earlier if before else later).setdefault(person, set()).add(product)
        buyers[product] += before
    got = {}
    for r in jobs.suggest_products(spark, folder).orderBy("customer_unique_id", "rank").collect():
        got.setdefault(r.customer_unique_id, []).append(r.product_id)
        assert r.rank == len(got[r.customer_unique_id])
    assert got.keys() == earlier.keys()
    assert all(len(set(p)) == 10 and not earlier[who] & set(p) for who, p in got.items())

    # Of those who bought something new later, at least about as many are reached as by the best sellers.
    new = {who: later[who] - earlier[who] for who in earlier.keys() & later.keys() if later[who] - earlier[who]}
    sold = [p for p, _ in buyers.most_common()]
    best = {who: [p for p in sold[:10 + len(earlier[who])] if p not in earlier[who]][:10] for who in new}
    reached = [sum(bool(new[who] & set(s[who])) for who in new) / len(new) for s in (got, best)]
    assert len(new) > 500 and reached[0] > reached[1] - 0.03


def test_suggestions_end_with_the_products(spark):
    t = hand_tables(spark)
    got = affinity.suggest_products(t, jobs.new_store(spark, "suggestions"), "2020-01-31").collect()
    # By then u1 had bought both products; u2 and u3 had no purchase with items.
    assert got == []
    got = affinity.suggest_products(t, jobs.new_store(spark, "suggestions"), "2020-03-01").collect()
    assert [tuple(r) for r in got] == [("u2", 1, "p2")]
    plan = affinity.suggest_products(t, jobs.new_store(spark, "suggestions"), "2020-03-01")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # by person, before any product is suggested
