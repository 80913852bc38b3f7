"""Ranked search against scores worked out for every document."""

import math
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from marketlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, count=10):
    held = [(i, Counter(plain_terms(t))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    total, length = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(plain_terms(text))
    out = []
    for item, words in wanted.items():
        scores = []
        for i, c, n in held:
            m = 100 - 90 + (90 * n * total) // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in words if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:count])]
    return sorted(out, key=repr)


def ranked(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_benchmark_items_match_plain_scores(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    docs, items = (duckdb.sql(f"SELECT * FROM (SELECT {c}, text FROM '{d}/{t}.parquet')").fetchall()
                   for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert ranked(ranked_search.documents_for_benchmark_items(spark, d)) == plain_ranking(docs, items)


def test_small_trees_blocks_of_searches_ties_and_odd_texts(spark, monkeypatch, odd_docs, no_docs):
    monkeypatch.setattr(ranked_search, "TREE_DOCUMENTS", 5)
    monkeypatch.setattr(ranked_search, "SEARCHES", 2)
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(None, "the cat")]
    items = [(1, "The cat"), (1, "a"), (2, None), (3, ""), (None, "naïve WORD 123"), (5, "日本語 x y"), (6, "absent")]
    asked = spark.createDataFrame(items, "item_id int, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for count in (1, 4, 50):
        assert ranked(ranked_search.search(docs, asked, count)) == plain_ranking(rows, items, count)
    assert ranked_search.search(no_docs, asked).isEmpty()
    assert ranked_search.search(docs, asked.where("false")).isEmpty()


def test_tree_finds_the_largest_sums(monkeypatch):
    monkeypatch.setattr(ranked_search, "OPENED", 3)
    rng = np.random.default_rng(5)
    for rows, columns in ((1, 1), (3, 200), (90, 17), (64, 64)):
        grid = rng.integers(0, 9, (rows, columns)) * (rng.random((rows, columns)) < 0.3)
        at = np.nonzero(grid)
        tree = ranked_search.ImpactTree(*at, grid[at])
        for _ in range(20):
            asked = np.sort(rng.choice(rows, rng.integers(1, rows + 1), replace=False))
            sums = grid[asked].sum(axis=0)
            order = [i for i in np.lexsort((np.arange(columns), -sums)) if sums[i] > 0][:7]
            found, scores = tree.best(asked, 7)
            assert found.tolist() == order and scores.tolist() == sums[order].tolist()
