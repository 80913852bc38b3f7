import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import neighbours


def by_brute_force(rows, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[i]
        out[ids[i]] = [j for j in np.lexsort((ids, -np.round(scores, 9))) if j != i][:k]
    return {q: (ids[o].tolist(), (x[o] @ x[ids == q][0]).tolist()) for q, o in out.items()}


@pytest.mark.parametrize("sample,group", [(8192, 8192), (300, 100)])
def test_recall_order_and_scores(spark, monkeypatch, sample, group):
    monkeypatch.setattr(neighbours, "SAMPLE", sample)
    monkeypatch.setattr(neighbours, "GROUP", group)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] * (i % 3 > 0) + rng.normal(size=24) * rng.uniform(0.2, 1)).tolist()) for i in range(3000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = {}
    for r in neighbours.nearest_by_inner_product(df, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score, r["rank"]))
    want = by_brute_force(rows, 10)
    assert set(got) == set(want) and all([r for _, _, r in g] == list(range(1, 11)) for g in got.values())
    assert np.mean([len({v for v, _, _ in got[q]} & set(ids)) / 10 for q, (ids, _) in want.items()]) > 0.93
    vectors = dict(rows)
    for q, found in got.items():
        assert [s for _, s, _ in found] == pytest.approx([np.dot(vectors[q], vectors[v]) for v, _, _ in found], abs=1e-12)


def test_equal_vectors_odd_vectors_and_ties(spark):
    same, nan, inf = [1.0, 0.0], float("nan"), float("inf")
    rows = [(i, same) for i in range(0, 130)] + [(200, [0.5, 0.5]), (220, [0.0, 0.0]), (240, None), (260, [1.0, None]),
            (280, [nan, 1.0]), (300, [inf, 1.0]), (320, [1.0]), (340, []), (None, same), (0, same)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    rows = neighbours.nearest_by_inner_product(df, F.col("vec_id") % 20 == 0, 5).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for i in range(7) if i != q][:5] for q in (0, 20, 40, 60, 80, 100, 120, 200)}


def test_fewer_candidates_than_asked_for_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0])], "vec_id long, embedding array<double>")
    ask = lambda d: [tuple(r) for r in neighbours.nearest_by_inner_product(d, F.col("vec_id") % 20 == 0).collect()]
    assert ask(df) == [(0, 1, 1, 5.0)]
    assert ask(df.where("vec_id = 0")) == [] and ask(df.where("vec_id = 1")) == [] and ask(df.where("false")) == []
