"""Property tests: the cleaning operators against brute force on small made-up tables."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.operators.cleaning import conflicting_keys, distinct_rows, drop_conflicting_keys, key_repeats
from marketlens.sources.tables import load_catalog_tables
from tests.helpers import frame, unordered

ids = st.sampled_from(["a", "b", "c", None])
scores = st.sampled_from([1, 5, None])
row = st.tuples(ids, ids, scores)
tables = st.lists(row, min_size=0, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _reviews(spark, data):
    return frame(spark, "order_review", [dict(review_id=r, order_id=o, review_score=s) for r, o, s in data])


def _full(data):
    return [(r, o, s, None, None, None, None) for r, o, s in data]


@SETTINGS
@given(data=tables)
def test_distinct_rows_is_set_of_rows(spark, data):
    got = [tuple(x) for x in distinct_rows(_reviews(spark, data)).collect()]
    assert unordered(got) == unordered(list(set(_full(data))))


@SETTINGS
@given(data=tables)
def test_drop_conflicting_keys_matches_brute_force(spark, data):
    rows = set(_full(data))
    per_key = Counter(r[0] for r in rows if r[0] is not None)
    expected = [r for r in rows if r[0] is None or per_key[r[0]] == 1]
    got = [tuple(x) for x in drop_conflicting_keys(_reviews(spark, data), "review_id").collect()]
    assert unordered(got) == unordered(expected)
    conflicts = {r.review_id: r.row_count for r in conflicting_keys(_reviews(spark, data), "review_id").collect()}
    assert conflicts == {k: n for k, n in per_key.items() if n > 1}


@SETTINGS
@given(data=tables)
def test_key_repeats_matches_brute_force(spark, data):
    full = _full(data)
    expected = []
    for key in {(r[0], r[1]) for r in full}:
        same = [r for r in full if (r[0], r[1]) == key]
        if len(same) > 1:
            expected.append((key[0], key[1], len(same), len(set(same))))
    got = [tuple(x) for x in key_repeats(_reviews(spark, data), ["review_id", "order_id"]).collect()]
    assert unordered(got) == unordered(expected)


def test_catalog_tables_load_by_name(spark, sf0001):
    spark.read.parquet(f"{sf0001}/seller.parquet").createOrReplaceTempView("seller")
    t = load_catalog_tables(spark, names=["seller"])
    assert t["seller"].columns[:2] == ["seller_id", "seller_zip_code_prefix"]
