import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators.cleaning import distinct_rows, drop_conflicting_keys, key_repeats
from marketlens.plans import cleaning
from tests.helpers import duck, frame, rows, unordered

DEDUPES = [(jobs.dedupe_customers, "shop_customer"), (jobs.dedupe_orders, "shop_order"),
           (jobs.dedupe_order_items, "order_item"), (jobs.dedupe_payments, "order_payment"),
           (jobs.dedupe_reviews, "order_review"), (jobs.dedupe_products, "product"),
           (jobs.dedupe_sellers, "seller"), (jobs.dedupe_geo_locations, "geo_location")]


@pytest.mark.parametrize("job,table", DEDUPES, ids=[t for _, t in DEDUPES])
def test_dedupe_writes_distinct_rows(spark, data_root, job, table):
    odd = os.path.join(data_root, "odd")
    got = job(spark, odd)
    assert unordered(rows(got)) == unordered(rows(duck(odd).execute(f"SELECT DISTINCT * FROM {table}").fetchall()))
    assert got.count() == got.distinct().count()


def test_dedupe_is_idempotent(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "order_review.parquet"))
    once = distinct_rows(raw)
    assert unordered(rows(distinct_rows(once))) == unordered(rows(once))


def test_text_is_compared_exactly(spark):
    # Made-up city spellings: precomposed and decomposed forms must stay apart.
    df = frame(spark, "shop_customer", [
        dict(customer_id="c1", customer_city="são paulo"),
        dict(customer_id="c1", customer_city="são paulo"),
        dict(customer_id="c1", customer_city="são paulo"),
        dict(customer_id="c1", customer_city=None),
        dict(customer_id="c1", customer_city=None)])
    assert distinct_rows(df).count() == 3


CLEANING_SQL = [
    (jobs.duplicate_review_ids, cleaning.DUPLICATE_REVIEW_IDS_SQL),
    (jobs.drop_conflicting_review_ids, cleaning.DROP_CONFLICTING_REVIEW_IDS_SQL),
    (jobs.duplicate_item_keys, cleaning.DUPLICATE_ITEM_KEYS_SQL),
    (jobs.duplicate_payment_keys, cleaning.DUPLICATE_PAYMENT_KEYS_SQL),
    (jobs.clean_tables, cleaning.CLEAN_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CLEANING_SQL, ids=[j.__name__ for j, _ in CLEANING_SQL])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_cleaning_matches_reference_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert unordered(rows(job(spark, d))) == unordered(rows(duck(d).execute(sql).fetchall()))


def test_conflicting_ids_leave_no_survivor_but_copies_survive(spark):
    df = frame(spark, "order_review", [
        dict(review_id="r1", order_id="o1", review_score=5), dict(review_id="r1", order_id="o1", review_score=5),
        dict(review_id="r9", order_id="o3", review_score=2), dict(review_id="r9", order_id="o4", review_score=3),
        dict(review_id=None, order_id="o5", review_score=1), dict(review_id=None, order_id="o6", review_score=1)])
    got = sorted((r.review_id or "", r.order_id) for r in drop_conflicting_keys(df, "review_id").collect())
    assert got == [("", "o5"), ("", "o6"), ("r1", "o1")]
    again = drop_conflicting_keys(drop_conflicting_keys(df, "review_id"), "review_id")
    assert again.count() == 3


def test_key_repeats_match_brute_force(spark):
    data = [dict(order_id="a", order_item_id=1, price=None), dict(order_id="a", order_item_id=1, price=None),
            dict(order_id="a", order_item_id=2), dict(order_id="b", order_item_id=1, product_id="x"),
            dict(order_id="b", order_item_id=1, product_id="y"), dict(order_id="b", order_item_id=1, product_id="y"),
            dict(order_id=None, order_item_id=None), dict(order_id=None, order_item_id=None)]
    df = frame(spark, "order_item", data)
    got = unordered([tuple(r) for r in key_repeats(df, ["order_id", "order_item_id"]).collect()])
    raw = [tuple(d.get(f) for f in df.columns) for d in data]
    expected = []
    for key in {(r[0], r[1]) for r in raw}:
        same = [r for r in raw if (r[0], r[1]) == key]
        if len(same) > 1:
            expected.append((key[0], key[1], len(same), len(set(same))))
    assert got == unordered(expected)


def test_clean_tables_twice_changes_nothing(spark, data_root):
    from marketlens.sources.tables import load_tables
    store = jobs.new_store(spark, "clean-twice")
    cleaning.clean_tables(load_tables(spark, os.path.join(data_root, "odd")), store)
    second = cleaning.clean_tables(store.tables(cleaning.TABLES), store).collect()
    assert all(r.rows_in == r.rows_out for r in second)


def test_clean_tables_recovers_from_a_stop_between_renames(spark, data_root):
    from marketlens.sources.store import TableStore
    store = jobs.new_store(spark, "clean-stop")
    reviews = spark.read.parquet(os.path.join(data_root, "odd", "order_review.parquet"))
    store.write("order_review", reviews)
    store.stage("order_review", cleaning.drop_conflicting_review_ids({"order_review": reviews}))
    # Simulate a stop after the live table was moved aside but before the staged one moved in.
    store._rename(store.path("order_review"), store._backup("order_review"))
    again = TableStore(spark, store.root)
    assert again.exists("order_review")
    expected = cleaning.drop_conflicting_review_ids({"order_review": reviews}).count()
    assert again.read("order_review").count() == expected
    assert again.read("order_review").where(F.col("review_id").isNull()).count() == 0
