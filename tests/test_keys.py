import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.model import GEO_ORDER, TABLES
from marketlens.operators import integrity
from marketlens.operators.dense_ids import add_dense_id
from marketlens.operators.integrity import ConstraintError
from marketlens.plans import cleaning, keys
from tests.helpers import D, duck, hand_tables, rows, unordered, write_tables

KEY_SQL = [
    (jobs.validate_constraints, keys.VALIDATE_CONSTRAINTS_SQL),
    (jobs.primary_key_violations, keys.PRIMARY_KEY_VIOLATIONS_SQL),
    (jobs.foreign_key_orphans, keys.FOREIGN_KEY_ORPHANS_SQL),
    (jobs.add_geolocation_ids, keys.ADD_GEOLOCATION_IDS_SQL),
    (jobs.prepare_database, keys.PREPARE_DATABASE_SQL),
    (jobs.delete_customers_cascade, jobs.DELETE_CUSTOMERS_CASCADE_SQL),
    (jobs.delete_orders_cascade, jobs.DELETE_ORDERS_CASCADE_SQL),
    (jobs.product_delete_blockers, jobs.PRODUCT_DELETE_BLOCKERS_SQL),
    (jobs.seller_delete_blockers, jobs.SELLER_DELETE_BLOCKERS_SQL),
    (jobs.delete_locations_set_null, jobs.DELETE_LOCATIONS_SET_NULL_SQL),
    (jobs.rekey_orders, jobs.REKEY_ORDERS_SQL),
    (jobs.rekey_customers, jobs.REKEY_CUSTOMERS_SQL),
    (jobs.rekey_products, jobs.REKEY_PRODUCTS_SQL),
    (jobs.rekey_sellers, jobs.REKEY_SELLERS_SQL),
    (jobs.rekey_zip_prefixes, jobs.REKEY_ZIP_PREFIXES_SQL),
]


@pytest.mark.parametrize("job,sql", KEY_SQL, ids=[j.__name__ for j, _ in KEY_SQL])
def test_key_jobs_match_reference_sql(spark, data_root, job, sql):
    d = os.path.join(data_root, "odd")
    assert unordered(rows(job(spark, d))) == unordered(rows(duck(d).execute(sql).fetchall()))


@pytest.fixture()
def hand_store(spark, tmp_path):
    src = write_tables(hand_tables(spark), str(tmp_path / "raw"))
    return jobs.cleaned_store(spark, src, "hand")


def test_hand_keys_hold_apart_from_null(spark, hand_store):
    t = hand_store.tables(TABLES)
    assert keys.primary_key_violations(t).count() == 0
    assert keys.foreign_key_orphans(t).count() == 0


def test_delete_account_cascades_two_levels(spark, hand_store):
    doomed = spark.createDataFrame([("c1",)], "customer_id string")
    out = {r.table_name: (r.rows_changed, r.rows_after) for r in
           keys.delete_with_cascade(hand_store, "shop_customer", doomed, report=("order_payment",)).collect()}
    assert out == {"shop_customer": (1, 3), "shop_order": (2, 3), "order_item": (3, 2),
                   "order_review": (1, 2), "order_payment": (0, 5)}
    assert sorted(r.order_id for r in hand_store.read("shop_order").collect()) == ["o2", "o3", "o5"]
    assert sorted(r.review_id for r in hand_store.read("order_review").collect()) == ["r2", "r3"]
    assert keys.foreign_key_orphans(hand_store.tables(TABLES)).count() == 0


def test_restricted_delete_is_refused_and_writes_nothing(spark, hand_store):
    before = hand_store.read("product").count()
    blockers = keys.delete_restricted(hand_store, "product", F.col("product_id") == "p1", "order_item", "product_id")
    assert blockers.count() == 3
    assert hand_store.read("product").count() == before
    assert keys.delete_restricted(hand_store, "product", F.col("product_id") == "p3",
                                  "order_item", "product_id").count() == 0
    assert sorted(r.product_id for r in hand_store.read("product").collect()) == ["p1", "p2"]


def test_deleting_a_point_clears_every_prefix_that_used_it(spark, hand_store):
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    keys.delete_with_cascade(hand_store, "geo_location", (lat == 0) & (lng == D("-0.1")))
    customers = {r.customer_id: r.customer_zip_code_prefix for r in hand_store.read("shop_customer").collect()}
    sellers = {r.seller_id: r.seller_zip_code_prefix for r in hand_store.read("seller").collect()}
    assert customers == {"c1": None, "c2": None, "c3": "200", "c4": None}
    assert sellers == {"s1": None, "s2": "200", "s3": None}
    assert hand_store.read("geo_location").count() == 2


def test_rekey_carries_new_id_to_children_but_not_payments(spark, hand_store):
    mapping = spark.createDataFrame([("o1", "o9")], "old string, new string")
    out = {r.table_name: r.rows_changed for r in
           keys.rekey(hand_store, "shop_order", "order_id", mapping, report=("order_payment",)).collect()}
    assert out == {"shop_order": 1, "order_item": 2, "order_review": 1, "order_payment": 0}
    assert hand_store.read("order_item").where("order_id = 'o9'").count() == 2
    assert hand_store.read("order_payment").where("order_id = 'o1'").count() == 2


def test_rekey_onto_an_existing_key_fails_and_writes_nothing(spark, hand_store):
    mapping = spark.createDataFrame([("o1", "o2")], "old string, new string")
    with pytest.raises(ConstraintError):
        keys.rekey(hand_store, "shop_order", "order_id", mapping)
    assert hand_store.read("shop_order").where("order_id = 'o1'").count() == 1


def test_dense_ids_are_repeatable_whatever_the_partitioning(spark, data_root):
    geo = spark.read.parquet(os.path.join(data_root, "sf0.01", "geo_location.parquet")).distinct()
    a = rows(add_dense_id(geo.repartition(7), "id", [F.asc_nulls_first(c) for c in GEO_ORDER]))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows(add_dense_id(geo.repartition(2), "id", [F.asc_nulls_first(c) for c in GEO_ORDER]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)
    ids = sorted(r[0] for r in a)
    assert ids == list(range(1, len(ids) + 1))


def test_hand_location_ids_follow_prefix_and_point_order(spark):
    from tests.helpers import hand_tables as ht
    got = rows(keys.add_geolocation_ids(ht(spark)).select("geolocation_id", "geolocation_zip_code_prefix",
                                                           "geolocation_lng").orderBy("geolocation_id"))
    assert got == [(1, "100", D("-0.10000000")), (2, "100", D("0.10000000")), (3, "200", D("1.00000000"))]


def test_prepare_refuses_swap_when_a_key_repeats(spark, tmp_path):
    t = hand_tables(spark)
    # Two different rows for one product id: cleaning keeps both, so the key breaks.
    t["product"] = t["product"].unionByName(
        t["product"].where("product_id = 'p1'").withColumn("product_category_name", F.lit("x")))
    store = jobs.new_store(spark, "refuse")
    with pytest.raises(ConstraintError):
        keys.prepare_database(t, store)
    assert not store.exists("product")


def test_foreign_key_orphans_ignore_null_and_compare_exactly(spark):
    child = spark.createDataFrame([("01234",), ("1234",), (None,)], "z string")
    parent = spark.createDataFrame([("1234",)], "z string")
    got = rows(integrity.foreign_key_orphans(child, "z", parent, "z"))
    assert got == [("01234", 1)]


def test_cleaning_then_keys_hold_on_odd_data(spark, data_root):
    t = jobs.cleaned_tables(spark, os.path.join(data_root, "odd"))
    assert keys.primary_key_violations(t).count() == 0
    assert set(cleaning.TABLES) == set(t)
