"""Repairs of kept tables, jobs on catalog tables, and the order sync."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import catalog, keys, repairs
from marketlens.plans.audit import AuditLog
from marketlens.plans.sync import sync_orders
from tests.helpers import duck, frame, hand_tables, rows, ts, unordered

SQL = [(jobs.enforce_foreign_keys, repairs.ENFORCE_FOREIGN_KEYS_SQL),
       (jobs.harmonize_city_names, repairs.CITY_NAMES_SQL),
       (jobs.refresh_catalog_reports, catalog.REFRESH_REPORTS_SQL)]


@pytest.mark.parametrize("job,sql", SQL, ids=[j.__name__ for j, _ in SQL])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_jobs_match_reference_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert unordered(rows(job(spark, d))) == unordered(rows(duck(d).execute(sql).fetchall()))


def test_references_hold_after_repair_and_nothing_is_lost(spark):
    t = hand_tables(spark)
    t["shop_customer"] = t["shop_customer"].where("customer_id != 'c3'")
    t["geo_location"] = t["geo_location"].where("geolocation_zip_code_prefix != '200'")
    store = jobs.new_store(spark, "repair")
    store.replace(t | {"order_review": t["order_review"].where("review_id != 'r9'").distinct()})
    names = store.names()
    got = repairs.enforce_foreign_keys(store.tables(names), store)
    assert {tuple(r) for r in got.collect()} == {
        ("fk_seller_geo", "seller", "s2", "cleared"), ("fk_order_customer", "shop_order", "o3", "quarantined"),
        ("fk_order_item_order", "order_item", "o3/1", "quarantined"),
        ("fk_order_review_order", "order_review", "r3", "quarantined")}
    assert keys.foreign_key_orphans(store.tables(names)).isEmpty()
    assert repairs.enforce_foreign_keys(store.tables(names), store).isEmpty()
    for name in ("shop_order", "order_item"):
        both = store.read(name).unionByName(store.read(f"quarantined_{name}"))
        assert unordered(rows(both)) == unordered(rows(t[name]))


def test_city_spellings_are_joined_within_a_state(spark):
    # Names made up for the test: case, accents, decomposed accents and outer blanks differ.
    typed = [("São José", "SP"), ("sao jose ", "SP"), ("São José", "SP"), ("SAO JOSE", "RJ"), (None, "SP"), ("São José", None)]
    t = {"shop_customer": frame(spark, "shop_customer", [
            dict(customer_id=f"c{i}", customer_unique_id="u", customer_city=c, customer_state=s) for i, (c, s) in enumerate(typed)]),
         "seller": frame(spark, "seller", []), "geo_location": frame(spark, "geo_location", [])}
    store = jobs.new_store(spark, "cities")
    names = {(r.state, r.typed_city): r.city_name for r in repairs.harmonize_city_names(t, store).collect()}
    assert names == {("SP", "São José"): "São José", ("SP", "sao jose "): "São José", ("SP", "São José"): "São José",
                     ("RJ", "SAO JOSE"): "SAO JOSE", (None, "São José"): "São José"}
    again = repairs.harmonize_city_names(store.tables(store.names()), store)
    assert again.where("typed_city != city_name").isEmpty()
    assert store.read("shop_customer").count() == 6


def test_catalog_refresh_is_repeatable_and_survives_a_stop(spark, tmp_path):
    spark.sql(f"CREATE DATABASE shop_refresh LOCATION '{tmp_path}'")
    catalog.save_tables(hand_tables(spark), "shop_refresh")
    first = rows(catalog.refresh_reports(spark, "shop_refresh").orderBy("report_name"))
    assert len(first) == 8 and spark.table("shop_refresh.order_review").count() == 3
    assert rows(spark.sql("SELECT seller_id FROM shop_refresh.sales_by_seller")) == [("s2",), ("s1",)]
    # As after a stop between the two renames of a table.
    spark.sql("ALTER TABLE shop_refresh.seller RENAME TO shop_refresh.seller_cleaned_stopped")
    assert rows(catalog.refresh_reports(spark, "shop_refresh").orderBy("report_name")) == first
    assert spark.table("shop_refresh.seller").count() == 3


def test_catalog_recovery_takes_the_copy_of_the_stopped_run_despite_views_and_leftovers(spark, tmp_path):
    spark.sql(f"CREATE DATABASE shop_stopped LOCATION '{tmp_path}'")
    t = hand_tables(spark)
    catalog.save_tables(t, "shop_stopped")
    t["seller"].createOrReplaceTempView("seller")
    # Staged by a run that stopped before it moved anything; its name sorts last.
    t["seller"].where("seller_id = 's1'").write.saveAsTable("shop_stopped.seller_cleaned_zz")
    t["seller"].where("seller_id <> 's1'").write.saveAsTable("shop_stopped.seller_cleaned_aa")
    spark.sql("ALTER TABLE shop_stopped.seller RENAME TO shop_stopped.seller_before_aa")
    catalog.clean_catalog_tables(spark, "shop_stopped")
    assert spark.table("shop_stopped.seller").count() == 2
    spark.sql("ALTER TABLE shop_stopped.seller RENAME TO shop_stopped.elsewhere")
    spark.sql("CREATE TABLE shop_stopped.seller_cleaned_bb AS SELECT * FROM shop_stopped.elsewhere")
    with pytest.raises(ValueError):  # nothing tells which of two copies is the right one
        catalog.clean_catalog_tables(spark, "shop_stopped")


def test_city_key_drops_every_combining_mark():
    assert repairs.city_key("Sa\u0303o\u034f José ") == "sao jose"  # U+034F has no combining class


def test_order_sync_by_hand(spark):
    t = hand_tables(spark)
    store = jobs.new_store(spark, "sync")
    store.replace({n: t[n] for n in ("shop_order", "order_item", "order_review")})
    log = AuditLog(spark, f"{store.root}/audit_log.parquet")
    new = frame(spark, "shop_order", [dict(order_id="o6", customer_id="c1", order_status="created",
                                           order_purchase_timestamp=ts("2020-03-01 10:00"))])
    extract = (t["shop_order"].where("order_id != 'o1'")
               .withColumn("order_status", F.when(F.col("order_id") == "o2", "returned").otherwise(F.col("order_status")))
               .unionByName(new).unionByName(new))
    got = sync_orders(store, extract, log, 1).orderBy("record_id").drop("new_data")
    assert [tuple(r) for r in got.collect()] == [
        ("o1", "DELETE", [], 2, 2), ("o2", "UPDATE", ["order_status"], 0, 0), ("o6", "INSERT", [], 0, 0)]
    assert unordered(rows(store.read("shop_order"))) == unordered(rows(extract.distinct()))
    assert store.read("order_item").where("order_id = 'o1'").isEmpty()
    assert sync_orders(store, extract, log, 1).isEmpty() and log.read().count() == 3


def test_order_sync_repeats_a_run_that_stopped_before_the_swap(spark, monkeypatch):
    t = hand_tables(spark)
    store = jobs.new_store(spark, "sync-stop")
    store.replace({n: t[n] for n in ("shop_order", "order_item", "order_review")})
    log = AuditLog(spark, f"{store.root}/audit_log.parquet")
    extract = t["shop_order"].where("order_id != 'o1'")
    with monkeypatch.context() as m:
        m.setattr(type(store), "swap_all", lambda self, names: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            sync_orders(store, extract, log, 1)
    assert store.read("shop_order").count() == 5
    assert sync_orders(store, extract, log, 1).count() == 1
    assert store.read("shop_order").count() == 4 and log.read().count() == 1
