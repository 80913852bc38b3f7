"""Jobs that change several tables, stopped at every step, and input that would corrupt a change."""

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions.audit import json_payload
from marketlens.model import SCHEMAS, TABLES
from marketlens.operators.integrity import ConstraintError
from marketlens.plans import keys
from marketlens.plans.audit import AuditLog, audit_records, insert_orders_with_audit
from marketlens.sources.store import TableStore
from marketlens.sources.tables import SchemaError, conform
from marketlens.streaming import jobs as streams
from tests.helpers import D, hand_tables, ts


class Stopped(Exception):
    pass


CHANGES = {
    "cascade": lambda spark, store: keys.delete_with_cascade(
        store, "shop_customer", spark.createDataFrame([("c1",)], "customer_id string")),
    "set null": lambda spark, store: keys.delete_with_cascade(store, "geo_location", F.col("geolocation_lng") == D("-0.1")),
    "re-key": lambda spark, store: keys.rekey(
        store, "shop_order", "order_id", spark.createDataFrame([("o1", "o9")], "old string, new string")),
}


def contents(store):
    return {n: sorted(map(str, store.read(n).collect())) for n in TABLES}


@pytest.mark.parametrize("change", CHANGES)
def test_a_stop_after_any_rename_is_completed(spark, change, monkeypatch):
    def new_database():
        store = jobs.new_store(spark, "stopped")
        store.replace(hand_tables(spark))
        return store

    whole = new_database()
    CHANGES[change](spark, whole)
    want, stop_after, rename = contents(whole), 1, TableStore._rename
    while True:
        store, done = new_database(), []

        def stopping(self, src, dst):
            rename(self, src, dst)
            # The first rename publishes the list of tables; the changes follow.
            if "/_swaps/" in dst or done:
                done.append(dst)
            if len(done) == stop_after:
                raise Stopped

        monkeypatch.setattr(TableStore, "_rename", stopping)
        try:
            CHANGES[change](spark, store)
            break
        except Stopped:
            stop_after += 1
        finally:
            monkeypatch.setattr(TableStore, "_rename", rename)
        assert contents(TableStore(spark, store.root)) == want, stop_after - 1
    assert stop_after > 4


def test_a_batch_id_used_for_other_records_is_refused(spark):
    orders = hand_tables(spark)["shop_order"]
    log = AuditLog(spark, f"{jobs.new_store(spark, 'reused').root}/audit_log.parquet")
    first = orders.where("order_id in ('o1', 'o2')")
    log.append(audit_records(first), 0)
    log.append(audit_records(first, actor="somebody else"), 0)
    assert log.read().count() == 2
    with pytest.raises(ConstraintError):
        log.append(audit_records(orders.where("order_id = 'o3'")), 0)


def test_an_insert_under_a_used_batch_id_is_refused(spark):
    orders = hand_tables(spark)["shop_order"]
    store = jobs.new_store(spark, "reused-insert")
    store.write("shop_order", orders.where("order_id = 'o1'"))
    log = AuditLog(spark, f"{store.root}/audit_log.parquet")
    insert_orders_with_audit(store, orders.where("order_id = 'o2'"), log, 1)
    with pytest.raises(ConstraintError):
        insert_orders_with_audit(store, orders.where("order_id = 'o3'"), log, 1)


def test_a_stream_with_a_new_checkpoint_never_drops_records_silently(spark, tmp_path):
    orders = hand_tables(spark)["shop_order"]
    log = AuditLog(spark, f"{jobs.new_store(spark, 'new-checkpoint').root}/audit_log.parquet")
    for i, condition in enumerate(("order_id < 'o3'", "order_id >= 'o3'")):
        orders.where(condition).write.parquet(f"{tmp_path}/in{i}")
    read = lambda i: spark.readStream.schema(orders.schema).parquet(f"{tmp_path}/in{i}")
    streams.audit_stream(read(0), log, f"{tmp_path}/checkpoint0")
    with pytest.raises(Exception, match="holds other records"):
        streams.audit_stream(read(1), log, f"{tmp_path}/checkpoint1")


def test_payload_times_do_not_depend_on_the_session_zone(spark):
    # This hour was skipped by the clock change in São Paulo.
    rows = spark.createDataFrame([(ts("2018-11-04 00:30:00"),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert rows.select(json_payload(rows.schema, ["t"])).first()[0] == '{"t":"2018-11-04 00:30:00"}'
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("name", TABLES)
def test_every_documented_column_is_required(spark, name):
    df = hand_tables(spark)[name]
    for column in SCHEMAS[name].names:
        with pytest.raises(SchemaError, match=f"{name}.*{column}"):
            conform(df.drop(column), name)


def test_undeclared_location_columns_are_kept(spark):
    t = hand_tables(spark)
    t["geo_location"] = t["geo_location"].withColumn("source", F.explode(F.array(F.lit("b"), F.lit("a"))))
    got = keys.add_geolocation_ids(t).orderBy("geolocation_id").collect()
    assert [r.source for r in got] == ["a", "b"] * 3 and [r.geolocation_id for r in got] == list(range(1, 7))
    store = jobs.new_store(spark, "extra-column")
    keys.prepare_database(t, store)
    assert store.read("geo_location").select("source").distinct().count() == 2


def test_mapping_with_two_new_values_is_refused(spark):
    store = jobs.new_store(spark, "ambiguous")
    store.replace(hand_tables(spark))
    mapping = spark.createDataFrame([("p1", "x1"), ("p1", "x2")], "old string, new string")
    with pytest.raises(ConstraintError):
        keys.rekey(store, "product", "product_id", mapping)
    assert store.read("product").count() == 3


def test_null_keys_are_updated_in_stream_results(spark):
    store = jobs.new_store(spark, "null-key")
    merge = streams._merge_into(store, "days", ["state"])
    merge(spark.createDataFrame([(None, 1.0), ("SP", 2.0)], "state string, days double"), 0)
    merge(spark.createDataFrame([(None, 3.0)], "state string, days double"), 1)
    assert {tuple(r) for r in store.read("days").collect()} == {(None, 3.0), ("SP", 2.0)}
