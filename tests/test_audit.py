import json
import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators.integrity import ConstraintError
from marketlens.plans import audit
from marketlens.plans.audit import AuditLog, audit_records, insert_orders_with_audit
from tests.helpers import hand_tables


def test_payload_keeps_field_order_time_format_and_nulls(spark):
    orders = hand_tables(spark)["shop_order"]
    rec = audit_records(orders.where("order_id = 'o5'")).first()
    assert rec.new_data == ('{"customer_id":"c4","order_status":"canceled",'
                            '"order_purchase_timestamp":"2020-01-20 09:00:00"}')
    assert (rec.table_name, rec.operation, rec.record_id) == ("orders", "INSERT", "o5")
    assert rec.actor
    blank = audit_records(orders.where("order_id = 'o5'").withColumn("order_status", F.lit(None).cast("string")))
    assert json.loads(blank.first().new_data)["order_status"] is None


def test_log_ids_are_dense_across_batches_and_replays_add_nothing(spark, tmp_path):
    orders = hand_tables(spark)["shop_order"]
    log = AuditLog(spark, f"{jobs.new_store(spark, 'log').root}/audit_log.parquet")
    log.append(audit_records(orders.where("order_id in ('o1', 'o2')")), batch_id=0)
    log.append(audit_records(orders.where("order_id in ('o3', 'o4', 'o5')")), batch_id=1)
    log.append(audit_records(orders.where("order_id in ('o3', 'o4', 'o5')")), batch_id=1)
    got = log.read().collect()
    assert sorted(r.id for r in got) == [1, 2, 3, 4, 5]
    assert sorted(r.record_id for r in got) == ["o1", "o2", "o3", "o4", "o5"]
    assert all(r.logged_at is not None for r in got)


def test_many_small_batches_share_folders_and_a_stopped_one_is_completed(spark, monkeypatch):
    monkeypatch.setattr(audit, "SPAN", 3)
    orders = hand_tables(spark)["shop_order"]
    path = f"{jobs.new_store(spark, 'log-small').root}/audit_log.parquet"
    log = AuditLog(spark, path)
    for i in range(1, 5):
        log.append(audit_records(orders.where(f"order_id = 'o{i}'")), batch_id=i)
    assert log._spans() == [0, 1]
    # As after a stop while the files of batch 5 were moved in: one of its two records is there.
    part = audit_records(orders.where("order_id = 'o1'")).select(
        F.lit(5).cast("long").alias("id"), "*", F.current_timestamp().alias("logged_at"),
        F.lit(5).cast("long").alias("batch_id"), F.lit(1).cast("long").alias("span"))
    part.write.mode("append").partitionBy("span").parquet(path)
    for _ in range(2):
        AuditLog(spark, path).append(audit_records(orders.where("order_id IN ('o1', 'o5')")), batch_id=5)
    got = sorted((r.id, r.record_id) for r in log.read().collect())
    assert got == [(1, "o1"), (2, "o2"), (3, "o3"), (4, "o4"), (5, "o1"), (6, "o5")]
    with pytest.raises(ConstraintError):
        log.append(audit_records(orders.where("order_id = 'o2'")), batch_id=5)


def test_batch_with_null_record_id_is_refused(spark):
    orders = hand_tables(spark)["shop_order"].withColumn("order_id", F.lit(None).cast("string"))
    log = AuditLog(spark, f"{jobs.new_store(spark, 'log-null').root}/audit_log.parquet")
    with pytest.raises(ConstraintError):
        log.append(audit_records(orders), batch_id=0)


def test_insert_refuses_existing_keys_audits_inserts_and_reruns_cleanly(spark):
    t = hand_tables(spark)
    store = jobs.new_store(spark, "insert")
    store.write("shop_order", t["shop_order"].where("order_id in ('o1', 'o2')"))
    log = AuditLog(spark, f"{store.root}/audit_log.parquet")
    batch = t["shop_order"].where("order_id in ('o2', 'o3', 'o4')")
    batch = batch.unionByName(batch)
    first = {r.order_id: r.outcome for r in insert_orders_with_audit(store, batch, log, 7).collect()}
    assert first == {"o2": "exists", "o3": "inserted", "o4": "inserted"}
    assert store.read("shop_order").count() == 4
    assert sorted(r.record_id for r in log.read().collect()) == ["o3", "o4"]
    insert_orders_with_audit(store, batch, log, 7).collect()
    assert store.read("shop_order").count() == 4
    assert log.read().count() == 2


def test_append_audit_log_job_numbers_every_distinct_order(spark, data_root):
    d = os.path.join(data_root, "odd")
    log = jobs.append_audit_log(spark, d)
    n = spark.read.parquet(f"{d}/shop_order.parquet").distinct().count()
    ids = sorted(r.id for r in log.select("id").collect())
    assert ids == list(range(1, n + 1))


def test_audit_payload_round_trips_every_distinct_order(spark, data_root):
    d = os.path.join(data_root, "odd")
    records = jobs.audit_order_inserts(spark, d)
    schema = "customer_id string, order_status string, order_purchase_timestamp string"
    parsed = records.select("record_id", F.from_json("new_data", schema).alias("p")).select(
        "record_id", "p.customer_id", "p.order_status",
        F.to_timestamp_ntz("p.order_purchase_timestamp").alias("ts"))
    orders = spark.read.parquet(f"{d}/shop_order.parquet").select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp").distinct()
    assert parsed.count() == orders.count()
    assert parsed.exceptAll(orders).count() == 0
    assert records.where("new_data LIKE '% %:%' AND new_data LIKE '%\", \"%'").count() == 0
    keys = records.select(F.expr("json_object_keys(new_data)").alias("k")).distinct().collect()
    assert [r.k for r in keys] == [["customer_id", "order_status", "order_purchase_timestamp"]]
