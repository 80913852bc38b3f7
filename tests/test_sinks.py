import os

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.model import BI_TABLES
from marketlens.sources import sinks
from marketlens.sources.tables import SchemaError, read_table
from tests.helpers import rows, unordered

import pytest


def test_bi_extract_holds_exactly_the_six_tables(spark, sf0001):
    target = jobs.new_run_dir(spark, "bi-test")
    t = jobs.cleaned_tables(spark, sf0001)
    manifest = sinks.publish_bi_extract(t, target)
    assert sorted(r.table_name for r in manifest.collect()) == sorted(BI_TABLES)
    assert not os.path.exists(f"{target}/order_item.parquet")
    assert not os.path.exists(f"{target}/order_review.parquet")
    back = spark.read.parquet(f"{target}/shop_order.parquet")
    assert unordered(rows(back)) == unordered(rows(t["shop_order"]))


def test_clustered_tables_read_back_unchanged_and_join_without_shuffle(spark, sf0001):
    target = jobs.new_run_dir(spark, "clustered-test")
    t = jobs.cleaned_tables(spark, sf0001)
    out = {r.table_name: r.row_count for r in sinks.write_clustered_tables(t, target, buckets=4).collect()}
    assert out["shop_order"] == t["shop_order"].count()
    db = "marketlens_" + target.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    joined = spark.table(f"{db}.shop_order").join(spark.table(f"{db}.shop_customer"), "customer_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan


def test_orders_by_month_add_up_and_prune(spark, sf0001):
    target = jobs.new_run_dir(spark, "months-test")
    orders = jobs.cleaned_tables(spark, sf0001, "shop_order")["shop_order"]
    months = sinks.write_orders_by_month(orders, f"{target}/o")
    assert sum(r.row_count for r in months.collect()) == orders.count()
    some = sinks.read_orders_for_months(spark, f"{target}/o", "2017-01", "2017-03")
    assert some.where(~F.col("purchase_month").between("2017-01", "2017-03")).count() == 0


def test_declared_schema_rejects_missing_required_column(spark, sf0001, tmp_path):
    df = spark.read.parquet(f"{sf0001}/seller.parquet").drop("seller_zip_code_prefix")
    df.write.parquet(str(tmp_path / "seller.parquet"))
    with pytest.raises(SchemaError, match="seller.*seller_zip_code_prefix"):
        read_table(spark, str(tmp_path), "seller")


def test_declared_schema_rejects_unreadable_type_and_passes_extra_columns(spark, sf0001, tmp_path):
    df = spark.read.parquet(f"{sf0001}/order_item.parquet")
    df.withColumn("price", F.col("price").cast("string")).write.parquet(str(tmp_path / "a" / "order_item.parquet"))
    with pytest.raises(SchemaError, match="order_item.*price"):
        read_table(spark, str(tmp_path / "a"), "order_item")
    df.withColumn("note", F.lit("x")).write.parquet(str(tmp_path / "b" / "order_item.parquet"))
    assert read_table(spark, str(tmp_path / "b"), "order_item").columns[-1] == "note"


def test_load_raw_tables_counts(spark, sf0001):
    out = {r.table_name: (r.row_count, r.column_count) for r in jobs.load_raw_tables(spark, sf0001).collect()}
    assert out["seller"] == (spark.read.parquet(f"{sf0001}/seller.parquet").count(), 4)


def test_period_reports_prune_month_partitions(spark, sf001):
    from marketlens.plans import reports
    from marketlens.sources.tables import load_tables
    target = jobs.new_run_dir(spark, "months-pruning")
    t = load_tables(spark, sf001, ("shop_order", "shop_customer", "order_payment"))
    sinks.write_orders_by_month(t["shop_order"], f"{target}/shop_order.parquet")
    monthly = dict(t, shop_order=read_table(spark, target, "shop_order"))
    assert "purchase_month" in monthly["shop_order"].columns
    got = reports.orders_in_period(monthly, "2017-03-01", "2017-05-31")
    assert rows(got) == rows(reports.orders_in_period(t, "2017-03-01", "2017-05-31"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan


def test_clustered_tables_can_be_attached_again(spark, sf0001):
    target = jobs.new_run_dir(spark, "clustered-attach")
    t = jobs.cleaned_tables(spark, sf0001)
    sinks.write_clustered_tables(t, target, buckets=4)
    db = "marketlens_" + target.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    for name in ("shop_order", "shop_customer"):
        spark.sql(f"DROP TABLE {db}.{name}")
    attached = sinks.attach_clustered_tables(spark, target, db, buckets=4)
    assert f"{db}.shop_order" in attached
    assert spark.table(f"{db}.shop_order").count() == t["shop_order"].count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{db}.shop_order").join(spark.table(f"{db}.shop_customer"), "customer_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan
