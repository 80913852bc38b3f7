"""Bring the kept order table up to date with a full extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.audit import ORDER_PAYLOAD, json_payload
from marketlens.operators.integrity import ConstraintError, primary_key_violations, split_rows
from marketlens.plans.audit import AuditLog
from marketlens.sources.store import TableStore

CHILDREN = {"order_item": "items_deleted", "order_review": "reviews_deleted"}


def order_changes(kept: DataFrame, extract: DataFrame) -> DataFrame:
    """One row per order that differs: INSERT, UPDATE with the changed columns, or DELETE.

    Both sides hold each order once.  NULL equals NULL.
    """
    columns = kept.columns
    old = kept.select(F.col("order_id").alias("_old_id"), F.struct(*columns).alias("_old"))
    new = extract.select("order_id", F.struct(*columns).alias("_new"), json_payload(extract.schema, ORDER_PAYLOAD).alias("new_data"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]))
    operation = (F.when(F.col("_old_id").isNull(), "INSERT").when(F.col("order_id").isNull(), "DELETE")
                 .when(F.size(differing) > 0, "UPDATE"))
    return (old.join(new, F.col("_old_id") == F.col("order_id"), "full")
            .select(F.coalesce("order_id", "_old_id").alias("record_id"), operation.alias("operation"),
                    F.when(operation == "UPDATE", differing).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns"), "new_data")
            .where(F.col("operation").isNotNull()))


def sync_orders(store: TableStore, extract: DataFrame, log: AuditLog, batch_id: int) -> DataFrame:
    """Make the stored orders equal a full extract, with deletes carried to items and reviews.

    Every change is audited.  All tables are staged first, then the log is
    written, then the tables are replaced: a run that stops in between is
    repeated with the same batch id and audits nothing twice.  Syncing the same
    extract again changes nothing.  Returns one row per changed order with the
    item lines and reviews deleted along.
    """
    live = store.tables(["shop_order", *CHILDREN])
    # Staged and written once: several steps read them.
    store.stage("shop_order", extract.select(*live["shop_order"].columns).distinct())
    extract = store.read_staged("shop_order")
    if not primary_key_violations(extract, ["order_id"]).isEmpty():
        raise ConstraintError("the extract holds an order id on two different rows, or none")
    path = store.scratch("order_differences")
    order_changes(live["shop_order"], extract).write.parquet(path)
    changes = store.spark.read.parquet(path)
    deleted = changes.where("operation = 'DELETE'").select(F.col("record_id").alias("order_id"))
    staged = {}
    for name, count in CHILDREN.items():
        staged[name], gone = split_rows(live[name], deleted, ["order_id"])
        lost = gone.groupBy(F.col("order_id").alias("record_id")).agg(F.count(F.lit(1)).alias(count))
        changes = changes.join(lost, "record_id", "left").withColumn(count, F.coalesce(count, F.lit(0)).cast("bigint"))
    path = store.scratch("order_changes")
    changes.write.parquet(path)
    changes = store.spark.read.parquet(path)
    if changes.isEmpty():
        return changes
    for name, df in staged.items():
        store.stage(name, df)
    log.append(changes.select(F.lit("orders").alias("table_name"), "operation", "record_id", "new_data",
                              F.expr("current_user()").alias("actor")), batch_id)
    store.swap_all(["shop_order", *staged])
    return changes
