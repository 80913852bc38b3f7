"""Streaming jobs: results kept current as rows arrive.

Exact copies may arrive long after the original, so copy removal keeps
every key seen so far in Spark's state store; that state lives in the
checkpoint folder and grows with the distinct keys, which the RocksDB state
store provider keeps on disk.  For keyed tables, whose equal-key rows are
copies, only the key is kept; tables without such a key keep whole rows.  Aggregates run in update mode: each
micro-batch emits only the keys whose value changed, and ``foreachBatch``
merges them into a small result table by stage-and-swap, or appends them to
one that grows.  Both are idempotent, so a micro-batch replayed after a failure
changes nothing.  Progress and state
live in the checkpoint, so a restart resumes where the stream stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.period import whole_days
from marketlens.operators.cleaning import distinct_rows
from marketlens.plans.audit import AuditLog, audit_records
from marketlens.sources.store import TableStore

MONEY_SUM = "decimal(22,2)"


def _merge_into(store: TableStore, name: str, keys: Sequence[str]):
    """A foreachBatch function upserting changed rows into ``store[name]`` by key, for results that stay small."""
    def merge(updates: DataFrame, batch_id: int) -> None:
        changed = updates = updates.persist()
        if store.exists(name):
            current = store.read(name)
            changed = changed.select(*current.columns)
            old, new = current.alias("old"), updates.select(*keys).alias("new")
            same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys]  # NULL is a key like any other
            merged = old.join(new, same, "left_anti").unionByName(changed)
        else:
            merged = changed
        store.write(name, merged)
        updates.unpersist()
    return merge


def _run(query_writer, available_now: bool):
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def sales_by_seller_stream(items: DataFrame, store: TableStore, checkpoint: str,
                           available_now: bool = True, name: str = "sales_by_seller"):
    """Total item price per seller over distinct item lines, kept in ``store[name]``."""
    totals = (items.dropDuplicates(["order_id", "order_item_id"]).groupBy("seller_id")
              .agg(F.sum("price").cast(MONEY_SUM).alias("total_sales")))
    return _run(totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(_merge_into(store, name, ["seller_id"])), available_now)


def dedupe_stream(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                  key: Sequence[str] | None = None):
    """Append each distinct row once to a Parquet sink, however late its copies come.

    ``key`` names columns whose equal values mark copies (the table's
    primary key); state then holds keys only.  Without it, whole rows are
    compared.  The file sink commits each micro-batch exactly once (its log
    lives next to the data), so a replayed batch adds nothing.
    """
    distinct = rows.dropDuplicates(list(key)) if key else rows.dropDuplicates()
    return _run(distinct.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).option("path", sink), available_now)


def avg_delivery_days_by_state_stream(orders: DataFrame, customers: DataFrame, store: TableStore,
                                      checkpoint: str, available_now: bool = True,
                                      name: str = "avg_delivery_days_by_state"):
    """Mean carrier-to-delivery days per customer state as orders stream in.

    ``customers`` is a batch table, read whole and deduplicated; each
    micro-batch of distinct orders joins it.
    """
    carrier, delivered = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    o = (orders.dropDuplicates(["order_id"])
         .where(carrier.isNotNull() & delivered.isNotNull())
         .select("customer_id", whole_days(delivered, carrier).alias("days")))
    c = distinct_rows(customers.select("customer_id", "customer_state"))
    per_state = (o.join(c, "customer_id").groupBy(F.col("customer_state").alias("state"))
                 .agg(F.avg(F.col("days").cast("decimal(20,0)")).alias("avg_delivery_days")))
    return _run(per_state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(_merge_into(store, name, ["state"])), available_now)


def latest(store: TableStore, name: str, keys: Sequence[str]) -> DataFrame:
    """The last value of each key in a table that :func:`_append_changes` writes."""
    rows = store.read(name)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_last"))
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values]))


def _append_changes(store: TableStore, name: str, keep: Callable[[DataFrame], DataFrame]):
    """A foreachBatch function appending changed rows to ``store[name]``, each marked with its batch.

    Nothing is rewritten, so a batch costs what it changes.  One that is repeated
    adds equal rows of the same batch, which :func:`latest` reads as one.
    """
    def append(updates: DataFrame, batch_id: int) -> None:
        changed = keep(updates).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        if not changed.isEmpty():
            changed.write.mode("append").parquet(store.path(name))
        changed.unpersist()
    return append


def review_conflicts_stream(reviews: DataFrame, store: TableStore, checkpoint: str,
                            available_now: bool = True, name: str = "review_conflicts"):
    """Review ids found on two or more distinct review rows, as reviews arrive.

    :func:`latest` reads the result, which can grow with the reviews.
    """
    counts = (reviews.dropDuplicates().where(F.col("review_id").isNotNull())
              .groupBy("review_id").agg(F.count(F.lit(1)).alias("row_count")))
    return _run(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(_append_changes(store, name, lambda u: u.where(F.col("row_count") > 1))), available_now)


def audit_stream(orders: DataFrame, log: AuditLog, checkpoint: str, available_now: bool = True,
                 key: str = "order_id"):
    """Audit each distinct order as it arrives, in place of an insert trigger.

    Each micro-batch appends its records as one log batch, numbered after
    the earlier batches, so ids stay dense across restarts and a replayed
    micro-batch rewrites the same records.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            log.append(audit_records(batch, key=key), batch_id)
        batch.unpersist()

    return _run(orders.dropDuplicates([key]).writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(append), available_now)
