"""Stored reports brought up to date from changed orders alone.

Each report line keeps its sum and the number of entries in it.  An order that
changed takes its old part out and puts its new one in; a line without entries
is gone.  So the work grows with the changes, not with the orders kept.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.period import whole_days
from marketlens.plans.reports import customers, items, payments_per_order
from marketlens.sources.store import TableStore

Tables = Mapping[str, DataFrame]

TOTALS, CHANGES = "report_totals", "report_changes"
#: What the reports need to know of an order.
ORDER_COLUMNS = ("order_id", "customer_id", "order_delivered_carrier_date", "order_delivered_customer_date")
VALUE = "decimal(24,4)"


def order_parts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Orders that differ between two order tables: their old rows with sign -1, their new ones with sign 1."""
    before = old.select(F.col("order_id").alias("_old"), F.struct(*ORDER_COLUMNS).alias("before")).dropDuplicates(["_old"])
    after = new.select(F.col("order_id").alias("_new"), F.struct(*ORDER_COLUMNS).alias("after")).dropDuplicates(["_new"])
    changed = before.join(after, F.col("_old") == F.col("_new"), "full").where(~F.col("before").eqNullSafe(F.col("after")))
    both = F.array(F.struct(F.col("before").alias("row"), F.lit(-1).alias("sign")), F.struct(F.col("after").alias("row"), F.lit(1).alias("sign")))
    return changed.select(F.inline(both)).where("row IS NOT NULL").select("row.*", "sign")


def report_parts(store: TableStore, signed: DataFrame, t: Tables) -> DataFrame:
    """``(report, line_key, total, entries)``: what signed orders add to each report line.

    The orders are written with their buyers first, since every report reads them.
    """
    def lines(name: str, rows: DataFrame, key: str, value: str | Column) -> DataFrame:
        value = F.col(value) if isinstance(value, str) else value
        return rows.groupBy(F.col(key).alias("line_key")).agg(
            F.sum(value * F.col("sign")).cast("decimal(38,2)").alias("total"), F.sum("sign").alias("entries")).select(
            F.lit(name).alias("report"), "line_key", "total", "entries")

    carrier, delivered = "order_delivered_carrier_date", "order_delivered_customer_date"
    accounts = customers(t, "customer_unique_id", "customer_state").withColumn("known", F.lit(True))
    path = store.scratch("signed_orders")
    signed.join(accounts, "customer_id", "left").select(
        "order_id", "sign", "known", "customer_unique_id", "customer_state", whole_days(delivered, carrier).alias("days")).write.parquet(path)
    signed = store.spark.read.parquet(path)
    buyers = signed.where("known")
    return reduce(DataFrame.unionByName, [
        lines("sales_by_seller", signed.join(items(t, "seller_id", "price"), "order_id"), "seller_id", "price"),
        lines("spending_by_person", buyers.join(payments_per_order(t), "order_id"), "customer_unique_id", "total_paid"),
        lines("delivery_days_by_state", buyers.where("days IS NOT NULL"), "customer_state", "days")])


def _value(total: str, entries: str) -> Column:
    # Narrow types leave the quotient enough decimals to be rounded once.
    mean = F.col(total).cast("decimal(24,2)") / F.col(entries).cast("decimal(12,0)")
    value = F.when(F.col("report") == "delivery_days_by_state", mean.cast(VALUE)).otherwise(F.col(total).cast(VALUE))
    return F.when(F.col(entries) > 0, value)


def store_reports(store: TableStore, orders: DataFrame, t: Tables) -> None:
    """Work out and store the reports over all orders of a table."""
    store.write(TOTALS, report_parts(store, orders.select(*ORDER_COLUMNS).distinct().withColumn("sign", F.lit(1)), t))


def stored_reports(store: TableStore) -> DataFrame:
    """``(report, line_key, value)`` as stored."""
    return store.read(TOTALS).select("report", "line_key", _value("total", "entries").alias("value"))


def refresh_reports(store: TableStore, old: DataFrame, new: DataFrame, t: Tables, batch_id: int) -> DataFrame:
    """Update the stored reports from the orders that differ; returns the lines added, removed or altered.

    Item lines, payments and accounts in ``t`` are those of both order tables.  The
    reports and the list of changes are replaced together.  A refresh that is
    repeated with the same ``batch_id`` finds its list and changes nothing.
    """
    if store.exists(CHANGES):
        done = store.read(CHANGES)
        if not done.where(F.col("batch_id") == batch_id).isEmpty():
            return done.where("report IS NOT NULL").drop("batch_id")
    parts = report_parts(store, order_parts(old, new), t).select(
        F.col("report").alias("_report"), F.col("line_key").alias("_key"), F.col("total").alias("more"), F.col("entries").alias("more_entries"))
    same = (F.col("report") == F.col("_report")) & F.col("line_key").eqNullSafe(F.col("_key"))
    zero = F.lit(0)
    joined = store.read(TOTALS).join(parts, same, "full").select(
        F.coalesce("report", "_report").alias("report"), F.coalesce("line_key", "_key").alias("line_key"), "total", "entries",
        (F.coalesce("total", zero) + F.coalesce("more", zero)).cast("decimal(38,2)").alias("new_total"),
        (F.coalesce("entries", zero) + F.coalesce("more_entries", zero)).alias("new_entries"))
    path = store.scratch("report_lines")
    joined.write.parquet(path)
    joined = store.spark.read.parquet(path)
    changes = joined.select("report", "line_key", _value("total", "entries").alias("old_value"),
                            _value("new_total", "new_entries").alias("new_value")).where("NOT old_value <=> new_value")
    # A row without a report marks the batch, also where nothing changed.
    mark = store.spark.range(1).select(*[F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in changes.columns])
    store.replace({
        TOTALS: joined.where("new_entries > 0").select("report", "line_key", F.col("new_total").alias("total"), F.col("new_entries").alias("entries")),
        CHANGES: changes.unionByName(mark).withColumn("batch_id", F.lit(batch_id).cast("long"))})
    return store.read(CHANGES).where("report IS NOT NULL").drop("batch_id")
