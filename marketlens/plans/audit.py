"""An insert audit log, written by jobs instead of a row trigger.

Each inserted order becomes a record: table name, operation, key, a JSON
payload of its main fields and the acting user.  The log is a Parquet folder
that batches are appended to, a folder for every thousand batches, so that many
small ones neither rewrite the log nor leave a folder each.  Records are
numbered after the largest id of earlier batches in an order of their own, so a
batch that is repeated adds only what a stop left out, and ids stay dense 1..n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.audit import ORDER_PAYLOAD, json_payload
from marketlens.operators.dense_ids import add_dense_id
from marketlens.operators.integrity import ConstraintError
from marketlens.sources.store import TableStore

LOG_COLUMNS = ("id", "table_name", "operation", "record_id", "new_data", "actor", "logged_at")
RECORD_COLUMNS = ("table_name", "operation", "record_id", "new_data", "actor")
#: Batches that share a folder.
SPAN = 1_000


def audit_records(rows: DataFrame, table: str = "orders", key: str = "order_id",
                  payload=ORDER_PAYLOAD, operation: str = "INSERT", actor=None) -> DataFrame:
    """One audit record per row of ``rows``."""
    who = F.lit(actor) if actor is not None else F.expr("current_user()")
    return rows.select(F.lit(table).alias("table_name"), F.lit(operation).alias("operation"),
                       F.col(key).cast("string").alias("record_id"),
                       json_payload(rows.schema, payload).alias("new_data"), who.alias("actor"))


class AuditLog:
    """The log at ``path``; one writer at a time."""

    SCHEMA = ("id bigint, table_name string, operation string, record_id string, new_data string, actor string, "
              "logged_at timestamp, batch_id bigint, span bigint")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._store = TableStore(spark, self.path.rsplit("/", 1)[0])
        self._last: tuple[int, int] | None = None  # the last batch written here, and its largest id

    def _records(self) -> DataFrame:
        if not self._store._exists(self.path):
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def read(self) -> DataFrame:
        return self._records().select(*LOG_COLUMNS)

    def batch(self, batch_id: int) -> DataFrame:
        """The records of one batch; only the folder of its span is read."""
        own = (F.col("span") == batch_id // SPAN) & (F.col("batch_id") == batch_id)
        return self._records().where(own).select(*LOG_COLUMNS)

    def _spans(self) -> list[int]:
        """The spans present in the log, from its folders (no data read)."""
        fs, Path = self._store._fs, self._store._Path
        if not fs.exists(Path(self.path)):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(Path(self.path))]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("span="))

    def next_id(self, batch_id: int) -> int:
        """One more than the largest id of batches before ``batch_id``.

        Ids grow with the batch id, so the latest earlier records tell.
        """
        if self._last and self._last[0] < batch_id:
            return self._last[1] + 1
        for span in reversed([s for s in self._spans() if s <= batch_id // SPAN]):
            earlier = (F.col("span") == span) & (F.col("batch_id") < batch_id)
            top = self._records().where(earlier).agg(F.max("id")).first()[0]
            if top is not None:
                return top + 1
        return 1

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Append one batch of records; repeating it changes nothing.

        What a stopped attempt has written is kept and completed.  Refuses the
        whole batch if the id was used for other records (whoever acted), or if
        a table name, operation or record id is NULL.
        """
        kept = self.batch(batch_id)
        if self._summary(kept) == self._summary(records):
            return
        bad = records.where(F.col("table_name").isNull() | F.col("operation").isNull()
                            | F.col("record_id").isNull()).limit(1).count()
        if bad:
            raise ConstraintError("audit records need a table name, an operation and a record id")
        first = self.next_id(batch_id)
        numbered = add_dense_id(records.select(*RECORD_COLUMNS), "id",
                                ["record_id", "table_name", "operation", "new_data", "actor"], start=first)
        if not kept.isEmpty():
            same = ["id", "table_name", "operation", "record_id"]
            if not kept.join(numbered, same, "left_anti").isEmpty():
                raise ConstraintError(f"batch {batch_id} of the audit log holds other records")
            numbered = numbered.join(kept, same, "left_anti").select("id", *RECORD_COLUMNS)
        (numbered.withColumn("logged_at", F.current_timestamp())
         .withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("span", F.lit(batch_id // SPAN).cast("long"))
         .write.mode("append").partitionBy("span").parquet(self.path))
        self._last = (batch_id, first + records.count() - 1)

    @staticmethod
    def _summary(records: DataFrame) -> tuple:
        """The number of records and a sum of their hashes, the actor left out."""
        hashed = F.xxhash64("table_name", "operation", "record_id", "new_data").cast("decimal(38,0)")
        return tuple(records.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def insert_orders_with_audit(store: TableStore, batch: DataFrame, log: AuditLog, batch_id: int,
                             table: str = "shop_order", key: str = "order_id") -> DataFrame:
    """Insert new orders, refusing keys the table already holds, and audit each insert.

    Returns one row per distinct key of the batch with outcome 'inserted' or
    'exists'.  The table is appended to, never rewritten:

    1. the accepted rows (distinct batch rows whose key is new) are written
       once to a pending folder for this batch id, fixing what the batch
       inserts even if the job is rerun;
    2. the pending rows are audited (replacing this batch's log partition);
    3. pending rows not yet in the table are appended.

    A rerun after a stop at any step completes the batch without inserting
    or auditing anything twice.  A batch id that was used for other data is
    refused: its keys would be neither pending nor in the table.
    """
    spark = store.spark
    pending_path = f"{store.root}/_pending/{table}/batch_id={batch_id}"
    live = store.read(table)
    if not store._exists(pending_path):
        attempt = store.scratch(f"pending_{table}_{batch_id}")
        rows = batch.select(*live.columns).distinct()
        rows.join(live.select(key), key, "left_anti").write.parquet(attempt)
        store._rename(attempt, pending_path)
    pending = spark.read.parquet(pending_path)
    unknown = batch.select(key).join(pending.select(key), key, "left_anti").join(live.select(key), key, "left_anti")
    if not unknown.isEmpty():
        raise ConstraintError(f"batch {batch_id} was used for other rows of {table}")
    if not pending.isEmpty():
        log.append(audit_records(pending, key=key), batch_id)
        missing = pending.join(store.read(table).select(key), key, "left_anti")
        missing.write.mode("append").parquet(store.path(table))
    accepted = pending.select(key, F.lit(True).alias("_new"))
    return (batch.select(key).distinct().join(accepted, key, "left")
            .select(key, F.when(F.col("_new"), "inserted").otherwise("exists").alias("outcome")))
