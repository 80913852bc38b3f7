"""Writing tables out: the BI extract, clustered layouts and monthly partitions."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.model import BI_TABLES, CLUSTER_COLUMNS


def _count_by_name(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_bi_extract(tables: Mapping[str, DataFrame], location: str,
                       allowed: tuple[str, ...] = BI_TABLES) -> DataFrame:
    """Copy exactly the tables BI readers may see to ``location``.

    ``location`` must not hold them yet: an existing extract is never
    overwritten.

    Item lines and reviews are never among them.  Returns a manifest of
    table_name and row_count, counted from the written copies.
    """
    spark = next(iter(tables.values())).sparkSession
    paths = {}
    for name in allowed:
        path = f"{location.rstrip('/')}/{name}.parquet"
        tables[name].write.parquet(path)
        paths[name] = path
    return _count_by_name(spark, paths)


def _safe_name(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", text)


def write_clustered(df: DataFrame, name: str, column: str, location: str, buckets: int,
                    database: str, spread: int = 1024) -> str:
    """Write ``df`` hash-bucketed and sorted by ``column`` as a catalog table.

    Tables bucketed the same way on a join key join without a shuffle, and
    sorted files let a lookup by key skip row groups.  Before writing, rows
    are range-partitioned on (bucket id, a hash of the whole row): each task
    then holds one bucket or a slice of one, so it writes one or two files,
    and a bucket swollen by a hot key is split over several tasks instead of
    landing on one.  Returns the table's qualified name.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/_catalog'")
    qualified = f"{database}.{_safe_name(name)}"
    bucket = F.expr(f"pmod(hash({column}), {int(buckets)})")
    slice_ = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    laid_out = (df.withColumn("_bucket", bucket).withColumn("_slice", slice_)
                .repartitionByRange("_bucket", "_slice").drop("_bucket", "_slice"))
    (laid_out.write
     .bucketBy(buckets, column).sortBy(column)
     .option("path", f"{location.rstrip('/')}/{name}.parquet").format("parquet")
     .saveAsTable(qualified))
    return qualified


def write_clustered_tables(tables: Mapping[str, DataFrame], location: str,
                           buckets: int | None = None,
                           columns: Mapping[str, str] = CLUSTER_COLUMNS) -> DataFrame:
    """Lay out the lookup tables by their key columns; returns name, column and rows."""
    spark = next(iter(tables.values())).sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    database = "marketlens_" + _safe_name(location.rstrip("/").rsplit("/", 1)[-1])
    names = {}
    for name, column in columns.items():
        names[name] = write_clustered(tables[name], name, column, location, buckets, database)
    parts = [spark.table(q).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), F.lit(columns[n]).alias("cluster_column"), "row_count")
             for n, q in names.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attach_clustered_tables(spark: SparkSession, location: str, database: str, buckets: int,
                            columns: Mapping[str, str] = CLUSTER_COLUMNS) -> list[str]:
    """Register clustered tables written earlier as bucketed tables of ``database``.

    Bucketing is catalog metadata; a new session re-attaches the files with
    the same bucket count so that joins on the cluster columns again need no
    shuffle.  Files are not touched.  Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/_catalog'")
    names = []
    for name, column in columns.items():
        path = f"{location.rstrip('/')}/{name}.parquet"
        schema = spark.read.parquet(path).schema
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        qualified = f"{database}.{_safe_name(name)}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet "
                  f"CLUSTERED BY (`{column}`) SORTED BY (`{column}`) INTO {int(buckets)} BUCKETS "
                  f"LOCATION '{path}'")
        names.append(qualified)
    return names


MONTH = "purchase_month"


def write_orders_by_month(orders: DataFrame, path: str) -> DataFrame:
    """Write orders partitioned by purchase month ('yyyy-MM', NULL without a time).

    Rows are range-partitioned on the purchase time (order id breaking ties)
    before writing, so each task holds a contiguous stretch of time and
    writes few files, and a busy month, or even a single busy second, is
    spread over several tasks rather than one.  Returns
    purchase_month and row_count per month, read back from the files.
    """
    month = F.date_format("order_purchase_timestamp", "yyyy-MM")
    (orders.withColumn(MONTH, month)
     .repartitionByRange("order_purchase_timestamp", "order_id")
     .write.partitionBy(MONTH).parquet(path))
    back = orders.sparkSession.read.parquet(path)
    return back.groupBy(MONTH).agg(F.count(F.lit(1)).alias("row_count"))


def read_orders_for_months(spark: SparkSession, path: str, first_month: str, last_month: str) -> DataFrame:
    """Orders of a month range; the month filter prunes partitions at planning time."""
    return spark.read.parquet(path).where(F.col(MONTH).between(first_month, last_month))
