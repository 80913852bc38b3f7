"""Small helpers the corpus operators share: table reads, folds, work files."""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import new_run_dir


class Remembered(dict):
    """What ``make`` gives for each key, worked out once; starts afresh at ``limit`` keys, which bounds memory.

    A worker process may serve one operator after another.  Only the tables of the
    module at work keep their keys; those of the others are emptied.
    """

    tables: ClassVar[list[Remembered]] = []
    at_work: ClassVar[str | None] = None

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit, self.owner = make, limit, make.__module__
        Remembered.tables.append(self)

    def __missing__(self, key):
        if Remembered.at_work != self.owner:
            Remembered.at_work = self.owner
            for other in Remembered.tables:
                if other.owner != self.owner:
                    other.clear()
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to ``fold``: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: later jobs read the files, whichever executors are lost,
    and expensive Python work runs once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, key: str, rows: int, seed: int = 0) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``.

    The choice depends on the keys alone, not on partitions or order, and the
    filter runs inside the scan: no sort, no shuffle.
    """
    total = df.count()
    if total <= rows:
        return df
    share = int(rows / total * 1_000_000_007)
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000_007)) < share)
