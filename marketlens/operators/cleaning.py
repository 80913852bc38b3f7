"""Exact-copy removal and repeated-key detection.

Rows are equal when every column is equal, NULL equal to NULL, and text is
compared exactly (case, blanks, accents and Unicode form all count).

Everything here is an aggregation with map-side partial aggregation, so a
row copied a huge number of times collapses inside each map task before the
shuffle, and no step gathers all rows of one key into one task (there are no
windows over data keys).  Joins against the results are left to the planner;
adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import broadcast_if_small


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row."""
    return df.distinct()


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value, for tables whose equal-key rows are exact copies.

    Equal to :func:`distinct_rows` under that promise (which the keyed
    marketplace tables give).  For a one-column key it groups on the key
    alone: the result is hash-partitioned by the key, so a following join or
    aggregation on it needs no further shuffle, and since the key is unique
    among distinct rows, that partitioning cannot be skewed.  A composite key
    gives no partitioning a later step can use, so there the cheaper
    hash-based distinct over the (narrow) projection is used.
    """
    if len(keys) == 1:
        return df.dropDuplicates(list(keys))
    return df.distinct()


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values that occur on two or more rows, with their row count.

    NULL keys are grouped like any other value.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def key_repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys on two or more raw rows, telling exact copies from conflicts.

    ``row_count`` counts raw rows of the key and ``distinct_rows`` the distinct
    rows among them: 1 means only exact copies, more means a conflict.
    Copies are counted per distinct row first, then per key.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") > 1))


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values found on two or more distinct rows, with that count."""
    return (distinct_rows(df).where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def _digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 of columns; text keeps every digit of a time, and absent fields of the object stand for NULL."""
    return F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in columns])), 256)


def drop_conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows minus every row of a key that is on two or more of them.

    No survivor is kept for a conflicting key and no tie is broken; an exact
    copy still survives as one row, and NULL keys stay.  Conflicts are found by
    comparing the smallest and largest digest of each key's rows, so whole rows
    are shuffled once, for the removal of copies.
    """
    digests = df.where(F.col(key).isNotNull()).select(key, _digest(df, [c for c in df.columns if c != key]).alias("_digest"))
    conflicts = (digests.groupBy(key).agg(F.min("_digest").alias("_first"), F.max("_digest").alias("_last"))
                 .where("_first <> _last").select(key))
    return distinct_rows(df.join(broadcast_if_small(conflicts), key, "left_anti").select(df.columns))


def unconflicted_columns(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The key and ``columns`` of :func:`drop_conflicting_keys`, without shuffling the other columns.

    One aggregation per key compares the smallest and the largest row, the other
    columns standing in as a SHA-256 digest; a key is kept when both are equal.
    Copies collapse in each map task, so a heavily copied row meets nowhere in
    bulk.  Rows with a NULL key are told apart by the same digest.
    """
    wanted = [c for c in columns if c != key]
    others = [c for c in df.columns if c != key and c not in wanted]
    digest = _digest(df, others) if others else F.lit("")
    rows = df.select(key, F.struct(*wanted, digest.alias("_digest")).alias("_row"))
    single = (rows.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.min("_row").alias("_row"), F.max("_row").alias("_last"))
              .where(F.col("_row").eqNullSafe(F.col("_last"))))
    unkeyed = rows.where(F.col(key).isNull()).distinct()
    return single.select(key, "_row").unionByName(unkeyed).select(
        *[F.col(c) if c == key else F.col(f"_row.{c}").alias(c) for c in columns])
