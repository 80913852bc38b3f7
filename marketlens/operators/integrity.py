"""Primary and foreign keys as set-based Spark jobs.

Parquet tables enforce no constraints, so each rule of a keyed database is a
job: key checks are aggregations, orphans are anti-joins, cascades are
semi- and anti-joins, and re-keying is a join to an old-to-new mapping.
Each function takes a mapping of table name to DataFrame and returns new
DataFrames; writing them (all staged before any is swapped) is the caller's
step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.model import FOREIGN_KEYS, ForeignKey
from marketlens.operators.joins import broadcast_if_small


class ConstraintError(RuntimeError):
    """A change would break a key, or a restricting reference forbids it."""


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values on two or more rows or with a NULL part.

    Columns: the key columns, ``row_count`` and ``has_null``.  Empty when the
    key holds.  Partial aggregation runs before the shuffle.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("has_null", has_null)
            .where((F.col("row_count") > 1) | F.col("has_null")))


def foreign_key_orphans(child: DataFrame, child_column: str,
                        parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values with no parent row, and how many child rows carry each.

    The child side is first reduced to one row per value (partial aggregation
    collapses hot values before the shuffle), then anti-joined to the
    distinct parent values.
    """
    values = (child.where(F.col(child_column).isNotNull())
              .groupBy(child_column).agg(F.count(F.lit(1)).alias("row_count")))
    parents = parent.select(F.col(parent_column).alias(child_column)).distinct()
    return (values.join(parents, child_column, "left_anti")
            .select(F.col(child_column).alias("fk_value"), "row_count"))


def split_rows(df: DataFrame, where: Column | DataFrame,
               key: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (kept, removed) rows.

    ``where`` is either a condition (rows where it is NULL are kept, as a SQL
    DELETE does) or a DataFrame of key values; then the rows whose ``key``
    columns match one of them are removed.  A key set that a count shows
    small is broadcast, so the table is not shuffled to meet it.
    """
    if isinstance(where, Column):
        return df.where(F.coalesce(~where, F.lit(True))), df.where(where)
    cols = list(key or where.columns)
    keys = broadcast_if_small(where.select(*cols).distinct())
    return df.join(keys, cols, "left_anti"), df.join(keys, cols, "left_semi")


def delete_cascade(tables: Mapping[str, DataFrame], table: str, where: Column | DataFrame,
                   key: Sequence[str] | None = None,
                   foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
                   ) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Delete rows of ``table`` and carry the delete along every reference.

    CASCADE references delete the child rows that point at a deleted row, and
    the walk continues from those; SET NULL references clear the child column
    instead.  RESTRICT references are not touched: check them with
    :func:`delete_blockers` before calling.  Returns the changed tables only,
    and for each of them the rows that were deleted or cleared, all derived
    from the tables as given.
    """
    kept, removed = split_rows(tables[table], where, key)
    out, affected = {table: kept}, {table: removed}
    pending = [(table, removed)]
    while pending:
        name, gone = pending.pop()
        for fk in foreign_keys:
            if fk.parent != name or fk.on_delete == "RESTRICT":
                continue
            child = out.get(fk.child, tables[fk.child])
            gone_keys = gone.select(F.col(fk.parent_column).alias(fk.child_column))
            if fk.on_delete == "CASCADE":
                child_kept, child_gone = split_rows(child, gone_keys, [fk.child_column])
                out[fk.child] = child_kept
                pending.append((fk.child, child_gone))
                hit = child_gone
            else:
                out[fk.child] = set_null_where(child, fk.child_column, gone_keys)
                hit = child.join(gone_keys.distinct(), fk.child_column, "left_semi").select(child.columns)
            affected[fk.child] = affected[fk.child].union(hit) if fk.child in affected else hit
    return out, affected


def set_null_where(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Set ``column`` to NULL on rows whose value is among ``keys[column]``.

    ``keys`` is reduced to distinct values and broadcast when its size is
    checked small; otherwise the join shuffles.
    """
    hits = broadcast_if_small(keys.select(column).distinct().withColumn("_hit", F.lit(True)))
    joined = df.join(hits, column, "left")
    cleared = F.when(F.col("_hit"), F.lit(None).cast(df.schema[column].dataType)).otherwise(F.col(column))
    return joined.select(*[cleared.alias(c) if c == column else F.col(c) for c in df.columns])


def delete_blockers(child: DataFrame, child_column: str, doomed_keys: DataFrame,
                    key_column: str) -> DataFrame:
    """Child rows that still refer to parent keys being deleted (RESTRICT)."""
    keys = broadcast_if_small(doomed_keys.select(F.col(key_column).alias(child_column)).distinct())
    return child.join(keys, child_column, "left_semi")


def apply_mapping(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace ``column`` by ``mapping.new`` where it equals ``mapping.old``.

    The mapping is broadcast only when a count shows it small; a large
    mapping joins by shuffle.  Other columns and the column order stay.
    """
    m = broadcast_if_small(mapping.select(F.col("old").alias(column), F.col("new").alias("_new")))
    joined = df.join(m, column, "left")
    value = F.coalesce(F.col("_new"), F.col(column))
    return joined.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])


def check_new_keys_unique(parent_after: DataFrame, key: str, mapping: DataFrame) -> None:
    """Fail if a mapped key now equals another row's key.

    Only rows whose key is among the new values can collide, so the parent is
    semi-joined to the new keys before counting.
    """
    new_keys = broadcast_if_small(mapping.select(F.col("new").alias(key)).distinct())
    clashes = (parent_after.select(key).join(new_keys, key, "left_semi")
               .groupBy(key).count().where(F.col("count") > 1))
    first = clashes.first()
    if first is not None:
        raise ConstraintError(f"re-keying would repeat the key {key}={first[key]!r}")
