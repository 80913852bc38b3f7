"""Dense, repeatable row numbers over a whole table without one-task windows.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned and sorted on the ordering columns (a distributed sort),
the sorted table is written to the shared checkpoint folder so that its
partitioning is fixed, each row takes its position inside its partition, and
each partition an offset: the number of rows in all earlier partitions.  The
offsets table has one row per partition, so broadcasting it is bounded by the
partition count.

When the ordering columns make every row unique, the ids depend only on the
data, not on how it was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shared_dir

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def add_dense_id(df: DataFrame, name: str, order_by: Sequence[str | Column], start: int = 1,
                 first: bool = True) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in the order of ``order_by``.

    Orderings follow Spark's (strings compare by code point; give
    ``asc_nulls_first`` and the like explicitly where NULL placement
    matters).  The sorted rows are checkpointed, reliably, to the shared
    folder before numbering.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), _PARTITION_BITS)).alias("_pos"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    id_col = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + F.lit(start)).cast("long")
    cols = list(df.columns)
    out = numbered.select(id_col.alias(name), *cols)
    return out if first else out.select(*cols, name)
