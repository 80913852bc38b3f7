"""Joins against a side whose size has been checked.

A broadcast copies one side to every executor.  It is used only after counting
that side and finding it within ``max_rows``; beyond that the plan falls back
to a shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a narrow lookup table (a few short columns) is broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``.

    Counting sends one number per partition.  The side is computed again
    for the join rather than cached, so nothing stays pinned in executor
    memory after the job; use it for sides that are cheap to recompute.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
