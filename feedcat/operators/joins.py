"""Joins whose strategy depends on a checked size.

A broadcast hint is only placed on a side whose row count has been proven
small; a larger side is left to the planner, which then shuffles both sides
(and adaptive execution may still broadcast or split skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven within bounds."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
