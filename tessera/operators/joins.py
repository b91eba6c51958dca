"""Joins against small dimensions, broadcast only behind a size check.

A dimension is broadcast when a bounded count proves it has at most ``max_rows`` rows; the
count reads at most ``max_rows + 1`` rows. A larger dimension is joined with a shuffle, and
adaptive query execution splits skewed fact partitions (a hot class or request) at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension that may be shipped to every executor (a few tens of MB at most).
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``dim`` provably holds at most ``max_rows`` rows."""
    return dim.limit(max_rows + 1).count() <= max_rows


def small_side(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint if its size is proven small, else unchanged."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
