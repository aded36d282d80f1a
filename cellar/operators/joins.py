"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup table is shipped to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads no more than needed."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` when it has at most ``max_rows`` rows.

    The count is one small job over the lookup table.  Above the bound the
    frame is returned unhinted and Spark plans a shuffle join (with adaptive
    skew-join splitting of hot keys).
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def one_row_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a global aggregate, which has exactly one row by construction."""
    return F.broadcast(df)
