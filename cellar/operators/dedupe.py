"""Keep one row per key.

The row to keep is the one with the largest ordering tuple.  It is chosen
with ``max(struct(order..., rest...))`` inside a grouped aggregate, which
Spark evaluates partially on the map side before the shuffle: a key that
holds a large share of all rows is folded to one row per task before it
is exchanged, so no single task receives all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "__kept_row"


def _keep_per_key(df, keys, order_by, count_col, pick):
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = ", ".join(f"`{c}`" for c in order_by + rest)
    aggs = [F.expr(f"{pick}(struct({packed}))").alias(_ROW)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [f"`{c}`" if c in keys else f"{_ROW}.`{c}` AS `{c}`" for c in df.columns]
    if count_col:
        out.append(f"`{count_col}`")
    return grouped.selectExpr(*out)


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order_by`` tuple.

    Ties on ``order_by`` are broken by the remaining columns, so the result
    is deterministic.  With ``count_col`` the number of input rows per key is
    added.  Columns keep their input order.
    """
    return _keep_per_key(df, keys, order_by, count_col, "max")


def earliest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Like :func:`latest_per_key` but keeps the smallest ordering tuple."""
    return _keep_per_key(df, keys, order_by, count_col, "min")
