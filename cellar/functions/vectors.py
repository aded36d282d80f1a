"""Fixed-length vector arithmetic as plain column expressions.

Log-sum-exp over a handful of entries, written out element
by element so they stay inside whole-stage code generation, unlike
higher-order array functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feature_array(columns: Sequence[str], source: str | None = None) -> Column:
    """Pack numeric columns (or fields of a struct column) into array<double>."""
    prefix = f"{source}." if source else ""
    return F.array(*[F.col(f"{prefix}{c}").cast("double") for c in columns])


def log_sum_exp(margins, n_classes: int) -> Column:
    """ln(sum_k exp(m[k])), shifted by the maximum so it stays finite."""
    margins = _col(margins)
    top = F.array_max(margins)
    total = F.exp(margins[0] - top)
    for k in range(1, n_classes):
        total = total + F.exp(margins[k] - top)
    return top + F.log(total)
