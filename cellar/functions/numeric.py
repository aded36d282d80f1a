"""Null, NaN and infinity tests and UTC calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def complete_sql(name: str) -> str:
    """SQL text of :func:`complete` for a named column."""
    return f"(`{name}` IS NOT NULL AND NOT isnan(CAST(`{name}` AS DOUBLE)))"


def finite_sql(name: str) -> str:
    """SQL text of :func:`finite` for a named column."""
    return f"coalesce(abs(CAST(`{name}` AS DOUBLE)) < double('infinity'), false)"


def complete(c) -> Column:
    """True when the value is neither null nor NaN (infinity passes)."""
    if isinstance(c, str):
        return F.expr(complete_sql(c))
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def finite(c) -> Column:
    """True when the value is non-null, not NaN and not +/- infinity.

    NaN sorts above every number in Spark, so ``abs(NaN) < inf`` is false.
    """
    if isinstance(c, str):
        return F.expr(finite_sql(c))
    return F.coalesce(F.abs(c.cast("double")) < F.lit(_INF), F.lit(False))


def is_nan(c) -> Column:
    """True only for NaN (false for null)."""
    return F.coalesce(F.isnan(_col(c).cast("double")), F.lit(False))


def is_infinite(c) -> Column:
    """True only for positive or negative infinity."""
    return F.coalesce(F.abs(_col(c).cast("double")) == F.lit(_INF), F.lit(False))


def _utc_wall_clock(ts) -> Column:
    # An instant shown as UTC wall-clock time whatever the session zone.
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def month_utc(ts) -> Column:
    """Calendar month of an instant in UTC, as 'yyyy-MM'."""
    return F.date_format(_utc_wall_clock(ts), "yyyy-MM")


def day_utc(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(_utc_wall_clock(ts))
