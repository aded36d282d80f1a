"""Column expressions built from ``pyspark.sql.functions`` only."""

from cellar.functions.numeric import complete, day_utc, finite, is_infinite, is_nan, month_utc
from cellar.functions.vectors import feature_array, log_sum_exp

__all__ = [
    "complete",
    "day_utc",
    "finite",
    "is_infinite",
    "is_nan",
    "month_utc",
    "feature_array",
    "log_sum_exp",
]
