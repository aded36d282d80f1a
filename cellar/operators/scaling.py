"""Feature scaling fitted on training rows and applied to every row.

Each scaler is one global aggregate (partial aggregation on every task, a
single one-row result) followed by a projection; the one-row statistics are
broadcast to the scored rows.

- standard: (x - mean) / sample deviation; a constant feature becomes 0.
- max-abs: x / max |x|; a feature that is all zero passes through.
- min-max: (x - min) / (max - min); a constant feature becomes 0.5.
None of them clips values outside the fitted range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.columns import FEATURES
from cellar.operators.joins import one_row_broadcast

SCALER_KINDS = ("standard", "maxabs", "minmax")


def scaler_statistics(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row: n and, per feature, mean, sample deviation, min, max, max |x|."""
    aggs = ["count(1) AS n"]
    for f in features:
        x = f"CAST(`{f}` AS DOUBLE)"
        aggs += [
            f"avg({x}) AS `{f}__mean`",
            f"stddev_samp({x}) AS `{f}__std`",
            f"min({x}) AS `{f}__min`",
            f"max({x}) AS `{f}__max`",
            f"max(abs({x})) AS `{f}__maxabs`",
        ]
    return train.selectExpr(*aggs)


def statistics_by_feature(stats: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Unpivot :func:`scaler_statistics` into one row per feature."""
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(i).alias("position"),
            F.col("n").alias("n"),
            F.col(f"{f}__mean").alias("mean"),
            F.col(f"{f}__std").alias("stddev"),
            F.col(f"{f}__min").alias("min_value"),
            F.col(f"{f}__max").alias("max_value"),
            F.col(f"{f}__maxabs").alias("max_abs"),
        )
        for i, f in enumerate(features)
    ]
    return stats.select(F.explode(F.array(*entries)).alias("s")).select("s.*")


def _scaled(kind: str, f: str) -> F.Column:
    x = F.col(f).cast("double")
    if kind == "standard":
        std = F.col(f"{f}__std")
        return F.when(std == 0, F.lit(0.0)).otherwise((x - F.col(f"{f}__mean")) / std)
    if kind == "maxabs":
        m = F.col(f"{f}__maxabs")
        return F.when(m == 0, x).otherwise(x / m)
    if kind == "minmax":
        lo, hi = F.col(f"{f}__min"), F.col(f"{f}__max")
        return F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))
    raise ValueError(f"unknown scaler {kind!r}; expected one of {SCALER_KINDS}")


def scale_features(
    rows: DataFrame,
    stats: DataFrame,
    kind: str,
    features: Sequence[str] = FEATURES,
    output_col: str = "scaled",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply a fitted scaler: ``output_col`` = array of scaled features."""
    keep = [c for c in rows.columns if c not in features] if keep is None else list(keep)
    joined = rows.crossJoin(one_row_broadcast(stats))
    return joined.select(*keep, F.array(*[_scaled(kind, f) for f in features]).alias(output_col))


def _fit_vector_scaler(df: DataFrame, kind: str, features_col: str):
    from cellar.operators.classifier import make_scaler

    scaled_col = f"__scaled_{features_col}"
    model = make_scaler(kind, features_col, scaled_col).fit(df)
    out = model.transform(df).drop(features_col).withColumnRenamed(scaled_col, features_col)
    return out, model


def standard_scale(df: DataFrame, features_col: str = "features"):
    """Fit a standard scaler on ``df`` and replace its feature vector with
    the scaled one.  Returns (scaled frame, fitted scaler) so the same
    statistics can be applied to other rows."""
    return _fit_vector_scaler(df, "standard", features_col)


def maxabs_scale(df: DataFrame, features_col: str = "features"):
    """Fit a max-abs scaler on ``df`` and replace its feature vector."""
    return _fit_vector_scaler(df, "maxabs", features_col)


def minmax_scale(df: DataFrame, features_col: str = "features"):
    """Fit a min-max scaler on ``df`` and replace its feature vector."""
    return _fit_vector_scaler(df, "minmax", features_col)
