"""Feature statistics, scaling and correlation over the usable samples.

Usable rows: the current row of each sample with quality in 0..10 and all
11 features finite.  Scalers are fitted on the train split only and applied
to every split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.columns import FEATURES
from cellar.operators.joins import one_row_broadcast
from cellar.operators.prepare import usable_samples
from cellar.operators.scaling import scale_features, scaler_statistics, statistics_by_feature
from cellar.sources.tables import read_table


def _usable(spark: SparkSession, tables: str) -> DataFrame:
    return usable_samples(read_table(spark, tables, "wine_samples"))


def _train(spark: SparkSession, tables: str) -> DataFrame:
    return usable_samples(read_table(spark, tables, "wine_samples"), splits=["train"])


def feature_scaler_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Per feature: position in the model vector, n, mean, sample deviation,
    minimum, maximum and largest absolute value over the training rows."""
    return statistics_by_feature(scaler_statistics(_train(spark, tables)))


def _scaled(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    usable = _usable(spark, tables)
    stats = scaler_statistics(usable.filter(F.col("split") == "train"))
    return scale_features(usable, stats, kind, keep=["sample_id", "split", "label"])


def standard_scale_features(spark: SparkSession, tables: str) -> DataFrame:
    """(x - mean) / sample deviation, fitted on training rows (0 for a
    constant feature), for every usable row."""
    return _scaled(spark, tables, "standard")


def maxabs_scale_features(spark: SparkSession, tables: str) -> DataFrame:
    """x / max |x| fitted on training rows (unchanged for an all-zero
    feature), for every usable row."""
    return _scaled(spark, tables, "maxabs")


def minmax_scale_features(spark: SparkSession, tables: str) -> DataFrame:
    """(x - min) / (max - min) fitted on training rows (0.5 for a constant
    feature), for every usable row."""
    return _scaled(spark, tables, "minmax")


def feature_correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 11 features and the
    label over the training rows; null when a column has zero variance.

    Two passes of plain sums: the first finds each column's mean (and
    whether it is constant), the second sums products of centred values,
    from which every correlation is s_ab / sqrt(s_aa * s_bb).  Centring keeps
    the sums accurate; both passes are partial aggregates with a one-row
    result, and they plan the same deduplication shuffle, which Spark reuses.
    """
    cols = [*FEATURES, "quality"]
    n = len(cols)
    train = _train(spark, tables).withColumnRenamed("label", "quality")
    # The expressions are handed to Spark as SQL text, one parse per column.
    first = train.selectExpr(*[f"CAST({c} AS DOUBLE) AS x__{i}" for i, c in enumerate(cols)]).agg(
        *[F.expr(f"avg(x__{i})").alias(f"m__{i}") for i in range(n)],
        *[F.expr(f"min(x__{i}) = max(x__{i})").alias(f"const__{i}") for i in range(n)],
    )
    centred = train.crossJoin(one_row_broadcast(first)).selectExpr(
        *[f"CAST({c} AS DOUBLE) - m__{i} AS d__{i}" for i, c in enumerate(cols)],
        *[f"const__{i}" for i in range(n)],
    )
    sums = centred.selectExpr(
        *[f"sum(d__{i} * d__{j}) AS s__{i}__{j}" for i in range(n) for j in range(i, n)],
        *[f"first(const__{i}) AS const__{i}" for i in range(n)],
    )
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            value = "1.0D" if i == j else f"s__{lo}__{hi} / sqrt(s__{lo}__{lo} * s__{hi}__{hi})"
            entries.append(
                f"named_struct('column_a', '{a}', 'column_b', '{b}', 'correlation', "
                f"CASE WHEN NOT const__{i} AND NOT const__{j} THEN {value} END)"
            )
    return sums.selectExpr(f"explode(array({', '.join(entries)})) AS e").select("e.*")
