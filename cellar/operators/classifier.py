"""Multinomial logistic regression with ``pyspark.ml``.

The fitted object is a stock :class:`pyspark.ml.PipelineModel` (assembler,
optional scaler, classifier), so a saved model loads with plain
``PipelineModel.load`` and scores raw feature columns.

Defaults: multinomial family, at most 80 iterations, L2 penalty 1e-6 on
standardised coefficients, no elastic net, tolerance 1e-6, intercept
fitted.  The objective minimised is
``mean(-log softmax(Wx + b)[label]) + (lambda / 2) * sum((sigma_j * W_kj)^2)``
with sigma_j the sample deviation of feature j; coefficients come back in
original feature units.  The class count is the largest label + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import MaxAbsScaler, MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.columns import FEATURES

SCALERS = ("none", "standard", "maxabs", "minmax")

# Several partitions per task slot even out their sizes; a million rows of the
# 11 features take about 100 MB.
PARTITIONS_PER_SLOT = 3
ROWS_PER_PARTITION = 1_000_000

DEFAULT_PARAMS = dict(
    family="multinomial",
    maxIter=80,
    regParam=1e-6,
    elasticNetParam=0.0,
    tol=1e-6,
    fitIntercept=True,
    standardization=True,
    aggregationDepth=2,
)


def make_scaler(kind: str, input_col: str, output_col: str):
    """A scaler stage: standard (mean and sample deviation), max-abs or min-max."""
    if kind == "standard":
        return StandardScaler(inputCol=input_col, outputCol=output_col, withMean=True, withStd=True)
    if kind == "maxabs":
        return MaxAbsScaler(inputCol=input_col, outputCol=output_col)
    if kind == "minmax":
        return MinMaxScaler(inputCol=input_col, outputCol=output_col)
    raise ValueError(f"unknown scaler {kind!r}; expected one of {SCALERS}")


def classifier_pipeline(
    features: Sequence[str] | None = FEATURES,
    scaler: str | None = None,
    label_col: str = "label",
    features_col: str = "features",
    weight_col: str | None = None,
    **params,
) -> Pipeline:
    """Assembler (when ``features`` names columns), optional scaler, classifier.

    With ``features=None`` the input already has a vector ``features_col``.
    """
    stages = []
    vector_col = features_col
    if features is not None:
        vector_col = "raw_features" if scaler not in (None, "none") else features_col
        stages.append(VectorAssembler(inputCols=list(features), outputCol=vector_col))
    lr_input = vector_col
    if scaler not in (None, "none"):
        lr_input = features_col if features is not None else "scaled_features"
        stages.append(make_scaler(scaler, vector_col, lr_input))
    lr_params = {**DEFAULT_PARAMS, **params}
    lr = LogisticRegression(labelCol=label_col, featuresCol=lr_input, **lr_params)
    if weight_col:
        lr.setWeightCol(weight_col)
    stages.append(lr)
    return Pipeline(stages=stages)


def check_labels(df: DataFrame, label_col: str = "label") -> int:
    """Raise on labels a class-index classifier cannot take; return the class count.

    Labels must be non-negative whole numbers.  One aggregate job.
    """
    return _checked_labels(df, label_col)[0]


def _checked_labels(df: DataFrame, label_col: str) -> tuple[int, int]:
    """The class count and the number of rows, after the checks of :func:`check_labels`."""
    lab = F.col(label_col).cast("double")
    row = df.agg(
        F.min(lab).alias("lo"),
        F.max(lab).alias("hi"),
        F.sum(F.when(lab != F.floor(lab), 1).otherwise(0)).alias("fractional"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if row["n"] == 0:
        raise ValueError("no training rows")
    if row["lo"] is None:
        raise ValueError(f"column {label_col!r} holds only nulls")
    if row["lo"] < 0:
        raise ValueError(f"negative label {row['lo']} in {label_col!r}")
    if row["fractional"]:
        raise ValueError(f"{row['fractional']} fractional labels in {label_col!r}")
    return int(row["hi"]) + 1, row["n"]


def joined_partitions(df: DataFrame, rows: int) -> DataFrame:
    """``df`` with its partitions joined, without a shuffle, to a few per task slot.

    The optimiser makes up to a hundred short passes, and starting hundreds of
    tasks takes longer than each pass itself.  Partitions stay small enough to
    be kept in memory however many ``rows`` there are.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(PARTITIONS_PER_SLOT * slots, -(-rows // ROWS_PER_PARTITION)))


def fit_classifier(
    df: DataFrame,
    features: Sequence[str] | None = FEATURES,
    scaler: str | None = None,
    label_col: str = "label",
    weight_col: str | None = None,
    cache: bool = True,
    **params,
) -> PipelineModel:
    """Fit the classifier pipeline on clean rows.

    The input is persisted for the duration of the fit (the optimiser makes
    one distributed pass per iteration) and released afterwards.  Pass
    ``cache=False`` if the rows are read from a persisted frame.
    """
    pipeline = classifier_pipeline(features, scaler, label_col, weight_col=weight_col, **params)
    already = not cache or df.storageLevel.useMemory or df.storageLevel.useDisk
    cached = df if already else df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The label check is the pass that fills the cache.
        _, rows = _checked_labels(cached, label_col)
        return pipeline.fit(joined_partitions(cached, rows))
    finally:
        if not already:
            cached.unpersist()


def lr_stage(model: PipelineModel) -> LogisticRegressionModel:
    return model.stages[-1]


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score rows: keep columns, probability as array<double> and prediction.

    Unlabelled rows are accepted; key columns pass through.
    """
    out = model.transform(df)
    return out.select(
        *keep,
        vector_to_array("rawPrediction").alias("raw_prediction"),
        vector_to_array("probability").alias("probability"),
        F.col("prediction"),
    )


_COEF_SCHEMA = T.StructType(
    [
        T.StructField("class_label", T.IntegerType(), False),
        T.StructField("intercept", T.DoubleType(), False),
        T.StructField("coefficients", T.ArrayType(T.DoubleType(), False), False),
    ]
)


def coefficient_rows(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The fitted coefficient matrix as rows (class_label, intercept, coefficients).

    The matrix is the model itself (classes x features), already on the
    driver after the fit.
    """
    lr = lr_stage(model)
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = [
        (k, float(intercepts[k]), [float(v) for v in matrix[k]]) for k in range(matrix.shape[0])
    ]
    return spark.createDataFrame(rows, _COEF_SCHEMA)


def training_metrics(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Accuracy and weighted F1 over the training rows, from the fit summary.

    A reloaded model has no summary; this needs the model returned by a fit.
    """
    lr = lr_stage(model)
    if not lr.hasSummary:
        raise ValueError("the model has no training summary (was it reloaded?)")
    s = lr.summary
    return spark.createDataFrame(
        [(float(s.accuracy), float(s.weightedFMeasure()))], "accuracy double, weighted_f1 double"
    )
