"""How much of a difference between models is chance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.columns import FEATURES, MAX_QUALITY
from cellar.functions.vectors import feature_array
from cellar.operators.linear_scoring import current_matrices, score_with_models
from cellar.operators.prepare import usable_samples
from cellar.plans.models import champion_model_selection
from cellar.sources.tables import read_table

RESAMPLES = 4000
BOUNDS = (0.025, 0.975)

_COLUMNS = (
    "model_id long, metric string, version int, rows long, value double, low double, high double, "
    "lead double, lead_low double, lead_high double"
)


def _metrics(counts: np.ndarray, label: np.ndarray, prediction: np.ndarray) -> dict[str, np.ndarray]:
    """Accuracy and weighted F1 of every row of ``counts``, which says how often
    each pair of label and prediction occurs."""
    classes = np.arange(max(MAX_QUALITY, label.max(), prediction.max()) + 1)
    rows = counts.sum(axis=1)
    hits = counts * (label == prediction)
    support, predicted, right = counts @ (label[:, None] == classes), counts @ (prediction[:, None] == classes), hits @ (label[:, None] == classes)
    f1 = np.divide(2.0 * right, support + predicted, out=np.zeros(support.shape), where=support > 0)
    return {"accuracy": hits.sum(axis=1) / rows, "weighted_f1": (support * f1).sum(axis=1) / rows}


def resampled_intervals(outcomes: pd.DataFrame) -> pd.DataFrame:
    """Intervals of one model from ``outcomes``: how many rows (``n``) have each
    combination of ``label``, ``prediction`` and the champion's ``reference``.

    Drawing N rows with replacement draws each combination in proportion to its
    rows, so resampling needs these counts only, however large N is.  The same
    counts give the same intervals.
    """
    outcomes = outcomes.sort_values(["label", "prediction", "reference"])
    label, own, reference = (outcomes[c].to_numpy().astype(np.int64) for c in ("label", "prediction", "reference"))
    counts = outcomes["n"].to_numpy()
    total = int(counts.sum())
    drawn = np.random.default_rng(0).multinomial(total, counts / total, size=RESAMPLES)
    counts = np.vstack([counts, drawn])  # the rows themselves come first
    mine, champion = _metrics(counts, label, own), _metrics(counts, label, reference)
    result = []
    for metric, values in mine.items():
        lead = values - champion[metric]
        row = [outcomes["model_id"].iloc[0], metric, outcomes["version"].iloc[0], total]
        for series in (values, lead):
            row += [series[0], *np.quantile(series[1:], BOUNDS)]
        result.append(row)
    return pd.DataFrame(result, columns=[c.split()[0] for c in _COLUMNS.split(", ")])


def metric_confidence_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and weighted F1 of the current models on the usable test samples,
    and their lead over the champion, each with its 95% interval over resamples of
    the test samples.

    A lead whose interval holds 0 may be chance.  The champion is that of the
    validation samples.  The test samples are scored and counted in one pass.
    """
    champion = champion_model_selection(spark, tables).filter("champion").first()
    if champion is None:
        return spark.createDataFrame([], _COLUMNS)
    rows = usable_samples(read_table(spark, tables, "wine_samples"), splits=["test"])
    rows = rows.select("label", feature_array(FEATURES).alias("features"))
    models = current_matrices(read_table(spark, tables, "model_weights")).select("model_id", "version", "intercepts", "coefficients")
    reference = models.where(F.col("model_id") == champion["model_id"]).drop("model_id", "version")
    rows = score_with_models(rows, reference).select("label", "features", F.col("prediction").alias("reference"))
    scored = score_with_models(rows, models)
    outcomes = scored.groupBy("model_id", "version", "label", "prediction", "reference").agg(F.count("*").alias("n"))
    # At most one row for each combination of three classes reaches a task.
    return outcomes.groupBy("model_id").applyInPandas(resampled_intervals, _COLUMNS)
