"""Classification metrics from one set of confusion counts.

Accuracy, weighted F1 and per-class precision and recall are all derived
from ``count(*) group by (groups, label, prediction)``.  The scored rows are
aggregated once (partially on the map side); everything after that works on
the small confusion table.

Weighted F1 = sum over true classes c of (n_c / N) * 2 tp_c / (n_c + p_c),
where n_c counts rows labelled c, p_c rows predicted c and tp_c both.  A
class that is never predicted contributes 0; a class that is only predicted
has weight 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(
    scored: DataFrame,
    by: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
    count_col: str = "n",
) -> DataFrame:
    """Rows per (by..., label, prediction)."""
    return scored.groupBy(*by, label_col, prediction_col).agg(F.count(F.lit(1)).alias(count_col))


def class_counts(
    cm: DataFrame,
    by: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Per (by..., class): support, predicted and tp, in one aggregation.

    Every confusion cell counts once for its true class (support, and tp
    when the prediction is right) and once for its predicted class.
    """
    label = F.col(label_col).cast("double")
    pred = F.col(prediction_col).cast("double")
    sides = F.array(
        F.struct(
            label.alias("c"),
            F.col("n").alias("support"),
            F.when(label == pred, F.col("n")).otherwise(F.lit(0)).cast("long").alias("tp"),
            F.lit(0).cast("long").alias("predicted"),
        ),
        F.struct(
            pred.alias("c"),
            F.lit(0).cast("long").alias("support"),
            F.lit(0).cast("long").alias("tp"),
            F.col("n").alias("predicted"),
        ),
    )
    exploded = cm.select(*by, F.explode(sides).alias("s")).select(*by, "s.*")
    return exploded.groupBy(*by, "c").agg(
        F.sum("support").alias("support"), F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted")
    )


def metrics_from_confusion(
    cm: DataFrame,
    by: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """rows, accuracy and weighted F1 per ``by`` group from confusion counts.

    Classes that are only predicted have support 0 and so weight 0.
    """
    per_class = class_counts(cm, by, label_col, prediction_col).filter(F.col("support") > 0)
    per_class_f1 = 2.0 * F.col("tp") / (F.col("support") + F.col("predicted"))
    return per_class.groupBy(*by).agg(
        F.sum("support").alias("rows"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("support") * per_class_f1) / F.sum("support")).alias("weighted_f1"),
    )


def classification_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """rows, accuracy and weighted F1 per ``by`` group of scored rows."""
    cm = confusion_counts(scored, by, label_col, prediction_col)
    return metrics_from_confusion(cm, by, label_col, prediction_col)


def per_class_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Support, predicted, tp, precision, recall and F1 per class.

    A class appears when it occurs as a label or as a prediction.
    """
    cm = confusion_counts(scored, by, label_col, prediction_col)
    per_class = class_counts(cm, by, label_col, prediction_col)
    return per_class.select(
        *by,
        F.col("c").cast("int").alias("class_label"),
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.col("tp").cast("bigint").alias("tp"),
        F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")).alias("recall"),
        (2.0 * F.col("tp") / (F.col("support") + F.col("predicted"))).alias("f1"),
    )


def constant_prediction_metrics(
    labelled: DataFrame,
    predicted_label,
    by: Sequence[str] = (),
    label_col: str = "label",
) -> DataFrame:
    """Metrics of the model that predicts one fixed class for every row."""
    scored = labelled.select(*by, label_col, F.lit(predicted_label).cast("double").alias("prediction"))
    return classification_metrics(scored, by, label_col, "prediction")


def accuracy(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row: the share of rows whose prediction equals the label."""
    return classification_metrics(scored, [], label_col, prediction_col).select("accuracy")


def weighted_f1(scored: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row: F1 per true class averaged by class support."""
    return classification_metrics(scored, [], label_col, prediction_col).select("weighted_f1")
