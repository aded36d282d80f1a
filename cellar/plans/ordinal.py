"""The quality classifier that knows that scores are ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.columns import FEATURES
from cellar.functions.vectors import feature_array
from cellar.operators.metrics import classification_metrics
from cellar.operators.ordinal import fit_ordinal, score_ordinal
from cellar.operators.persist import cached, report
from cellar.operators.prepare import usable_samples
from cellar.session import tables_key, work_path
from cellar.sources.tables import read_table


def fit_ordinal_classifier(spark: SparkSession, tables: str, model_out: str | None = None) -> DataFrame:
    """Fit a proportional-odds model on the train split and report, for train and
    validation, log loss, accuracy, weighted F1 and how far predictions are off.

    A prediction of 5 for a wine of 6 is nearly right, which the softmax classifier
    cannot express.  Labels that training lacks count as wrong predictions and are
    left out of the log loss.  The fitted weights and thresholds are written to
    ``model_out`` and replace earlier ones.
    """
    samples = usable_samples(read_table(spark, tables, "wine_samples"), splits=["train", "validation"])
    with cached(samples.select("split", "label", feature_array(FEATURES).alias("features"))) as rows:
        model = fit_ordinal(rows.where("split = 'train'"))
        fitted = [(FEATURES, model.weights, model.classes, model.thresholds)]
        schema = "features array<string>, weights array<double>, classes array<int>, thresholds array<double>"
        path = model_out or work_path(spark, "models", tables_key(tables), "ordinal_classifier")
        spark.createDataFrame(fitted, schema).write.mode("overwrite").parquet(path)
        scored = score_ordinal(rows, model)
        errors = scored.groupBy("split").agg(
            F.avg("loss").alias("log_loss"), F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mean_absolute_error")
        )
        out = classification_metrics(scored, ["split"]).join(errors, "split")
        out = out.select("split", "rows", "log_loss", "accuracy", "weighted_f1", "mean_absolute_error")
        return report(spark, out, work_path(spark, "reports", tables_key(tables), "fit_ordinal_classifier"))
