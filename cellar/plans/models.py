"""Jobs over published classifiers (``model_weights``) and their evaluation.

A published model is one row per class of a version, holding the intercept
and the 11 coefficients in original feature units.  Scoring needs no fitted
Spark object: margins, softmax and argmax are column arithmetic.  Every
evaluation derives accuracy and weighted F1 from one set of confusion counts
(see :mod:`cellar.operators.metrics`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.columns import FEATURES, MODEL_CLASSES
from cellar.functions.numeric import finite, month_utc
from cellar.functions.vectors import feature_array, log_sum_exp
from cellar.operators.linear_scoring import (
    class_count,
    current_matrices,
    log_loss_column,
    resolve_weight_rows,
    score_with_models,
    version_matrices,
)
from cellar.operators.joins import bounded_broadcast, one_row_broadcast
from cellar.operators.metrics import (
    classification_metrics,
    confusion_counts,
    per_class_metrics,
)
from cellar.operators.persist import checkpointed
from cellar.operators.prepare import usable_samples
from cellar.sources.tables import read_table

N_FEATURES = len(FEATURES)


def _weights(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "model_weights")


def latest_model_weights(spark: SparkSession, tables: str) -> DataFrame:
    """The highest version of every model, one row per class, copies once."""
    rows = resolve_weight_rows(_weights(spark, tables))
    top = rows.groupBy("model_id").agg(F.max("version").alias("_top"))
    latest = rows.join(bounded_broadcast(top), "model_id").filter(F.col("version") == F.col("_top"))
    return latest.select(
        "model_id", "class_label", "version", "intercept", "coefficients", "published_at"
    )


def validate_model_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Per published version: rows, classes, copies, conflicting classes,
    malformed coefficient vectors and an overall ``valid`` flag.

    A version is valid when its classes cover 0..max(class_label), no class
    has two differing rows and every row holds 11 finite coefficients and a
    finite intercept.
    """
    w = _weights(spark, tables)
    coef = F.col("coefficients")
    bad_vector = (
        coef.isNull()
        | (F.size(coef) != N_FEATURES)
        | F.exists(coef, lambda v: ~finite(v))
        | ~finite("intercept")
    )
    per_class = w.groupBy("model_id", "version", "class_label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("intercept", "coefficients", "published_at")).alias("variants"),
        F.sum(F.when(bad_vector, 1).otherwise(0)).alias("bad"),
    )
    out = per_class.groupBy("model_id", "version").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("classes"),
        (F.sum("rows") - F.sum("variants")).cast("bigint").alias("copies"),
        F.sum(F.when(F.col("variants") >= 2, 1).otherwise(0)).cast("bigint").alias("conflicts"),
        F.sum("bad").cast("bigint").alias("bad_vectors"),
        F.max("class_label").alias("_top"),
        F.min("class_label").alias("_low"),
    )
    valid = (
        (F.col("_low") == 0)
        & (F.col("classes") == F.col("_top") + 1)
        & (F.col("conflicts") == 0)
        & (F.col("bad_vectors") == 0)
    )
    return out.select(
        "model_id", "version", "rows", "classes", "copies", "conflicts", "bad_vectors", valid.alias("valid")
    )


def scored_samples(
    spark: SparkSession,
    tables: str,
    split: str = "test",
    extra: Sequence[str] = (),
    all_versions: bool = False,
) -> DataFrame:
    """Usable current samples of one split scored by every model.

    With ``all_versions`` every published version scores the rows, else only
    the highest version of each model.  Columns: sample_id, model_id,
    version, label, raw_prediction, probability, prediction, ``extra``.
    """
    samples = usable_samples(read_table(spark, tables, "wine_samples"), extra=extra, splits=[split])
    rows = samples.select("sample_id", "label", feature_array(FEATURES).alias("features"), *extra)
    weights = _weights(spark, tables)
    models = version_matrices(weights) if all_versions else current_matrices(weights)
    scored = score_with_models(rows, models.select("model_id", "version", "intercepts", "coefficients"))
    return scored.select(
        "sample_id",
        "model_id",
        "version",
        "label",
        "raw_prediction",
        "probability",
        "prediction",
        *extra,
    )


def predict_with_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Usable test samples scored by the highest version of every model:
    margins, class probabilities and the predicted class."""
    return scored_samples(spark, tables)


def accuracy_and_f1_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and weighted F1 of every published version on test samples."""
    scored = scored_samples(spark, tables, all_versions=True)
    return classification_metrics(scored, ["model_id", "version"])


def confusion_matrix_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Test samples per (model, true label, predicted class), current versions."""
    return confusion_counts(scored_samples(spark, tables), ["model_id"])


def per_class_precision_recall(spark: SparkSession, tables: str) -> DataFrame:
    """Precision, recall and F1 per class for the current version of each model."""
    return per_class_metrics(scored_samples(spark, tables), ["model_id"])


def metrics_by_winery(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and weighted F1 per model and winery (unknown wineries left out)."""
    scored = scored_samples(spark, tables, extra=["winery_id"]).filter(F.col("winery_id").isNotNull())
    return classification_metrics(scored, ["model_id", "winery_id"])


def normalised_wine_type(c: str = "wine_type"):
    """'red' or 'white' regardless of case and surrounding spaces, else 'unknown'."""
    t = F.lower(F.trim(F.col(c)))
    return F.when(t.isin("red", "white"), t).otherwise(F.lit("unknown"))


def metrics_by_wine_type(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and weighted F1 per model for red, white and unknown wines."""
    scored = scored_samples(spark, tables, extra=["wine_type"]).withColumn(
        "wine_type", normalised_wine_type()
    )
    return classification_metrics(scored, ["model_id", "wine_type"])


def metrics_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and weighted F1 per model and UTC month of measurement."""
    scored = scored_samples(spark, tables, extra=["measured_at"]).withColumn(
        "month", month_utc("measured_at")
    )
    return classification_metrics(scored, ["model_id", "month"])


def log_loss_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Mean -ln p(true label) per current model, over test rows whose label
    is a class of the model."""
    scored = scored_samples(spark, tables).filter(F.col("label") < MODEL_CLASSES)
    return scored.groupBy("model_id", "version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(log_loss_column("raw_prediction", "label")).alias("log_loss"),
    )


def majority_class_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and weighted F1, per split, of always predicting the most
    frequent training label (ties to the smaller label)."""
    usable = usable_samples(read_table(spark, tables, "wine_samples"))
    counts = usable.filter(F.col("split") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    majority = counts.agg(
        F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("majority_label")
    )
    rows = usable.select("split", "label").crossJoin(one_row_broadcast(majority))
    scored = rows.withColumn("prediction", F.col("majority_label").cast("double"))
    metrics = classification_metrics(scored, ["split", "majority_label"])
    return metrics.select("split", "majority_label", "rows", "accuracy", "weighted_f1")


def champion_model_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the current version of every model on validation samples.

    Order: weighted F1 descending, accuracy descending, model_id ascending;
    rank 1 is the champion.
    """
    scored = scored_samples(spark, tables, split="validation")
    metrics = classification_metrics(scored, ["model_id", "version"])
    # One row per model: ranking them is a single small task.
    w = Window.orderBy(F.desc("weighted_f1"), F.desc("accuracy"), F.asc("model_id"))
    ranked = metrics.withColumn("rank", F.row_number().over(w))
    return ranked.select(
        "model_id", "version", "rows", "accuracy", "weighted_f1", "rank", (F.col("rank") == 1).alias("champion")
    )


def calibration_bins(spark: SparkSession, tables: str, bins: int = 10) -> DataFrame:
    """Mean confidence against observed accuracy in ``bins`` confidence bins."""
    scored = scored_samples(spark, tables)
    confidence = F.array_max("probability")
    binned = scored.select(
        "model_id",
        confidence.alias("confidence"),
        F.least(F.floor(confidence * bins), F.lit(bins - 1)).cast("int").alias("bin"),
        (F.col("prediction") == F.col("label").cast("double")).alias("hit"),
    )
    return binned.groupBy("model_id", "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg(F.col("hit").cast("double")).alias("accuracy"),
    ).withColumn("gap", F.col("mean_confidence") - F.col("accuracy"))


def calibration_by_wine_type(spark: SparkSession, tables: str, bins: int = 10) -> DataFrame:
    """Calibration bins per current model and normalised wine type.

    The same bins as :func:`calibration_bins`, split by red, white and
    unknown wines, to see whether a model's confidence means the same for
    both kinds of wine.
    """
    scored = scored_samples(spark, tables, extra=["wine_type"]).withColumn("wine_type", normalised_wine_type())
    confidence = F.array_max("probability")
    binned = scored.select(
        "model_id",
        "wine_type",
        confidence.alias("confidence"),
        F.least(F.floor(confidence * bins), F.lit(bins - 1)).cast("int").alias("bin"),
        (F.col("prediction") == F.col("label").cast("double")).alias("hit"),
    )
    return binned.groupBy("model_id", "wine_type", "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg(F.col("hit").cast("double")).alias("accuracy"),
    ).withColumn("gap", F.col("mean_confidence") - F.col("accuracy"))


REG_PARAM = 1e-6


def softmax_objective(spark: SparkSession, tables: str, reg_param: float = REG_PARAM) -> DataFrame:
    """The penalised training objective of each current model.

    objective = mean over training rows of (logsumexp(z) - z_label)
              + (reg_param / 2) * sum_kj (sigma_j * w_kj)^2,
    sigma_j being the sample deviation of feature j over the training rows.
    Training rows: usable train-split samples whose label is a model class.
    """
    weights = _weights(spark, tables)
    n_classes = class_count(weights)
    train = usable_samples(read_table(spark, tables, "wine_samples"), splits=["train"]).filter(F.col("label") < n_classes)
    rows = train.select("label", feature_array(FEATURES).alias("features"))
    models = current_matrices(weights, n_classes).select("model_id", "version", "intercepts", "coefficients")
    scored = score_with_models(rows, models, n_classes=n_classes)
    loss = scored.groupBy("model_id", "version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(log_sum_exp("raw_prediction", n_classes) - F.col("raw_prediction")[F.col("label")]).alias("mean_log_loss"),
    )
    sigma = train.agg(F.array(*[F.stddev_samp(F.col(f).cast("double")) for f in FEATURES]).alias("sigma"))
    terms = [
        F.pow(F.col("sigma")[j] * F.col("coefficients")[k][j], 2)
        for k in range(n_classes)
        for j in range(N_FEATURES)
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    penalty = models.crossJoin(one_row_broadcast(sigma)).select(
        F.col("model_id").alias("_m"), (F.lit(reg_param / 2.0) * total).alias("penalty")
    )
    joined = loss.join(bounded_broadcast(penalty), loss["model_id"] == penalty["_m"])
    return joined.select(
        "model_id",
        "version",
        "rows",
        "mean_log_loss",
        "penalty",
        (F.col("mean_log_loss") + F.col("penalty")).alias("objective"),
    )


SHUFFLE_GROUP = 10_000  # rows that exchange values with each other


def shuffled_partner(rows: DataFrame, key: str, features_col: str, partner_col: str) -> DataFrame:
    """Add to every row the features of another row, each row's used exactly
    once.

    Rows are dealt at random into groups of about ``SHUFFLE_GROUP`` and each
    takes the features of the next one in its group's random order, the last
    those of the first.  So no task has to order all rows.  The randomness is a
    hash of the unique ``key``: a recomputed task deals the same way again.
    """
    groups = rows.count() // SHUFFLE_GROUP + 1
    dealt = rows.withColumn("_group", F.pmod(F.xxhash64(F.lit("group"), key), F.lit(groups)))
    order = Window.partitionBy("_group").orderBy(F.xxhash64(F.lit("place"), key), key)
    following = F.coalesce(F.lead(features_col).over(order), F.first(features_col).over(order))
    return dealt.withColumn(partner_col, following).drop("_group")


def permutation_importance(spark: SparkSession, tables: str) -> DataFrame:
    """The accuracy each current model loses on the usable test samples when
    one measurement is shuffled among them: per model and feature, the accuracy
    on the true values, on the shuffled ones, and their difference."""
    samples = usable_samples(read_table(spark, tables, "wine_samples"), splits=["test"])
    rows = checkpointed(samples.select("sample_id", "label", feature_array(FEATURES).alias("x")))
    rows = shuffled_partner(rows, "sample_id", "x", "other")

    def variant(name: str | None, shuffled: int | None):
        values = [F.col("other" if j == shuffled else "x")[j] for j in range(N_FEATURES)]
        return F.struct(F.lit(name).cast("string").alias("feature"), F.array(*values).alias("features"))

    variants = F.array(variant(None, None), *[variant(f, j) for j, f in enumerate(FEATURES)])
    models = current_matrices(_weights(spark, tables)).select("model_id", "version", "intercepts", "coefficients")
    scored = score_with_models(rows.select("label", F.explode(variants).alias("v")).select("label", "v.*"), models)
    shares = scored.groupBy("model_id", "version", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label").cast("double")).cast("double")).alias("share"),
    )
    # Twelve rows per model: the unshuffled one gives the others their accuracy.
    true_share = F.max(F.when(F.col("feature").isNull(), F.col("share"))).over(Window.partitionBy("model_id", "version"))
    return shares.withColumn("accuracy", true_share).filter(F.col("feature").isNotNull()).select(
        "model_id",
        "feature",
        "version",
        "rows",
        "accuracy",
        F.col("share").alias("shuffled_accuracy"),
        (F.col("accuracy") - F.col("share")).alias("importance"),
    )
