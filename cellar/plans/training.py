"""Training jobs: fit, validate, save, reload and publish the classifier.

Fits use ``pyspark.ml`` logistic regression (see
:mod:`cellar.operators.classifier`): the optimiser makes one distributed
pass over the cached training rows per iteration and only gradients and
coefficients travel to the driver.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.columns import FEATURES
from cellar.functions.vectors import feature_array
from cellar.operators.classifier import (
    classifier_pipeline,
    coefficient_rows,
    fit_classifier,
    lr_stage,
    predict,
)
from cellar.operators.joins import one_row_broadcast
from cellar.operators.metrics import classification_metrics
from cellar.operators.persist import cached, checkpointed, report
from cellar.operators.prepare import current_samples, usable_condition, usable_samples
from cellar.operators.weights import attach_class_weights, class_frequencies
from cellar.session import tables_key, work_path
from cellar.sources.model_store import model_load, model_save
from cellar.sources.tables import path_exists, read_table


def default_model_path(spark: SparkSession, tables: str) -> str:
    """Shared folder of the model trained on the tables in ``tables``."""
    return work_path(spark, "models", tables_key(tables), "quality_classifier")


def _split_rows(spark: SparkSession, tables: str, splits, explicit_schema: bool = False) -> DataFrame:
    samples = read_table(spark, tables, "wine_samples", explicit_schema=explicit_schema)
    return usable_samples(samples, splits=splits)


def _metrics(model, rows: DataFrame, split: str) -> DataFrame:
    scored = model.transform(rows).select(F.lit(split).alias("split"), "label", "prediction")
    return classification_metrics(scored, ["split"])


def train_and_validate(
    spark: SparkSession, tables: str, model_path: str | None = None, rejected_out: str | None = None
) -> DataFrame:
    """Fit on the train split, report train and validation accuracy and
    weighted F1, and save the model (replacing an earlier one) whatever its
    scores.

    Both splits are read with an explicit schema.  Current rows with a
    missing or invalid label or feature are set aside in a side table.
    """
    samples = read_table(spark, tables, "wine_samples", explicit_schema=True)
    wanted = samples.filter(F.col("split").isin("train", "validation"))
    current = current_samples(wanted, ["split", "quality", *FEATURES], per_split=True)
    rejected_out = rejected_out or work_path(spark, "rejected_training_rows", tables_key(tables))
    with cached(current) as rows:
        rows.filter(~usable_condition()).write.mode("overwrite").parquet(rejected_out)
        usable = rows.filter(usable_condition()).select(
            "sample_id", "split", F.col("quality").alias("label"), *FEATURES
        )
        train = usable.filter(F.col("split") == "train")
        validation = usable.filter(F.col("split") == "validation")
        model = fit_classifier(train, cache=False)
        model_save(model, model_path or default_model_path(spark, tables))
        metrics = _metrics(model, train, "train").unionByName(_metrics(model, validation, "validation"))
        return report(spark, metrics, work_path(spark, "reports", tables_key(tables), "train_and_validate"))


def score_saved_model_report(
    spark: SparkSession, tables: str, model_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load a saved classifier and score the usable test split.

    Returns (scored, metrics): per-sample label, prediction and class
    probabilities, and accuracy and weighted F1 over those rows.  When no
    model exists yet at the default location one is trained first.
    """
    path = model_path or default_model_path(spark, tables)
    if model_path is None and not path_exists(spark, path):
        train_and_validate(spark, tables, path)
    model = model_load(path)
    test = _split_rows(spark, tables, ["test"])
    scored = predict(model, test, keep=["sample_id", "label"]).select(
        "sample_id", "label", "prediction", "probability"
    )
    metrics = classification_metrics(scored, [])
    return scored, metrics


def score_saved_model(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Per-sample predictions of a saved classifier on the test split.  Their
    accuracy and weighted F1 go to the report table ``score_saved_model``."""
    scored, metrics = score_saved_model_report(spark, tables, model_path)
    report(spark, metrics, work_path(spark, "reports", tables_key(tables), "score_saved_model"))
    return scored


def save_and_reload_model(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Fit, save (twice, overwriting), reload in a new session and score the
    validation split with both models; predictions must agree."""


    def rows(session: SparkSession, split: str) -> DataFrame:
        # One row per sample over all splits, then the split of that row.
        return usable_samples(read_table(session, tables, "wine_samples")).filter(F.col("split") == split)

    validation = rows(spark, "validation")
    model = fit_classifier(rows(spark, "train"))
    path = model_path or work_path(spark, "models", tables_key(tables), "reloaded_classifier")
    model_save(model, path)
    model_save(model, path)
    saved = predict(model, validation, keep=["sample_id", "label"]).select(
        "sample_id", "label", F.col("prediction").alias("prediction_saved")
    )
    # The reloaded model scores in a separate session that shares nothing
    # with the one that fitted it; its predictions come back through a table.
    fresh = spark.newSession()
    loaded = model_load(path, fresh)
    check = work_path(spark, "reports", tables_key(tables), "reloaded_predictions")
    predict(loaded, rows(fresh, "validation"), keep=["sample_id"]).select(
        "sample_id", F.col("prediction").alias("prediction_loaded")
    ).write.mode("overwrite").parquet(check)
    return saved.join(spark.read.parquet(check), "sample_id")


def training_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and weighted F1 over the training rows, as reported by the
    fit itself (the optimiser's training summary)."""
    from cellar.operators.classifier import training_metrics

    train = _split_rows(spark, tables, ["train"]).persist()
    try:
        model = classifier_pipeline().fit(train)
        return training_metrics(spark, model)
    finally:
        train.unpersist()


def fit_softmax_classifier(spark: SparkSession, tables: str, reg_param: float = 1e-6) -> DataFrame:
    """Coefficient matrix and intercepts of the classifier fitted on the
    usable train split (classes 0..largest label)."""
    model = fit_classifier(_split_rows(spark, tables, ["train"]), regParam=reg_param)
    return coefficient_rows(spark, model)


def fit_classifier_no_intercept(spark: SparkSession, tables: str) -> DataFrame:
    """The same fit with every intercept fixed at zero."""
    model = fit_classifier(_split_rows(spark, tables, ["train"]), fitIntercept=False)
    return coefficient_rows(spark, model)


def weighted_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Usable current samples of every split with their class weight."""
    usable = usable_samples(read_table(spark, tables, "wine_samples"))
    # A row per label, computed once.
    shares = checkpointed(class_frequencies(usable.filter(F.col("split") == "train")))
    return attach_class_weights(usable, shares)


def attach_class_weights_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable sample with the training share of its label as weight
    (1.0 for labels unseen in training)."""
    return weighted_rows(spark, tables).select("sample_id", "split", "label", "weight")


def class_frequencies_job(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows per label and each label's share of them."""
    train = _split_rows(spark, tables, ["train"])
    return class_frequencies(train)


def fit_weighted_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Fit with each training row weighted by its label's share; report rows,
    total weight and (unweighted) accuracy and weighted F1 per split."""
    with cached(weighted_rows(spark, tables)) as rows:
        train = rows.filter(F.col("split") == "train")
        validation = rows.filter(F.col("split") == "validation")
        model = fit_classifier(train, weight_col="weight", cache=False)
        out = []
        for name, part in (("train", train), ("validation", validation)):
            m = _metrics(model, part, name)
            w = part.agg(F.sum("weight").alias("weight_sum")).withColumn("split", F.lit(name))
            out.append(m.join(w, "split"))
        table = out[0].unionByName(out[1]).select("split", "rows", "weight_sum", "accuracy", "weighted_f1")
        return report(spark, table, work_path(spark, "reports", tables_key(tables), "fit_weighted_classifier"))


def fit_scaled_classifier(spark: SparkSession, tables: str, models_dir: str | None = None) -> DataFrame:
    """Fit the classifier behind each scaler (none, standard, max-abs,
    min-max) as one saved pipeline and compare train and validation scores.

    Each pipeline is saved and reloaded; the reloaded model must reproduce
    the validation predictions of the fitted one.
    """
    usable = usable_samples(read_table(spark, tables, "wine_samples"))
    models_dir = models_dir or work_path(spark, "models", tables_key(tables), "scaled")
    with cached(usable) as rows:
        train = rows.filter(F.col("split") == "train")
        validation = rows.filter(F.col("split") == "validation")
        results = []
        for scaler in ("none", "standard", "maxabs", "minmax"):
            model = fit_classifier(train, scaler=scaler, cache=False)
            path = f"{models_dir}/{scaler}"
            model_save(model, path)
            loaded = model_load(path)
            a = model.transform(validation).select("sample_id", F.col("prediction").alias("a"))
            b = loaded.transform(validation).select("sample_id", F.col("prediction").alias("b"))
            differing = a.join(b, "sample_id").filter(F.col("a") != F.col("b")).limit(1).count()
            if differing:
                raise RuntimeError(f"reloaded {scaler} model predicts differently")
            for name, part in (("train", train), ("validation", validation)):
                results.append(_metrics(model, part, name).withColumn("scaler", F.lit(scaler)))
        out = results[0]
        for r in results[1:]:
            out = out.unionByName(r)
        out = out.select("scaler", "split", "rows", "accuracy", "weighted_f1")
        return report(spark, out, work_path(spark, "reports", tables_key(tables), "fit_scaled_classifier"))


REG_GRID = [1e-6, 1e-4, 1e-2, 1e-1]


def tune_regularization(spark: SparkSession, tables: str, grid=tuple(REG_GRID)) -> DataFrame:
    """Validation accuracy and weighted F1 for each L2 penalty of ``grid``;
    ``chosen`` marks the best weighted F1 (ties to the smaller penalty)."""
    rows = _split_rows(spark, tables, ["train", "validation"])
    with cached(rows) as both:
        train = both.filter(F.col("split") == "train")
        validation = both.filter(F.col("split") == "validation")
        parts = []
        for reg in grid:
            model = fit_classifier(train, regParam=reg, cache=False)
            m = _metrics(model, validation, "validation").select(
                F.lit(float(reg)).alias("reg_param"),
                F.col("accuracy").alias("validation_accuracy"),
                F.col("weighted_f1").alias("validation_weighted_f1"),
            )
            parts.append(m)
        table = parts[0]
        for p in parts[1:]:
            table = table.unionByName(p)
        # One row per grid value: ordering them is a single small task.
        w = Window.orderBy(F.desc("validation_weighted_f1"), F.asc("reg_param"))
        ranked = table.withColumn("chosen", F.row_number().over(w) == 1)
        return report(spark, ranked, work_path(spark, "reports", tables_key(tables), "tune_regularization"))


def fit_classifier_on_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Train and evaluate the same classifier on a generic vector table.

    Rows need a non-negative label and a complete embedding of the most
    common length.  Split by vec_id mod 10: 0-7 train, 8 validation, 9 test.
    """
    emb = read_table(spark, tables, "embeddings")
    lengths = emb.filter(F.col("embedding").isNotNull()).groupBy(F.size("embedding").alias("len")).agg(
        F.count(F.lit(1)).alias("n")
    )
    common = lengths.agg(F.min_by("len", F.struct(-F.col("n"), F.col("len"))).alias("common"))
    ok = (
        F.col("label").isNotNull()
        & (F.col("label") >= 0)
        & F.col("embedding").isNotNull()
        & (F.size("embedding") == F.col("common"))
        & ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v))
    )
    bucket = F.pmod(F.col("vec_id"), F.lit(10))
    split = F.when(bucket <= 7, "train").when(bucket == 8, "validation").otherwise("test")
    rows = (
        emb.crossJoin(one_row_broadcast(common))
        .filter(ok)
        .select(
            split.alias("split"),
            "label",
            array_to_vector(F.transform("embedding", lambda v: v.cast("double"))).alias("features"),
        )
    )
    train = rows.filter(F.col("split") == "train")
    model = fit_classifier(train, features=None)
    scored = model.transform(rows).select("split", "label", "prediction")
    return classification_metrics(scored, ["split"])


def _published_rows(coefficients: DataFrame, model_id, version, published_at) -> DataFrame:
    return coefficients.select(
        F.lit(model_id).cast("bigint").alias("model_id"),
        F.lit(version).cast("int").alias("version"),
        "class_label",
        "intercept",
        "coefficients",
        F.lit(published_at).cast("timestamp").alias("published_at"),
    )


def published_weights(spark: SparkSession, tables: str, path: str) -> DataFrame:
    """All published weights: those in ``path``, started from ``model_weights``,
    and what was added to ``model_weights`` since.  Versions can occur twice.

    Later versions are only ever appended, so a stop while publishing loses
    nothing.  Without its success mark the first copy was not finished and is
    made again.
    """
    given = read_table(spark, tables, "model_weights")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        given.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).unionByName(given)


def export_fitted_coefficients(
    spark: SparkSession,
    tables: str,
    model_id: int | None = None,
    published_at=None,
    weights_out: str | None = None,
) -> DataFrame:
    """Fit the classifier and publish it in the model-weights layout.

    ``version`` is one more than the model's largest published version (1
    for a new model).  Without ``model_id`` the next free id is used; without
    ``published_at`` the latest ingest time of the training rows.  The new
    rows are appended to the published table in ``weights_out``, which starts
    as a copy of ``model_weights``, and returned.
    """
    weights_out = weights_out or work_path(spark, "published_weights", tables_key(tables), "exported")
    weights = published_weights(spark, tables, weights_out)
    samples = read_table(spark, tables, "wine_samples")
    train = usable_samples(samples, extra=["ingested_at"], splits=["train"])
    model = fit_classifier(train.drop("ingested_at"))
    facts = weights.agg(F.max("model_id").alias("top_model")).first()
    if model_id is None:
        model_id = (facts["top_model"] or 0) + 1
    top = weights.filter(F.col("model_id") == model_id).agg(F.max("version").alias("v")).first()["v"]
    version = (top or 0) + 1
    if published_at is None:
        published_at = train.agg(F.max("ingested_at").alias("t")).first()["t"]
    rows = _published_rows(coefficient_rows(spark, model), model_id, version, published_at)
    rows.write.mode("append").parquet(weights_out)
    return rows


def retrain_on_new_data(
    spark: SparkSession, tables: str, model_id: int | None = None, weights_out: str | None = None
) -> DataFrame:
    """Retrain and republish the classifier when new labelled data has landed.

    Training rows are the usable train-split samples with their labels after
    panel revisions (withdrawn labels left out), plus every accepted record
    of the raw uploads that carries a panel score.  When any of these inputs
    is newer than the model's latest published version, the classifier is
    refitted and published as the next version (one row per class, with
    validation accuracy and weighted F1 alongside) and appended to the
    published weights in ``weights_out``; otherwise nothing is returned.
    The published weights written by the previous call are the current
    state, so calling again without new data publishes nothing.  The target
    model defaults to the current champion.
    """
    from cellar.plans.models import champion_model_selection

    weights_out = weights_out or work_path(spark, "published_weights", tables_key(tables), "retrained")
    weights = published_weights(spark, tables, weights_out)
    if model_id is None:
        model_id = champion_model_selection(spark, tables).filter("champion").first()["model_id"]
    last = weights.filter(F.col("model_id") == model_id).agg(
        F.max("version").alias("version"), F.max("published_at").alias("published_at")
    ).first()
    samples = read_table(spark, tables, "wine_samples")
    uploads = read_table(spark, tables, "sample_uploads")
    revisions = read_table(spark, tables, "label_revisions")
    newest = (
        samples.select(F.max("ingested_at").alias("t"))
        .unionByName(uploads.select(F.max("received_at").alias("t")))
        .unionByName(revisions.select(F.max("revised_at").alias("t")))
        .agg(F.max("t").alias("t"))
        .first()["t"]
    )
    if last["published_at"] is not None and newest <= last["published_at"]:
        return spark.createDataFrame([], _RETRAIN_SCHEMA)
    # The fit and the validation read the same rows, found once.
    with cached(retraining_rows(spark, tables)) as rows:
        model = fit_classifier(rows.filter(F.col("split") == "train"), cache=False)
        metrics = checkpointed(
            _metrics(model, rows.filter(F.col("split") == "validation"), "validation").select(
                F.col("rows").alias("validation_rows"),
                F.col("accuracy").alias("validation_accuracy"),
                F.col("weighted_f1").alias("validation_weighted_f1"),
            )
        )
    version = (last["version"] or 0) + 1
    published = _published_rows(coefficient_rows(spark, model), model_id, version, newest)
    published.write.mode("append").parquet(weights_out)
    return published.crossJoin(one_row_broadcast(metrics))


def retraining_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows a retraining fits and validates on: usable train and validation
    samples with their labels after panel revisions (withdrawn labels left
    out), plus every accepted upload record with a panel score, as training
    rows.  Columns: split, label and the 11 features."""
    from cellar.plans.revisions import revised_labels
    from cellar.plans.uploads import accepted_records

    samples = read_table(spark, tables, "wine_samples")
    labels, _ = revised_labels(spark, tables)
    usable = usable_samples(samples, splits=["train", "validation"])
    relabelled = (
        usable.join(labels.select("sample_id", F.col("quality").alias("revised")), "sample_id")
        .select("split", F.col("revised").alias("label"), *FEATURES)
        .filter(F.col("label").between(0, 10))
    )
    uploaded = (
        accepted_records(spark, tables)
        .filter(F.col("quality").between(0, 10))
        .select(F.lit("train").alias("split"), F.col("quality").alias("label"), *FEATURES)
    )
    return relabelled.unionByName(uploaded)


def retrain_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compare a retrained candidate with the current champion before
    publishing it.

    The candidate is fitted on the retraining rows; both models then score
    the same validation rows (revised labels) with the same coefficient
    scorer.  One row per model ('champion', 'candidate'): model_id, version
    (the candidate's is the next one), rows, accuracy, weighted F1, and
    ``publish``, true on both rows when the candidate's weighted F1 is
    higher.
    """
    from cellar.operators.linear_scoring import class_count, score_with_models, version_matrices
    from cellar.plans.models import champion_model_selection

    champion = champion_model_selection(spark, tables).filter("champion").first()
    weights = read_table(spark, tables, "model_weights")
    top = weights.filter(F.col("model_id") == champion["model_id"]).agg(F.max("version")).first()[0]
    rows = retraining_rows(spark, tables)
    with cached(rows) as both:
        validation = both.filter(F.col("split") == "validation").select(
            "label", feature_array(FEATURES).alias("features")
        )
        model = fit_classifier(both.filter(F.col("split") == "train").drop("split"), cache=False)
        candidate = _published_rows(coefficient_rows(spark, model), champion["model_id"], top + 1, None)
        n_classes = max(len(lr_stage(model).interceptVector), class_count(weights))
        matrices = version_matrices(
            weights.filter((F.col("model_id") == champion["model_id"]) & (F.col("version") == champion["version"]))
            .unionByName(candidate.withColumn("published_at", F.current_timestamp())),
            n_classes=n_classes,
        ).select("model_id", "version", "intercepts", "coefficients")
        scored = score_with_models(validation, matrices, n_classes=n_classes)
        metrics = classification_metrics(scored, ["model_id", "version"])
        is_candidate = F.col("version") == top + 1
        decision = metrics.agg(
            (
                F.max(F.when(is_candidate, F.col("weighted_f1")))
                > F.max(F.when(~is_candidate, F.col("weighted_f1")))
            ).alias("_publish")
        )
        out = metrics.crossJoin(one_row_broadcast(decision)).select(
            F.when(F.col("version") == top + 1, "candidate").otherwise("champion").alias("model"),
            "model_id",
            "version",
            "rows",
            "accuracy",
            "weighted_f1",
            F.coalesce(F.col("_publish"), F.lit(False)).alias("publish"),
        )
        return report(spark, out, work_path(spark, "reports", tables_key(tables), "retrain_report"))


_RETRAIN_SCHEMA = (
    "model_id bigint, version int, class_label int, intercept double, coefficients array<double>, "
    "published_at timestamp, validation_rows bigint, validation_accuracy double, validation_weighted_f1 double"
)
