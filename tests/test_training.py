"""Training jobs: laws the fits must satisfy, and model round trips."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.columns import FEATURES
from cellar.plans import models as model_jobs
from cellar.plans import training
from cellar.operators.classifier import fit_classifier, joined_partitions, predict, training_metrics
from cellar.operators.prepare import usable_samples
from cellar.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_train_and_validate_beats_the_majority_class(spark, tables, scratch):
    path = f"{scratch}/model"
    metrics = {r["split"]: r for r in training.train_and_validate(spark, tables, path).collect()}
    baseline = {r["split"]: r for r in model_jobs.majority_class_baseline(spark, tables).collect()}
    for split in ("train", "validation"):
        assert 0 <= metrics[split]["accuracy"] <= 1
        assert metrics[split]["accuracy"] > baseline[split]["accuracy"]
        assert metrics[split]["weighted_f1"] > baseline[split]["weighted_f1"]
    scored, report = training.score_saved_model_report(spark, tables, path)
    rows = scored.collect()
    assert rows and all(abs(sum(r["probability"]) - 1) < 1e-9 for r in rows)
    assert all(r["probability"].index(max(r["probability"])) == int(r["prediction"]) for r in rows)
    again = {r["sample_id"]: r["prediction"] for r in training.score_saved_model(spark, tables, path).collect()}
    assert again == {r["sample_id"]: r["prediction"] for r in rows}
    assert 0 <= report.first()["accuracy"] <= 1


def test_save_twice_and_reload_gives_the_same_predictions(spark, tables, scratch):
    rows = training.save_and_reload_model(spark, tables, f"{scratch}/m").collect()
    assert rows and all(r["prediction_saved"] == r["prediction_loaded"] for r in rows)


def _objective(x, y, w, b, sigma, lam=1e-6):
    z = x @ w.T + b
    m = z.max(axis=1, keepdims=True)
    lse = (m + np.log(np.exp(z - m).sum(axis=1, keepdims=True)))[:, 0]
    return float(np.mean(lse - z[np.arange(len(y)), y]) + lam / 2 * np.sum((w * sigma) ** 2))


def test_fit_beats_the_best_intercept_only_model(spark, tables):
    coef = sorted(training.fit_softmax_classifier(spark, tables).collect(), key=lambda r: r["class_label"])
    train = usable_samples(read_table(spark, tables, "wine_samples"), splits=["train"]).toPandas()
    x = train[FEATURES].to_numpy(dtype=float)
    y = train["label"].to_numpy()
    k = len(coef)
    assert k == y.max() + 1
    w = np.array([r["coefficients"] for r in coef])
    b = np.array([r["intercept"] for r in coef])
    sigma = x.std(axis=0, ddof=1)
    counts = np.bincount(y, minlength=k)
    best_b = np.log(np.maximum(counts, 1e-300) / counts.sum())
    assert _objective(x, y, w, b, sigma) < _objective(x, y, np.zeros_like(w), best_b, sigma)
    accuracy = np.mean(np.argmax(x @ w.T + b, axis=1) == y)
    assert accuracy > counts.max() / counts.sum()


def test_training_metrics_equal_those_of_the_predictions(spark, tables):
    train = usable_samples(read_table(spark, tables, "wine_samples"), splits=["train"])
    model = fit_classifier(train)
    rows = predict(model, train, keep=["label"]).select("label", "prediction").toPandas()
    hit = rows["label"] == rows["prediction"]
    f1 = sum(
        2 * hit[own.index].sum() / (len(own) + (rows["prediction"] == label).sum()) * len(own) for label, own in rows.groupby("label")
    )
    found = training_metrics(spark, model).first()
    assert found["accuracy"] == pytest.approx(hit.mean())
    assert found["weighted_f1"] == pytest.approx(f1 / len(rows))
    assert training.training_summary(spark, tables).first() == found


def test_no_intercept_fit_has_zero_intercepts(spark, tables):
    rows = training.fit_classifier_no_intercept(spark, tables).collect()
    assert rows and all(r["intercept"] == 0.0 and len(r["coefficients"]) == 11 for r in rows)


def test_weighted_fit_weight_sum_law(spark, tables):
    out = {r["split"]: r for r in training.fit_weighted_classifier(spark, tables).collect()}
    usable = usable_samples(read_table(spark, tables, "wine_samples"))
    counts = [r["n"] for r in usable.filter("split = 'train'").groupBy("label").agg(F.count("*").alias("n")).collect()]
    n = sum(counts)
    assert out["train"]["rows"] == n
    assert out["train"]["weight_sum"] == pytest.approx(sum(c * c for c in counts) / n)
    for r in out.values():
        assert 0 <= r["accuracy"] <= 1 and 0 <= r["weighted_f1"] <= 1


def test_regularisation_grid_chooses_one(spark, tables, scratch):
    grid = training.tune_regularization(spark, tables).collect()
    assert len(grid) == 4 and sum(r["chosen"] for r in grid) == 1
    best = max(grid, key=lambda r: (r["validation_weighted_f1"], -r["reg_param"]))
    assert best["chosen"]
    base = {r["split"]: r for r in training.train_and_validate(spark, tables, f"{scratch}/m").collect()}
    first = [r for r in grid if r["reg_param"] == 1e-6][0]
    assert math.isclose(first["validation_weighted_f1"], base["validation"]["weighted_f1"], abs_tol=0.005)


def test_scaled_pipelines_reload_and_report_each_split(spark, tables, scratch):
    rows = training.fit_scaled_classifier(spark, tables, f"{scratch}/scaled").collect()
    assert {(r["scaler"], r["split"]) for r in rows} == {
        (s, p) for s in ("none", "standard", "maxabs", "minmax") for p in ("train", "validation")
    }


def test_embeddings_classifier_reports_three_splits(spark, tables):
    rows = training.fit_classifier_on_embeddings(spark, tables).collect()
    assert {r["split"] for r in rows} == {"train", "validation", "test"}
    assert all(0 <= r["accuracy"] <= 1 for r in rows)


def test_exported_version_follows_the_published_ones(spark, tables, scratch):
    rows = training.export_fitted_coefficients(spark, tables, model_id=1001, weights_out=f"{scratch}/w").collect()
    top = read_table(spark, tables, "model_weights").filter("model_id = 1001").agg(F.max("version")).first()[0]
    assert {r["version"] for r in rows} == {top + 1}
    assert sorted(r["class_label"] for r in rows) == list(range(len(rows)))


def test_retraining_publishes_once_per_new_data(spark, tables, scratch):
    out = f"{scratch}/published"
    first = training.retrain_on_new_data(spark, tables, weights_out=out).collect()
    assert first and len({r["version"] for r in first}) == 1
    assert all(0 <= r["validation_accuracy"] <= 1 for r in first)
    assert training.retrain_on_new_data(spark, tables, weights_out=out).count() == 0
    published = spark.read.parquet(out)
    mine = (F.col("model_id") == first[0]["model_id"]) & (F.col("version") == first[0]["version"])
    assert published.filter(mine).count() == len(first)


def test_retraining_validates_on_the_rows_it_kept(spark, tables, scratch):
    published = training.retrain_on_new_data(spark, tables, weights_out=f"{scratch}/published")
    assert not [f for f in published.inputFiles() if "wine_samples" in f]
    rows = training.retraining_rows(spark, tables).filter("split = 'validation'").count()
    assert {r["validation_rows"] for r in published.collect()} == {rows}


def test_fit_passes_start_few_tasks(spark):
    slots = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 5000, numPartitions=40 * slots)
    joined = joined_partitions(rows, 5000)
    assert joined.rdd.getNumPartitions() == 3 * slots and joined.count() == 5000
    # Many rows keep their partitions, so that none outgrows a task's memory.
    assert joined_partitions(rows, 10**12).rdd.getNumPartitions() == 40 * slots

    label = F.when(F.col("id") % 3 == 0, 1).otherwise(0).alias("label")
    samples = rows.select(label, *[(F.col("id") * (j + 2) % 17).cast("double").alias(c) for j, c in enumerate(FEATURES)])
    summary = fit_classifier(samples, maxIter=2).stages[-1].summary
    assert summary.predictions.rdd.getNumPartitions() == 3 * slots


def test_preview_with_n_above_the_row_count(spark, tables):
    from cellar.plans.samples import preview_samples, prepare_training_table

    everything = prepare_training_table(spark, tables).count()
    assert preview_samples(spark, tables, n=everything + 100).count() == everything


def test_retrain_report_compares_on_the_same_rows(spark, tables):
    rows = {r["model"]: r for r in training.retrain_report(spark, tables).collect()}
    assert set(rows) == {"champion", "candidate"}
    assert rows["candidate"]["version"] > rows["champion"]["version"]
    assert rows["candidate"]["rows"] == rows["champion"]["rows"] > 0
    better = rows["candidate"]["weighted_f1"] > rows["champion"]["weighted_f1"]
    assert rows["candidate"]["publish"] == rows["champion"]["publish"] == better
