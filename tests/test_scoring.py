"""Scoring with coefficient tables against a NumPy computation, and against
the fitted MLlib model whose coefficients were exported."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.columns import FEATURES
from cellar.functions.vectors import feature_array
from cellar.operators.classifier import coefficient_rows, fit_classifier
from cellar.operators.linear_scoring import score_with_models, version_matrices
from cellar.operators.prepare import usable_samples
from cellar.sources.tables import read_table


def _weights_table(spark, rows):
    return spark.createDataFrame(
        rows, "model_id bigint, version int, class_label int, intercept double, coefficients array<double>, published_at timestamp"
    )


def test_margins_probabilities_and_argmax_match_numpy(spark):
    rng = np.random.default_rng(7)
    w = rng.normal(size=(10, 11))
    b = rng.normal(size=10)
    x = rng.normal(size=(25, 11))
    x[0] = 0.0
    b_tie = b.copy()
    b_tie[[2, 6]] = 5.0  # classes 2 and 6 tie on the all-zero row
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    weights = _weights_table(
        spark, [(1, 1, k, float(b_tie[k]), [float(v) for v in w[k]], t) for k in range(10)]
    )
    rows = spark.createDataFrame([(i, [float(v) for v in x[i]]) for i in range(len(x))], "id int, features array<double>")
    models = version_matrices(weights).select("model_id", "version", "intercepts", "coefficients")
    got = {r["id"]: r for r in score_with_models(rows, models).collect()}
    z = x @ w.T + b_tie
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    for i in range(len(x)):
        assert got[i]["raw_prediction"] == pytest.approx(list(z[i]), rel=1e-12, abs=1e-12)
        assert got[i]["probability"] == pytest.approx(list(p[i]), rel=1e-9, abs=1e-15)
        assert got[i]["prediction"] == float(np.argmax(z[i]))
    assert got[0]["prediction"] == 2.0


def test_exported_coefficients_reproduce_the_fitted_model(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    samples = read_table(spark, tables, "wine_samples")
    train = usable_samples(samples, splits=["train"])
    validation = usable_samples(samples, splits=["validation"])
    model = fit_classifier(train)
    import datetime as dt

    coef = coefficient_rows(spark, model).select(
        F.lit(7).cast("bigint").alias("model_id"),
        F.lit(1).alias("version"),
        "class_label",
        "intercept",
        "coefficients",
        F.lit(dt.datetime(2024, 1, 1)).cast("timestamp").alias("published_at"),
    )
    k = coef.count()
    models = version_matrices(coef, n_classes=k).select("model_id", "version", "intercepts", "coefficients")
    ours = score_with_models(
        validation.select("sample_id", feature_array(FEATURES).alias("features")), models, n_classes=k
    )
    theirs = model.transform(validation).select("sample_id", F.col("prediction").alias("mllib"))
    joined = ours.join(theirs, "sample_id").collect()
    assert len(joined) == validation.count() > 0
    assert all(r["prediction"] == r["mllib"] for r in joined)


def test_every_class_of_a_published_model_is_scored(spark):
    # Made-up weights: the eleventh class has the largest margin.
    rows = [(1, 1, k, float(k), [0.0] * len(FEATURES), None) for k in range(11)]
    weights = spark.createDataFrame(
        rows, "model_id long, version int, class_label int, intercept double, coefficients array<double>, published_at timestamp"
    )
    models = version_matrices(weights).select("model_id", "version", "intercepts", "coefficients")
    one = spark.createDataFrame([([1.0] * len(FEATURES),)], "features array<double>")
    scored = score_with_models(one, models).first()
    assert scored["prediction"] == 10 and len(scored["probability"]) == 11
