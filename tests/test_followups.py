"""Recalibrated confidence and reviewer reliability, on given and made-up rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.operators.linear_scoring import add_scores, current_matrices, flatten_matrices
from cellar.plans.followups import (
    calibrated_probabilities,
    estimate_true_scores,
    fit_temperatures,
    panel_ratings,
    recalibrate_probabilities,
    reviewer_reliability,
)
from cellar.plans.requests import labelled_requests, measurement_vector, score_requests, scored_requests
from cellar.sources.tables import read_table


def log_loss(z, label, temperature):
    z = z / temperature
    top = z.max(axis=1)
    return (np.log(np.exp(z - top[:, None]).sum(axis=1)) + top - z[np.arange(len(z)), label]).mean()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_temperatures_minimise_the_log_loss(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    found = {r["model_id"]: r for r in recalibrate_probabilities(spark, tables, scratch).collect()}
    weights = read_table(spark, tables, "model_weights")
    scored = score_requests(labelled_requests(spark, tables), weights, keep=["label", "measurements"]).where("status = 'scored'")
    rows = scored.select("model_id", "label", measurement_vector().alias("features"))
    rows = add_scores(rows.join(flatten_matrices(current_matrices(weights).drop("published_at")), "model_id")).toPandas()
    rows = rows[rows["label"] < 10]
    assert set(found) == set(rows["model_id"]) and found
    for model_id, own in rows.groupby("model_id"):
        row, z, label = found[model_id], np.array(own["raw_prediction"].tolist()), own["label"].to_numpy()
        assert row["requests"] == len(own) and row["accuracy"] == pytest.approx((own["prediction"] == label).mean())
        assert row["log_loss_before"] == pytest.approx(log_loss(z, label, 1))
        assert row["log_loss_after"] == pytest.approx(log_loss(z, label, row["temperature"]))
        grid = np.geomspace(0.1, 10, 400)
        assert row["log_loss_after"] <= min(log_loss(z, label, t) for t in grid) + 1e-12
        assert row["confidence_before"] == pytest.approx(np.mean([max(p) for p in own["probability"]]))
    scored = scored_requests(spark, tables).where("status = 'scored'")
    calibrated = calibrated_probabilities(scored, spark.read.parquet(scratch))
    both = scored.join(calibrated.select("request_id", F.col("probability").alias("after")), "request_id").toPandas()
    assert len(both) == scored.count()
    for row in both.itertuples():
        assert sum(row.after) == pytest.approx(1) and row.after[int(row.prediction)] == max(row.after)


def test_temperatures_at_the_ends(spark):
    # Margins relative to the largest: always right, always wrong, and without a preference.
    rows = [(1, 0.0, 0.0, -1.0)] * 3 + [(2, -5.0, 0.0, -5.0)] * 3 + [(3, 0.0, 0.0, 0.0)] * 2
    margins = spark.createDataFrame(rows, "model_id long, z_label double, z0 double, z1 double")
    found = {r["model_id"]: r["temperature"] for r in fit_temperatures(margins, 2).collect()}
    assert found == {1: pytest.approx(0.1), 2: pytest.approx(10), 3: 1}


def plain_reliability(ratings, rounds):
    """``{reviewer: (ratings, error_rate, bias)}`` and the log likelihood of each round."""
    requests, reviewers = sorted({r for r, _, _ in ratings}), sorted({r for _, r, _ in ratings})
    at = [(requests.index(a), reviewers.index(b), k) for a, b, k in ratings]
    w = np.zeros((len(requests), 11))
    for i, _, k in at:
        w[i, k] += 1
    w /= w.sum(axis=1, keepdims=True)
    likelihood = []
    for _ in range(rounds):
        s, e = w.mean(axis=0), np.zeros((len(reviewers), 11, 11))
        for i, r, k in at:
            e[r, :, k] += w[i]
        e /= np.maximum(e.sum(axis=2, keepdims=True), 1e-300)
        w = np.tile(s, (len(requests), 1))
        for i, r, k in at:
            w[i] *= e[r, :, k]
        likelihood.append(np.log(w.sum(axis=1)).sum())
        w /= w.sum(axis=1, keepdims=True)
    result = {}
    for r, name in enumerate(reviewers):
        own = [(w[i], k) for i, x, k in at if x == r]
        result[name] = len(own), np.mean([1 - v[k] for v, k in own]), np.mean([k - v @ np.arange(11) for v, k in own])
    return result, likelihood


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reviewer_reliability_equals_plain_rounds(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    ratings = [tuple(r) for r in panel_ratings(read_table(spark, tables, "panel_followups")).collect()]
    expected, likelihood = plain_reliability(ratings, 50)
    assert all(b >= a - 1e-9 for a, b in zip(likelihood, likelihood[1:], strict=False))
    found = {r["reviewer"]: (r["ratings"], r["error_rate"], r["bias"]) for r in reviewer_reliability(spark, tables, scratch).collect()}
    assert found.keys() == expected.keys()
    for name, figures in found.items():
        assert figures == pytest.approx(expected[name], abs=1e-6)
    assert spark.read.parquet(scratch).count() == len({r for r, _, _ in ratings})


def test_planted_reviewer_errors_are_recovered(spark):
    """Made-up scores: three reviewers err now and then, one always guesses."""
    rng = np.random.default_rng(4)
    truth = rng.integers(3, 8, 900)
    rows = [(i, name, int(t if rng.random() < 0.9 else rng.integers(3, 8))) for i, t in enumerate(truth) for name in ("a", "b", "c")]
    rows += [(i, "guess", int(rng.integers(3, 8))) for i in range(900)]
    judged = estimate_true_scores(spark.createDataFrame(rows, "request_id long, reviewer string, quality int"), 8)
    best = {r["request_id"]: int(np.argmax(r["w"])) for r in judged.collect()}
    assert np.mean([best[i] == t for i, t in enumerate(truth)]) > 0.95
