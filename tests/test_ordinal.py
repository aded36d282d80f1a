"""The classifier for ordered scores: its slopes, its minimum and its reports."""

import os

import numpy as np
import pytest

from cellar.operators.ordinal import _loss_sums, fit_ordinal, score_ordinal
from cellar.operators.prepare import usable_samples
from cellar.plans.ordinal import fit_ordinal_classifier


def test_slopes_equal_finite_differences():
    rng = np.random.default_rng(1)
    x, k, point = rng.normal(size=(40, 3)), rng.integers(0, 5, 40), np.array([0.3, -1.0, 0.5, -1.2, -0.1, 0.4, 2.0])

    def at(p):
        sums = _loss_sums(x, k, p[:3], p[3:])
        return sums[0], sums[1:8], sums[8:].reshape(7, 7)

    loss, gradient, hessian = at(point)
    edges = np.concatenate([[-np.inf], point[3:], [np.inf]])
    below = 1 / (1 + np.exp((x @ point[:3])[:, None] - edges))
    assert loss == pytest.approx(-np.log(np.diff(below, axis=1)[np.arange(40), k]).sum())
    for j, step in enumerate(np.eye(7) * 1e-5):
        assert gradient[j] == pytest.approx((at(point + step)[0] - at(point - step)[0]) / 2e-5, abs=1e-5)
        assert hessian[j] == pytest.approx((at(point + step)[1] - at(point - step)[1]) / 2e-5, abs=1e-4)


def test_made_up_scores_give_back_their_weights(spark):
    rng = np.random.default_rng(2)
    x = rng.normal([5, 0, 7], [2, 0.01, 0], (20_000, 3))
    score = x @ [1.0, 100.0, 0.0] + rng.logistic(size=len(x))
    label = np.array([3, 5, 6, 9])[np.searchsorted([2.0, 5.0, 8.0], score)]
    rows = spark.createDataFrame([*zip(label.tolist(), x.tolist(), strict=True)], "label int, features array<double>").cache()
    model = fit_ordinal(rows)
    assert model.classes == [3, 5, 6, 9]
    assert model.weights[:2] == pytest.approx([1, 100], rel=0.06) and model.weights[2] == pytest.approx(0, abs=1e-6)
    assert model.thresholds == pytest.approx([2, 5, 8], abs=0.25)
    unknown = spark.createDataFrame([(4, [5.0, 0.0, 7.0])], rows.schema)
    assert score_ordinal(unknown, model).first()["loss"] is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_beat_thresholds_alone(spark, data_root, scratch, folder):
    found = {r["split"]: r for r in fit_ordinal_classifier(spark, os.path.join(data_root, folder), scratch).collect()}
    assert set(found) == {"train", "validation"}
    saved = spark.read.parquet(scratch).first()
    assert len(saved["weights"]) == 11 and saved["thresholds"] == sorted(saved["thresholds"])
    train = usable_samples(spark.read.parquet(f"{data_root}/{folder}/wine_samples.parquet"), splits=["train"]).toPandas()
    share = train["label"].value_counts(normalize=True)
    assert found["train"]["rows"] == len(train) and found["train"]["log_loss"] < -(share * np.log(share)).sum()
    assert all(0 < r["accuracy"] < 1 and r["mean_absolute_error"] >= 1 - r["accuracy"] - 1e-12 for r in found.values())
