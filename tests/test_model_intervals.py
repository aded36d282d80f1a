"""Intervals of model metrics against resampling whole rows."""

import os

import numpy as np
import pandas as pd
import pytest

from cellar.plans.intervals import metric_confidence_intervals, resampled_intervals
from cellar.plans.models import accuracy_and_f1_by_model, champion_model_selection, scored_samples


def weighted_f1(label, prediction):
    total = 0
    for c in np.unique(label):
        right = ((label == c) & (prediction == c)).sum()
        total += (label == c).sum() * 2 * right / ((label == c).sum() + (prediction == c).sum())
    return total / len(label)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_intervals_match_resampled_rows(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    found = metric_confidence_intervals(spark, tables).toPandas().set_index(["model_id", "metric"]).sort_index()
    known = {(r["model_id"], r["version"]): r for r in accuracy_and_f1_by_model(spark, tables).collect()}
    champion = champion_model_selection(spark, tables).where("champion").first()["model_id"]
    predictions = scored_samples(spark, tables).toPandas().pivot(index="sample_id", columns="model_id", values=["label", "prediction"])
    label, predictions = predictions["label"].iloc[:, 0].to_numpy(), predictions["prediction"]
    assert len(found) == 2 * predictions.shape[1]
    assert (found.loc[champion][["lead", "lead_low", "lead_high"]] == 0).all().all()
    rng, n = np.random.default_rng(8), len(label)
    draws = rng.integers(0, n, (1500, n))
    hits = {m: (predictions[m].to_numpy() == label)[draws].mean(axis=1) for m in predictions}
    for (model, metric), row in found.iterrows():
        assert row["rows"] == n and row["value"] == pytest.approx(known[model, row["version"]][metric])
        assert row["low"] <= row["value"] <= row["high"]
        if metric == "accuracy":
            for name, values in (("", hits[model]), ("lead_", hits[model] - hits[champion])):
                low, high = np.quantile(values, [0.025, 0.975])
                assert [row[f"{name}low"], row[f"{name}high"]] == pytest.approx([low, high], abs=0.15 * (high - low) + 1 / n)
    model = next(m for m in predictions if m != champion)
    own, other = predictions[model].to_numpy(), predictions[champion].to_numpy()
    lead = [weighted_f1(label[d], own[d]) - weighted_f1(label[d], other[d]) for d in draws[:1000]]
    low, high = np.quantile(lead, [0.025, 0.975])
    row = found.loc[model, "weighted_f1"]
    assert [row["lead_low"], row["lead_high"]] == pytest.approx([low, high], abs=0.2 * (high - low) + 1 / n)


def test_intervals_cover_the_true_accuracy():
    """A made-up model that is right for 70% of all wines."""
    rng, covered = np.random.default_rng(1), 0
    for _ in range(200):
        right = int(rng.binomial(400, 0.7))
        rows = pd.DataFrame({"model_id": 1, "version": 1, "label": 5, "prediction": [5.0, 6.0], "reference": 5.0, "n": [right, 400 - right]})
        own = resampled_intervals(rows).iloc[0]
        covered += own["low"] <= 0.7 <= own["high"]
    assert 180 <= covered <= 198
