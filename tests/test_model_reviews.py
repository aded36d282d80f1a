"""Jobs whose result is partly open are held to their laws, on the given tables."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from cellar.columns import FEATURES
from cellar.operators.prepare import usable_samples
from cellar.plans.backtest import quarter_rows, quarterly_backtest
from cellar.plans.models import permutation_importance, scored_samples, shuffled_partner
from cellar.plans.requests import batch_score_requests, rescore_outdated_predictions
from cellar.plans.uploads import accepted_records, assign_split, assign_upload_splits
from cellar.sources.tables import read_table


def test_partners_use_every_row_once(spark):
    rows = spark.range(25_000).select("id", F.array("id").alias("x"))
    dealt = shuffled_partner(rows, "id", "x", "other").select("id", F.col("other")[0].alias("other")).toPandas()
    assert sorted(dealt["other"]) == list(range(25_000))
    assert (dealt["id"] == dealt["other"]).sum() < 10
    assert abs(dealt["id"].corr(dealt["other"])) < 0.05


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_permutation_importance(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    found = permutation_importance(spark, tables).toPandas()
    scored = scored_samples(spark, tables).toPandas()
    assert len(found) == len(FEATURES) * scored["model_id"].nunique()
    for model, rows in found.groupby("model_id"):
        own = scored[scored["model_id"] == model]
        assert (rows["rows"] == len(own)).all()
        assert (rows["accuracy"] - (own["label"] == own["prediction"]).mean()).abs().max() < 1e-12
        assert (rows["accuracy"] - rows["shuffled_accuracy"] - rows["importance"]).abs().max() < 1e-12
    assert found["importance"].max() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upload_splits(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    found = assign_upload_splits(spark, tables, scratch).toPandas()
    assert len(found) == accepted_records(spark, tables).where("quality between 0 and 10").count()
    found["features"] = found["features"].map(tuple)
    assert found.groupby("features")["split"].nunique().max() == 1
    groups = found.drop_duplicates("features")["split"].value_counts()
    for split, share in {"train": 0.8, "validation": 0.1, "test": 0.1}.items():
        assert abs(groups[split] / groups.sum() - share) <= 2 / math.sqrt(groups.sum())
        own = spark.read.parquet(f"{scratch}/split={split}")
        assert own.count() == (found["split"] == split).sum()


def test_equal_measurements_share_a_split(spark):
    rows = spark.createDataFrame([([0.0, float(i)],) for i in range(50)], "x array<double>")
    assert rows.select(assign_split(F.col("x")).alias("s")).distinct().count() > 1


def test_rescoring_updates_the_stored_predictions_once(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    before = {r["request_id"]: r for r in batch_score_requests(spark, tables, scratch).collect()}
    rescored = {r["request_id"]: r for r in rescore_outdated_predictions(spark, tables, scratch).collect()}
    assert rescored and all(r["version"] > r["old_version"] for r in rescored.values())

    def stored():
        rows = spark.read.parquet(scratch).drop("submitted_date").collect()
        assert len(rows) == len(before)
        return {r["request_id"]: r for r in rows}

    after = stored()
    for request_id, row in after.items():
        new = rescored.get(request_id)
        assert row == before[request_id] if new is None else (row["version"], row["probability"]) == (new["version"], new["probability"])
    again = {r["request_id"]: r for r in rescore_outdated_predictions(spark, tables, scratch).collect()}
    assert again == rescored and stored() == after


def test_one_pass_finds_the_training_and_test_rows_of_every_quarter(spark, data_root):
    samples = read_table(spark, os.path.join(data_root, "sf0.001"), "wine_samples")
    rows = quarter_rows(samples).toPandas()
    final = usable_samples(samples, extra=["measured_at"]).toPandas()
    for start in (dt.date(2024, 4, 1), dt.date(2024, 10, 1), dt.date(2025, 7, 1)):
        midnight = dt.datetime(start.year, start.month, 1, tzinfo=dt.timezone.utc)
        known = usable_samples(samples.where(F.col("ingested_at") < F.lit(midnight))).toPandas()
        train = rows[(rows["known_from"] <= start) & (rows["known_until"].isna() | (rows["known_until"] > start))]
        assert sorted(train["alcohol"]) == sorted(known["alcohol"])
        quarter = final["measured_at"].dt.to_period("Q").dt.start_time.dt.date
        test = final[(quarter == start) & ~final["sample_id"].isin(known["sample_id"])]
        assert sorted(rows.loc[rows["quarter_start"] == start, "alcohol"]) == sorted(test["alcohol"])


def test_backtest_beats_the_majority_label(spark, data_root):
    rows = quarterly_backtest(spark, os.path.join(data_root, "sf0.001")).orderBy("quarter_start").toPandas()
    assert rows["quarter_start"].is_unique and rows["train_rows"].is_monotonic_increasing and (rows["test_rows"] > 0).all()
    gain = ((rows["accuracy"] - rows["baseline_accuracy"]) * rows["test_rows"]).sum()
    assert gain > 0
