"""State that jobs keep between runs: damaged tables raise, missing ones start
fresh, and nothing published is lost."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar.plans.revisions import unknown_sample_revisions
from cellar.plans.training import export_fitted_coefficients, published_weights, save_and_reload_model, score_saved_model
from cellar.session import tables_key, work_path
from cellar.sources.tables import LABEL_REVISIONS_SCHEMA, read_if_present
from cellar.sources.uploads import split_fields


def test_damaged_table_raises(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    # Deliberately no Parquet file.
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path / "damaged")).count()


def test_damaged_model_is_not_replaced(spark, data_root, tmp_path):
    (tmp_path / "model").mkdir()
    with pytest.raises(Exception):
        score_saved_model(spark, f"{data_root}/sf0.001", str(tmp_path / "model"))
    assert not list((tmp_path / "model").iterdir())


def test_exports_add_up_and_metrics_are_reported(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    for version in (1, 2):
        rows = export_fitted_coefficients(spark, tables, model_id=999, weights_out=scratch)
        assert {r["version"] for r in rows.collect()} == {version}
    published = spark.read.parquet(scratch)
    assert published.where("model_id = 999").select("version").distinct().count() == 2
    scored = score_saved_model(spark, tables)
    metrics = spark.read.parquet(work_path(spark, "reports", tables_key(tables), "score_saved_model")).first()
    right = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0]
    assert metrics["rows"] == scored.count() and abs(metrics["accuracy"] - right) < 1e-12


def test_reloaded_model_scores_each_sample_once(spark, data_root):
    rows = save_and_reload_model(spark, f"{data_root}/odd")
    assert rows.count() == rows.select("sample_id").distinct().count() == 1322
    assert rows.where("prediction_saved != prediction_loaded").count() == 0


def test_unknown_revisions_count_once(spark):
    # Made-up revisions of a sample that does not exist, one of them repeated.
    rows = [(i, 9, q, "r", "p", dt.datetime(2024, 6, 2)) for i, q in ((1, 5), (2, 6), (3, 7), (3, 7))]
    samples = spark.createDataFrame([(1,)], "sample_id long")
    assert unknown_sample_revisions(spark.createDataFrame(rows, LABEL_REVISIONS_SCHEMA), samples).count() == 3


def test_empty_first_field_counts(spark):
    cells = spark.createDataFrame([(",a,b",), ('"x,y",,',), ("a",)], "record string").select(split_fields(F.col("record")))
    assert [len(r[0]) for r in cells.collect()] == [3, 3, 1]


def test_versions_added_to_the_given_weights_are_seen(spark, data_root, tmp_path, scratch):
    given = spark.read.parquet(f"{data_root}/sf0.001/model_weights.parquet")
    given.write.parquet(f"{tmp_path}/model_weights.parquet")
    published_weights(spark, str(tmp_path), scratch)
    given.withColumn("version", F.lit(77)).write.mode("append").parquet(f"{tmp_path}/model_weights.parquet")
    assert published_weights(spark, str(tmp_path), scratch).agg(F.max("version")).first()[0] == 77
