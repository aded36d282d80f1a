"""Samples that occur in more than one of the training, validation and test sets."""

from cellar.plans.samples import split_leakage_report
from cellar.sources.tables import WINE_SAMPLES_SCHEMA
from tests.rows import wine_sample


def _report(spark, folder, rows):
    spark.createDataFrame(rows, WINE_SAMPLES_SCHEMA).write.parquet(f"{folder}/wine_samples.parquet")
    return split_leakage_report(spark, folder)


def test_samples_are_shared_by_id_or_by_measurements(spark, scratch):
    rows = [
        wine_sample(1, "train", 9.0),
        wine_sample(1, "train", 9.0),  # delivered twice
        wine_sample(1, "test", 9.5),  # shared by its id
        wine_sample(2, "train", 10.0),
        wine_sample(3, "test", 10.0, quality=7),  # shared by its measurements
        wine_sample(4, "train", 0.0),
        wine_sample(4, "validation", -0.0),  # shared by both
        wine_sample(5, "train", 11.0),
        wine_sample(5, "test", 11.0),
        wine_sample(5, "test", None, batch_id=2),  # its current row can't be used
        wine_sample(6, "validation", 12.0, quality=None),
        wine_sample(6, "test", 12.0),
        wine_sample(7, "train", 13.0, ph=float("nan")),
        wine_sample(7, "test", 13.0, ph=float("nan")),
        wine_sample(8, "train", 14.0, vintage=2020),  # ties are decided by the later vintage
        wine_sample(8, "train", 15.0, vintage=2019),
        wine_sample(9, "test", 14.0),
        wine_sample(None, "train", 16.0),
        wine_sample(None, "test", 17.0),
        wine_sample(10, None, 9.0),
        wine_sample(10, "other", 9.0),
    ]
    found = {(r["split"], r["other_split"]): tuple(r)[2:] for r in _report(spark, scratch, rows).collect()}
    assert found == {
        ("train", "validation"): (6, 1, 1, 1),
        ("train", "test"): (6, 2, 2, 4),
        ("validation", "train"): (1, 1, 1, 1),
        ("validation", "test"): (1, 0, 0, 0),
        ("test", "train"): (5, 2, 2, 4),
        ("test", "validation"): (5, 0, 0, 0),
    }


def test_an_empty_table_gives_six_rows_of_zeros(spark, scratch):
    rows = _report(spark, scratch, []).collect()
    assert len({(r["split"], r["other_split"]) for r in rows}) == 6
    assert {tuple(r)[2:] for r in rows} == {(0, 0, 0, 0)}


def test_measurements_are_shuffled_once(spark, scratch):
    report = _report(spark, scratch, [wine_sample(1, "train", 9.0)])
    plan = report._jdf.queryExecution().executedPlan().toString()
    # By sample and split, by sample, and by measurements.
    assert plan.count("Exchange hashpartitioning") == 3
