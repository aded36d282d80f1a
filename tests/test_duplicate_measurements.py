"""Distinct samples with equal measurements."""

from cellar.plans.samples import duplicate_measurement_groups
from cellar.sources.tables import WINE_SAMPLES_SCHEMA
from tests.rows import wine_sample


def _groups(spark, folder, rows):
    spark.createDataFrame(rows, WINE_SAMPLES_SCHEMA).write.parquet(f"{folder}/wine_samples.parquet")
    return duplicate_measurement_groups(spark, folder)


def test_groups_compare_current_rows_by_value(spark, scratch):
    nan = float("nan")
    rows = [
        wine_sample(3, "train", 9.0),
        wine_sample(1, "test", 9.0),
        wine_sample(1, "test", 9.0),  # delivered twice
        wine_sample(2, "train", 9.0, quality=6),
        wine_sample(5, "train", None, quality=None),
        wine_sample(4, "train", None, quality=None),
        wine_sample(6, "train", nan),
        wine_sample(7, None, nan),
        wine_sample(8, "train", 0.0),
        wine_sample(9, "train", -0.0),
        wine_sample(10, "train", 10.0),
        wine_sample(11, "train", 10.0),
        wine_sample(11, "train", 11.0, batch_id=2),  # no longer equal to sample 10
        wine_sample(12, "train", 12.0, vintage=2020),  # ties are decided by the later vintage
        wine_sample(12, "train", 13.0, vintage=2019),
        wine_sample(13, "train", 12.0),
        wine_sample(14, "train", 13.0),
        wine_sample(None, "train", 14.0),
        wine_sample(15, "train", 14.0),
    ]
    found = sorted(tuple(r) for r in _groups(spark, scratch, rows).collect())
    assert found == [
        (1, 2, [1, 3], 5),
        (4, 2, [4, 5], None),
        (6, 2, [6, 7], 5),
        (8, 2, [8, 9], 5),
        (12, 2, [12, 13], 5),
        (15, 2, [15], 5),
    ]


def test_columns_that_cannot_change_the_groups_are_not_read(spark, scratch):
    groups = _groups(spark, scratch, [wine_sample(1, "train", 9.0)])
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "vintage" in plan
    assert "measured_at" not in plan and "split" not in plan
