"""Small cases for cleaning, scanning, scaling, metrics and label checks."""

import datetime as dt
import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from cellar.columns import FEATURES
from cellar.operators.classifier import check_labels, coefficient_rows, fit_classifier, make_scaler
from cellar.operators.metrics import classification_metrics, per_class_metrics
from cellar.operators.prepare import assemble_features, drop_incomplete, prepare_dataset, rename_columns
from cellar.operators.scaling import scale_features, scaler_statistics
from cellar.operators.weights import attach_class_weights, class_frequencies
from cellar.sources.csv_scan import csv_scan


def test_metrics_small_case(spark):
    rows = [(5.0, 5.0), (5.0, 5.0), (5.0, 6.0), (6.0, 6.0), (6.0, 4.0), (7.0, 6.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    m = classification_metrics(df).first()
    assert m["rows"] == 6
    assert m["accuracy"] == pytest.approx(0.5)
    assert m["weighted_f1"] == pytest.approx(0.533333, abs=1e-6)
    for metric, ours in (("accuracy", m["accuracy"]), ("f1", m["weighted_f1"])):
        theirs = MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        assert ours == pytest.approx(theirs, abs=1e-12)


def test_per_class_support_weighted_f1_equals_weighted_f1(spark):
    rows = [(5, 5.0), (5, 5.0), (5, 6.0), (6, 6.0), (6, 4.0), (7, 6.0)]
    df = spark.createDataFrame(rows, "label int, prediction double")
    per = per_class_metrics(df).collect()
    by = {r["class_label"]: r for r in per}
    assert set(by) == {4, 5, 6, 7}
    assert by[4]["support"] == 0 and by[4]["recall"] is None
    assert by[7]["predicted"] == 0 and by[7]["precision"] is None and by[7]["f1"] == 0.0
    total = sum(r["support"] for r in per)
    weighted = sum(r["support"] * r["f1"] for r in per) / total
    assert weighted == pytest.approx(classification_metrics(df).first()["weighted_f1"])


SCALER_INPUT = [(1.0, 5.0, 0.0, -4.0), (2.0, 5.0, 0.0, 0.0), (3.0, 5.0, 0.0, 2.0), (5.0, 7.0, 3.0, 8.0)]
SCALER_EXPECTED = {
    "standard": [(-1, 0, 0, -1.091089), (0, 0, 0, 0.218218), (1, 0, 0, 0.872872), (3, 0, 0, 2.836833)],
    "maxabs": [(0.333333, 1, 0, -1), (0.666667, 1, 0, 0), (1, 1, 0, 0.5), (1.666667, 1.4, 3, 2)],
    "minmax": [(0, 0.5, 0.5, 0), (0.5, 0.5, 0.5, 0.666667), (1, 0.5, 0.5, 1), (2, 0.5, 0.5, 2)],
}


@pytest.mark.parametrize("kind", sorted(SCALER_EXPECTED))
def test_scalers_fit_on_three_rows_apply_to_four(spark, kind):
    cols = ["a", "b", "c", "d"]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(SCALER_INPUT)], "i int, a double, b double, c double, d double")
    stats = scaler_statistics(df.filter("i < 3"), cols)
    ours = {r["i"]: r["scaled"] for r in scale_features(df, stats, kind, cols, keep=["i"]).collect()}
    stage = make_scaler(kind, "v", "s").fit(assemble_features(df.filter("i < 3"), cols, "v"))
    theirs = {
        r["i"]: r["s"]
        for r in stage.transform(assemble_features(df, cols, "v")).select("i", vector_to_array("s").alias("s")).collect()
    }
    for i, expected in enumerate(SCALER_EXPECTED[kind]):
        assert ours[i] == pytest.approx(list(expected), abs=1e-6)
        assert theirs[i] == pytest.approx(ours[i], abs=1e-9)


def test_drop_keeps_infinity_and_removes_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),)], "x double")
    kept = sorted(r["x"] for r in drop_incomplete(df, ["x"]).collect())
    assert kept == [1.0, math.inf]


def test_null_in_unused_column_keeps_the_row(spark):
    schema = ", ".join(["quality int", *[f"{f} double" for f in FEATURES], "note string"])
    df = spark.createDataFrame([(5, *[float(i) for i in range(11)], None)], schema)
    prepared = prepare_dataset(df)
    assert prepared.count() == 1
    assert prepared.columns == ["label", "features"]


def test_rename_accepts_normalised_headers(spark):
    df = spark.createDataFrame([(1.0, 6)], "`fixed acidity` double, quality int")
    assert rename_columns(df).columns == ["fixed_acidity", "label"]
    same = spark.createDataFrame([(1.0, 6)], "fixed_acidity double, label int")
    assert rename_columns(same).columns == ["fixed_acidity", "label"]


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_scan_quoted_line_break_and_dates(tmp_path, spark):
    # Made-up laboratory sheet for the test.
    p = tmp_path / "sheet.csv"
    _write(p, 'id,day,note\n1,1/2/2020,"first line\nsecond, line"\n2,12/31/2021,plain\n')
    df = csv_scan(spark, str(p))
    rows = {r["id"]: r for r in df.collect()}
    assert len(rows) == 2
    assert rows[1]["note"] == "first line\nsecond, line"
    assert dict(df.dtypes)["day"] == "date"
    assert rows[1]["day"] == dt.date(2020, 1, 2) and rows[2]["day"] == dt.date(2021, 12, 31)


def test_string_feature_is_rejected_by_assembly(tmp_path, spark):
    p = tmp_path / "sheet.csv"
    _write(p, "a,b\nx,1\n3,2\n")
    df = csv_scan(spark, str(p))
    assert dict(df.dtypes)["a"] == "string"
    with pytest.raises(Exception):
        assemble_features(df, ["a", "b"]).collect()


def test_explicit_schema_binds_by_header_name(tmp_path, spark):
    p = tmp_path / "sheet.csv"
    _write(p, "b,a\n1,2\n")
    swapped = csv_scan(spark, str(p), schema="a int, b int", enforce_schema=True).first()
    assert (swapped["a"], swapped["b"]) == (1, 2)
    found = csv_scan(spark, str(p), schema="a int, b int")
    assert found.columns == ["a", "b"] and tuple(found.first()) == (2, 1)
    with pytest.raises(ValueError, match="c"):
        csv_scan(spark, str(p), schema="a int, c int")


def test_explicit_schema_leaves_out_further_columns(tmp_path, spark):
    _write(tmp_path / "1.csv", 'note,fixed acidity,Day,pH\n"two\nlines, ""quoted""",7.5,3/1/2024,3\n')
    found = csv_scan(spark, str(tmp_path), schema="ph double, day date, `fixed acidity` double")
    assert found.columns == ["ph", "day", "fixed acidity"] and found.count() == 1
    assert tuple(found.first()) == (3.0, dt.date(2024, 3, 1), 7.5)
    # Another order in a second file never swaps values.
    _write(tmp_path / "2.csv", "fixed acidity,note,Day,pH\n7.5,x,3/1/2024,3\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv_scan(spark, str(tmp_path), schema="ph double, day date, `fixed acidity` double").collect()


@pytest.mark.parametrize("bad", [1.5, -1.0])
def test_fit_rejects_negative_and_fractional_labels(spark, bad):
    df = spark.createDataFrame([(bad, Vectors.dense([1.0])), (1.0, Vectors.dense([2.0]))], ["label", "features"])
    with pytest.raises(ValueError):
        check_labels(df)


def test_labels_three_to_eight_give_nine_classes(spark):
    rows = [(3 + (i % 6), *[float((i * (j + 3)) % 17) for j in range(11)]) for i in range(120)]
    df = spark.createDataFrame(rows, ["label", *FEATURES])
    model = fit_classifier(df, maxIter=5)
    coef = coefficient_rows(spark, model).collect()
    assert len(coef) == 9
    assert all(len(r["coefficients"]) == 11 for r in coef)


def test_class_shares_sum_to_one_and_unseen_labels_weigh_one(spark):
    train = spark.createDataFrame([(5,), (5,), (6,), (7,)], "label int")
    freq = class_frequencies(train)
    assert sum(r["share"] for r in freq.collect()) == pytest.approx(1.0)
    rows = spark.createDataFrame([(1, 5), (2, 9), (3, 6)], "id int, label int")
    weighted = {r["id"]: r["weight"] for r in attach_class_weights(rows, freq).collect()}
    assert weighted == {1: 0.5, 2: 1.0, 3: 0.25}


def test_vector_scalers_replace_the_feature_column(spark):
    from cellar.operators.scaling import maxabs_scale, minmax_scale, standard_scale

    df = assemble_features(
        spark.createDataFrame(SCALER_INPUT[:3], "a double, b double, c double, d double"), ["a", "b", "c", "d"]
    ).select("features")
    for fit, kind in ((standard_scale, "standard"), (maxabs_scale, "maxabs"), (minmax_scale, "minmax")):
        out, model = fit(df)
        assert out.columns == ["features"]
        got = [list(r["f"]) for r in out.select(vector_to_array("features").alias("f")).collect()]
        assert got == [pytest.approx(list(e), abs=1e-6) for e in SCALER_EXPECTED[kind][:3]]


def test_accuracy_and_weighted_f1_one_row_each(spark):
    from cellar.operators.metrics import accuracy, weighted_f1

    df = spark.createDataFrame([(5.0, 5.0), (6.0, 5.0)], "label double, prediction double")
    assert accuracy(df).first()["accuracy"] == 0.5
    assert weighted_f1(df).first()["weighted_f1"] == pytest.approx(0.5 * (2 * 1 / 3))


def test_prepare_dataset_reads_a_sheet_path(tmp_path, spark):
    from cellar.operators.prepare import preview

    # Made-up laboratory sheet for the test.
    header = "fixed acidity,volatile acidity,citric acid,residual sugar,chlorides,free sulfur dioxide,total sulfur dioxide,density,pH,sulphates,alcohol,quality"
    p = tmp_path / "sheet.csv"
    _write(p, header + "\n6.1,0.33,0.25,4.2,0.045,21,87,0.9931,3.17,0.49,12.3,5\n8.9,0.52,0.37,2.2,0.061,14,43,0.9955,3.31,0.72,,5\n")
    out = prepare_dataset(str(p), features=[f if f != "ph" else "pH" for f in FEATURES], spark=spark)
    rows = out.collect()
    assert len(rows) == 1 and rows[0]["label"] == 5
    assert list(rows[0]["features"]) == [12.3, 0.49, 3.17, 0.9931, 21.0, 87.0, 0.045, 4.2, 0.25, 0.33, 6.1]
    assert preview(out, 5, ["label"]).count() == 1


def test_calendar_fields_are_utc_whatever_the_session_zone(spark):
    from cellar.functions.numeric import day_utc, month_utc

    df = spark.createDataFrame([(1,)], "x int").selectExpr("TIMESTAMP'2024-01-31 23:30:00 UTC' AS ts")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(month_utc("ts").alias("m"), day_utc("ts").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["m"] == "2024-01" and row["d"] == dt.date(2024, 1, 31)


def test_broadcast_only_within_the_row_bound(spark):
    from cellar.operators.joins import bounded_broadcast

    small = spark.range(3)
    large = spark.range(5)
    assert bounded_broadcast(large, max_rows=3) is large
    hinted = bounded_broadcast(small, max_rows=3)
    plan = spark.range(100).join(hinted, "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
