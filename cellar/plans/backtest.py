"""Replaying past retrainings to see how well they would have served."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.columns import CURRENT_ROW_ORDER, CURRENT_ROW_TIE_BREAK, FEATURES
from cellar.functions.numeric import day_utc
from cellar.operators.classifier import fit_classifier
from cellar.operators.dedupe import latest_per_key
from cellar.operators.metrics import classification_metrics
from cellar.operators.persist import cached, checkpointed
from cellar.operators.prepare import usable_condition
from cellar.sources.tables import read_table

_COLUMNS = (
    "quarter_start date, train_rows bigint, test_rows bigint, "
    "baseline_accuracy double, accuracy double, weighted_f1 double"
)


def quarter_rows(samples: DataFrame) -> DataFrame:
    """Every usable delivery that is a sample's current one at the start of some
    quarter or in the end, found in one pass for all quarters.

    ``known_from`` and ``known_until`` bound the quarters that it is a training row
    of, the latter excluded and null without an end.  ``quarter_start`` is the
    quarter that it is a test row of, null if it is none.
    """
    columns = list(dict.fromkeys([*CURRENT_ROW_ORDER, *CURRENT_ROW_TIE_BREAK]))
    ingested = F.trunc(day_utc("ingested_at"), "quarter")
    deliveries = samples.select("sample_id", F.add_months(ingested, 3).alias("known_from"), *columns)
    # The last delivery within a quarter hides the others at every later start.
    last = latest_per_key(deliveries, ["sample_id", "known_from"], columns)
    last = last.withColumn("usable", usable_condition())
    order = Window.partitionBy("sample_id").orderBy("known_from")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    measured = F.trunc(day_utc("measured_at"), "quarter")
    dated = last.withColumn("known_until", F.lead("known_from").over(order)).withColumn("tested", F.last(measured).over(whole))
    trains = F.col("usable") & (F.col("known_from") <= F.col("tested")) & F.coalesce(F.col("tested") < F.col("known_until"), F.lit(True))
    dated = dated.withColumn("trained", F.max(trains).over(whole))
    test = F.when(F.col("known_until").isNull() & ~F.col("trained"), F.col("tested"))
    return dated.where("usable").select("known_from", "known_until", test.alias("quarter_start"), F.col("quality").alias("label"), *FEATURES)


def _backtest_quarter(rows: DataFrame, start: date) -> DataFrame | None:
    """Fit on what was ingested before ``start`` and score the samples measured
    in the quarter that begins there; None without rows to fit on."""
    first = F.lit(start)
    train = rows.where((F.col("known_from") <= first) & F.coalesce(first < F.col("known_until"), F.lit(True)))
    labels = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()  # one row per quality score
    if not labels:
        return None
    majority = min(labels, key=lambda r: (-r["n"], r["label"]))["label"]
    model = fit_classifier(train, cache=False)
    scored = model.transform(rows.where(F.col("quarter_start") == first)).select(
        "quarter_start", "label", "prediction", F.lit(majority).cast("double").alias("majority")
    )
    # Both predictions come from one pass over the scored rows.
    sides = F.array(
        F.struct(F.lit(True).alias("fitted"), F.col("prediction").alias("p")),
        F.struct(F.lit(False).alias("fitted"), F.col("majority").alias("p")),
    )
    both = scored.select("quarter_start", "label", F.explode(sides).alias("s")).select("quarter_start", "label", "s.*")
    metrics = classification_metrics(both, ["quarter_start", "fitted"], prediction_col="p")
    return checkpointed(
        metrics.groupBy("quarter_start").agg(
            F.lit(sum(r["n"] for r in labels)).cast("bigint").alias("train_rows"),
            F.max("rows").cast("bigint").alias("test_rows"),
            F.max(F.when(~F.col("fitted"), F.col("accuracy"))).alias("baseline_accuracy"),
            F.max(F.when(F.col("fitted"), F.col("accuracy"))).alias("accuracy"),
            F.max(F.when(F.col("fitted"), F.col("weighted_f1"))).alias("weighted_f1"),
        )
    )


def quarterly_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Replay quarterly retraining: per calendar quarter (UTC), the accuracy
    and weighted F1 of a classifier fitted on the samples known before it, on
    the samples measured in it.

    Training rows are the deliveries ingested before the quarter, one per
    sample, so later deliveries never change a quarter's fit.  Test rows leave
    out samples of the training rows.  ``baseline_accuracy`` is that of always
    giving the most frequent training label.  Quarters without training or test
    rows have no row.
    """
    samples = read_table(spark, tables, "wine_samples")
    result = spark.createDataFrame([], _COLUMNS)
    with cached(quarter_rows(samples)) as rows:
        tested = rows.where("quarter_start is not null").select("quarter_start").distinct()
        for quarter in tested.orderBy("quarter_start").collect():  # four a year
            row = _backtest_quarter(rows, quarter["quarter_start"])
            result = result if row is None else result.unionByName(row)
    return result
