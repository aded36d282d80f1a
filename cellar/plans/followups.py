"""What the tasting panel's later scores tell about models and about itself.

``panel_followups`` scores wines some time after they were sent for scoring.
This module corrects the confidence of published models by these scores, and
estimates how reliable each panel reviewer is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.columns import MAX_QUALITY, MIN_QUALITY
from cellar.operators.dedupe import latest_per_key
from cellar.operators.joins import bounded_broadcast
from cellar.operators.linear_scoring import MAX_BROADCAST_VERSIONS, add_scores, current_matrices, flatten_matrices
from cellar.operators.persist import cached, checkpointed, report
from cellar.operators.prepare import label_in_range
from cellar.plans.requests import labelled_requests, measurement_vector, score_requests
from cellar.session import tables_key, work_path
from cellar.sources.tables import read_table

COLDEST, HOTTEST = 0.1, 10.0
MOST_STEPS = 60
STEP_TOLERANCE = 1e-11

EM_ROUNDS = 50
SCORES = range(MIN_QUALITY, MAX_QUALITY + 1)


def _softmax_sums(b: str, n_classes: int) -> tuple[str, str, str, str]:
    """SQL of the sums over classes of ``exp(b * (z - largest z))``, and of the
    same times ``z`` and its square, and of the log of the first plus the shift.
    Margins ``z0``, ``z1`` ... are relative to the largest; missing ones are null."""
    terms = [(f"exp({b} * z{k})", f"z{k}") for k in range(n_classes)]
    total = " + ".join(f"coalesce({e}, 0D)" for e, _ in terms)
    first = " + ".join(f"coalesce({e} * {z}, 0D)" for e, z in terms)
    second = " + ".join(f"coalesce({e} * {z} * {z}, 0D)" for e, z in terms)
    return f"({total})", f"({first})", f"({second})", f"ln({total})"


def fit_temperatures(margins: DataFrame, n_classes: int) -> DataFrame:
    """``(model_id, temperature)``: for each model the T from 0.1 to 10 at which
    ``softmax(margins / T)`` has the smallest log loss; 1 if all do equally well.

    ``margins`` has ``model_id``, ``z_label`` and ``z0``, ``z1`` ..., the margins
    less the row's largest one.  The log loss is convex in 1/T, so Newton steps,
    kept between the points where its slope is known to fall and to rise, find the
    one minimum.  Each step is one aggregation over the rows for all models.
    """

    def slopes(at: str) -> tuple[str, str]:
        total, first, second, _ = _softmax_sums(at, n_classes)
        return f"{first} / {total} - z_label", f"{second} / {total} - pow({first} / {total}, 2)"

    low, high = 1 / HOTTEST, 1 / COLDEST
    ends = margins.groupBy("model_id").agg(
        F.expr(f"sum({slopes(f'{low}D')[0]})").alias("g_low"), F.expr(f"sum({slopes(f'{high}D')[0]})").alias("g_high")
    )
    flat = "g_low = 0 and g_high = 0"
    models = checkpointed(
        ends.selectExpr(
            "model_id",
            f"case when {flat} then 1D when g_low >= 0 then {low}D when g_high <= 0 then {high}D else 1D end as b",
            f"{low}D as low",
            f"{high}D as high",
            f"({flat}) or g_low >= 0 or g_high <= 0 as done",
        )
    )
    for _ in range(MOST_STEPS):
        if models.where("not done").isEmpty():
            break
        rows = margins.join(bounded_broadcast(models.where("not done").select("model_id", "b"), MAX_BROADCAST_VERSIONS), "model_id")
        slope, bend = slopes("b")
        sums = rows.groupBy("model_id").agg(F.expr(f"sum({slope})").alias("g"), F.expr(f"sum({bend})").alias("h"))
        step = models.join(sums, "model_id", "left").selectExpr(
            "*", "if(g < 0, b, low) as low_", "if(g > 0, b, high) as high_", "b - try_divide(g, h) as newton"
        )
        step = step.selectExpr("*", "if(newton > low_ and newton < high_, newton, (low_ + high_) / 2) as next")
        models = checkpointed(
            step.selectExpr(
                "model_id",
                "if(done or g = 0, b, next) as b",
                "if(done, low, low_) as low",
                "if(done, high, high_) as high",
                f"done or g = 0 or abs(next - b) <= {STEP_TOLERANCE} * b as done",
            )
        )
    return models.selectExpr("model_id", "1 / b as temperature")


def recalibrate_probabilities(spark: SparkSession, tables: str, temperatures_out: str | None = None) -> DataFrame:
    """One temperature per current model, at which its confidence fits the
    panel's scores of wines that were sent for scoring.

    Dividing the margins by a temperature changes no prediction, only how sure
    the model claims to be.  Reported per model: accuracy, and mean confidence and
    log loss before and after.  The table ``(model_id, version, temperature)`` is
    written to ``temperatures_out`` for :func:`calibrated_probabilities`.

    Requests count whichever version scored them.  Labels for which the highest
    version has no class are left out.
    """
    weights = read_table(spark, tables, "model_weights")
    newest = flatten_matrices(current_matrices(weights).drop("published_at"))
    n_classes = sum(c.startswith("__b") for c in newest.columns)
    scored = score_requests(labelled_requests(spark, tables), weights, keep=["label", "measurements"])
    rows = scored.where("status = 'scored'").select("model_id", "label", measurement_vector().alias("features"))
    rows = add_scores(rows.join(bounded_broadcast(newest, MAX_BROADCAST_VERSIONS), "model_id"))
    top = "array_max(raw_prediction)"
    rows = rows.selectExpr(
        "model_id",
        "version",
        "prediction = label as hit",
        f"get(raw_prediction, label) - {top} as z_label",
        *[f"raw_prediction[{k}] - {top} as z{k}" for k in range(n_classes)],
    ).where("z_label is not null")
    with cached(rows) as margins:
        temperatures = fit_temperatures(margins, n_classes)

        def confidence_and_loss(b: str, name: str):
            total, _, _, log_total = _softmax_sums(b, n_classes)
            return F.expr(f"avg(1 / {total})").alias(f"confidence_{name}"), F.expr(f"avg({log_total} - {b} * z_label)").alias(f"log_loss_{name}")

        fitted = margins.join(bounded_broadcast(temperatures, MAX_BROADCAST_VERSIONS), "model_id").withColumn("b", F.expr("1 / temperature"))
        figures = fitted.groupBy("model_id", "version", "temperature").agg(
            F.count("*").alias("requests"),
            F.avg(F.col("hit").cast("double")).alias("accuracy"),
            *confidence_and_loss("1D", "before"),
            *confidence_and_loss("b", "after"),
        )
        # Where the best temperature is 1, rounding must not make things worse.
        worse = "log_loss_after > log_loss_before"
        out = figures.selectExpr(
            "model_id",
            "version",
            "requests",
            f"if({worse}, 1D, temperature) as temperature",
            "accuracy",
            "confidence_before",
            f"if({worse}, confidence_before, confidence_after) as confidence_after",
            "log_loss_before",
            f"if({worse}, log_loss_before, log_loss_after) as log_loss_after",
        )
        result = report(spark, out, work_path(spark, "reports", tables_key(tables), "recalibration"))
    path = temperatures_out or work_path(spark, "temperatures", tables_key(tables))
    result.select("model_id", "version", "temperature").write.mode("overwrite").parquet(path)
    return result


def calibrated_probabilities(scored: DataFrame, temperatures: DataFrame) -> DataFrame:
    """``scored`` with ``probability`` at the temperature of its model version.

    Scaling margins by 1/T raises each probability to that power, so the
    probabilities are all that is needed.  Rows of a version without a temperature
    and rows without probabilities stay as they are.
    """
    known = temperatures.select("model_id", "version", F.col("temperature").alias("__t"))
    rows = scored.join(bounded_broadcast(known, MAX_BROADCAST_VERSIONS), ["model_id", "version"], "left")
    raised = F.transform("probability", lambda p: F.pow(p / F.array_max("probability"), 1 / F.col("__t")))
    total = F.aggregate(raised, F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0)))
    calibrated = F.when(F.col("__t").isNull(), F.col("probability")).otherwise(F.transform(raised, lambda x: x / total))
    return rows.withColumn("probability", calibrated).select(*scored.columns)


def panel_ratings(followups: DataFrame) -> DataFrame:
    """One valid score per request and reviewer, the latest, of requests that at
    least two reviewers scored: ``(request_id, reviewer, quality)``."""
    valid = followups.where(label_in_range("quality") & F.col("reviewer").isNotNull()).select("request_id", "reviewer", "tasted_at", "followup_id", "quality")
    latest = latest_per_key(valid, ["request_id", "reviewer"], ["tasted_at", "followup_id"])
    several = latest.groupBy("request_id").agg(F.collect_list(F.struct("reviewer", "quality")).alias("r")).where("size(r) > 1")
    return several.select("request_id", F.explode("r").alias("r")).select("request_id", "r.*")


@dataclass
class ReviewerErrors:
    """Logs of how often each reviewer gives each score, by true score, and of
    how often each true score occurs.  Both are tables of ``len(SCORES)`` numbers
    for each reviewer and score: small, like the coefficients of a fit."""

    given: DataFrame
    occurs: list[float]

    @classmethod
    def of(cls, spark: SparkSession, counts: pd.DataFrame) -> ReviewerErrors:
        weight = np.array(counts["n"].tolist()).reshape(-1, len(SCORES))
        totals = pd.DataFrame(weight).groupby(counts["reviewer"]).transform("sum").to_numpy()
        requests = np.array(counts["s"].tolist()).reshape(-1, len(SCORES)).sum(axis=0)
        with np.errstate(divide="ignore"):
            logs = np.log(np.divide(weight, totals, out=np.zeros_like(weight), where=totals > 0))
            occurs = np.log(requests / requests.sum())
        rows = zip(counts["reviewer"].tolist(), counts["quality"].tolist(), logs.tolist(), strict=True)
        return cls(spark.createDataFrame([*rows], "reviewer string, quality int, log_e array<double>"), occurs.tolist())


def _weighted(ratings: DataFrame, errors: ReviewerErrors | None) -> DataFrame:
    """``(request_id, ratings, w)``: each request's ratings and its weights over
    the true scores; without ``errors`` these are the shares of its ratings."""
    rated = F.collect_list(F.struct("reviewer", "quality")).alias("ratings")
    if errors is None:
        shares = F.array(*[F.avg((F.col("quality") == c).cast("double")) for c in SCORES])
        return ratings.groupBy("request_id").agg(rated, shares.alias("w"))
    # Products as sums of logs; a score that a reviewer never gives for c has the
    # log of 0, which is minus infinity and excludes c.
    logs = F.array(*[F.sum(F.col("log_e")[c]) + F.lit(errors.occurs[c]) for c in SCORES])
    sums = ratings.join(bounded_broadcast(errors.given), ["reviewer", "quality"]).groupBy("request_id").agg(rated, logs.alias("l"))
    sums = sums.withColumn("w", F.expr("transform(l, x -> exp(x - array_max(l)))"))
    return sums.select("request_id", "ratings", F.expr("transform(w, x -> x / aggregate(w, 0D, (a, y) -> a + y))").alias("w"))


def estimate_true_scores(ratings: DataFrame, rounds: int = EM_ROUNDS) -> DataFrame:
    """Each request's weights over the true scores, ``(request_id, ratings, w)``,
    after ``rounds`` rounds of expectation-maximisation.

    A round counts, for every reviewer, how often each score was given for each
    true score, weighted by what is believed of the requests, and then believes
    what these counts say.  ``ratings`` should be cached and dealt by request_id:
    then only the counts, a few numbers per reviewer, are exchanged.
    """
    errors = None
    for _ in range(rounds):
        given = _weighted(ratings, errors).select(F.explode("ratings").alias("r"), "w", F.size("ratings").alias("size"))
        counts = given.groupBy("r.reviewer", "r.quality").agg(
            F.array(*[F.sum(F.col("w")[c]) for c in SCORES]).alias("n"),
            # Each request counts once among all requests.
            F.array(*[F.sum(F.col("w")[c] / F.col("size")) for c in SCORES]).alias("s"),
        )
        if (rows := counts.toPandas()).empty:
            break
        errors = ReviewerErrors.of(ratings.sparkSession, rows)
    return _weighted(ratings, errors)


def reviewer_reliability(spark: SparkSession, tables: str, scores_out: str | None = None) -> DataFrame:
    """How often, and in which direction, each panel reviewer errs, judged by
    wines that several reviewers scored although nobody knows the true score.

    ``error_rate`` is the mean weight of other scores than the one given, ``bias``
    the mean of the score given less the expected true score.  The most probable
    true score of each request (ties to the lower) is written to ``scores_out``.
    """
    ratings = panel_ratings(read_table(spark, tables, "panel_followups"))
    with cached(ratings) as rows:
        judged = estimate_true_scores(rows)
        path = scores_out or work_path(spark, "panel_scores", tables_key(tables))
        best = F.expr("array_position(w, array_max(w)) - 1").cast("int")
        judged.select("request_id", best.alias("quality"), F.array_max("w").alias("probability"), "ratings", "w").write.mode("overwrite").parquet(path)
    given = spark.read.parquet(path).select(F.explode("ratings").alias("r"), "w").select("r.*", "w")
    expected = " + ".join(f"{c} * w[{c}]" for c in SCORES)
    return given.groupBy("reviewer").agg(
        F.count("*").alias("ratings"),
        F.expr("avg(1 - w[quality])").alias("error_rate"),
        F.expr(f"avg(quality - ({expected}))").alias("bias"),
    )
