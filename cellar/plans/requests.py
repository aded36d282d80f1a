"""Jobs over the scoring-request delivery log (``score_requests``).

The log is at-least-once: a request can be redelivered, identical except
for a later ``arrived_at``.  A request counts once, at its earliest arrival.
Each request names a model; it is scored with the version of that model in
force when it was submitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.columns import FEATURES
from cellar.functions.numeric import complete, day_utc, finite, month_utc
from cellar.functions.vectors import feature_array
from cellar.operators.dedupe import earliest_per_key, latest_per_key
from cellar.operators.joins import bounded_broadcast, one_row_broadcast
from cellar.operators.linear_scoring import (
    MAX_BROADCAST_VERSIONS,
    add_scores,
    as_of_join,
    current_matrices,
    flatten_matrices,
    versions_in_force,
)
from cellar.operators.metrics import classification_metrics
from cellar.operators.persist import cached, checkpointed, report
from cellar.operators.prepare import label_in_range, usable_samples
from cellar.operators.ranking import nearest_rank_percentiles, top_k_per_group, with_ranks
from cellar.operators.scaling import scaler_statistics
from cellar.session import tables_key, work_path
from cellar.sources.tables import path_exists, read_table

REQUEST_COLUMNS = ["request_id", "model_id", "winery_id", "submitted_at", "arrived_at", "measurements"]


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "score_requests")


def distinct_requests(requests: DataFrame, count_col: str | None = None) -> DataFrame:
    """One row per request_id: its earliest delivery."""
    return earliest_per_key(requests.select(*REQUEST_COLUMNS), "request_id", ["arrived_at"], count_col)


def measurement_vector() -> F.Column:
    """The 11 measurements of a request as array<double> in model order."""
    return feature_array(FEATURES, source="measurements")


def complete_measurements() -> F.Column:
    """The struct is present and no field is null or NaN."""
    cond = F.col("measurements").isNotNull()
    for f in FEATURES:
        cond = cond & complete(F.col(f"measurements.{f}"))
    return cond


def finite_measurements() -> F.Column:
    cond = F.col("measurements").isNotNull()
    for f in FEATURES:
        cond = cond & finite(F.col(f"measurements.{f}"))
    return cond


def assemble_feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered request with complete measurements, as a vector in
    model order (redeliveries included, values unchanged)."""
    reqs = _requests(spark, tables)
    return reqs.filter(complete_measurements()).select(
        "request_id", "arrived_at", measurement_vector().alias("features")
    )


def score_requests(requests: DataFrame, weights: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score distinct requests with the version in force at submission.

    status: 'no_model' when no version applies, 'incomplete' when a
    measurement is missing, NaN or infinite, else 'scored'; only scored rows
    carry prediction and probability.  Columns named in ``keep`` pass through.
    """
    versions = versions_in_force(weights)
    rows = requests.select(
        "request_id",
        "model_id",
        "submitted_at",
        measurement_vector().alias("features"),
        finite_measurements().alias("_ok"),
        *keep,
    )
    matched = as_of_join(rows, versions, "submitted_at")
    scored = add_scores(matched, "features", keep_margins=False)
    status = (
        F.when(F.col("version").isNull(), "no_model")
        .when(~F.col("_ok"), "incomplete")
        .otherwise("scored")
    )
    good = status == "scored"
    return scored.select(
        "request_id",
        "model_id",
        "version",
        "submitted_at",
        status.alias("status"),
        F.when(good, F.col("prediction")).alias("prediction"),
        F.when(good, F.col("probability")).alias("probability"),
        *keep,
    )


def scored_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct requests scored by the version in force (not written)."""
    return score_requests(distinct_requests(_requests(spark, tables)), read_table(spark, tables, "model_weights"))


def batch_score_requests(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Score every distinct request and write the predictions partitioned by
    UTC submission date; returns the scored requests."""
    scored = scored_requests(spark, tables)
    out = out or predictions_path(spark, tables)
    _write_by_day(scored.withColumn("submitted_date", day_utc("submitted_at")), out)
    return spark.read.parquet(out).drop("submitted_date")


def predictions_path(spark: SparkSession, tables: str) -> str:
    """Shared folder of the stored predictions for the tables in ``tables``."""
    return work_path(spark, "request_predictions", tables_key(tables))


def _write_by_day(dated: DataFrame, out: str, only_these_days: bool = False) -> None:
    # Group rows by day before writing so each day is written by few tasks;
    # adaptive execution splits a hot day and merges small ones.
    writer = dated.hint("rebalance", "submitted_date").write.mode("overwrite")
    if only_these_days:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("submitted_date").parquet(out)


def rescore_outdated_predictions(spark: SparkSession, tables: str, predictions: str | None = None) -> DataFrame:
    """Score every request again that an older version of its model scored,
    now with the highest version, and bring the stored predictions up to date.

    One row per outdated request, whether or not its prediction changes, with
    the version and prediction in force at submission (``old_version``,
    ``old_prediction``) and the new ones.  ``predictions`` is the folder that
    :func:`batch_score_requests` writes; it is filled first if it is missing.

    Only days that still hold an outdated row are rewritten, each replaced as
    a whole when its new files are complete.  A run that stopped half-way is
    simply repeated, and a repeated run changes nothing.
    """
    out = predictions or predictions_path(spark, tables)
    if not path_exists(spark, out):
        batch_score_requests(spark, tables, out)
    weights = read_table(spark, tables, "model_weights")
    requests = distinct_requests(_requests(spark, tables))
    old = score_requests(requests, weights, keep=["measurements"]).filter("status = 'scored'").select(
        "request_id",
        "model_id",
        F.col("version").alias("old_version"),
        F.col("prediction").alias("old_prediction"),
        measurement_vector().alias("features"),
    )
    newest = flatten_matrices(current_matrices(weights).drop("published_at"))
    outdated = old.join(bounded_broadcast(newest, MAX_BROADCAST_VERSIONS), "model_id").filter("old_version < version")
    rescored = report(
        spark,
        add_scores(outdated, keep_margins=False).select(
            "request_id", "model_id", "old_version", "version", "old_prediction", "prediction", "probability"
        ),
        work_path(spark, "reports", tables_key(tables), "rescored_requests"),
    )

    stored = spark.read.parquet(out)
    replacing = rescored.select("request_id", *[F.col(c).alias(f"_{c}") for c in ("version", "prediction", "probability")])
    merged = stored.join(replacing, "request_id", "left")
    behind = F.col("_version") > F.col("version")
    days = checkpointed(merged.filter(behind).select("submitted_date").distinct())
    updated = merged.join(F.broadcast(days), "submitted_date", "left_semi").select(  # one row per calendar day
        *[
            F.when(behind, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if f"_{c}" in merged.columns else F.col(c)
            for c in stored.columns
        ]
    )
    _write_by_day(updated, out, only_these_days=True)
    return rescored


def labelled_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct requests whose wine the tasting panel has scored, with ``label``:
    the latest follow-up with a valid score (ties to the larger followup_id).  A
    wine that could not be rated never replaces an earlier score."""
    tasted = read_table(spark, tables, "panel_followups").filter(label_in_range("quality"))
    labels = latest_per_key(
        tasted.select("request_id", "tasted_at", "followup_id", F.col("quality").alias("label")),
        "request_id",
        ["tasted_at", "followup_id"],
    ).select("request_id", "label")
    return distinct_requests(_requests(spark, tables)).join(labels, "request_id")


def live_model_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and weighted F1 of real scoring requests, per model, version
    and UTC month of submission, once the tasting panel has scored the wines.
    Requests without a label are not scored at all.
    """
    requests = labelled_requests(spark, tables)
    scored = score_requests(requests, read_table(spark, tables, "model_weights"), keep=["label"])
    months = scored.filter("status = 'scored'").withColumn("month", month_utc("submitted_at"))
    return classification_metrics(months, ["model_id", "version", "month"]).withColumnRenamed("rows", "requests")


def prediction_mix_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per model and UTC day: scored requests per predicted class and each
    class's share of the day's scored requests."""
    scored = scored_requests(spark, tables).filter(F.col("status") == "scored")
    counts = scored.groupBy("model_id", day_utc("submitted_at").alias("day"), "prediction").agg(
        F.count(F.lit(1)).alias("requests")
    )
    totals = counts.groupBy("model_id", "day").agg(F.sum("requests").alias("_day_total"))
    return counts.join(totals, ["model_id", "day"]).select(
        "model_id", "day", "prediction", "requests", (F.col("requests") / F.col("_day_total")).alias("share")
    )


LATE_AFTER_SECONDS = 3600


def request_arrival_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Per model and UTC submission day: requests, median, 99th percentile
    (nearest rank) and largest lag from submission to first arrival, late
    requests (lag over an hour) and redelivered requests."""
    firsts = distinct_requests(_requests(spark, tables), count_col="deliveries")
    lags = firsts.select(
        "model_id",
        day_utc("submitted_at").alias("day"),
        ((F.unix_micros("arrived_at") - F.unix_micros("submitted_at")) / 1e6).alias("lag"),
        "deliveries",
    )
    # One small row per distinct request, read by several passes below: kept
    # for the job instead of deduplicating the log again for each pass.
    with cached(lags) as rows:
        summary = rows.groupBy("model_id", "day").agg(
            F.count(F.lit(1)).alias("requests"),
            F.max("lag").alias("max_lag"),
            F.sum(F.when(F.col("lag") > LATE_AFTER_SECONDS, 1).otherwise(0)).cast("bigint").alias("late_requests"),
            F.sum(F.when(F.col("deliveries") > 1, 1).otherwise(0)).cast("bigint").alias("redelivered"),
        )
        pct = nearest_rank_percentiles(rows, ["model_id", "day"], "lag", {"median_lag": 0.5, "p99_lag": 0.99})
        out = summary.join(pct, ["model_id", "day"]).select(
            "model_id", "day", "requests", "median_lag", "p99_lag", "max_lag", "late_requests", "redelivered"
        )
        return report(spark, out, work_path(spark, "reports", tables_key(tables), "request_arrival_lag"))


def out_of_range_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct requests with at least one measurement outside the training
    range (non-null, not NaN, below the training minimum or above the
    maximum), with the names of those features in model order."""
    train = usable_samples(read_table(spark, tables, "wine_samples"), splits=["train"])
    stats = one_row_broadcast(scaler_statistics(train))
    reqs = distinct_requests(_requests(spark, tables)).crossJoin(stats)
    flags = []
    for f in FEATURES:
        v = F.col(f"measurements.{f}")
        out = v.isNotNull() & ~F.isnan(v) & ((v < F.col(f"{f}__min")) | (v > F.col(f"{f}__max")))
        flags.append(F.when(out, F.lit(f)))
    names = F.filter(F.array(*flags), lambda n: n.isNotNull())
    return (
        reqs.select("request_id", "model_id", names.alias("features_out"))
        .withColumn("out_count", F.size("features_out"))
        .filter(F.col("out_count") > 0)
    )


def low_confidence_requests(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """Per model, the ``k`` scored requests with the smallest gap between the
    two most probable classes (ties to the smaller request_id)."""
    scored = scored_requests(spark, tables).filter(F.col("status") == "scored")
    ordered = F.sort_array("probability", asc=False)
    gaps = scored.select(
        "model_id",
        "request_id",
        ordered[0].alias("top_probability"),
        ordered[1].alias("second_probability"),
    ).withColumn("gap", F.col("top_probability") - F.col("second_probability"))
    top = top_k_per_group(gaps, ["model_id"], [F.col("gap").asc(), F.col("request_id").asc()], k)
    return top.select("model_id", "rank", "request_id", "top_probability", "second_probability", "gap")


PSI_FLOOR = 0.0001
PSI_BINS = 10


def training_deciles(counts: DataFrame) -> DataFrame:
    """Per feature, the 9 decile edges of the training values: the value at
    rank ceil(i * N / 10), i = 1..9, as a sorted array ``edges``.  ``counts`` has
    the number ``n`` of rows for each feature and value."""
    ranked = with_ranks(counts, "feature", "value", "n")
    totals = F.broadcast(counts.groupBy("feature").agg(F.sum("n").alias("total")))  # a row per feature
    reached = [F.min(F.when(F.col("upto") * PSI_BINS >= F.col("total") * i, F.col("value"))) for i in range(1, PSI_BINS)]
    return ranked.join(totals, "feature").groupBy("feature").agg(F.array(*reached).alias("edges"))


def _bin(value: F.Column, edges: F.Column) -> F.Column:
    # Number of edges strictly below the value: 0..9.
    return F.size(F.filter(edges, lambda e: e < value))


def training_bins(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """The training distribution that drift is measured against: per feature
    the decile ``edges``, and the shares ``p0`` to ``p9`` of the training
    values between them.  Both have one row per feature."""
    train = usable_samples(read_table(spark, tables, "wine_samples"), splits=["train"])
    train_long = train.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])).alias("e")
    ).select("e.*")
    # Equal values are counted first.  Fitting the reference distribution reads the
    # counts several times; its results are small (11 x 9 edges, 11 x 10 shares) and
    # are checkpointed before the counts are released.
    with cached(train_long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))) as counts:
        edges = checkpointed(training_deciles(counts))
        binned = counts.join(F.broadcast(edges), "feature").select("feature", "n", _bin(F.col("value"), F.col("edges")).alias("bin"))
        shares = binned.groupBy("feature").agg(
            *[(F.sum(F.when(F.col("bin") == b, F.col("n")).otherwise(0)) / F.sum("n")).alias(f"p{b}") for b in range(PSI_BINS)]
        )
        return edges, checkpointed(shares)


def request_bin_counts(requests: DataFrame, edges: DataFrame, period: F.Column, name: str) -> DataFrame:
    """Finite measurements of ``requests`` per ``period`` (as column ``name``)
    and feature: their ``total`` and the counts ``c0`` to ``c9`` between the
    training deciles."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"measurements.{f}").alias("value")) for f in FEATURES])
    long = requests.select(period.alias(name), F.explode(values).alias("e")).select(name, "e.*").filter(finite("value"))
    binned = long.join(F.broadcast(edges), "feature").select(name, "feature", _bin(F.col("value"), F.col("edges")).alias("bin"))
    # Bin counts as columns: one partial aggregate per (period, feature).
    return _bin_counts(binned, [name])


def stability_index(counts: DataFrame, shares: DataFrame, name: str) -> DataFrame:
    """``name``, ``feature``, ``requests`` and the population stability index
    ``psi`` of bin counts against the training shares.  Shares are floored at
    0.0001 before the log."""
    terms = []
    for b in range(PSI_BINS):
        q = F.greatest(F.col(f"c{b}") / F.col("total"), F.lit(PSI_FLOOR))
        p_b = F.greatest(F.col(f"p{b}"), F.lit(PSI_FLOOR))
        terms.append((q - p_b) * F.log(q / p_b))
    psi = terms[0]
    for t in terms[1:]:
        psi = psi + t
    return counts.join(F.broadcast(shares), "feature").select(name, "feature", F.col("total").alias("requests"), psi.alias("psi"))


def feature_drift_psi(spark: SparkSession, tables: str) -> DataFrame:
    """Population stability index of each feature per UTC month, comparing
    the distinct scoring requests with the training distribution over the
    training deciles."""
    edges, shares = training_bins(spark, tables)
    counts = request_bin_counts(distinct_requests(_requests(spark, tables)), edges, month_utc("submitted_at"), "month")
    return stability_index(counts, shares, "month")


def _bin_counts(binned: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys..., feature): total values and the count in each PSI bin,
    as one partial aggregate."""
    return binned.groupBy(*keys, "feature").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.sum(F.when(F.col("bin") == b, 1).otherwise(0)).alias(f"c{b}") for b in range(PSI_BINS)],
    )
