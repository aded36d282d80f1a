"""Jobs over the delivered sample sheets (``wine_samples``).

A sample can be delivered several times: exact copies of a sheet line, or
re-sends in later batches.  The *current* row of a sample is the one with
the latest ``ingested_at``, then the largest ``batch_id``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.columns import FEATURES, LAB_SHEET_ORDER
from cellar.functions.numeric import finite, is_infinite, is_nan, month_utc
from cellar.functions.vectors import feature_array
from cellar.operators.joins import bounded_broadcast
from cellar.operators.prepare import (
    complete_condition,
    current_samples,
    finite_condition,
    label_in_range,
    usable_samples,
)
from cellar.session import tables_key, work_path
from cellar.sources.tables import read_table

# Wineries are reference data sized by the number of producers, not by
# sample volume.
MAX_BROADCAST_WINERIES = 1_000_000

DEDUPED_COLUMNS = [
    "sample_id",
    "batch_id",
    "winery_id",
    "wine_type",
    "quality",
    "split",
    "measured_at",
    "ingested_at",
    "deliveries",
]


def _samples(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "wine_samples")


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def dedupe_samples(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the curated one-row-per-sample table and return it.

    Every column of the current row is kept, plus ``deliveries``: how many
    rows were delivered for the sample.  Samples with equal measurements but
    different ids stay separate; nulls and NaN are kept as delivered.
    """
    ws = _samples(spark, tables)
    curated = current_samples(ws, ws.columns, count_col="deliveries")
    out = out or work_path(spark, "curated_samples", tables_key(tables))
    _write(curated, out)
    return spark.read.parquet(out).select(*DEDUPED_COLUMNS)


def drop_incomplete_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows whose label and 11 features are all non-null and not NaN.

    Infinity and any integer quality are kept; nulls elsewhere never remove
    a row; repeated rows stay repeated.
    """
    cols = [
        "sample_id",
        "batch_id",
        "winery_id",
        "quality",
        *LAB_SHEET_ORDER,
        "split",
        "ingested_at",
    ]
    return _samples(spark, tables).select(*cols).filter(complete_condition(["quality", *FEATURES]))


QUARANTINE_REASONS = [
    "missing_label",
    "label_out_of_range",
    "missing_feature",
    "nan_feature",
    "infinite_feature",
    "unknown_winery",
]


def quarantine_invalid_samples(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every delivered row that cannot be used for training, with all reasons.

    Reasons, in order: missing_label, label_out_of_range, missing_feature,
    nan_feature, infinite_feature, unknown_winery (a winery_id that is not
    in ``wineries``).  The rows are written to a side table.
    """
    ws = _samples(spark, tables)
    known = bounded_broadcast(
        read_table(spark, tables, "wineries").select(F.col("winery_id").alias("_known")).distinct(),
        MAX_BROADCAST_WINERIES,
    )
    rows = ws.join(known, ws["winery_id"] == known["_known"], "left")
    q = F.col("quality")

    def any_of(test):
        return F.greatest(*[test(c) for c in FEATURES])

    checks = [
        ("missing_label", q.isNull()),
        ("label_out_of_range", q.isNotNull() & ~label_in_range("quality")),
        ("missing_feature", any_of(lambda c: F.col(c).isNull())),
        ("nan_feature", any_of(is_nan)),
        ("infinite_feature", any_of(is_infinite)),
        ("unknown_winery", F.col("winery_id").isNotNull() & F.col("_known").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )
    bad = rows.select("sample_id", "batch_id", "ingested_at", reasons.alias("reasons")).filter(
        F.size("reasons") > 0
    )
    out = out or work_path(spark, "quarantined_samples", tables_key(tables))
    _write(bad, out)
    return spark.read.parquet(out)


def column_quality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Nulls, NaN, infinities and the finite range of the label and each
    feature, per split, over all delivered rows.

    One grouped aggregate per split computes every column's figures in a
    single pass; the result is then unpivoted to one row per column.
    """
    ws = _samples(spark, tables)
    columns = ["quality", *LAB_SHEET_ORDER]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        x = F.col(c).cast("double")
        ok = finite(c)
        aggs += [
            F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"{c}__nulls"),
            F.sum(F.when(is_nan(c), 1).otherwise(0)).alias(f"{c}__nan"),
            F.sum(F.when(is_infinite(c), 1).otherwise(0)).alias(f"{c}__inf"),
            F.min(F.when(ok, x)).alias(f"{c}__min"),
            F.max(F.when(ok, x)).alias(f"{c}__max"),
        ]
    per_split = ws.groupBy("split").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
                F.col(f"{c}__nan").cast("bigint").alias("nan_values"),
                F.col(f"{c}__inf").cast("bigint").alias("infinite_values"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in columns
        ]
    )
    return per_split.select("split", "rows", F.explode(entries).alias("p")).select(
        "split",
        "p.column_name",
        "rows",
        "p.nulls",
        "p.nan_values",
        "p.infinite_values",
        "p.min_value",
        "p.max_value",
    )


LATE_AFTER_SECONDS = 7 * 86400


def late_sample_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC month of measurement: rows, rows ingested more than 7 days
    after measurement, the largest delay in days and the mean in hours."""
    ws = _samples(spark, tables)
    delay = (F.unix_micros("ingested_at") - F.unix_micros("measured_at")) / 1e6
    rows = ws.select(month_utc("measured_at").alias("month"), delay.alias("delay"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("delay") > LATE_AFTER_SECONDS, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        (F.max("delay") / 86400.0).alias("max_delay_days"),
        (F.avg("delay") / 3600.0).alias("mean_delay_hours"),
    )


def duplicate_measurement_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct samples whose label and 11 measurements are all equal.

    Grouping treats null as equal to null and NaN as equal to NaN.  Only
    groups of two or more samples are reported, with their sorted ids.
    """
    cur = current_samples(_samples(spark, tables), ["quality", *FEATURES], values_only=True)
    groups = cur.groupBy("quality", *FEATURES).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sort_array(F.collect_list("sample_id")).alias("sample_ids"),
    )
    first = F.get("sample_ids", F.lit(0)).alias("first_sample_id")
    return groups.filter(F.col("samples") >= 2).select(first, "samples", "sample_ids", "quality")


def _prepared(samples: DataFrame) -> DataFrame:
    cur = current_samples(samples, ["split", "quality", *FEATURES])
    return cur.filter(complete_condition(["quality", *FEATURES])).select(
        "sample_id",
        "split",
        F.col("quality").alias("label"),
        feature_array(FEATURES).alias("features"),
    )


def prepare_training_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the clean labelled table and return it.

    One row per complete current sample: label and the 11 features (null
    or NaN removes a sample, infinity does not; any integer quality is
    kept).  ``features`` is an array of doubles in model order.  An earlier
    version of the table is replaced.
    """
    out = out or work_path(spark, "training_table", tables_key(tables))
    _write(_prepared(_samples(spark, tables)), out)
    return spark.read.parquet(out)


DEFAULT_AS_OF = "2025-01-01 00:00:00"


def as_of_training_table(
    spark: SparkSession, tables: str, cutoff: str | datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The clean labelled table as it stood at ``cutoff`` (UTC).

    Rows ingested after the cutoff are invisible, so an earlier training run
    can be reproduced exactly.  The filter reaches the Parquet scan.
    """
    if isinstance(cutoff, str):
        # A text cutoff is read as UTC wall-clock time, whatever the session zone.
        ts = F.to_timestamp(F.lit(cutoff + "Z"), "yyyy-MM-dd HH:mm:ssX")
    else:
        ts = F.lit(cutoff)
    visible = _samples(spark, tables).filter(F.col("ingested_at") <= ts)
    return _prepared(visible)


def preview_samples(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` prepared samples with the smallest sample_id.

    Spark keeps a bounded top-n per task and merges them, so the preview
    never sorts the whole table.
    """
    from cellar.operators.prepare import preview

    prepared = _prepared(_samples(spark, tables))
    return preview(prepared, n, ["sample_id", "label", "features"], ["sample_id"])


def approx_distinct_samples_by_winery(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Per winery and UTC month: exact delivered rows and a HyperLogLog++
    estimate of distinct sample ids (relative standard deviation ``rsd``)."""
    ws = _samples(spark, tables).filter(F.col("winery_id").isNotNull())
    return ws.groupBy("winery_id", month_utc("measured_at").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("sample_id", rsd).alias("approx_samples"),
    )


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_feature_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each feature over current samples whose 11
    features are all finite (label not required).

    ``percentile_approx`` keeps a bounded sketch per task; the rank error is
    at most N / ``accuracy``.
    """
    cur = current_samples(_samples(spark, tables), FEATURES).filter(finite_condition(FEATURES))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    sketch = cur.agg(
        *[F.percentile_approx(F.col(f).cast("double"), qs, accuracy).alias(f) for f in FEATURES]
    )
    entries = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.lit(q).alias("q"), F.col(f)[i].alias("value"))
            for f in FEATURES
            for i, q in enumerate(QUANTILES)
        ]
    )
    return sketch.select(F.explode(entries).alias("e")).select("e.feature", "e.q", "e.value")


def quality_profile_by_winery(spark: SparkSession, tables: str) -> DataFrame:
    """Panel quality of each winery's current samples, with name and region."""
    cur = current_samples(_samples(spark, tables), ["winery_id", "quality"])
    rated = cur.filter(F.col("winery_id").isNotNull() & label_in_range("quality"))
    profile = rated.groupBy("winery_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("quality").alias("mean_quality"),
        F.avg(F.when(F.col("quality") >= 7, 1.0).otherwise(0.0)).alias("top_share"),
        F.min("quality").alias("lowest_quality"),
        F.max("quality").alias("highest_quality"),
    )
    wineries = bounded_broadcast(
        read_table(spark, tables, "wineries").select(
            F.col("winery_id").alias("_wid"), "winery_name", "region"
        ),
        MAX_BROADCAST_WINERIES,
    )
    return profile.join(wineries, profile["winery_id"] == wineries["_wid"], "left").select(
        "winery_id",
        "winery_name",
        "region",
        "samples",
        "mean_quality",
        "top_share",
        "lowest_quality",
        "highest_quality",
    )


def labelled_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The sheet preparation chain applied to every delivered row: rename,
    select label and features, drop rows with a null or NaN, and assemble
    the feature vector (returned as array<double>).

    Unlike :func:`prepare_training_table` it neither deduplicates samples
    nor filters the label range: it treats the table as one laboratory
    sheet.
    """
    from pyspark.ml.functions import vector_to_array

    from cellar.operators.prepare import prepare_dataset

    prepared = prepare_dataset(_samples(spark, tables), label_col="label", keep=["sample_id"])
    return prepared.select("sample_id", "label", vector_to_array("features").alias("features"))


SPLITS = ("train", "validation", "test")


def split_leakage_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many usable samples of one split also occur in another one, which
    makes reported scores look too good.

    Six rows, one per ordered pair of splits: ``rows`` of ``split``, those whose
    sample_id also has a usable row in ``other_split``, those whose 11 features
    all occur there, and ``leaked``, those counted in either.  Samples are
    counted per distinct measurement before they are compared, so very many
    samples with equal measurements stay a few rows.
    """
    usable = usable_samples(read_table(spark, tables, "wine_samples"), splits=SPLITS, values_only=True)
    by_sample = Window.partitionBy("sample_id")  # at most one row per split
    usable = usable.withColumn("_sample_splits", F.collect_set("split").over(by_sample))
    pairs = [(s, o) for s in SPLITS for o in SPLITS if s != o]

    def in_split(split: str) -> Column:
        return F.count_if(F.col("split") == split).alias(split)

    def in_both(split: str, other: str) -> Column:
        shared = (F.col("split") == split) & F.array_contains("_sample_splits", other)
        return F.count_if(shared).alias(f"{split}_{other}")

    # One row per distinct measurement: its samples of each split, and those of
    # them that are also in another split by their id.
    counted = usable.groupBy(*FEATURES).agg(*map(in_split, SPLITS), *[in_both(s, o) for s, o in pairs])

    def total(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0))

    def figures(split: str, other: str) -> Column:
        rows, same_sample, same_features = F.col(split), F.col(f"{split}_{other}"), F.col(other) > 0
        return F.struct(
            F.lit(split).alias("split"),
            F.lit(other).alias("other_split"),
            total(rows).alias("rows"),
            total(same_sample).alias("shared_samples"),
            total(F.when(same_features, rows)).alias("shared_features"),
            total(F.when(same_features, rows).otherwise(same_sample)).alias("leaked"),
        )

    return counted.agg(F.array(*[figures(s, o) for s, o in pairs]).alias("pairs")).select(F.inline("pairs"))
