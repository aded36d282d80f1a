"""Label revisions by the tasting panel and incremental curation of samples.

A revision replaces a sample's quality; a null quality withdraws the label.
The revision that counts is the one with the latest ``revised_at``, ties to
the larger ``revision_id``.  Choosing it is a maximum, so applying the same
revisions again, in any order or in any batches, gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.columns import CURRENT_ROW_ORDER, CURRENT_ROW_TIE_BREAK
from cellar.operators.dedupe import latest_per_key
from cellar.operators.metrics import classification_metrics
from cellar.operators.prepare import current_samples, label_in_range
from cellar.plans.models import scored_samples
from cellar.session import tables_key, work_path
from cellar.sources.tables import read_if_present, read_table

REVISION_ORDER = ["revised_at", "revision_id"]


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """One revision per sample: latest revised_at, then largest revision_id."""
    cols = ["sample_id", "revised_at", "revision_id", "quality"]
    return latest_per_key(revisions.select(*cols), "sample_id", REVISION_ORDER)


def merge_revisions(samples: DataFrame, winners: DataFrame) -> DataFrame:
    """Current samples (sample_id, original_quality) with their winning revision."""
    s = samples.alias("s")
    w = winners.alias("w")
    joined = s.join(w, F.col("s.sample_id") == F.col("w.sample_id"), "left")
    revised = F.col("w.sample_id").isNotNull()
    return joined.select(
        F.col("s.sample_id").alias("sample_id"),
        F.col("s.original_quality").alias("original_quality"),
        F.when(revised, F.col("w.quality")).otherwise(F.col("s.original_quality")).alias("quality"),
        F.col("w.revision_id").alias("revision_id"),
        F.col("w.revised_at").alias("revised_at"),
    )


def unknown_sample_revisions(revisions: DataFrame, samples: DataFrame) -> DataFrame:
    """Revisions whose sample_id has no delivered sample row; repeated copies
    count once."""
    known = samples.select("sample_id").distinct()
    return revisions.distinct().join(known, "sample_id", "left_anti")


def _current_originals(samples: DataFrame) -> DataFrame:
    return current_samples(samples, ["quality"]).select(
        "sample_id", F.col("quality").alias("original_quality")
    )


def revised_labels(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """(labels, unknown): every current sample with its latest label, and the
    revisions that refer to no known sample."""
    samples = read_table(spark, tables, "wine_samples")
    revisions = read_table(spark, tables, "label_revisions")
    labels = merge_revisions(_current_originals(samples), winning_revisions(revisions))
    return labels, unknown_sample_revisions(revisions, samples)


def apply_label_revisions(
    spark: SparkSession, tables: str, out: str | None = None, unknown_out: str | None = None
) -> DataFrame:
    """Write the curated labels (one row per current sample) and the side
    table of revisions for unknown samples; return the curated labels."""
    labels, unknown = revised_labels(spark, tables)
    out = out or work_path(spark, "curated_labels", tables_key(tables))
    unknown_out = unknown_out or work_path(spark, "unknown_sample_revisions", tables_key(tables))
    labels.write.mode("overwrite").parquet(out)
    unknown.write.mode("overwrite").parquet(unknown_out)
    return spark.read.parquet(out)


def metrics_after_label_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Test accuracy and weighted F1 of each current model against the
    original labels and against the revised labels.

    Samples are chosen by their original label; under 'revised' those whose
    revised label is withdrawn or out of range are left out.
    """
    scored = scored_samples(spark, tables)
    labels, _ = revised_labels(spark, tables)
    revised = labels.filter(label_in_range("quality")).select(
        "sample_id", F.col("quality").alias("revised_label")
    )
    original = scored.select("model_id", F.lit("original").alias("labels"), "label", "prediction")
    with_revised = scored.join(revised, "sample_id").select(
        "model_id", F.lit("revised").alias("labels"), F.col("revised_label").alias("label"), "prediction"
    )
    return classification_metrics(original.unionByName(with_revised), ["model_id", "labels"])


def revision_impact_by_reviewer(spark: SparkSession, tables: str) -> DataFrame:
    """Audit of label revisions per panel reviewer.

    Repeated copies of a revision count once.  Per reviewer: revisions and
    distinct samples revised; unknown_samples = revisions naming no
    delivered sample; winning = revisions that are the latest revision of
    their (known) sample; changed = winning revisions whose quality differs
    from the sample's original quality (a withdrawal counts as a change);
    mean_abs_change = mean |revised - original| over winning revisions where
    both are present.
    """
    samples = read_table(spark, tables, "wine_samples")
    revisions = read_table(spark, tables, "label_revisions").select(
        "revision_id", "sample_id", "quality", "reviewer", "revised_at"
    ).distinct()
    originals = _current_originals(samples)
    winners = winning_revisions(revisions).select(
        "sample_id", F.col("revision_id").alias("_winner")
    )
    known = originals.withColumn("_is_known", F.lit(True))
    marked = revisions.join(known, "sample_id", "left").join(winners, "sample_id", "left")
    is_known = F.coalesce(F.col("_is_known"), F.lit(False))
    wins = is_known & (F.col("revision_id") == F.col("_winner"))
    changed = wins & ~F.col("quality").eqNullSafe(F.col("original_quality"))
    delta = F.when(wins, F.abs(F.col("quality") - F.col("original_quality")))
    return marked.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_distinct("sample_id").alias("samples"),
        F.sum(F.when(~is_known, 1).otherwise(0)).cast("bigint").alias("unknown_samples"),
        F.sum(F.when(wins, 1).otherwise(0)).cast("bigint").alias("winning"),
        F.sum(F.when(changed, 1).otherwise(0)).cast("bigint").alias("changed"),
        F.avg(delta.cast("double")).alias("mean_abs_change"),
    )


# ---------------------------------------------------------------------------
# Incremental merge of newly ingested sample rows.

CURATED_COLUMNS = [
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

# The curated table keeps every column that decides which delivery is
# current, so merging runs picks the same row as deduplicating at once.
_MERGE_ORDER = [*CURRENT_ROW_ORDER, *CURRENT_ROW_TIE_BREAK]


def _stored(df: DataFrame) -> DataFrame:
    return df.select("sample_id", *_MERGE_ORDER, "deliveries")


def merge_sample_run(curated: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Upsert one run of new delivered rows into the curated table.

    The run is first reduced to one row per sample (partial aggregation
    before the shuffle); a row replaces the stored one when its (ingested_at,
    batch_id) is larger, and deliveries add up.
    """
    run = latest_per_key(
        new_rows.select("sample_id", *_MERGE_ORDER), "sample_id", _MERGE_ORDER, count_col="deliveries"
    )
    if curated is None:
        return _stored(run)
    both = _stored(curated).unionByName(run)
    merged = both.groupBy("sample_id").agg(
        F.max(F.struct(*_MERGE_ORDER)).alias("_row"), F.sum("deliveries").alias("deliveries")
    )
    return merged.select("sample_id", *[F.col(f"_row.{c}").alias(c) for c in _MERGE_ORDER], "deliveries")


def _committed_runs(spark: SparkSession, state_dir: str) -> DataFrame | None:
    return read_if_present(spark, f"{state_dir}/runs")


def incremental_sample_merge_run(
    spark: SparkSession, samples: DataFrame, state_dir: str, high_water_mark
) -> bool:
    """Consume rows with ingested_at in (previous mark, ``high_water_mark``].

    Each committed run writes a new version of the curated table and then
    records (run, mark, version path) in a run log; the log entry is the
    commit.  A run whose mark is not above the last committed one changes
    nothing, and a run that stopped before its commit is simply redone.
    Returns True when a run was committed.
    """
    runs = _committed_runs(spark, state_dir)
    last = runs.orderBy(F.desc("run")).first() if runs is not None else None
    previous_mark = last["high_water_mark"] if last else None
    hwm = F.lit(high_water_mark).cast("timestamp")
    if previous_mark is not None:
        ahead = spark.range(1).select((hwm > F.lit(previous_mark)).alias("ahead")).first()["ahead"]
        if not ahead:
            return False
    window = samples.filter(F.col("ingested_at") <= hwm)
    if previous_mark is not None:
        window = window.filter(F.col("ingested_at") > F.lit(previous_mark))
    curated = spark.read.parquet(last["table"]) if last else None
    run_no = (last["run"] + 1) if last else 1
    table = f"{state_dir}/versions/run={run_no}"
    merge_sample_run(curated, window).write.mode("overwrite").parquet(table)
    entry = spark.createDataFrame(
        [(run_no, table)], "run int, table string"
    ).withColumn("high_water_mark", hwm)
    entry.write.mode("append").parquet(f"{state_dir}/runs")
    return True


def curated_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The curated samples table of the last committed run."""
    runs = _committed_runs(spark, state_dir)
    if runs is None:
        raise ValueError(f"no committed run in {state_dir}")
    last = runs.orderBy(F.desc("run")).first()
    return spark.read.parquet(last["table"]).select(*CURATED_COLUMNS)


def incremental_sample_merge(
    spark: SparkSession, tables: str, state_dir: str | None = None, marks=None
) -> DataFrame:
    """Merge delivered sample rows into the curated table run by run.

    ``marks`` are the high-water marks (ingest times) of successive runs;
    by default one run consumes everything ingested so far.  Runs already
    committed are skipped, so calling this again changes nothing.  Returns
    the curated table of the last committed run.
    """
    samples = read_table(spark, tables, "wine_samples")
    state_dir = state_dir or work_path(spark, "incremental_samples", tables_key(tables))
    if marks is None:
        marks = [samples.agg(F.max("ingested_at").alias("m")).first()["m"]]
    for mark in marks:
        incremental_sample_merge_run(spark, samples, state_dir, mark)
    return curated_table(spark, state_dir)
