"""Jobs over raw CSV sheets received from wineries (``sample_uploads``).

A winery may send the same sheet again: same winery, file name and body.
Such re-sends count once, under the earliest copy (earliest received_at,
then smallest upload_id).  Parsing binds columns by header name; records
that fail the checks, and uploads that lack a required column, are set
aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.columns import FEATURES, LAB_SHEET_ORDER
from cellar.functions.vectors import feature_array
from cellar.operators.linear_scoring import score_with_models, version_matrices
from cellar.operators.prepare import label_in_range
from cellar.session import tables_key, work_path
from cellar.sources.tables import read_if_present, read_table
from cellar.sources.uploads import content_key, parse_sheets, validate_records

ACCEPTED_COLUMNS = [
    "upload_id",
    "line_no",
    "winery_id",
    "sample_ref",
    *LAB_SHEET_ORDER,
    "quality",
    "sample_date",
    "note",
]


def first_copies(uploads: DataFrame) -> DataFrame:
    """upload_id of the first copy of every distinct sheet, and copy counts.

    Grouping is on (winery, file name, body digest), so bodies are not
    shuffled; the first copy is found by a partial min aggregate.
    """
    keyed = content_key(uploads).select("content_key", "upload_id", "received_at")
    return keyed.groupBy("content_key").agg(
        F.min(F.struct("received_at", "upload_id")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("upload_id")).alias("upload_ids"),
        F.max("received_at").alias("last_received_at"),
    )


def distinct_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads without re-sends: only the first copy of each sheet."""
    firsts = first_copies(uploads).select(F.col("first.upload_id").alias("upload_id"))
    return uploads.join(firsts, "upload_id", "left_semi")


def parsed_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sheets, records): header checks per upload and typed records with a
    rejection reason (null when accepted)."""
    sheets, records = parse_sheets(uploads)
    return sheets, validate_records(records)


def spread(frame: DataFrame, scan: DataFrame) -> DataFrame:
    """Spread uploads over every task slot before parsing, when needed.

    Parsing is CPU-bound per upload.  A large table of sheets is read in
    many splits and needs nothing; a small one (often a single file) would
    be parsed by one task, so ``frame`` is repartitioned by upload_id.  The
    decision looks at the plain table ``scan``, whose split count is known
    without running anything.
    """
    slots = frame.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() >= slots:
        return frame
    return frame.repartition(slots, "upload_id")


def ingest_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted, rejected_records, rejected_uploads) for distinct uploads."""
    sheets, records = parsed_uploads(spread(distinct_uploads(uploads), uploads))
    return _split_outcomes(sheets, records)


def _split_outcomes(sheets: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    accepted = records.filter(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)
    rejected_records = records.filter(
        F.col("reason").isNotNull() & (F.col("reason") != "missing_columns")
    ).select("upload_id", "line_no", "winery_id", "reason")
    rejected_uploads = sheets.filter(F.size("missing_columns") > 0).select(
        "upload_id", "winery_id", "missing_columns", F.lit("missing_columns").alias("reason")
    )
    return accepted, rejected_records, rejected_uploads


def accepted_records(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted measurement rows of all distinct uploads (not written)."""
    return ingest_uploads(read_table(spark, tables, "sample_uploads"))[0]


def ingest_lab_uploads(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw uploads into typed measurement rows.

    Each run parses its distinct uploads once into ``<out_dir>/runs/<run>``;
    accepted rows are then appended to ``<out_dir>/measurements`` (uploads
    already present there are skipped, so a rerun appends nothing) and
    rejected uploads and records go to ``<out_dir>/quarantine_uploads`` and
    ``<out_dir>/quarantine_records`` with their reason.  Returns the
    accepted rows of this run's input.
    """
    import uuid

    out_dir = out_dir or work_path(spark, "ingest", tables_key(tables))
    run = f"{out_dir}/runs/{uuid.uuid4().hex}"
    scan = read_table(spark, tables, "sample_uploads")
    sheets, records = parsed_uploads(spread(distinct_uploads(scan), scan))
    records.write.parquet(f"{run}/records")
    sheets.drop("header").write.parquet(f"{run}/sheets")
    accepted, rejected_records, rejected_uploads = _split_outcomes(
        spark.read.parquet(f"{run}/sheets"), spark.read.parquet(f"{run}/records")
    )
    append_new_uploads(spark, accepted, f"{out_dir}/measurements")
    append_new_uploads(spark, rejected_records, f"{out_dir}/quarantine_records")
    append_new_uploads(spark, rejected_uploads, f"{out_dir}/quarantine_uploads")
    return accepted


def append_new_uploads(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append rows of uploads that ``path`` does not hold yet."""
    present = read_if_present(spark, path)
    fresh = rows if present is None else rows.join(present.select("upload_id").distinct(), "upload_id", "left_anti")
    fresh.write.mode("append").parquet(path)


def upload_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per upload (re-sends included): records, accepted and rejected
    counts, missing required columns, whether it is a re-send and a status:
    resend, rejected (missing columns), partial (some records rejected) or
    accepted."""
    uploads = read_table(spark, tables, "sample_uploads")
    sheets, records = parsed_uploads(spread(uploads, uploads))
    counts = records.groupBy("upload_id").agg(
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("int").alias("accepted")
    )
    firsts = first_copies(uploads).select("content_key", F.col("first.upload_id").alias("first_id"))
    keyed = content_key(uploads).select("upload_id", "content_key").join(firsts, "content_key")
    resend = keyed.select("upload_id", (F.col("upload_id") != F.col("first_id")).alias("is_resend"))
    report = (
        sheets.select("upload_id", "winery_id", "records", "missing_columns")
        .join(counts, "upload_id", "left")
        .join(resend, "upload_id")
        .withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(0)))
        .withColumn("rejected", (F.col("records") - F.col("accepted")).cast("int"))
    )
    status = (
        F.when(F.col("is_resend"), "resend")
        .when(F.size("missing_columns") > 0, "rejected")
        .when(F.col("rejected") > 0, "partial")
        .otherwise("accepted")
    )
    return report.select(
        "upload_id",
        "winery_id",
        "records",
        "accepted",
        "rejected",
        "missing_columns",
        "is_resend",
        status.alias("status"),
    )


def duplicate_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of two or more byte-identical uploads (same winery, file name
    and body), with the first copy, all copies and their time span."""
    uploads = read_table(spark, tables, "sample_uploads")
    groups = first_copies(uploads).filter(F.col("copies") >= 2)
    return groups.select(
        F.col("first.upload_id").alias("first_upload_id"),
        F.col("content_key.winery_id").alias("winery_id"),
        "copies",
        "upload_ids",
        F.col("first.received_at").alias("first_received_at"),
        "last_received_at",
    )


def score_ingested_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Score every accepted upload record with the champion model.

    ``agrees`` tells whether the prediction equals the record's own panel
    score (null when the sheet has none).
    """
    from cellar.plans.models import champion_model_selection

    # The champion is one row of model metadata: resolve it once.
    champion = champion_model_selection(spark, tables).filter("champion").first()
    versions = version_matrices(read_table(spark, tables, "model_weights"))
    model = versions.filter(
        (F.col("model_id") == champion["model_id"]) & (F.col("version") == champion["version"])
    ).select("model_id", "version", "intercepts", "coefficients")
    records = accepted_records(spark, tables).select(
        "upload_id", "line_no", "quality", feature_array(FEATURES).alias("features")
    )
    scored = score_with_models(records, model)
    return scored.select(
        "upload_id",
        "line_no",
        "model_id",
        "version",
        "quality",
        "prediction",
        "probability",
        (F.col("prediction") == F.col("quality").cast("double")).alias("agrees"),
    )


def assign_split(features: Column) -> Column:
    """'train', 'validation' or 'test' (80%, 10% and 10% of all distinct
    feature arrays), decided by the features alone."""
    tenth = F.pmod(F.xxhash64(features), F.lit(10))
    return F.when(tenth < 8, "train").when(tenth == 8, "validation").otherwise("test")


def assign_upload_splits(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Divide the labelled upload records into training, validation and test
    sets.

    Equal measurements share a set, whatever their upload, label or note, and
    a record keeps its set when the job runs again or more uploads arrive.
    Each set is a dataset of its own below ``out``: ``split=train``,
    ``split=validation`` and ``split=test``.  An earlier division is replaced.
    """
    labelled = accepted_records(spark, tables).filter(label_in_range("quality"))
    # Adding zero makes -0.0 and 0.0, which are equal, the same bits.
    features = F.transform(feature_array(FEATURES), lambda x: x + F.lit(0.0))
    rows = labelled.select("upload_id", "line_no", F.col("quality").alias("label"), features.alias("features"))
    rows = rows.withColumn("split", assign_split(F.col("features")))
    out = out or work_path(spark, "upload_splits", tables_key(tables))
    rows.write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)
