"""Streaming ingest of raw laboratory uploads.

Each micro-batch keeps, per sheet content (winery, file name, body digest),
the earliest copy in the batch, drops contents already ingested by earlier
batches, parses the rest with the batch parser and writes accepted rows and
quarantined uploads and records to per-batch folders.  A replayed batch
rewrites exactly its own folders, so every record lands once.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellar.operators.dedupe import earliest_per_key
from cellar.operators.joins import bounded_broadcast
from cellar.operators.persist import cached
from cellar.plans.uploads import ACCEPTED_COLUMNS, parsed_uploads
from cellar.sources.tables import SAMPLE_UPLOADS_SCHEMA
from cellar.sources.uploads import content_key
from cellar.streaming.batches import read_batches, write_batch


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, sink_dir: str) -> None:
    keyed = content_key(batch).select("content_key", "received_at", "upload_id")
    candidates = earliest_per_key(keyed, "content_key", ["received_at", "upload_id"])
    seen = read_batches(spark, f"{sink_dir}/contents", before=batch_id)
    with ExitStack() as kept:
        # All writes below share one read of the batch and of the ingested contents.
        kept.enter_context(cached(batch, candidates))
        firsts = candidates
        if seen is not None:
            # The batch's keys are the small side: broadcast them (size-checked)
            # and stream the growing table of ingested contents past them, then
            # drop the few hits.
            keys = bounded_broadcast(candidates.select("content_key"))
            hits = seen.select("content_key").join(keys, "content_key", "left_semi").distinct()
            hits = kept.enter_context(cached(hits))
            firsts = candidates.join(bounded_broadcast(hits), "content_key", "left_anti")
            firsts = kept.enter_context(cached(firsts))
        write_batch(firsts, f"{sink_dir}/contents", batch_id)
        uploads = batch.join(firsts.select("upload_id"), "upload_id", "left_semi")
        sheets, records = kept.enter_context(cached(*parsed_uploads(uploads)))
        write_batch(
            records.filter(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS), f"{sink_dir}/measurements", batch_id
        )
        write_batch(
            records.filter(F.col("reason").isNotNull() & (F.col("reason") != "missing_columns")).select(
                "upload_id", "line_no", "winery_id", "reason"
            ),
            f"{sink_dir}/quarantine_records",
            batch_id,
        )
        write_batch(
            sheets.filter(F.size("missing_columns") > 0).select(
                "upload_id", "winery_id", "missing_columns", F.lit("missing_columns").alias("reason")
            ),
            f"{sink_dir}/quarantine_uploads",
            batch_id,
        )


def start_upload_ingest(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest uploads as they land in ``source_dir``."""
    reader = spark.readStream.schema(SAMPLE_UPLOADS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    uploads = reader.parquet(source_dir)
    writer = (
        uploads.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: ingest_batch(spark, batch, batch_id, sink_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Accepted measurement rows committed so far."""
    df = read_batches(spark, f"{sink_dir}/measurements")
    if df is None:
        raise ValueError(f"no ingested batch in {sink_dir}")
    return df.drop("batch_id").select(*ACCEPTED_COLUMNS)
