"""Streaming application of tasting-panel label revisions.

Each micro-batch writes the winning revision (latest revised_at, then largest
revision_id) of every sample it revises.  Readers take the winner over all
batches, so an older revision arriving late never overrides a newer one,
repeated copies change nothing, and the stream needs no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellar.operators.persist import cached
from cellar.plans.revisions import merge_revisions, unknown_sample_revisions, winning_revisions
from cellar.sources.tables import LABEL_REVISIONS_SCHEMA
from cellar.streaming.batches import read_batches, write_batch


def start_revision_stream(
    spark: SparkSession,
    source_dir: str,
    current_samples: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert winning revisions per sample; revisions of unknown samples go
    to ``<sink_dir>/unknown``.  ``current_samples`` is a static table with
    one row per known sample_id (sample_id, original_quality)."""
    reader = spark.readStream.schema(LABEL_REVISIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    revisions = reader.parquet(source_dir)
    known = current_samples.select("sample_id")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as rows:
            write_batch(winning_revisions(rows.join(known, "sample_id", "left_semi")), f"{sink_dir}/winners", batch_id)
            write_batch(unknown_sample_revisions(rows, known), f"{sink_dir}/unknown", batch_id)

    writer = (
        revisions.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_curated_labels(spark: SparkSession, sink_dir: str, current_samples: DataFrame) -> DataFrame:
    """Current samples with the latest committed winning revision applied."""
    batches = read_batches(spark, f"{sink_dir}/winners")
    if batches is not None:
        winners = winning_revisions(batches)
    else:
        winners = spark.createDataFrame([], "sample_id bigint, revised_at timestamp, revision_id bigint, quality int")
    return merge_revisions(current_samples, winners)


def read_unknown_revisions(spark: SparkSession, sink_dir: str) -> DataFrame | None:
    """All revisions of unknown samples, each once."""
    batches = read_batches(spark, f"{sink_dir}/unknown")
    return batches if batches is None else batches.drop("batch_id").distinct()
