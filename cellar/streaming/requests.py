"""Streaming scoring and hourly counts of scoring requests.

Requests are read from a folder of Parquet files as they land.  A request
counts once, at its earliest delivery, however late a redelivery arrives:
a streaming aggregate keeps, per request_id, the earliest delivery seen and
the first and last micro-batch in which the id appeared.  A micro-batch
emits only the ids it sees for the first time, with their earliest
delivery in that batch (later batches cannot hold earlier deliveries, as
files land in arrival order).  Nothing is dropped for lateness, so there is
no watermark; for large volumes run the state on the RocksDB provider.

Sinks are ``foreachBatch`` writers into per-batch folders, so a replayed
micro-batch rewrites exactly its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellar.functions.numeric import day_utc
from cellar.plans.requests import REQUEST_COLUMNS, complete_measurements, score_requests
from cellar.sources.tables import SCORE_REQUESTS_SCHEMA
from cellar.streaming.batches import read_batches

# Most files that a micro-batch writes for one submission date.
FILES_PER_DAY = 4

_REST = [c for c in REQUEST_COLUMNS if c not in ("request_id", "arrived_at")]


def request_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCORE_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Per request_id: the earliest delivery so far and the micro-batch
    times (``current_timestamp`` is the batch time) it was first and last
    seen."""
    seen = stream.withColumn("seen", F.current_timestamp())
    return seen.groupBy("request_id").agg(
        F.min(F.struct("arrived_at", *_REST)).alias("r"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )


def new_in_batch(updates: DataFrame) -> DataFrame:
    """Requests whose first delivery is in this micro-batch."""
    return updates.filter(F.col("first_seen") == F.col("last_seen")).select(
        "request_id", *[F.col(f"r.{c}").alias(c) for c in ["arrived_at", *_REST]]
    )


def start_updates(updates: DataFrame, checkpoint_dir: str, handler, available_now: bool) -> StreamingQuery:
    """Hand every micro-batch of changed aggregates to ``handler``."""
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_request_scoring(
    spark: SparkSession,
    source_dir: str,
    weights: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each request once, with the model version in force at its
    submission; each micro-batch appends its predictions under
    ``<sink_dir>/batch_id=<n>``, partitioned by UTC submission date.  A day's
    predictions are brought together first, so the files a batch writes grow with
    its days and not with its tasks.
    ``weights`` is the static published-weights table."""
    updates = first_deliveries(request_stream(spark, source_dir, max_files_per_trigger))

    def score(batch: DataFrame, batch_id: int) -> None:
        scored = score_requests(new_in_batch(batch), weights)
        dated = scored.withColumn("submitted_date", day_utc("submitted_at"))
        # Adaptive execution is off in streams, so a busy day has to be divided here.
        dated = dated.repartition("submitted_date", F.pmod(F.hash("request_id"), F.lit(FILES_PER_DAY)))
        dated.write.mode("overwrite").partitionBy("submitted_date").parquet(f"{sink_dir}/batch_id={batch_id}")

    return start_updates(updates, checkpoint_dir, score, available_now)


def read_scored_requests(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The scored requests committed by :func:`start_request_scoring`."""
    df = read_batches(spark, sink_dir)
    if df is None:
        raise ValueError(f"no committed batch in {sink_dir}")
    return df.select("request_id", "model_id", "version", "submitted_at", "status", "prediction", "probability")


def start_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Distinct and incomplete requests per model and UTC event-time hour.

    Each micro-batch writes the counts its new requests add to their hourly
    windows, old windows included when requests arrive late; the current
    count of a window is the sum over batches.
    """
    updates = first_deliveries(request_stream(spark, source_dir, max_files_per_trigger))

    def count(batch: DataFrame, batch_id: int) -> None:
        fresh = new_in_batch(batch)
        deltas = fresh.groupBy("model_id", F.window("submitted_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.when(complete_measurements(), 0).otherwise(1)).cast("bigint").alias("incomplete"),
        )
        deltas.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    return start_updates(updates, checkpoint_dir, count, available_now)


def read_hourly_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current counts per (model_id, window_start)."""
    df = read_batches(spark, sink_dir)
    if df is None:
        raise ValueError(f"no committed batch in {sink_dir}")
    return df.groupBy("model_id", "window_start").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("incomplete").cast("bigint").alias("incomplete"),
    )
