"""Feature drift of the request stream over sliding windows.

A request adds to the bin counts of its UTC day, however late it arrives.  A
window's counts are the sum of its days, so a late request changes every window
that covers it, and the stream writes each value once instead of once per
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellar.plans.requests import PSI_BINS, request_bin_counts, stability_index
from cellar.streaming.batches import read_batches, write_batch
from cellar.streaming.requests import first_deliveries, new_in_batch, request_stream, start_updates

WINDOW_DAYS = 7
DAY_MICROS = 86_400_000_000


def start_feature_drift(
    spark: SparkSession,
    source_dir: str,
    edges: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count each request's measurements once, per UTC day, feature and
    training decile.  ``edges`` comes from
    :func:`cellar.plans.requests.training_bins`."""
    updates = first_deliveries(request_stream(spark, source_dir, max_files_per_trigger))

    def count(batch: DataFrame, batch_id: int) -> None:
        submitted = F.unix_micros("submitted_at")
        day = F.timestamp_micros(submitted - F.pmod(submitted, F.lit(DAY_MICROS)))  # midnight UTC
        write_batch(request_bin_counts(new_in_batch(batch), edges, day, "day"), sink_dir, batch_id)

    return start_updates(updates, checkpoint_dir, count, available_now)


def read_feature_drift(spark: SparkSession, sink_dir: str, shares: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Current stability index per feature and window of ``days`` days; a
    window starts at every midnight UTC."""
    counts = read_batches(spark, sink_dir)
    if counts is None:
        raise ValueError(f"no committed batch in {sink_dir}")
    columns = ["total", *[f"c{b}" for b in range(PSI_BINS)]]
    daily = counts.groupBy("day", "feature").agg(*[F.sum(c).cast("bigint").alias(c) for c in columns])
    before = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("before")
    windows = (
        daily.select("*", before)
        .withColumn("window_start", F.timestamp_micros(F.unix_micros("day") - F.col("before") * DAY_MICROS))
        .groupBy("window_start", "feature")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in columns])
    )
    return stability_index(windows, shares, "window_start")
