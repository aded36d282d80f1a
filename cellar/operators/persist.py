"""Keeping reused intermediate results, and cutting lineage."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cellar.session import shared_dir


@contextmanager
def cached(*frames: DataFrame):
    """Persist frames that several passes of a job reuse; release them after."""
    kept = [f.persist(StorageLevel.MEMORY_AND_DISK) for f in frames]
    try:
        yield kept if len(kept) > 1 else kept[0]
    finally:
        for f in kept:
            f.unpersist()


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a frame
    that reads it back, with its lineage cut.  Meant for small results that
    later steps read several times."""
    spark: SparkSession = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/spark-checkpoints")
    return df.checkpoint(eager=True)


def report(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a small job report and return it read back, so it no longer
    depends on data the job had cached."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
