"""Idempotent per-batch folders for ``foreachBatch`` sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.sources.tables import read_if_present


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch to ``<table_dir>/batch_id=<id>``, replacing a
    partial write of the same batch from an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """All committed batch folders (optionally only those below ``before``)."""
    df = read_if_present(spark, table_dir)
    if df is None:
        return None
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df
