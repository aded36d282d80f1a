"""Writing intermediate tables that later steps read several times."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellar.session import work_path

# One list of folders for each enclosing ``temporary_tables``.
_written: list[list[str]] = []


def stored(df: DataFrame) -> DataFrame:
    """``df``, written as Parquet to a new folder below the shared one and read
    back.  Cuts lineage like a checkpoint, in a fraction of its space.  The table
    stays until the enclosing :func:`temporary_tables` ends, if there is one."""
    path = work_path(df.sparkSession, "llm", uuid.uuid4().hex)
    for folders in _written[-1:]:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stored` writes within this block when it
    ends.  Results that read them must be written before."""
    _written.append([])
    try:
        yield
    finally:
        for folder in _written.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
