"""Scan of laboratory CSV files.

Files carry a header, comma separated, double-quoted fields that may hold
commas, doubled quotes and line breaks, and dates written month/day/year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    multiline: bool = True,
    enforce_schema: bool = False,
) -> DataFrame:
    """Read CSV text with a header.

    Without a schema the column types are inferred (one extra pass over the
    files).  With a schema, its columns are found by their header names, in any
    order; further columns of the files are left out, and a missing one is an
    error.  All files of one scan need the same order: another one fails instead
    of silently swapping values.  ``enforce_schema=True`` goes by position and
    ignores the header's names.  ``multiline=False`` lets Spark
    split large files across tasks, at the price of not supporting quoted
    line breaks.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "M/d/y")
        .option("mode", "FAILFAST")
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    if enforce_schema:
        return reader.schema(schema).csv(path)

    fold = str if spark.conf.get("spark.sql.caseSensitive") == "true" else str.lower
    wanted = {fold(field.name): field for field in spark.createDataFrame([], schema).schema}
    header = reader.csv(path).columns
    if missing := [field.name for name, field in wanted.items() if name not in map(fold, header)]:
        raise ValueError(f"columns missing from the header: {', '.join(missing)}")
    in_file = [T.StructField(name, wanted[fold(name)].dataType if fold(name) in wanted else T.StringType()) for name in header]
    scan = reader.schema(T.StructType(in_file)).option("enforceSchema", False).csv(path)
    return scan.select(*[scan[f"`{field.name}`"].alias(field.name) for field in wanted.values()])
