"""Parquet tables of the laboratory store.

Each table lives at ``<base>/<name>.parquet``.  Readers never name a
location themselves: the caller passes the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WINE_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("winery_id", T.LongType()),
        T.StructField("wine_type", T.StringType()),
        T.StructField("vintage", T.IntegerType()),
        T.StructField("fixed_acidity", T.DoubleType()),
        T.StructField("volatile_acidity", T.DoubleType()),
        T.StructField("citric_acid", T.DoubleType()),
        T.StructField("residual_sugar", T.DoubleType()),
        T.StructField("chlorides", T.DoubleType()),
        T.StructField("free_sulfur_dioxide", T.IntegerType()),
        T.StructField("total_sulfur_dioxide", T.IntegerType()),
        T.StructField("density", T.DoubleType()),
        T.StructField("ph", T.DoubleType()),
        T.StructField("sulphates", T.DoubleType()),
        T.StructField("alcohol", T.DoubleType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("measured_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("lab_note", T.StringType()),
    ]
)

_MEASUREMENTS = T.StructType(
    [
        T.StructField(name, T.DoubleType())
        for name in (
            "fixed_acidity",
            "volatile_acidity",
            "citric_acid",
            "residual_sugar",
            "chlorides",
            "free_sulfur_dioxide",
            "total_sulfur_dioxide",
            "density",
            "ph",
            "sulphates",
            "alcohol",
        )
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("winery_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("measurements", _MEASUREMENTS),
    ]
)

SAMPLE_UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("winery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

LABEL_REVISIONS_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("revised_at", T.TimestampType()),
    ]
)

MODEL_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("class_label", T.IntegerType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("published_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "wine_samples": WINE_SAMPLES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "sample_uploads": SAMPLE_UPLOADS_SCHEMA,
    "label_revisions": LABEL_REVISIONS_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system Spark can reach."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()).exists(target)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if there is nothing at ``path``.  A table that
    is there but cannot be read raises."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


def read_table(spark: SparkSession, base: str, name: str, explicit_schema: bool = False) -> DataFrame:
    """Read one table.  With ``explicit_schema`` the known schema is imposed
    instead of taken from the files, so a drifted file fails loudly."""
    reader = spark.read
    if explicit_schema:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
