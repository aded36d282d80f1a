"""Samples whose measurements almost equal those of another sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.columns import FEATURES
from cellar.functions.vectors import feature_array
from cellar.operators.box_join import near_pairs
from cellar.operators.persist import cached, checkpointed, report
from cellar.operators.prepare import current_samples, finite_condition
from cellar.session import tables_key, work_path
from cellar.sources.tables import read_table

TOLERANCE = 0.1  # standard deviations


def near_equal_measurements(spark: SparkSession, tables: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Samples whose 11 measurements all lie within ``tolerance`` standard
    deviations of those of another sample: a sign of sheets copied with rounding.

    ``equal_samples`` counts the samples with exactly the same measurements,
    ``near_samples`` the other near ones, and ``first_match`` is the smallest id
    among both.  Samples without a near one have no row.

    Samples with equal measurements are compared with others as one, so a sheet
    copied any number of times costs a single comparison.
    """
    samples = current_samples(read_table(spark, tables, "wine_samples"), FEATURES).where(finite_condition(FEATURES))
    samples = samples.select("sample_id", *[F.col(f).cast("double").alias(f) for f in FEATURES])
    with cached(samples) as rows:
        spread = rows.agg(*[F.coalesce(F.stddev_samp(f), F.lit(0.0)) for f in FEATURES]).first()
        # Kept, so that the join below has two plain inputs: Spark can then split
        # measurements that very many samples share.
        sheets = checkpointed(rows.groupBy(*FEATURES).agg(F.min("sample_id").alias("first_id"), F.count("*").alias("copies")))
        members = rows.join(sheets.where("copies > 1"), FEATURES).select("sample_id", "first_id")
        others = checkpointed(members.where("sample_id > first_id"))
        second = others.groupBy("first_id").agg(F.min("sample_id").alias("second_id"))

        pairs = near_pairs(sheets.select(F.col("first_id").alias("id"), feature_array(FEATURES).alias("x")), [tolerance * s for s in spread])
        near = pairs.join(sheets.select(F.col("first_id").alias("other"), "copies"), "other").groupBy("id")
        near = near.agg(F.sum("copies").alias("near_samples"), F.min("other").alias("near_id"))

        matched = (
            sheets.select("first_id", "copies")
            .join(second, "first_id", "left")
            .join(near.withColumnRenamed("id", "first_id"), "first_id", "left")
            .where("copies > 1 or near_samples > 0")
        )
        matched = checkpointed(matched)
        # The first sample of each sheet, then its copies.
        firsts = matched.select("first_id", F.col("first_id").alias("sample_id"), "copies", "near_samples", "near_id", F.col("second_id").alias("equal_id"))
        copies = others.join(matched.drop("second_id"), "first_id").withColumn("equal_id", F.col("first_id"))
        out = firsts.unionByName(copies).select(
            "sample_id",
            (F.col("copies") - 1).alias("equal_samples"),
            F.coalesce("near_samples", F.lit(0)).alias("near_samples"),
            F.least("equal_id", "near_id").alias("first_match"),
        )
        return report(spark, out, work_path(spark, "reports", tables_key(tables), "near_equal_measurements"))
