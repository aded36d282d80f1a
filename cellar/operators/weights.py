"""Class frequencies and per-row class weights.

share(label) = rows with that label / all training rows.  The weight of a
row is the share of its label, or 1.0 for labels that never occur in
training.  This favours common classes (it is not inverse-frequency
balancing) and is only used when a fit asks for a weight column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.operators.joins import bounded_broadcast, one_row_broadcast

# Labels are bounded class indices, so the frequency table is tiny.
MAX_LABELS = 10_000


def class_frequencies(train: DataFrame, label_col: str = "label") -> DataFrame:
    """label, n, share over the training rows."""
    counts = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    total = train.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(one_row_broadcast(total)).select(
        F.col(label_col),
        F.col("n"),
        (F.col("n") / F.col("_total")).alias("share"),
    )


def attach_class_weights(
    df: DataFrame, frequencies: DataFrame, label_col: str = "label", weight_col: str = "weight"
) -> DataFrame:
    """Add ``weight_col`` = share of the row's label, 1.0 when unseen."""
    lookup = bounded_broadcast(
        frequencies.select(F.col(label_col).alias("_label"), F.col("share")), MAX_LABELS
    )
    joined = df.join(lookup, df[label_col] == lookup["_label"], "left")
    return joined.withColumn(weight_col, F.coalesce(F.col("share"), F.lit(1.0))).drop("_label", "share")
