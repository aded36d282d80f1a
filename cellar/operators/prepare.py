"""From raw laboratory rows to a clean labelled table.

The chain is: rename sheet headers, select the label and the features in
model order, drop rows whose label or any feature is null or NaN, and pack
the features into one vector.  Selection comes before the drop, so a null in
an unused column never removes a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.columns import (
    CURRENT_ROW_ORDER,
    CURRENT_ROW_TIE_BREAK,
    FEATURES,
    MAX_QUALITY,
    MIN_QUALITY,
    SHEET_HEADER_RENAMES,
)
from cellar.functions.numeric import complete_sql, finite_sql
from cellar.functions.vectors import feature_array
from cellar.operators.dedupe import latest_per_key


def rename_columns(
    df: DataFrame, renames: Mapping[str, str] = SHEET_HEADER_RENAMES, label_col: str = "label"
) -> DataFrame:
    """Rename laboratory headers to their job names.

    Names absent from ``df`` are ignored, so already-normalised tables pass.
    The panel score column is renamed to ``label_col``.
    """
    mapping = {old: (label_col if new == "label" else new) for old, new in renames.items()}
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_features(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label_col: str = "label",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Keep ``keep`` columns, the label and the features, in that order."""
    missing = [c for c in [*keep, label_col, *features] if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}; available: {df.columns}")
    return df.select(*keep, label_col, *features)


def complete_condition(cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is null or NaN."""
    return F.expr(" AND ".join(complete_sql(c) for c in cols))


def finite_condition(cols: Sequence[str]) -> Column:
    """True when all of ``cols`` are non-null, not NaN and finite."""
    return F.expr(" AND ".join(finite_sql(c) for c in cols))


def label_in_range_sql(label_col: str = "quality") -> str:
    return f"coalesce(`{label_col}` BETWEEN {MIN_QUALITY} AND {MAX_QUALITY}, false)"


def label_in_range(label_col: str = "quality") -> Column:
    return F.expr(label_in_range_sql(label_col))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of ``cols``; infinity is kept."""
    return df.filter(complete_condition(cols))


def assemble_features(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    output_col: str = "features",
    as_array: bool = False,
) -> DataFrame:
    """Pack numeric columns into one vector (or array<double>) column."""
    if as_array:
        return df.withColumn(output_col, feature_array(features))
    return VectorAssembler(inputCols=list(features), outputCol=output_col).transform(df)


def prepare_dataset(
    source: DataFrame | str,
    features: Sequence[str] = FEATURES,
    label_col: str = "label",
    assemble: bool = True,
    keep: Sequence[str] = (),
    spark=None,
) -> DataFrame:
    """Rename, select, drop incomplete rows and optionally assemble.

    ``source`` is a DataFrame or the path of laboratory CSV sheets (read with
    :func:`cellar.sources.csv_scan.csv_scan`, which needs ``spark``).  With
    ``assemble=False`` the clean wide table is returned, for pipelines that
    carry their own assembler stage.
    """
    if isinstance(source, str):
        from cellar.sources.csv_scan import csv_scan

        if spark is None:
            raise ValueError("reading a CSV path needs the spark session")
        source = csv_scan(spark, source)
    clean = drop_incomplete(
        select_features(rename_columns(source, label_col=label_col), features, label_col, keep),
        [label_col, *features],
    )
    if assemble:
        return assemble_features(clean, features).select(*keep, label_col, "features")
    return clean


def preview(
    df: DataFrame, n: int = 10, cols: Sequence[str] | None = None, order_by: Sequence[str] | None = None
) -> DataFrame:
    """The first ``n`` rows, optionally of ``cols`` and in ``order_by`` order.

    With an order, Spark keeps a bounded top-n per task and merges them; it
    never sorts the whole table.
    """
    out = df.orderBy(*order_by) if order_by else df
    if cols:
        out = out.select(*cols)
    return out.limit(n)


def current_samples(
    samples: DataFrame,
    columns: Sequence[str],
    count_col: str | None = None,
    per_split: bool = False,
    values_only: bool = False,
) -> DataFrame:
    """One row per sample_id: the latest ingested_at, then the largest batch_id.

    With ``per_split`` the key is (sample_id, split), for jobs that read
    each delivery file on its own.  Rows that tie on the ordering are told
    apart by the sample's other columns (CURRENT_ROW_TIE_BREAK), so every job
    picks the same row.  Returns the keys, the ordering columns and
    ``columns``.

    ``values_only`` is for jobs that only compare ``columns`` by value.  Tie-break
    columns behind the last of these are then neither read nor shuffled: they
    decide only between rows that are equal in ``columns``, but for the sign of a
    zero.
    """
    keys = ["sample_id", "split"] if per_split else ["sample_id"]
    order = [*CURRENT_ROW_ORDER, *[c for c in CURRENT_ROW_TIE_BREAK if c not in keys]]
    while values_only and order[-1] not in (*CURRENT_ROW_ORDER, *columns):
        order.pop()
    wanted = [*keys, *order]
    wanted += [c for c in columns if c not in wanted]
    cur = latest_per_key(samples.select(*wanted), keys, order, count_col)
    extra = [count_col] if count_col else []
    return cur.select(*keys, *[c for c in wanted if c not in keys and (c in columns or c in CURRENT_ROW_ORDER)], *extra)


def usable_condition(features: Sequence[str] = FEATURES, label_col: str = "quality") -> Column:
    """Label in 0..10 and every feature finite: a row the classifier can use."""
    return F.expr(" AND ".join([label_in_range_sql(label_col), *[finite_sql(c) for c in features]]))


def usable_samples(
    samples: DataFrame,
    extra: Sequence[str] = (),
    splits: Sequence[str] | None = None,
    values_only: bool = False,
) -> DataFrame:
    """Current sample rows that a classifier can train or be scored on.

    Returns sample_id, split, label (= quality), the 11 features and
    ``extra`` columns.  Without ``splits`` the current row is chosen over all
    deliveries and keeps its stored split.  With ``splits`` only the rows of
    those delivery files are read (the filter reaches the Parquet scan) and
    the current row is chosen within each split.  ``values_only`` is that of
    :func:`current_samples`.
    """
    source = samples
    if splits is not None:
        source = source.filter(F.col("split").isin(list(splits)))
    cur = current_samples(
        source, ["split", "quality", *FEATURES, *extra], per_split=splits is not None, values_only=values_only
    )
    return cur.filter(usable_condition()).select(
        "sample_id", "split", F.col("quality").alias("label"), *FEATURES, *extra
    )
