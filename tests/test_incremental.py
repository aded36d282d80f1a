"""Incremental curation: any run boundaries give the one-shot result, and
repeated or interrupted runs change nothing."""

import datetime as dt
import os


from cellar.plans.revisions import (
    curated_table,
    incremental_sample_merge,
    incremental_sample_merge_run,
)
from cellar.plans.samples import dedupe_samples
from cellar.sources.tables import read_table
from tests.compare import compare


def _rows(df):
    return df.columns, df.collect()


def test_runs_in_any_boundaries_equal_one_shot_dedupe(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    marks = [dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1), dt.datetime(2027, 1, 1)]
    merged = incremental_sample_merge(spark, tables, f"{scratch}/state", marks)
    expected = dedupe_samples(spark, tables, f"{scratch}/dedupe")
    assert not compare(*_rows(merged), *_rows(expected))
    # A rerun with the same marks commits nothing new and keeps the result.
    again = incremental_sample_merge(spark, tables, f"{scratch}/state", marks)
    assert not compare(*_rows(again), *_rows(expected))
    runs = spark.read.parquet(f"{scratch}/state/runs").count()
    assert runs == len(marks)


def test_interrupted_run_is_redone(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    samples = read_table(spark, tables, "wine_samples")
    state = f"{scratch}/state"
    assert incremental_sample_merge_run(spark, samples, state, dt.datetime(2024, 9, 1))
    # A run that wrote its table version but stopped before its commit.
    samples.limit(3).select("sample_id").write.mode("overwrite").parquet(f"{state}/versions/run=2")
    assert incremental_sample_merge_run(spark, samples, state, dt.datetime(2027, 1, 1))
    expected = dedupe_samples(spark, tables, f"{scratch}/dedupe")
    assert not compare(*_rows(curated_table(spark, state)), *_rows(expected))
    assert not incremental_sample_merge_run(spark, samples, state, dt.datetime(2026, 1, 1))
