"""Streams resume from their checkpoint and end with the batch result."""

import datetime as dt

from pyspark.sql import functions as F

from cellar.plans.requests import distinct_requests, score_requests
from cellar.sources.tables import SCORE_REQUESTS_SCHEMA
from cellar.streaming.requests import (
    FILES_PER_DAY,
    read_hourly_counts,
    read_scored_requests,
    start_hourly_counts,
    start_request_scoring,
)
from tests.compare import compare

T0 = dt.datetime(2024, 5, 1, 10, 0)


def _m(v):
    return {f: v for f in SCORE_REQUESTS_SCHEMA["measurements"].dataType.fieldNames()}


def _weights(spark):
    # Made-up published model for the test.
    rows = [(1, 1, k, float(k % 3), [0.1 * k] * 11, T0 - dt.timedelta(days=1)) for k in range(10)]
    rows += [(1, 2, k, float(-k), [0.2] * 11, T0 + dt.timedelta(hours=5)) for k in range(10)]
    return spark.createDataFrame(
        rows, "model_id bigint, version int, class_label int, intercept double, coefficients array<double>, published_at timestamp"
    )


def _requests(spark):
    # Made-up request log: redeliveries (one with different content, in the
    # same file as its first delivery), a late request, a model without
    # weights and incomplete measurements.
    h = dt.timedelta(hours=1)
    rows = [
        (1, 1, None, T0, T0 + dt.timedelta(seconds=3), _m(1.0)),
        (1, 1, None, T0, T0 + 30 * h, _m(1.0)),
        (2, 1, None, T0 + 6 * h, T0 + 6 * h, _m(2.0)),
        (3, 1, None, T0 + 7 * h, T0 + 7 * h, None),
        (4, 9, None, T0 + 7 * h, T0 + 8 * h, _m(1.5)),
        (5, 1, None, T0 + 2 * h, T0 + 40 * h, {**_m(1.0), "ph": float("nan")}),
        (6, 1, None, T0 + 9 * h, T0 + 9 * h, _m(3.0)),
        (6, 1, None, T0 + 1 * h, T0 + 9 * h + dt.timedelta(seconds=1), _m(0.5)),
    ]
    return spark.createDataFrame(rows, SCORE_REQUESTS_SCHEMA)


def _stage(df, landing, parts):
    for lo, hi in parts:
        df.filter((F.col("arrived_at") >= lo) & (F.col("arrived_at") < hi)).coalesce(1).write.mode("append").parquet(landing)


def test_scoring_stream_resumes_and_equals_batch(spark, scratch):
    weights, reqs = _weights(spark), _requests(spark)
    landing = f"{scratch}/landing"
    first = [(T0, T0 + dt.timedelta(hours=7, minutes=30))]
    rest = [(T0 + dt.timedelta(hours=7, minutes=30), T0 + dt.timedelta(hours=10)), (T0 + dt.timedelta(hours=10), T0 + dt.timedelta(days=3))]
    _stage(reqs, landing, first)

    def run():
        start_request_scoring(
            spark, landing, weights, f"{scratch}/sink", f"{scratch}/ckpt", max_files_per_trigger=1
        ).awaitTermination()

    run()
    _stage(reqs, landing, rest)
    run()
    streamed = read_scored_requests(spark, f"{scratch}/sink")
    batch = score_requests(distinct_requests(reqs), weights)
    assert not compare(streamed.columns, streamed.collect(), batch.columns, batch.collect())
    status = {r["request_id"]: r["status"] for r in streamed.collect()}
    assert status == {1: "scored", 2: "scored", 3: "incomplete", 4: "no_model", 5: "incomplete", 6: "scored"}
    versions = {r["request_id"]: r["version"] for r in streamed.collect()}
    assert versions[1] == 1 and versions[2] == 2


def test_scoring_stream_writes_few_files_for_a_day(spark, scratch):
    # Made-up requests of one day, enough for every task to have some.
    rows = [(i, 1, None, T0, T0 + dt.timedelta(seconds=i), _m(1.0)) for i in range(200)]
    spark.createDataFrame(rows, SCORE_REQUESTS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing")
    start_request_scoring(spark, f"{scratch}/landing", _weights(spark), f"{scratch}/sink", f"{scratch}/checkpoint").awaitTermination()
    scored = read_scored_requests(spark, f"{scratch}/sink")
    assert scored.count() == 200
    assert len(scored.inputFiles()) <= FILES_PER_DAY


def test_hourly_counts_count_each_request_once(spark, scratch):
    reqs = _requests(spark)
    landing = f"{scratch}/landing"
    _stage(reqs, landing, [(T0, T0 + dt.timedelta(hours=8)), (T0 + dt.timedelta(hours=8), T0 + dt.timedelta(days=3))])
    start_hourly_counts(spark, landing, f"{scratch}/sink", f"{scratch}/ckpt", max_files_per_trigger=1).awaitTermination()
    counts = {(r["model_id"], r["window_start"].hour): (r["requests"], r["incomplete"]) for r in read_hourly_counts(spark, f"{scratch}/sink").collect()}
    assert counts[(1, 10)] == (1, 0)
    assert counts[(1, 12)] == (1, 1)
    assert counts[(1, 17)] == (1, 1)
    assert counts[(1, 19)] == (1, 0) and counts[(9, 17)] == (1, 0)
    assert sum(v[0] for v in counts.values()) == 6


def test_revision_stream_keeps_the_newest_revision_across_restarts(spark, scratch):
    from cellar.plans.revisions import merge_revisions, winning_revisions
    from cellar.sources.tables import LABEL_REVISIONS_SCHEMA
    from cellar.streaming.revisions import read_curated_labels, read_unknown_revisions, start_revision_stream

    current = spark.createDataFrame([(1, 5), (2, 6), (3, 7)], "sample_id bigint, original_quality int")
    d = dt.datetime
    # Made-up panel revisions: newer ones land first, a copy repeats, one
    # withdraws a label and one names an unknown sample.
    first = [
        (11, 1, 6, "r", "p1", d(2024, 6, 2)),
        (12, 2, None, "w", "p2", d(2024, 6, 3)),
        (13, 9, 4, "x", "p1", d(2024, 6, 3)),
    ]
    later = [
        (10, 1, 3, "old", "p1", d(2024, 6, 1)),
        (11, 1, 6, "r", "p1", d(2024, 6, 2)),
        (14, 2, 8, "tie", "p3", d(2024, 6, 3)),
    ]
    landing = f"{scratch}/landing"

    def run():
        start_revision_stream(spark, landing, current, f"{scratch}/sink", f"{scratch}/ckpt", 1).awaitTermination()

    spark.createDataFrame(first, LABEL_REVISIONS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run()
    spark.createDataFrame(later, LABEL_REVISIONS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run()
    streamed = read_curated_labels(spark, f"{scratch}/sink", current)
    batch = merge_revisions(current, winning_revisions(spark.createDataFrame(first + later, LABEL_REVISIONS_SCHEMA)))
    assert not compare(streamed.columns, streamed.collect(), batch.columns, batch.collect())
    got = {r["sample_id"]: (r["quality"], r["revision_id"]) for r in streamed.collect()}
    assert got == {1: (6, 11), 2: (8, 14), 3: (7, None)}
    assert {r["sample_id"] for r in read_unknown_revisions(spark, f"{scratch}/sink").collect()} == {9}


def test_upload_stream_counts_a_resend_once_under_its_earliest_copy(spark, scratch):
    from cellar.plans.uploads import accepted_records
    from cellar.sources.tables import SAMPLE_UPLOADS_SCHEMA
    from cellar.streaming.uploads import read_ingested, start_upload_ingest

    # Made-up laboratory sheets: upload 2 re-sends upload 1 in the same
    # file, upload 4 re-sends upload 3 in a later file.
    header = "fixed_acidity,volatile_acidity,citric_acid,residual_sugar,chlorides,free_sulfur_dioxide,total_sulfur_dioxide,density,ph,sulphates,alcohol,quality"
    body_a = header + "\n6.1,0.33,0.25,4.2,0.045,21,87,0.9931,3.17,0.49,12.3,5\n"
    body_b = header + "\n8.9,0.52,0.37,2.2,0.061,14,43,0.9955,3.31,0.72,10.6,6\nx,1\n"
    d = dt.datetime
    first = [(2, 1, "a.csv", d(2024, 1, 2), body_a), (1, 1, "a.csv", d(2024, 1, 1), body_a), (3, 2, "b.csv", d(2024, 1, 3), body_b)]
    later = [(4, 2, "b.csv", d(2024, 1, 9), body_b), (5, 2, "c.csv", d(2024, 1, 9), body_a)]
    landing = f"{scratch}/landing"

    def run():
        start_upload_ingest(spark, landing, f"{scratch}/sink", f"{scratch}/ckpt", 1).awaitTermination()

    spark.createDataFrame(first, SAMPLE_UPLOADS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run()
    spark.createDataFrame(later, SAMPLE_UPLOADS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run()
    streamed = read_ingested(spark, f"{scratch}/sink")
    assert sorted((r["upload_id"], r["line_no"]) for r in streamed.collect()) == [(1, 1), (3, 1), (5, 1)]
    quarantined = spark.read.parquet(f"{scratch}/sink/quarantine_records").collect()
    assert [(r["upload_id"], r["line_no"], r["reason"]) for r in quarantined] == [(3, 2, "field_count")]


def test_upload_batch_reads_its_uploads_and_the_ingested_contents_once(spark, scratch, monkeypatch):
    from cellar.sources.tables import SAMPLE_UPLOADS_SCHEMA
    from cellar.sources.uploads import content_key
    from cellar.streaming import uploads as stream

    def counted(rows, schema):
        read = spark.sparkContext.accumulator(0)

        def count(row):
            read.add(1)
            return row

        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(count), schema), read

    # Made-up sheets: upload 2 was ingested before, upload 4 has no data records,
    # upload 5 neither winery nor text.
    header = "fixed_acidity,volatile_acidity,citric_acid,residual_sugar,chlorides,free_sulfur_dioxide,total_sulfur_dioxide,density,ph,sulphates,alcohol,quality"
    line = "\n6.1,0.33,0.25,4.2,0.045,21,87,0.9931,3.17,0.49,12.3,"
    day = dt.datetime(2024, 1, 1)
    uploads = [
        (1, 1, "a.csv", day, header + line + "5" + line + "x"),
        (2, 1, "b.csv", day, header + line + "6"),
        (3, 2, "b.csv", day, header + line + "6"),
        (4, 2, "c.csv", day, "ph,quality"),
        (5, None, "d.csv", day, None),
    ]
    batch, batch_reads = counted(uploads, SAMPLE_UPLOADS_SCHEMA)
    ingested = content_key(spark.createDataFrame(uploads[1:2], SAMPLE_UPLOADS_SCHEMA)).select("content_key")
    seen, seen_reads = counted(ingested.collect(), ingested.schema)
    monkeypatch.setattr(stream, "read_batches", lambda *args, **options: seen)
    stream.ingest_batch(spark, batch, 1, scratch)

    def ids(table, *columns):
        return sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/{table}").select("upload_id", *columns).collect())

    assert ids("contents") == [(1,), (3,), (4,), (5,)]
    assert ids("measurements", "line_no") == [(1, 1), (3, 1)]
    assert ids("quarantine_records", "line_no", "reason") == [(1, 2, "bad_quality")]
    assert [i for i, in ids("quarantine_uploads")] == [4, 5]
    assert (batch_reads.value, seen_reads.value) == (5, 1)
