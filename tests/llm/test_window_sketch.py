"""The sketch that tells which windows can repeat: it may suspect too many, and
never misses one."""

from pyspark.sql import functions as F

from cellar.llm.repeated_passages import _repeated_anchors


def test_sketch_finds_every_repeated_anchor_and_few_others(spark):
    # 300 anchors are in several of 4000 documents, one of them in a third of all.
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "0L AS version",
        "concat(transform(sequence(1, 20), k -> xxhash64(id, k)), array(xxhash64(id % 300)), if(id % 3 = 0, array(7L), array())) AS anchors",
    ).repartition(7)
    found = _repeated_anchors(docs, docs, 84_000).select("doc_id", F.explode("anchors").alias("anchor"))
    found = {(r["doc_id"], r["anchor"]) for r in found.collect()}
    counts = docs.select("doc_id", F.explode("anchors").alias("anchor"))
    repeated = counts.groupBy("anchor").count().where("count > 1")
    want = {(r["doc_id"], r["anchor"]) for r in counts.join(repeated, "anchor").collect()}
    assert want <= found
    assert len(found) < len(want) + 0.05 * 80_000


def test_sketch_merges_parts_that_each_saw_an_anchor_once(spark):
    docs = spark.createDataFrame([(i, 0, [5, -9 - i]) for i in range(2)], "doc_id long, version long, anchors array<long>")
    found = _repeated_anchors(docs.repartition(2, "doc_id"), docs, 4)
    assert all(5 in r["anchors"] for r in found.collect()) and found.count() == 2


def test_sketch_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, version long, anchors array<long>")
    assert _repeated_anchors(docs, docs, 0).count() == 0
