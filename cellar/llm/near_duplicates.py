"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of five-word shingles.  Two documents are linked when
their sets overlap by 80% of their union; linked documents form components, of
which the first document stays.

Candidates come from tables of hash keys.  A key made of six minima needs many
tables to catch a pair at the threshold, and computing six new minima for each
of 256 tables would dominate the job.  Instead two collections of sixteen
half-keys (three minima each) are computed, and every pair of half-keys, one of
each collection, is a key: 256 tables from 96 minima.  A pair at the threshold
meets in none of them with a probability of about two in 100,000; a higher
threshold needs fewer half-keys for that.

Every candidate link is verified on the full shingle sets.  Groups of copies do
not multiply into pairs:

1. Texts with equal sets form a class; one document stands for it.
2. In each bucket every document is compared with the bucket's first document
   only.
3. If A was compared with P and is linked to it, and so is B, then A and B need
   no comparison: they are in one component.  So only documents that are not
   linked to P are compared further, with all others that met P.  These
   comparisons run in blocks of bounded size, work on the differences to P
   (most of the sets is common), and return a spanning forest of the links they
   find, not the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.components import connected_components
from cellar.llm.word_hashes import Words, mix, random_words, span_hashes, split_words, windows
from cellar.operators.joins import bounded_broadcast
from cellar.operators.persist import checkpointed

SHINGLE = 5
THRESHOLD = 80  # per cent

ROWS = 3  # minima per half-key
MISSED = 2.5e-5  # highest chance that a pair at the threshold shares no key

BLOCK = 512  # documents on either side of a blockwise comparison

MOST_IDS = 2_000_000  # ids of documents to verify that are broadcast, 32 MB


def half_keys(percent: int) -> int:
    """Half-keys in each of the two collections, so that a pair at the
    threshold shares one of both but for a chance of ``MISSED``."""
    differs = max(1 - (percent / 100) ** ROWS, MISSED)
    return math.ceil(math.log(MISSED / 2) / math.log(differs))


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingle hashes of some texts and where each text's begin.  A text
    with fewer words than ``size`` has its whole word sequence as the only one,
    a text without words has none."""
    hashes, _, text = windows(words, size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = span_hashes(words.hashes, words.first[short], words.first[short + 1])
        at = np.searchsorted(text, short)
        hashes, text = np.insert(hashes, at, whole), np.insert(text, at, short)
    return hashes, np.searchsorted(text, np.arange(len(words.counts) + 1))


def _signatures(size: int, n_halves: int):
    multipliers = random_words(2 * n_halves * ROWS, 3)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in split_words(batch.column(2), lower=True):
                hashes, first = _shingles(words, size)
                n = end - begin
                some = np.flatnonzero(np.diff(first))
                minima = np.zeros((len(multipliers), len(some)), dtype=np.uint64)
                for j, factor in enumerate(multipliers):
                    if len(some):
                        values = hashes * factor
                        values ^= values >> np.uint64(31)
                        minima[j] = np.minimum.reduceat(values, first[some])
                keys = np.zeros((len(some), 2 * n_halves), dtype=np.uint64)
                for half in range(2 * n_halves):
                    for row in range(ROWS):
                        keys[:, half] = mix(keys[:, half] * np.uint64(31) + minima[half * ROWS + row])
                sizes, sums = np.zeros(n, dtype=np.int64), np.zeros((n, 2), dtype=np.uint64)
                for i in some.tolist():
                    own = np.unique(hashes[first[i] : first[i + 1]])
                    sizes[i] = len(own)
                    sums[i] = np.bitwise_xor.reduce(own), mix(own).sum()
                offsets = np.zeros(n + 1, dtype=np.int32)
                offsets[some + 1] = 2 * n_halves
                halves = pa.ListArray.from_arrays(pa.array(np.cumsum(offsets, dtype=np.int32)), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(begin, n),
                        batch.column(1).slice(begin, n),
                        pa.array(sizes),
                        pa.array(sums[:, 0].view(np.int64)),
                        pa.array(sums[:, 1].view(np.int64)),
                        halves,
                    ],
                    names=["doc_id", "version", "n_shingles", "set_1", "set_2", "halves"],
                )

    return sign


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in split_words(batch.column(1), lower=True):
                hashes, first = _shingles(words, size)
                own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(own, pa.binary())], names=["doc_id", "shingles"]
                )

    return sets


def _compare(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify documents against their bucket's first document."""
        for batch in batches:
            linked, sizes, differences = [], [], []
            for a, b, alone in zip(*batch.columns[2:], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                apart = np.setxor1d(a, b, assume_unique=True)
                common = (len(a) + len(b) - len(apart)) // 2
                linked.append(100 * common >= percent * (common + len(apart)))
                sizes.append(len(b))
                # Without a third document nothing is left to compare.
                differences.append(None if alone.as_py() else apart.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()), pa.array(differences, pa.binary())],
                names=["pivot", "doc_id", "linked", "size", "difference"],
            )

    return compare


def _forest(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Of some links, as many as connect the same documents."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for a, b in zip(left.tolist(), right.tolist(), strict=True):
        if (ra := root(a)) != (rb := root(b)):
            parent[ra] = rb
            kept.append((a, b))
    return kept


def _compare_blocks(percent: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the documents of two blocks.  For differences D to the
        same third set, two sets differ in exactly the elements that are in one
        of their D and not in the other."""
        asked, others = rows[rows["asked"]], rows[~rows["asked"]]
        if not len(asked) or not len(others):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        parts = []
        for side in (asked, others):
            elements = [np.frombuffer(d, dtype=np.uint64) for d in side["difference"]]
            owner = np.repeat(np.arange(len(side)), [len(e) for e in elements])
            parts.append((np.concatenate(elements), owner, np.array([len(e) for e in elements])))
        both = np.intersect1d(parts[0][0], parts[1][0])
        common = np.zeros((len(asked), len(others)), dtype=np.float32)
        for at in range(0, len(both), 4096):
            columns = both[at : at + 4096]
            matrices = []
            for elements, owner, lengths in parts:
                place = np.minimum(np.searchsorted(columns, elements), len(columns) - 1)
                hit = columns[place] == elements
                matrix = np.zeros((len(lengths), len(columns)), dtype=np.float32)
                matrix[owner[hit], place[hit]] = 1
                matrices.append(matrix)
            common += matrices[0] @ matrices[1].T
        apart = parts[0][2][:, None] + parts[1][2][None, :] - 2 * common
        total = asked["size"].to_numpy()[:, None] + others["size"].to_numpy()[None, :]
        # |intersection| = (total - apart) / 2 and |union| = (total + apart) / 2
        x, y = np.nonzero(100 * (total - apart) >= percent * (total + apart))
        links = _forest(asked["doc_id"].to_numpy()[x], others["doc_id"].to_numpy()[y])
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def _candidates(classes: DataFrame, n_halves: int) -> DataFrame:
    """``(pivot, doc_id, alone)``: documents that share a bucket, each with the
    bucket's first document; ``alone`` if that one met no other."""
    halves = classes.select("doc_id", F.posexplode("halves").alias("half", "value"))
    # A half-key that no other document has cannot be part of a shared key.
    shared = halves.groupBy("value").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).where("x < y").select("value")
    kept = checkpointed(
        halves.join(shared, "value").groupBy("doc_id").agg(
            F.collect_set(F.when(F.col("half") < n_halves, F.col("value"))).alias("left"),
            F.collect_set(F.when(F.col("half") >= n_halves, F.col("value"))).alias("right"),
        )
    )
    keys = kept.select("doc_id", "right", F.explode("left").alias("l")).select("doc_id", "l", F.explode("right").alias("r"))
    keys = keys.select("doc_id", F.xxhash64("l", "r").alias("key"))
    pivots = keys.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    pairs = checkpointed(keys.join(pivots, "key").where("doc_id > pivot").select("pivot", "doc_id").distinct())
    met = pairs.groupBy("pivot").agg((F.count("*") == 1).alias("alone"))
    return checkpointed(pairs.join(met, "pivot"))


def _links(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the same classes as all links do."""
    pairs = _candidates(classes, half_keys(percent))

    def sets(ids: DataFrame, names: list[str]) -> DataFrame:
        """Shingle sets of some documents; texts move only if the ids are too
        many to broadcast."""
        wanted = checkpointed(classes.select("doc_id", "version").join(ids.distinct(), "doc_id", "left_semi"))
        texts = docs.join(bounded_broadcast(wanted, MOST_IDS), ["doc_id", "version"], "left_semi")
        return texts.select("doc_id", "text").mapInArrow(_sets(size), "doc_id long, shingles binary").toDF(*names)

    members = sets(pairs.select("doc_id"), ["doc_id", "shingles"])
    first = sets(pairs.select(F.col("pivot").alias("doc_id")), ["pivot", "first"])
    # Repeated rows of one document give the same comparison again.
    compared = checkpointed(
        pairs.join(members, "doc_id")
        .join(first, "pivot")
        .select("pivot", "doc_id", "first", "shingles", "alone")
        .mapInArrow(_compare(percent), "pivot long, doc_id long, linked boolean, size long, difference binary")
    )
    direct = compared.where("linked").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))

    compared = compared.where("difference is not null")
    groups = compared.groupBy("pivot").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
        F.ceil(F.count_if(~F.col("linked")) / BLOCK).cast("int").alias("asking"),
    ).where("asking > 0")
    rows = compared.join(groups, "pivot")
    spread = F.pmod(F.xxhash64("doc_id"), F.col("asking")).cast("int")
    asked = rows.where("not linked").select(
        "pivot", spread.alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"), F.lit(True).alias("asked"), "doc_id", "size", "difference"
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = rows.select(
        "pivot", F.explode(F.sequence(F.lit(0), F.col("asking") - 1)).alias("i"), block.alias("j"), F.lit(False).alias("asked"), "doc_id", "size", "difference"
    )
    # Spark would leave all blocks of a pivot in the task that joined its rows.
    blocks = asked.union(others).repartition("pivot", "i", "j")
    further = blocks.groupBy("pivot", "i", "j").applyInPandas(
        lambda rows: _compare_blocks(percent)(rows), "a long, b long"
    )
    return direct.union(further)


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id of the documents linked with this one,
    directly or through others) and ``kept`` (it is that document).

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle.  A null or blank text has none and is linked with nothing, as
    are rows without an id, whose ``component_id`` is null and which are kept.
    Repeated rows of one id and text give equal rows.  Other columns are
    ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    signed = checkpointed(
        texts.select("doc_id", "version", "text").mapInArrow(
            _signatures(size, half_keys(percent)),
            "doc_id long, version long, n_shingles long, set_1 long, set_2 long, halves array<long>",
        )
    )
    sets = ["n_shingles", "set_1", "set_2"]
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    # One document stands for all with the same set.
    classes = linkable.groupBy(*sets).agg(F.min(F.struct("doc_id", "version")).alias("least"), F.first("halves").alias("halves"))
    classes = checkpointed(classes.select(*sets, "least.*", "halves"))
    found = connected_components(_links(texts, classes, size, percent))
    placed = classes.join(found, F.col("doc_id") == F.col("node"), "left").select(
        *sets, F.coalesce("component", "doc_id").alias("component")
    )
    owned = F.col("doc_id").isNotNull()
    return (
        signed.join(placed, sets, "left")
        .withColumn("component_id", F.when(owned, F.coalesce("component", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = THRESHOLD) -> DataFrame:
    """The documents that stay: one of each component, with the same columns.
    Of repeated rows of one id, one stays; rows without an id all stay."""
    kept = near_duplicates(docs, size, percent).where("kept and doc_id is not null").select("doc_id").distinct()
    rows = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rows.select(*docs.columns).union(docs.where("doc_id is null"))


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Find the documents whose shingle sets overlap by 85% or more."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), percent=85)
