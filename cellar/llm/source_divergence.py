"""How far the vocabularies of a corpus's sources lie apart.

For every source of a language: its distance from each other source, and the
terms that it uses more than the language as a whole.  Distances are sums of
``floor((p - q)^2 / q)`` over the language's terms, where ``p`` and ``q`` are
smoothed frequencies in billionths; all arithmetic is exact.

Terms are counted in two passes over the texts:

1. Terms are counted by documents, and those that occur in too few documents of
   their language are dropped.  This leaves a small part of all distinct terms.
2. The remaining terms are numbered by minimal perfect hashes, built in shards
   and broadcast, ``PASS_TERMS`` terms (about 70 MB) at most at a time.  Every
   word of the corpus is looked up there; the stored keys tell whether it is the
   term of that number or another word.  Counts are thus exchanged and added as
   pairs of numbers, never as texts, and end in dense tables of one counter per
   term and source.

A vocabulary of more than ``PASS_TERMS`` terms takes another second pass for
each further ``PASS_TERMS``.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.stored import stored
from cellar.llm.word_hashes import Words, mix, span_texts, split_words, text_hashes
from cellar.operators.joins import bounded_broadcast
from cellar.session import work_path

MIN_DOCS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000

SHARD_TERMS = 1 << 13
PASS_TERMS = 1 << 23

BLOCK_TERMS = 1 << 15  # terms whose counters one task holds for all sources
HELD_WORDS = 1 << 22  # looked-up words that a task adds up before it sends them

_NUMBERED = "lang string, term string, number long"
_COUNTED = "source_key long, number long, n long"


def _lookup_keys(words: Words, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for each word in its language."""
    language = np.repeat(language.view(np.uint64), words.counts)
    second = text_hashes(words.data, words.starts, words.ends, 1)
    return mix(words.hashes ^ language), mix(second + language)


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = batch.column(1).to_numpy()
        for begin, end, words in split_words(batch.column(2), lower=True, letters=True):
            keys, _ = _lookup_keys(words, language[begin:end])
            text = np.repeat(np.arange(end - begin, dtype=np.uint64), words.counts)
            _, once = np.unique(mix(keys + text * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
            _, at, documents = np.unique(keys[once], return_index=True, return_counts=True)
            at = once[at]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(begin + text[at].astype(np.int64))),
                    span_texts(words.data, words.starts[at], words.ends[at]).cast(pa.string()),
                    pa.array(documents),
                ],
                names=["lang", "term", "documents"],
            )


def _term_keys(n_shards: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(0).to_numpy()
            for begin, end, words in split_words(batch.column(1)):
                first, second = _lookup_keys(words, language[begin:end])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((first % np.uint64(n_shards)).astype(np.int32)),
                        pa.array(first.view(np.int64)),
                        pa.array(second.view(np.int64)),
                    ],
                    names=["shard", "key_1", "key_2"],
                )

    return find


def _place(first: np.ndarray, second: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    return (mix(first + np.uint64(level + 1) * second) % np.asarray(size, dtype=np.uint64)).astype(np.int64)


def _build_shard(terms: pa.Table) -> pa.Table:
    """A minimal perfect hash of the shard's keys.

    A level is a row of bits, two for each key that is left.  A key that has a
    place of the level to itself sets the bit there, the others go on to the next
    level.  The number of set bits before a key's own is its number.
    """
    first, second = (terms.column(name).to_numpy().view(np.uint64) for name in ("key_1", "key_2"))
    sizes, bits, numbered = [], [], []
    while len(first):
        size = -(-2 * len(first) // 64) * 64
        at = _place(first, second, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        single = alone[at]
        numbered.append(first[single][np.argsort(at[single])])
        first, second = first[~single], second[~single]
        sizes.append(size)
        bits.append(np.packbits(alone, bitorder="little"))
    return pa.table(
        {
            "shard": terms.column("shard").slice(0, 1),
            "sizes": pa.array([sizes], pa.list_(pa.int32())),
            "bits": [np.concatenate(bits).tobytes()],
            "keys": [np.concatenate(numbered).tobytes()],
        }
    )


@dataclass
class TermNumbers:
    """Perfect hashes of some neighbouring shards, looked up together."""

    n_shards: int
    first_shard: int
    base: int
    sizes: np.ndarray  # bits of each shard and level
    starts: np.ndarray  # where these begin
    bits: np.ndarray
    before: np.ndarray  # set bits before each 64
    keys: np.ndarray

    @classmethod
    def of(cls, rows: list, n_shards: int, first_shard: int, last_shard: int, base: int) -> TermNumbers:
        levels = max(len(r["sizes"]) for r in rows)
        sizes = np.zeros((last_shard - first_shard, levels), dtype=np.int64)
        for r in rows:
            sizes[r["shard"] - first_shard, : len(r["sizes"])] = r["sizes"]
        rows = sorted(rows, key=lambda r: r["shard"])
        bits = np.frombuffer(b"".join(r["bits"] for r in rows), dtype=np.uint64)
        starts = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        keys = np.frombuffer(b"".join(r["keys"] for r in rows), dtype=np.uint64)
        return cls(n_shards, first_shard, base, sizes, starts, bits, before, keys)

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 where it is none of the terms."""
        found = np.full(len(first), -1, dtype=np.int64)
        shard = (first % np.uint64(self.n_shards)).astype(np.int64) - self.first_shard
        left = np.flatnonzero((shard >= 0) & (shard < len(self.sizes)))
        for level in range(self.sizes.shape[1]):
            size = self.sizes[shard[left], level]
            left, size = left[size > 0], size[size > 0]
            at = self.starts[shard[left], level] + _place(first[left], second[left], level, size)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            rank = self.before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            rank, mine = rank[hit], left[hit]
            same = self.keys[rank] == first[mine]
            found[mine[same]] = self.base + rank[same]
            left = left[~hit]
        return found


def _numbered_terms(numbers):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(1).to_numpy()
            for begin, end, words in split_words(batch.column(2)):
                number = numbers.value.find(*_lookup_keys(words, language[begin:end]))
                here = pa.array(begin + np.flatnonzero(number >= 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(here), batch.column(2).take(here), pa.array(number[number >= 0])],
                    names=["lang", "term", "number"],
                )

    return find


def _counted_terms(numbers):
    def totals(codes: np.ndarray, held: list[np.ndarray]) -> pa.RecordBatch:
        n = len(numbers.value.keys)
        pairs, count = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(codes[pairs // n]), pa.array(numbers.value.base + pairs % n), pa.array(count)],
            names=["source_key", "number", "n"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(1).to_numpy()
            codes, code = np.unique(batch.column(0).to_numpy(), return_inverse=True)
            held = []
            for begin, end, words in split_words(batch.column(2), lower=True, letters=True):
                number = numbers.value.find(*_lookup_keys(words, language[begin:end]))
                pairs = np.repeat(code[begin:end], words.counts) * len(numbers.value.keys) + number - numbers.value.base
                held.append(pairs[number >= 0])
                if sum(map(len, held)) >= HELD_WORDS:
                    yield totals(codes, held)
                    held = []
            if held:
                yield totals(codes, held)

    return count


def _distances(counted: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances of all sources of a language over one block of its terms."""
    keys, unseen = sources.column("source_key").to_numpy(), sources.column("unseen").to_numpy()
    order = np.argsort(keys)
    keys = keys[order]
    terms, column = np.unique(counted.column("number").to_numpy(), return_inverse=True)
    row = np.searchsorted(keys, counted.column("source_key").to_numpy())
    p = counted.column("p").to_numpy()
    total = np.zeros((len(keys), len(keys)), dtype=np.int64)
    width = max(1, (1 << 21) // len(keys))
    for begin in range(0, len(terms), width):
        here = (column >= begin) & (column < begin + width)
        table = np.repeat(unseen[order][:, None], min(width, len(terms) - begin), axis=1)
        table[row[here], column[here] - begin] = p[here]
        for other, q in enumerate(table):
            total[:, other] += ((table - q) ** 2 // q).sum(axis=1)
    return pa.table({"source_key": np.repeat(keys, len(keys)), "other_key": np.tile(keys, len(keys)), "value": total.ravel()})


def _smoothed(n, total, terms):
    """Frequency in billionths of a term that occurs ``n`` times."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10)) * ({n} + 1)) div ({total} + {terms})")


def _count_vocabulary(docs: DataFrame, kept: DataFrame, pass_terms: int) -> tuple[DataFrame, DataFrame]:
    """``(lang, term, number)`` of the kept terms, and how often each occurs in
    each source: ``(source_key, number, n)``."""
    spark = docs.sparkSession
    folder = work_path(spark, "llm", uuid.uuid4().hex)
    n_terms = kept.count()
    n_shards = max(1, math.ceil(n_terms / SHARD_TERMS))
    keyed = kept.select(F.xxhash64("lang").alias("lang_key"), "term").mapInArrow(_term_keys(n_shards), "shard int, key_1 long, key_2 long")
    shards = stored(keyed.groupBy("shard").applyInArrow(_build_shard, "shard int, sizes array<int>, bits binary, keys binary"))
    step, base, passes = max(1, pass_terms // SHARD_TERMS), 0, []
    for begin in range(0, n_shards, step):
        # At most PASS_TERMS terms, about nine bytes each.
        rows = shards.where(F.col("shard").between(begin, begin + step - 1)).collect()
        if not rows:
            continue
        numbers = TermNumbers.of(rows, n_shards, begin, min(begin + step, n_shards), base)
        base += len(numbers.keys)
        sent = spark.sparkContext.broadcast(numbers)
        kept.select("lang", F.xxhash64("lang"), "term").mapInArrow(_numbered_terms(sent), _NUMBERED).write.parquet(f"{folder}/{begin}/terms")
        docs.select(F.xxhash64("lang", "source"), F.xxhash64("lang"), "text").mapInArrow(_counted_terms(sent), _COUNTED).groupBy(
            "source_key", "number"
        ).agg(F.sum("n").alias("n")).write.parquet(f"{folder}/{begin}/counts")
        sent.destroy()
        passes.append(begin)

    def whole(name: str, schema: str) -> DataFrame:
        if not passes:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(f"{folder}/{begin}/{name}" for begin in passes))

    return whole("terms", _NUMBERED), whole("counts", _COUNTED)


def source_divergence(
    docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, pass_terms: int = PASS_TERMS
) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every language and source.

    Part ``pair`` has the distance from each other source of the language, part
    ``term`` the ``top_terms`` terms by which the source differs most from its
    language, of those that it uses more.  Ranks start with the largest value;
    ties go by item.  A term is a run of letters, A-Z in lower case and any
    character outside ASCII.  Only terms found in ``min_docs`` documents of the
    language count.

    A null text, language or source counts as empty.  Every row is a document,
    repeated rows too.  A source without terms still has its distances; a
    language without terms has distances of 0.  An empty table gives an empty
    result.  Other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = docs.select("lang", F.xxhash64("lang").alias("lang_key"), "text").mapInArrow(
        _document_terms, "lang string, term string, documents long"
    )
    kept = stored(found.groupBy("lang", "term").agg(F.sum("documents").alias("n")).where(F.col("n") >= min_docs).select("lang", "term"))
    terms, counts = _count_vocabulary(docs, kept, pass_terms)

    # One row per source, with the totals that its frequencies need.
    sources = docs.groupBy("lang", "source").agg(F.lit(1)).select("lang", "source", F.xxhash64("lang", "source").alias("source_key"))
    sources = sources.join(counts.groupBy("source_key").agg(F.sum("n").alias("total")), "source_key", "left").fillna(0, ["total"])
    sources = sources.join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0, ["terms"])
    sources = stored(sources.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang"))))
    used = stored(
        counts.join(bounded_broadcast(sources), "source_key").select(
            "lang", "source_key", "number", "n", "lang_total", "terms", _smoothed("n", "total", "terms").alias("p")
        )
    )

    blocks = used.select("lang", "source_key", "number", "p", F.expr(f"number div {BLOCK_TERMS}").alias("block"))
    unseen = sources.where("terms > 0").select("lang", "source_key", _smoothed("0", "total", "terms").alias("unseen"))
    unseen = blocks.select("lang", "block").distinct().join(unseen, "lang")
    unseen = unseen.select(F.col("lang").alias("of_lang"), F.col("block").alias("of_block"), "source_key", "unseen")
    distances = (
        blocks.groupBy("lang", "block")
        .cogroup(unseen.groupBy("of_lang", "of_block"))
        .applyInArrow(_distances, "source_key long, other_key long, value long")
        .groupBy("source_key", "other_key")
        .agg(F.sum("value").alias("value"))
    )
    other = sources.select("lang", F.col("source").alias("item"), F.col("source_key").alias("other_key"))
    pairs = sources.join(other, "lang").where("source_key != other_key").join(distances, ["source_key", "other_key"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    whole = used.groupBy("number", "lang_total", "terms").agg(F.sum("n").alias("n"))
    whole = whole.select("number", _smoothed("n", "lang_total", "terms").alias("q"))
    more = used.join(whole, "number").where("p > q").select("source_key", "number", F.expr("(p - q) * (p - q) div q").alias("value"))
    # Texts are joined only to terms that can still be among the first.
    best = more.withColumn("place", F.rank().over(Window.partitionBy("source_key").orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
    named = best.join(terms.select("number", F.col("term").alias("item")), "number").join(bounded_broadcast(sources), "source_key")
    named = named.select("lang", "source", F.lit("term").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, named)]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))


def source_divergence_report(spark: SparkSession, tables: str) -> DataFrame:
    """Distances and telling terms of every source of the documents."""
    return source_divergence(spark.read.parquet(f"{tables}/documents.parquet"))
