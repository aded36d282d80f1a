"""Language identification with one filter for all languages.

A Bloom filter per language would need one lookup per language and n-gram.  Here
the filters are bit-sliced: a cell holds one bit per language, so two lookups
return the set of all languages that contain an n-gram.  A text's n-grams are
looked up, the bits of each language are counted, and the counts are corrected
for the share of bits that chance sets in each filter.  The largest corrected
share decides.

The n-grams are four bytes long.  One belongs to a language if it is common
there compared with the language that uses it most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.llm.word_hashes import CHUNK_BYTES, mix
from cellar.operators.persist import checkpointed

GRAM = 4
CELL_BITS = 21

# An n-gram belongs to a language if its frequency there reaches this share of
# its highest frequency in any language, and it was seen more than once.
COMMON = 0.3

UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_LOWER[0x09:0x0E] = 0x20


@dataclass(frozen=True)
class LanguageFilters:
    """``cells[probe, block]`` maps a cell to the bits of 64 languages."""

    languages: list[str]
    cells: np.ndarray
    chance: np.ndarray


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, n-grams, text of each n-gram)``, about CHUNK_BYTES at a
    time.  N-grams never cross from one text to the next."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts) or texts.buffers()[2] is None:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        part = _LOWER[data[offsets[begin] : offsets[end]]].astype(np.uint32)
        lengths = np.diff(offsets[begin : end + 1])
        counts = np.maximum(lengths - GRAM + 1, 0)
        if len(part) >= GRAM:
            n = len(part) - GRAM + 1
            grams = sum(part[i : i + n] << np.uint32(8 * i) for i in range(GRAM))
            text = np.repeat(np.arange(end - begin), counts)
            start = np.arange(len(text)) + np.repeat(offsets[begin:end] - offsets[begin] - (np.cumsum(counts) - counts), counts)
            yield begin, grams[start], text
        begin = end


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        codes = languages.indices.to_numpy()
        for code, language in enumerate(languages.dictionary.to_pylist()):
            own = batch.column(1).filter(pa.array(codes == code))
            parts = [grams for _, grams, _ in _slices(own)]
            if parts:
                grams, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"],
                )


def _cells(grams: np.ndarray) -> list[np.ndarray]:
    hashes = mix(grams.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    mask = np.uint64((1 << CELL_BITS) - 1)
    return [(hashes & mask).astype(np.int64), ((hashes >> np.uint64(32)) & mask).astype(np.int64)]


def _fill_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probe, cells in enumerate(_cells(batch.column(0).to_numpy())):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(cells), probe, dtype=np.int32)), pa.array(cells), batch.column(1)],
                names=["probe", "cell", "language"],
            )


def learn_languages(texts: DataFrame) -> LanguageFilters:
    """Fit the filters on all rows of ``texts`` (``lang``, ``text``).  Rows with
    a null in either column teach nothing."""
    counts = (
        texts.select("lang", "text").where("lang is not null and text is not null")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    counts = checkpointed(counts)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = sorted(r["lang"] for r in totals.collect())  # one row per language
    if not languages:
        return LanguageFilters([], np.zeros((2, 0, 1 << CELL_BITS), dtype=np.uint64), np.zeros(0))
    order = totals.withColumn("language", F.row_number().over(Window.orderBy("lang")) - 1)
    rates = counts.join(F.broadcast(order), "lang").withColumn("rate", F.col("n") / F.col("total"))
    highest = Window.partitionBy("gram")  # as many rows as languages
    members = rates.withColumn("highest", F.max("rate").over(highest)).where((F.col("rate") >= COMMON * F.col("highest")) & (F.col("n") > 1))
    bits = (
        members.select("gram", "language").mapInArrow(_fill_cells, "probe int, cell long, language int")
        .groupBy("probe", F.floor(F.col("language") / 64).cast("int").alias("block"), "cell")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("language") % 64)).alias("bits"))
        .toPandas()  # at most one row per cell, whatever the corpus
    )
    cells = np.zeros((2, (len(languages) + 63) // 64, 1 << CELL_BITS), dtype=np.uint64)
    cells[bits["probe"], bits["block"], bits["cell"]] = bits["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    filled = np.array(
        [[np.mean((cells[p, i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(languages))] for p in (0, 1)]
    )
    return LanguageFilters(languages, cells, filled.prod(axis=0))


def _has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's
    n-grams that speaks for the language, compared with all languages.

    A text that is null or has no letter is ``und`` with score 0.  A text too
    short for an n-gram, or with unknown ones only, gets the first language and
    score 0.  Existing columns of the two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = pa.array([*known.languages, UNDETERMINED])
        for batch in batches:
            rows = batch.column(0)
            texts = rows.field("text")
            shares = np.zeros((len(texts), max(1, len(known.languages))))
            for begin, grams, text in _slices(texts):
                first = np.flatnonzero(np.diff(text, prepend=-1))
                if not len(first):
                    continue
                at, sizes = begin + text[first], np.diff(np.append(first, len(text)))
                one, two = _cells(grams)
                for block in range(known.cells.shape[1]):
                    found = known.cells[0, block][one] & known.cells[1, block][two]
                    for i in range(64 * block, min(64 * block + 64, len(known.languages))):
                        counted = np.add.reduceat((found >> np.uint64(i % 64)) & np.uint64(1), first)
                        shares[at, i] = (counted / sizes - known.chance[i]) / max(1 - known.chance[i], 1e-9)
            shares = np.maximum(shares, 0)
            best = shares.argmax(axis=1)
            total = shares.sum(axis=1)
            score = np.divide(shares.max(axis=1), total, out=np.zeros(len(texts)), where=total > 0)
            letters = np.fromiter(map(_has_letter, texts.to_pylist()), dtype=bool, count=len(texts))
            unknown = ~letters | (len(known.languages) == 0)
            best[unknown], score[unknown] = len(known.languages), 0
            yield pa.RecordBatch.from_arrays([rows, names.take(pa.array(best)), pa.array(score)], names=["row", "lang_pred", "score"])

    schema = T.StructType([T.StructField("row", docs.schema), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(F.struct(*docs.columns).alias("row")).mapInArrow(predict, schema).select("row.*", "lang_pred", "score")


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Learn from two thirds of the documents, chosen by a checksum of their id,
    and predict the language of all."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    filters = learn_languages(docs.where(~held_out))
    predicted = identify_languages(docs.select("doc_id", "text"), filters)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
