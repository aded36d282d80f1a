"""Finding benchmark items inside documents by greedy string tiling.

A leaked item need not stand in one piece: sentences may be reordered or
separated.  Greedy string tiling marks the longest run of words that document
and item share, then the longest run among the unmarked rest, and so on.  The
share of the item that ends up marked does not depend on the order of the
parts.  All parts must lie close together: stock phrases scattered over a long
document are no leak.

Tiling every document against every item is out of the question, so pairs are
found by a join on shared seeds, runs of as many words as the shortest tile.
Most seeds of the documents are discarded before the join by a filter of fixed
size; it may pass a foreign seed but never stops a shared one.  Stock phrases
such as "which of the following is" are left out of the join as long as the
words that remain are enough to meet every leak of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.stored import stored
from cellar.llm.word_hashes import span_hashes, split_words, windows

TILE = 4  # words in the shortest tile
COVERAGE = 0.5  # share of an item's words that makes it a leak
STRETCH = 4  # parts within this many times the item's length count together
COMMON = 1000  # seeds in more documents are joined only where an item needs them

FILTER_BITS = 24


def _filter_cells(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return (seeds & mask).astype(np.int64), ((seeds >> np.uint64(32)) & mask).astype(np.int64)


def _item_seeds(tile: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in split_words(batch.column(2), punctuation=True):
                hashes, start, text = windows(words, tile)
                part = batch.slice(begin, end - begin).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array(hashes.view(np.int64)),
                        pa.array((start - words.first[text]).astype(np.int64)),
                        pa.array(words.counts[text].astype(np.int64)),
                    ],
                    names=["item_id", "wording", "seed", "place", "item_words"],
                )

    return seeds


def _joined_seeds(tile: int, coverage: float):
    def choose(item: pd.DataFrame) -> pd.DataFrame:
        """The seeds of one item that the join needs, how often each stands in
        it, and how many such places a leak has at least.

        The most common seeds are left out while the words they cover are too
        few for a leak.  Every leak then has further words, and each place of a
        remaining seed accounts for at most ``tile`` of them."""
        least = coverage * item["item_words"].iloc[0] - 1e-9
        seeds = item.groupby("seed").agg(documents=("documents", "max"), places=("place", "size"))
        seeds = seeds.sort_values(["documents", "seed"], ascending=[False, True])
        rank = pd.Series(range(len(seeds)), seeds.index)[item["seed"]].to_numpy()
        covered_from = np.full(item["item_words"].iloc[0], len(seeds))
        for word in range(tile):
            np.minimum.at(covered_from, item["place"].to_numpy() + word, rank)
        covered = np.cumsum(np.bincount(covered_from, minlength=len(seeds))[: len(seeds)])
        left_out = int(np.sum((covered < least) & (seeds["documents"].to_numpy() > 0)))
        rest = least - (covered[left_out - 1] if left_out else 0)
        kept = seeds.iloc[left_out:].reset_index()[["seed", "places"]]
        return kept.assign(item_id=item["item_id"].iloc[0], wording=item["wording"].iloc[0], needed=int(np.ceil(rest / tile)))

    return choose


def _document_seeds(tile: int, passing):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = passing.value
        for batch in batches:
            for begin, end, words in split_words(batch.column(1), punctuation=True):
                hashes, _, text = windows(words, tile)
                first, second = _filter_cells(hashes)
                hit = passes[first] & passes[second]
                hashes, text = hashes[hit], text[hit]
                found = np.unique(text)
                at = np.append(np.searchsorted(text, found), len(text)).astype(np.int32)
                part = batch.slice(begin, end - begin).take(pa.array(found))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.ListArray.from_arrays(pa.array(at), pa.array(hashes.view(np.int64)))],
                    names=["doc_id", "text", "seeds"],
                )

    return seeds


def _runs(words: np.ndarray, marked: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of all runs without a marked word, and their starts."""
    before = np.concatenate([[0], np.cumsum(marked)])
    start = np.arange(len(words) - length + 1)
    start = start[before[start + length] == before[start]]
    return span_hashes(words, start, start + length), start


def tile_texts(document: np.ndarray, item: np.ndarray, tile: int = TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two sequences of word hashes: ``(start in the
    document, start in the item, length)``, longest tiles first."""
    marks = np.zeros(len(document), dtype=bool), np.zeros(len(item), dtype=bool)

    def shared(length: int):
        left, right = _runs(document, marks[0], length), _runs(item, marks[1], length)
        found, at, to = np.intersect1d(left[0], right[0], return_indices=True)
        return [(int(left[1][i]), int(right[1][j])) for i, j in zip(at, to, strict=True)]

    tiles = []
    most = min(len(document), len(item))
    while most >= tile and (best := shared(tile)):
        low, high = tile, most  # sharing a run means sharing every shorter one
        while low < high:
            middle = (low + high + 1) // 2
            if found := shared(middle):
                low, best = middle, found
            else:
                high = middle - 1
        most = low
        for a, b in sorted(best, key=lambda pair: pair[1]):
            if not marks[0][a : a + low].any() and not marks[1][b : b + low].any():
                marks[0][a : a + low] = marks[1][b : b + low] = True
                tiles.append((a, b, low))
    return tiles


def _stretches(document: np.ndarray, item: np.ndarray, tile: int, coverage: float) -> list[tuple[int, int, int]]:
    """Overlapping stretches of the document that may hold enough of the item:
    ``(most words that tiles can cover, begin, end)``, best first.

    A stretch begins at every multiple of the item's length and is one length
    longer than ``STRETCH`` asks, so parts that lie close enough always share
    one.  Time and memory are linear in the document."""
    n, reach = len(item), STRETCH + 1
    if min(len(document), n) < tile:
        return []
    runs, places = (_runs(words, np.zeros(len(words), dtype=bool), tile)[0] for words in (document, item))
    seeds, of_place = np.unique(places, return_inverse=True)
    seed = np.minimum(np.searchsorted(seeds, runs), len(seeds) - 1)
    shared = np.flatnonzero(seeds[seed] == runs)
    begin = n * np.arange(max(1, -(-len(document) // n) - STRETCH))
    end = np.minimum(begin + reach * n, len(document))

    # Words of the item that lie in a run shared with the stretch.
    held = np.zeros((len(begin), len(seeds)), dtype=bool)
    for back in range(reach):
        stretch = shared // n - back
        inside = (stretch >= 0) & (stretch < len(begin)) & (shared + tile <= (stretch + reach) * n)
        held[stretch[inside], seed[shared[inside]]] = True
    of_item = np.zeros((len(begin), n), dtype=bool)
    of_document = np.zeros(len(document) + 1, dtype=np.int64)
    for word in range(tile):
        of_item[:, word : word + len(places)] |= held[:, of_place]
        of_document[shared + word + 1] = 1
    of_document = np.cumsum(of_document)
    most = np.minimum(of_item.sum(axis=1), of_document[end] - of_document[begin])
    best = np.argsort(-most, kind="stable")
    return [(int(most[i]), int(begin[i]), int(end[i])) for i in best[most[best] >= coverage * n - 1e-9]]


def best_tiles(document: np.ndarray, item: np.ndarray, tile: int = TILE, coverage: float = COVERAGE) -> list[tuple[int, int, int]]:
    """The tiles of the stretch of the document that holds most of the item."""
    best, covered = [], 0
    for most, begin, end in _stretches(document, item, tile, coverage):
        if most <= covered:
            break
        found = tile_texts(document[begin:end], item, tile)
        if (words := sum(n for _, _, n in found)) > covered:
            best, covered = [(begin + a, b, n) for a, b, n in found], words
    return best


def _tile_pairs(tile: int, coverage: float):
    def hashes(column: pa.Array) -> list[np.ndarray]:
        parts = []
        for _, _, words in split_words(column, punctuation=True):
            parts += np.split(words.hashes, words.first[1:-1])
        return parts

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts, items = hashes(batch.column(2)), hashes(batch.column(3))
            for i, (text, item) in enumerate(zip(texts, items, strict=True)):
                if len(item) < tile:  # another text of the item's id, such as a blank one
                    continue
                found = best_tiles(text, item, tile, coverage)
                share = sum(n for _, _, n in found) / len(item)
                if share >= coverage:
                    rows.append((i, share, len(found), min(a for a, _, _ in found), max(a + n for a, _, n in found)))
            at, share, count, first, end = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(at, pa.int64())),
                    batch.column(1).take(pa.array(at, pa.int64())),
                    pa.array(share, pa.float64()),
                    pa.array(count, pa.int64()),
                    pa.array(first, pa.int64()),
                    pa.array(end, pa.int64()),
                ],
                names=["doc_id", "item_id", "coverage", "tiles", "first_word", "end_word"],
            )

    return tiles


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, tile: int = TILE, coverage: float = COVERAGE, common: int = COMMON
) -> DataFrame:
    """Leaked items: ``doc_id``, ``item_id``, ``coverage`` (share of the item's
    words found in the document), ``tiles`` (parts it was found in), and the
    word range ``first_word`` to ``end_word`` that holds them.  Parts that lie
    within ``STRETCH`` times the item's length always count together, parts
    more than one length further apart never do.

    Words are runs of ASCII letters, digits and non-ASCII characters; case is
    ignored.  Null texts and items of fewer than ``tile`` words match nothing,
    and an empty table on either side gives no rows.
    Repeated rows count once.  An item id with several texts stands for all of
    them.  Rows without a ``doc_id`` are ignored, as are
    further columns.  A document without leaks has no row.

    ``common`` is the number of documents from which a phrase is avoided in the
    join; it changes the work, never the result.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.xxhash64(F.lower("text")).alias("wording"), F.lower("text").alias("text"))
    items = items.where("item_id is not null").distinct()
    places = stored(items.mapInArrow(_item_seeds(tile), "item_id long, wording long, seed long, place long, item_words long"))

    # At most 2 ** FILTER_BITS cells, however large the benchmark is.
    mask = (1 << FILTER_BITS) - 1
    cells = places.select(F.explode(F.array(F.col("seed").bitwiseAND(mask), F.shiftright("seed", 32).bitwiseAND(mask)))).distinct()
    passing = np.zeros(1 << FILTER_BITS, dtype=bool)
    passing[cells.toPandas()["col"].to_numpy(dtype=np.int64)] = True

    hits = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    hits = stored(
        hits.mapInArrow(_document_seeds(tile, spark.sparkContext.broadcast(passing)), "doc_id long, text string, seeds array<long>")
        .withColumn("version", F.xxhash64("text"))
        .withColumn("seeds", F.array_distinct("seeds"))
    )
    frequent = hits.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(F.count("*").alias("documents")).where(F.col("documents") > common)
    seeds = (
        places.join(frequent, "seed", "left").fillna(0, "documents").groupBy("item_id", "wording")
        .applyInPandas(_joined_seeds(tile, coverage), "item_id long, wording long, seed long, places long, needed long")
    )
    pairs = (
        hits.select("doc_id", "version", F.explode("seeds").alias("seed")).join(seeds, "seed").distinct()
        .groupBy("doc_id", "version", "item_id", "wording")
        .agg(F.sum("places").alias("n"), F.min("needed").alias("needed"))
        .where("n >= needed")
    )
    texts = hits.select("doc_id", "version", "text").dropDuplicates(["doc_id", "version"])
    return (
        pairs.join(texts, ["doc_id", "version"])
        .join(items.withColumnRenamed("text", "item"), ["item_id", "wording"])
        .select("doc_id", "item_id", "text", "item")
        .mapInArrow(
            _tile_pairs(tile, coverage),
            "doc_id long, item_id long, coverage double, tiles long, first_word long, end_word long",
        )
        .distinct()
    )


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with the same columns.  Each
    text is judged by itself, whatever its ``doc_id``, which may be null."""
    key = F.xxhash64("text")
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark).select("doc_id").distinct()
    row = F.struct(*docs.columns).alias("row")  # keeps the documents' columns apart from the key
    return docs.select(key.alias("doc_id"), row).join(leaks, "doc_id", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Search all documents for all benchmark items."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
