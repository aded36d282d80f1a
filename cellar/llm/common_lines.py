"""Removing lines that many documents share, such as menus and footers.

Lines are compared without white space at their ends and without the case of
A-Z.  Most lines of a corpus occur once, and counting them exactly would send
all of them through a shuffle together with their documents.  Two Bloom filters
find the few that need it:

1. Each task sends the hashes of the distinct lines of its documents, eight
   bytes each, to the filter block that they belong to.  A block keeps one
   filter of lines seen once and one of lines seen again; only these bits are
   kept, so a block needs the same memory however many lines reach it.
2. The filters of lines seen again are broadcast.  Lines that they hold are
   suspected repeats.  A filter can suspect a unique line, but it never misses a
   repeated one.
3. Only suspected repeats are shuffled with their document, counted exactly (by
   128 bits of hash), and the first document of each is found.

The filters have eight bits for each line up to ``MOST_BLOCKS`` blocks, 64 MB
for all.  A corpus of far more lines than that (67 million) suspects more unique
lines; the result stays the same, and the third step counts more rows of about
30 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.llm.stored import stored
from cellar.llm.word_hashes import lower_letters, span_texts, text_hashes, text_slices, white_space
from cellar.operators.joins import bounded_broadcast

MIN_DOCS = 10
MIN_CHARS = 1

BLOCK_LINES = 1 << 16
BLOCK_BITS = 1 << 19
MOST_BLOCKS = 1024
PROBES = 3


@dataclass
class Lines:
    """The lines of some consecutive texts.  ``first[i]:first[i + 1]`` are those
    of text ``i``; a null or empty text has one empty line.  ``key_starts`` and
    ``key_ends`` bound the part between the white space at both ends of a line,
    and ``keys`` is that part's hash."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    folded: np.ndarray
    key_starts: np.ndarray
    key_ends: np.ndarray
    keys: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def key_chars(self) -> np.ndarray:
        """Code points of each key."""
        begins = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        return begins[self.key_ends] - begins[self.key_starts]


def _split_lines(texts: pa.Array) -> Iterator[tuple[int, int, Lines]]:
    for begin, end, data, bounds in text_slices(texts):
        breaks = np.flatnonzero(data == 0x0A)
        # Texts may be empty, so the ends of texts are merged in by their order.
        ends = np.insert(breaks, np.searchsorted(breaks, bounds[1:]), bounds[1:])
        first = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
        starts = np.concatenate([[0], ends[:-1] + 1])
        starts[first[:-1]] = bounds[:-1]
        solid = np.flatnonzero(~white_space(data))
        left, right = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
        filled = left <= right
        key_starts, key_ends = starts.copy(), starts.copy()
        key_starts[filled], key_ends[filled] = solid[left[filled]], solid[right[filled]] + 1
        folded = lower_letters(data)
        keys = text_hashes(folded, key_starts, key_ends)
        yield begin, end, Lines(data, starts, ends, first, folded, key_starts, key_ends, keys)


def _once_per_text(lines: Lines, chosen: np.ndarray) -> np.ndarray:
    """Of the chosen lines, the first of each key in each text."""
    order = chosen[np.lexsort((chosen, lines.keys[chosen], lines.text[chosen]))]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (lines.keys[order][1:] != lines.keys[order][:-1]) | (lines.text[order][1:] != lines.text[order][:-1])
    return order[new]


def _block(keys: np.ndarray, n_blocks: int) -> np.ndarray:
    return (((keys >> np.uint64(40)) * np.uint64(n_blocks)) >> np.uint64(24)).astype(np.int64)


def _bits(keys: np.ndarray, size: int) -> np.ndarray:
    """The ``PROBES`` bits of each key within its block of ``size`` bits."""
    step = (keys >> np.uint64(20)) | np.uint64(1)
    return np.stack([(keys + np.uint64(i) * step) % np.uint64(size) for i in range(PROBES)], axis=1).astype(np.int64)


def _line_keys(min_chars: int, n_blocks: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, lines in _split_lines(batch.column(0)):
                chosen = _once_per_text(lines, np.flatnonzero(lines.key_chars() >= min_chars))
                # Twice is enough to tell that a line is repeated.
                keys, documents = np.unique(lines.keys[chosen], return_counts=True)
                keys = np.repeat(keys, np.minimum(documents, 2))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_block(keys, n_blocks).astype(np.int32)), pa.array(keys.view(np.int64))], names=["block", "line"]
                )

    return find


def _fill_filters(size: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            block, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for own in np.unique(block).tolist():
                if own not in filters:
                    filters[own] = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
                once, again = filters[own]
                found, times = np.unique(keys[block == own], return_counts=True)
                bits = _bits(found, size)
                again[bits[once[bits].all(axis=1) | (times > 1)]] = True
                once[bits] = True
        for own, (_, again) in filters.items():
            packed = np.packbits(again).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([own], pa.int32()), pa.array([packed])], names=["block", "again"])

    return fill


def _suspects(min_chars: int, filters):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = filters.value
        n_blocks, size = len(again), 8 * again.shape[1]
        for batch in batches:
            for begin, _, lines in _split_lines(batch.column(2)):
                bits = _bits(lines.keys, size)
                held = again[_block(lines.keys, n_blocks)[:, None], bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1
                chosen = _once_per_text(lines, np.flatnonzero(held.all(axis=1) & (lines.key_chars() >= min_chars)))
                second = text_hashes(lines.folded, lines.key_starts[chosen], lines.key_ends[chosen], 1)
                row = pa.array(begin + lines.text[chosen])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(row),
                        batch.column(1).take(row),
                        pa.array(lines.keys[chosen].view(np.int64)),
                        pa.array(second.view(np.int64)),
                    ],
                    names=["row_key", "doc_id", "line_1", "line_2"],
                )

    return find


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column(0)
        for begin, end, lines in _split_lines(rows.field("text")):
            n = end - begin
            dropped = np.zeros(len(lines.keys), dtype=bool)
            for column, spared in ((1, False), (2, True)):
                wanted = batch.column(column).slice(begin, n)
                lengths = wanted.value_lengths().fill_null(0).to_numpy()
                values, stops = wanted.flatten().to_numpy().view(np.uint64), np.cumsum(lengths)
                for i in np.flatnonzero(lengths).tolist():
                    own = np.arange(lines.first[i], lines.first[i + 1])
                    own = own[np.isin(lines.keys[own], values[stops[i] - lengths[i] : stops[i]])]
                    if spared:  # all but the first of each
                        own = np.delete(own, np.unique(lines.keys[own], return_index=True)[1])
                    dropped[own] = True
            kept = span_texts(lines.data, lines.starts[~dropped], lines.ends[~dropped])
            left = np.concatenate([[0], np.cumsum(~dropped)])[lines.first]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), kept), pa.scalar("\n", kept.type))
            total = np.diff(lines.first)
            yield pa.RecordBatch.from_arrays(
                [rows.slice(begin, n), pa.array(total), pa.array(total - np.diff(left)), texts.cast(pa.string())],
                names=["row", "n_lines", "n_dropped", "kept_text"],
            )


def remove_common_lines(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    min_chars: int = MIN_CHARS,
    keep_first: bool = False,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """``docs`` with three more columns: ``n_lines``, ``n_dropped`` and
    ``kept_text``, the text without lines found in ``min_docs`` documents or more.

    Lines end at ``\\n``; those whose comparable part has fewer than
    ``min_chars`` code points always stay.  With ``keep_first`` the first such
    line stays in the document with the smallest ``doc_id``.  ``block_bits``, a
    multiple of eight, is the size of a filter block for 65,536 lines.

    Every row counts as a document, repeated rows and rows without a ``doc_id``
    too; the latter never hold the line that ``keep_first`` spares.  A null or
    empty text is one empty line.  An empty table gives an empty result.  An
    existing column of one of the three names is replaced.
    """
    new = ("n_lines", "n_dropped", "kept_text")
    docs = docs.drop(*new)
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    n_lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    n_blocks = min(MOST_BLOCKS, n_lines // BLOCK_LINES + 1)

    keys = docs.select(text.alias("text")).mapInArrow(_line_keys(min_chars, n_blocks), "block int, line long")
    again = np.zeros((n_blocks, block_bits // 8), dtype=np.uint8)
    # At most MOST_BLOCKS rows of 64 KB.
    for row in keys.repartition(n_blocks, "block").mapInArrow(_fill_filters(block_bits), "block int, again binary").collect():
        again[row["block"]] = np.frombuffer(row["again"], dtype=np.uint8)
    filters = spark.sparkContext.broadcast(again)

    # Rows that share this key are equal in id and text, so they lose the same lines.
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    suspects = stored(
        docs.select(row_key, F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
            _suspects(min_chars, filters), "row_key long, doc_id long, line_1 long, line_2 long"
        )
    )
    filters.destroy()
    # Stored, so that a line found in very many documents stays where it is, or
    # with too many common lines to broadcast, Spark can split it over tasks.
    common = stored(
        suspects.groupBy("line_1", "line_2")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
        .where(F.col("n") >= min_docs)
        .drop("n")
    )
    spared = F.coalesce(F.col("doc_id") == F.col("first_id"), F.lit(False)) if keep_first else F.lit(False)
    lost = (
        suspects.join(bounded_broadcast(common), ["line_1", "line_2"])
        .groupBy("row_key")
        .agg(F.collect_set(F.when(~spared, F.col("line_1"))).alias("all"), F.collect_set(F.when(spared, F.col("line_1"))).alias("later"))
    )
    schema = T.StructType(
        [
            T.StructField("row", docs.schema),
            T.StructField("n_lines", T.LongType()),
            T.StructField("n_dropped", T.LongType()),
            T.StructField("kept_text", T.StringType()),
        ]
    )
    rows = docs.select(row_key, F.struct(*docs.columns).alias("row"))
    return rows.join(lost, "row_key", "left").select("row", "all", "later").mapInArrow(_cut, schema).select("row.*", *new)


def common_line_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many of its lines ten documents or more share, and a
    digest of the text without them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
