"""Removing passages that an earlier document already holds.

A window is ``size`` consecutive words.  Every word covered by a window whose
word sequence also starts in a document with a smaller id is removed.

Grouping all windows would shuffle several times the corpus, so a count-min
sketch finds the few that can repeat at all:

1. Each window is counted by its *anchor*, the smallest hash among the
   half-length word runs inside it.  Equal windows have equal anchors, and
   neighbouring windows mostly share theirs, so there are about thirteen times
   fewer anchors than windows.  An anchor has one counter in each of three rows.
   Tasks count their own documents, the shuffle brings the partial sketches
   together, and their counters are added up.  Counters stop at two; they can
   only be too high, so no repeated window is lost.
2. Windows whose anchor has reached two in every row are grouped exactly, by 96
   bits of hash, to find the first document of each.

The sketch grows with the corpus, so no task holds all of it.  It is cut into
lines of 64 counters a row, and all counters of an anchor are in one line.
Documents find theirs by a join on the line.

Whole copies of a text are settled before that: only the first copy takes part,
so a group of copies of any size costs no more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.llm.stored import stored
from cellar.llm.word_hashes import Words, mix, span_hashes, split_words, windows

WINDOW = 50

SKETCH_ROWS = 3
COUNTERS = 64  # per row of a line; their states fit into one long
LINE_ANCHORS = 16  # anchors per line, on average
AREA = 1 << 12  # lines that are added up together, 0.8 MB of counters
MOST_ANCHORS = 1 << 22  # anchors that a task counts before it sends them on


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, index of the first word, text index)`` of every window."""
    counts = np.maximum(words.counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    begin = np.cumsum(counts) - counts
    start = np.arange(len(text)) - np.repeat(begin - words.first[:-1], counts)
    if not len(text):
        return np.zeros(0, dtype=np.int64), start, text
    run = max(1, size // 2)
    at = np.arange(len(words.hashes) - run + 1)
    least = span_hashes(words.hashes, at, at + run)
    span, width = size - run + 1, 1
    while width * 2 <= span:  # minimum over 1, 2, 4 ... neighbouring runs
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[start], least[start + span - width])
    return mix(least).view(np.int64), start, text  # mixed, as minima are small numbers


def _lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.ListArray:
    """One list per owner 0..n-1; owners are in ascending order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)), pa.array(values))


def _profile(size: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in split_words(batch.column(2)):
                anchor, _, text = _anchors(words, size)
                # Each anchor of a text once.
                order = np.lexsort((anchor, text))
                anchor, text = anchor[order], text[order]
                new = np.ones(len(anchor), dtype=bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                first, last = words.first[:-1], words.first[1:]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(begin, end - begin),
                        batch.column(1).slice(begin, end - begin),
                        pa.array(words.counts.astype(np.int64)),
                        pa.array(span_hashes(words.hashes, first, last, 0).view(np.int64)),
                        pa.array(span_hashes(words.hashes, first, last, 1).view(np.int64)),
                        _lists(anchor[new], text[new], end - begin),
                    ],
                    names=["doc_id", "version", "n_words", "words_1", "words_2", "anchors"],
                )

    return profile


def _slot(row: int) -> int:
    """Lowest of the six bits of an anchor that choose its counter in a row."""
    return 64 - 6 * (row + 1)


def _count_anchors(n_lines: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's partial sketch, in the form of the counters that it raises."""
        waiting: list[np.ndarray] = []

        def partial() -> pa.RecordBatch:
            anchors, times = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            line = anchors % n_lines
            return pa.RecordBatch.from_arrays(
                [pa.array(line // AREA), pa.array(line), pa.array(anchors), pa.array(np.minimum(times, 2).astype(np.int8))],
                names=["area", "line", "anchor", "times"],
            )

        for batch in batches:
            waiting.append(batch.column(0).flatten().to_numpy())
            if sum(map(len, waiting)) >= MOST_ANCHORS:
                yield partial()
        if waiting:
            yield partial()

    return count


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial sketches, which arrive ordered by area, and say for each
    line which counters have reached two."""
    names = ["line", *[f"twice_{row}" for row in range(SKETCH_ROWS)]]
    current, counters = None, np.zeros(0)

    def reached() -> pa.RecordBatch:
        bits = np.packbits((counters == 2).reshape(-1, COUNTERS), axis=1, bitorder="little")
        twice = bits.view("<i8").reshape(AREA, SKETCH_ROWS)
        some = np.flatnonzero((twice != 0).all(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(some + current * AREA), *[pa.array(twice[some, row]) for row in range(SKETCH_ROWS)]], names=names)

    for batch in batches:
        areas, lines, anchors, times = (column.to_numpy() for column in batch.columns)
        for area in np.unique(areas).tolist():
            if area != current:
                if current is not None:
                    yield reached()
                current, counters = area, np.zeros(AREA * SKETCH_ROWS * COUNTERS, dtype=np.int8)
            own = areas == area
            for row in range(SKETCH_ROWS):
                slot = (anchors[own] >> _slot(row)) & (COUNTERS - 1)
                at, which = np.unique(((lines[own] % AREA) * SKETCH_ROWS + row) * COUNTERS + slot, return_inverse=True)
                counters[at] = np.minimum(counters[at] + np.bincount(which, weights=times[own]), 2)
    if current is not None:
        yield reached()


def _repeated_anchors(counted: DataFrame, asked: DataFrame, n_anchors: int) -> DataFrame:
    """``asked`` (``doc_id, version, anchors``) with only those anchors that the
    sketch of ``counted`` takes for repeated; documents without any are left out."""
    n_lines = n_anchors // LINE_ANCHORS + 1
    partial = counted.select("anchors").mapInArrow(_count_anchors(n_lines), "area long, line long, anchor long, times byte")
    twice = ", ".join(f"twice_{row} long" for row in range(SKETCH_ROWS))
    sketch = stored(partial.repartition("area").sortWithinPartitions("area").mapInArrow(_add_up, f"line long, {twice}"))
    anchors = asked.select("doc_id", "version", F.explode("anchors").alias("anchor"))
    found = anchors.withColumn("line", F.pmod("anchor", F.lit(n_lines))).join(sketch, "line")
    for row in range(SKETCH_ROWS):
        slot = F.shiftright("anchor", _slot(row)).bitwiseAND(COUNTERS - 1).cast("int")
        found = found.where(F.getbit(f"twice_{row}", slot) == 1)
    return found.groupBy("doc_id", "version").agg(F.collect_set("anchor").alias("anchors"))


def _windows_at(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch.column(3)
            for begin, end, words in split_words(batch.column(2).field("text")):
                anchor, start, text = _anchors(words, size)
                wanted = anchors.slice(begin, end - begin)
                ends = np.cumsum(wanted.value_lengths().to_numpy())
                values, picked = wanted.flatten().to_numpy(), np.zeros(len(anchor), dtype=bool)
                first = np.searchsorted(text, np.arange(end - begin + 1))
                for i, to in enumerate(ends.tolist()):
                    own = slice(first[i], first[i + 1])
                    picked[own] = np.isin(anchor[own], values[(ends[i - 1] if i else 0) : to])
                hashes, _, _ = windows(words, size)
                second = span_hashes(words.hashes, start[picked], start[picked] + size, 1)
                text, start = text[picked], start[picked]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(begin, end - begin).take(pa.array(text)),
                        batch.column(1).slice(begin, end - begin).take(pa.array(text)),
                        pa.array(hashes[picked].view(np.int64)),
                        pa.array((second >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                        pa.array((start - words.first[text]).astype(np.int32)),
                    ],
                    names=["doc_id", "version", "window_1", "window_2", "position"],
                )

    return find


def _cut(size: int, keep_spacing: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, copies, positions = batch.columns
            for begin, end, words in split_words(rows.field("text")):
                n = end - begin
                covered = np.zeros(len(words.starts) + 1, dtype=np.int64)
                found = positions.slice(begin, n).fill_null(pa.scalar([], positions.type))
                owner = np.repeat(np.arange(n), found.value_lengths().to_numpy())
                start = found.flatten().to_numpy() + words.first[owner]
                np.add.at(covered, start, 1)
                np.add.at(covered, start + size, -1)
                removed = np.cumsum(covered[:-1]) > 0
                removed |= np.repeat(copies.slice(begin, n).to_numpy(zero_copy_only=False), words.counts)
                texts = _kept_texts(words, removed, keep_spacing)
                lost = np.concatenate([[0], np.cumsum(removed)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.slice(begin, n),
                        pa.array(words.counts.astype(np.int64)),
                        pa.array(np.diff(lost).astype(np.int64)),
                        texts,
                    ],
                    names=["row", "n_words", "n_removed", "kept_text"],
                )

    return cut


def _kept_texts(words: Words, removed: np.ndarray, keep_spacing: bool) -> pa.Array:
    """The kept words of each text, joined by one space, or each with the
    white space that followed it."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)[~removed]
    start, end = words.starts[~removed], words.ends[~removed]
    if keep_spacing:
        following = np.append(words.starts[1:], len(words.data))
        last = np.zeros(len(following), dtype=bool)
        last[words.first[1:][words.counts > 0] - 1] = True
        length = np.where(last, words.ends, following)[~removed] - start
    else:
        length = end - start + np.append(text[1:] == text[:-1], False)[: len(text)]
    ends = np.cumsum(length)
    at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - (ends - length), length)
    data = np.append(words.data, np.uint8(0x20))[at]
    if not keep_spacing:
        data[(ends - 1)[length > end - start]] = 0x20
    bounds = np.concatenate([[0], ends])[np.searchsorted(text, np.arange(len(words.counts) + 1))].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(words.counts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW, keep_spacing: bool = True) -> DataFrame:
    """``docs`` with three more columns: ``n_words``, ``n_removed`` and
    ``kept_text``, the text without repeated passages.

    Windows are judged on the input, not on what is left.  Words are runs of
    characters other than ASCII white space.  A null or empty text has no words
    and an empty ``kept_text``.  Rows with a null ``doc_id`` have no place in
    the order: nothing is removed from them or because of them.  Repeated rows
    of one ``doc_id`` never count as earlier than each other, so all stay
    alike.  An empty table gives an empty result.  An existing column of one of
    the three names is replaced.
    """
    new = ("n_words", "n_removed", "kept_text")
    docs = docs.drop(*new)
    # Whole rows take part in both joins below, so that Spark moves the texts
    # once and reuses the exchange.
    rows = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), F.struct(*docs.columns).alias("row"))
    profile = stored(
        docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
            _profile(size),
            "doc_id long, version long, n_words long, words_1 long, words_2 long, anchors array<long>",
        ).withColumn("row_number", F.monotonically_increasing_id())
    )
    long_enough = profile.where(F.col("n_words") >= size)
    # Of repeated rows of the first document only one is counted.
    first = long_enough.groupBy("words_1", "words_2").agg(F.min(F.struct("doc_id", "row_number")).alias("first"))
    placed = long_enough.join(first, ["words_1", "words_2"])
    copies = placed.where("doc_id > first.doc_id").select("doc_id", "version", F.lit(True).alias("copy")).distinct()

    n_anchors = long_enough.agg(F.coalesce(F.sum(F.size("anchors")), F.lit(0))).first()[0]
    candidates = stored(
        _repeated_anchors(placed.where("row_number = first.row_number"), placed.where("doc_id = first.doc_id"), n_anchors)
    )

    found = rows.join(candidates, ["doc_id", "version"]).select("doc_id", "version", "row", "anchors").mapInArrow(
        _windows_at(size), "doc_id long, version long, window_1 long, window_2 int, position int"
    )
    # Stored, so that the join below has two plain inputs: Spark can then split
    # a passage that very many documents share over several tasks.
    starts = stored(
        found.groupBy("window_1", "window_2")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
        .drop("last_id")
    )
    repeated = (
        found.join(starts, ["window_1", "window_2"])
        .where("doc_id > first_id")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("position").alias("positions"))
    )
    decisions = repeated.join(copies, ["doc_id", "version"], "full")
    decided = rows.join(decisions, ["doc_id", "version"], "left").select(
        "row", F.coalesce("copy", F.lit(False)).alias("copy"), "positions"
    )
    unplaced = docs.where("doc_id is null").select(
        F.struct(*docs.columns).alias("row"), F.lit(False).alias("copy"), F.lit(None).cast("array<int>").alias("positions")
    )
    schema = T.StructType(
        [
            T.StructField("row", docs.schema),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept_text", T.StringType()),
        ]
    )
    return decided.union(unplaced).mapInArrow(_cut(size, keep_spacing), schema).select("row.*", *new)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without their repeated passages, with the same columns.
    ``n_chars``, where present, is counted anew.  Documents of which nothing
    is left are dropped; those that had no words before stay."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    changed = F.col("n_removed") > 0
    columns = {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        recount = F.char_length("kept_text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(changed, recount).otherwise(F.col("n_chars"))
    return cut.withColumns(columns).select(*docs.columns)


def repeated_passage_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many words repeat an earlier document's passages, and
    a digest of the words that stay."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_passages(docs, keep_spacing=False)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
