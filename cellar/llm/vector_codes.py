"""Compressing vectors to short codes.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry of its position's codebook: 64 numbers become eight.  Codebooks
are fitted by Lloyd's rounds over all vectors: assign every part to its nearest
entry, then move each entry to the mean of its parts.

Late rounds move few entries.  Every part therefore keeps its entry and the
exact distance to it.  If that entry did not move, all other entries that did not
move are still no nearer, and only moved ones are compared with the stored
distance.  Parts whose entry moved are compared with all entries.  Everything is
computed in whole numbers, so the codes equal those of complete comparisons,
ties included.

The vectors stay where they are: a round is one pass over the cached parts, and
only its sums per entry are exchanged.  A lost executor's parts are computed again
from the vectors, through at most as many passes as there were rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.llm.stored import stored
from cellar.operators.joins import bounded_broadcast

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

# Squared distances of parts of up to 2,048 numbers below this fit into 64 bits.
LARGEST = 1 << 25


def _assign(parts: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray) -> None:
    """Bring ``code`` and ``distance`` of one part position up to date with
    ``book``, of which the entries ``moved`` changed since they were set."""

    def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = np.stack([((parts[rows] - book[e]) ** 2).sum(axis=1) for e in entries], axis=1)
        least = found.argmin(axis=1)  # the first of equal ones
        return entries[least], found[np.arange(len(rows)), least]

    stale = np.isin(code, moved)
    fixed = np.flatnonzero(~stale)
    if len(moved) and len(fixed):
        entry, value = nearest(fixed, moved)
        better = (value < distance[fixed]) | ((value == distance[fixed]) & (entry < code[fixed]))
        code[fixed[better]], distance[fixed[better]] = entry[better], value[better]
    if stale.any():
        code[stale], distance[stale] = nearest(np.flatnonzero(stale), np.arange(len(book)))


def _round(books: np.ndarray, before: np.ndarray | None):
    """One assignment of all parts to ``books``, whose entries were ``before`` in
    the last round, with the number and sum of the parts of each entry."""
    n_parts, n_entries, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            parts = batch.column(1).flatten().to_numpy().astype(np.int64).reshape(n, n_parts, width)
            if before is None:
                code, distance = np.zeros((n, n_parts), dtype=np.int64), np.zeros((n, n_parts), dtype=np.int64)
            else:
                code, distance = (batch.column(i).flatten().to_numpy().reshape(n, n_parts).astype(np.int64) for i in (2, 3))
            sums = np.zeros((n_parts, n_entries, width + 1), dtype=np.int64)
            for p in range(n_parts):
                moved = np.arange(n_entries) if before is None else np.flatnonzero((books[p] != before[p]).any(axis=1))
                _assign(parts[:, p], books[p], moved, code[:, p], distance[:, p])
                for e in range(n_entries):
                    own = parts[code[:, p] == e, p]
                    sums[p, e] = *own.sum(axis=0), len(own)
            offsets = np.arange(n + 1, dtype=np.int32) * n_parts
            once = np.zeros(n + 1, dtype=np.int32)
            once[1:] = sums.size  # the first row carries the sums of its batch
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(code.ravel().astype(np.int16))),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(distance.ravel())),
                    pa.ListArray.from_arrays(pa.array(once), pa.array(sums.ravel())),
                ],
                names=["row", "numbers", "code", "distance", "sums"],
            )

    return assign


def _moved(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; unused ones stay."""
    totals = state.where("size(sums) > 0").select(F.posexplode("sums").alias("at", "value"))
    # One row for each number of the codebooks and each entry.
    rows = totals.groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect()
    sums = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), dtype=object)
    for row in rows:
        sums[row["at"]] = int(row["total"])
    sums = sums.reshape(*books.shape[:2], -1)
    result = books.copy()
    for p, e in np.ndindex(*books.shape[:2]):
        if count := sums[p, e, -1]:
            result[p, e] = [s // count for s in sums[p, e, :-1]]
    return result


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def compress_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    n_parts: int = PARTS,
    n_entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` with a usable vector, with ``code`` (the entry of
    each part, two hexadecimal digits each) and ``error`` (the squared distances
    of all parts to their entries) in place of the vector, and the codebooks: an
    array of whole numbers by part, entry and position.

    Numbers are first multiplied by 4096 and rounded down.  Codebooks start with
    the vectors of the smallest ids; fewer usable vectors than ``n_entries`` give
    as many entries.  Null vectors and those with a null, NaN or infinite number
    are left out, and so are vectors of another length than that of the smallest
    id, which must be a multiple of ``n_parts``.  Rows without an id are coded but
    start no entry.  Repeated rows count as rows of their own everywhere.  More
    than 256 entries and numbers beyond 8192 raise an error.  Existing columns named ``code`` or
    ``error`` are replaced.  An empty table gives an empty result and no entries.
    """
    if n_entries > 256:
        raise ValueError("a code has two hexadecimal digits, for 256 entries at most")
    vectors = vectors.drop("code", "error")
    others = [c for c in vectors.columns if c != vector_column]
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE))
    usable = vectors.where(F.col(vector_column).isNotNull() & F.forall(vector_column, _finite)).select(
        F.struct(*others).alias("row"), scaled.alias("numbers")
    )
    row_id = F.col(f"row.{id_column}")
    starts = usable.where(row_id.isNotNull() & (F.size("numbers") > 0)).orderBy(row_id, "numbers").select("numbers")
    length = [len(r["numbers"]) for r in starts.limit(1).collect()]
    schema = T.StructType([*(vectors.schema[c] for c in others), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if not length:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((n_parts, 0, 0), dtype=np.int64)
    length = length[0]
    if length % n_parts:
        raise ValueError(f"vectors of {length} numbers cannot be cut into {n_parts} equal parts")
    first = starts.where(F.size("numbers") == length).limit(n_entries).collect()
    books = np.array([r["numbers"] for r in first], dtype=np.int64).reshape(len(first), n_parts, -1).transpose(1, 0, 2)

    in_range = F.when(F.forall("numbers", lambda x: F.abs(x) <= LARGEST), F.col("numbers")).otherwise(
        F.raise_error(F.lit(f"{vector_column} holds numbers beyond {LARGEST // SCALE}"))
    )
    state = usable.where(F.size("numbers") == length).select("row", F.transform(in_range, lambda x: x.cast("int")).alias("numbers"))
    state_schema = T.StructType([*state.schema.fields[:2], *T._parse_datatype_string("code array<short>, distance array<long>, sums array<long>").fields])
    before, kept = None, None
    for _ in range(rounds):
        state = state.mapInArrow(_round(books, before), state_schema).persist(StorageLevel.MEMORY_AND_DISK)
        before, books = books, _moved(state, books)
        if kept is not None:
            kept.unpersist()
        kept = state
    last = state.mapInArrow(_round(books, before), state_schema)
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b)
    coded = stored(last.select("row.*", code.alias("code"), error.alias("error")))
    if kept is not None:
        kept.unpersist()
    return coded, books


def vector_code_report(spark: SparkSession, tables: str) -> DataFrame:
    """The code and error of every vector, the error of all vectors of its label,
    and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "label", "embedding")
    coded, books = compress_vectors(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
