"""Packing documents into training windows of several lengths.

Window lengths are powers of two (the tiers).  A document longer than the
longest tier is cut into full windows; what is left, like every shorter
document, is routed to the smallest tier that holds it.  Windows are packed
from the longest tier down: each starts with a piece of its own tier, and its
gap is filled with pieces of shorter tiers, the last one cut to fit.  What the
long windows do not need is packed into windows of the shorter tiers.  So every
window is full, except the last few of a partition.

Windows are then grouped into steps of equal token count.  The windows of a
step have one length, and long documents (whose attention costs more) are
spread evenly over the steps.

Packing runs within each input partition, without a shuffle, and holds only
the pieces of one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.token_files import TOKENIZER
from cellar.llm.tokenize_words import text_encoder, tokenizer_path

TIERS = (4096, 2048, 1024, 512)
END_ID = 2
STEP_TOKENS = 16 * 4096

Piece = tuple[int, int, int]  # row in the batch, start, length


class TierPacker:
    """Fills windows from pieces of documents."""

    def __init__(self, tiers: tuple[int, ...]) -> None:
        self.tiers = sorted(tiers, reverse=True)
        self.pools: dict[int, list[Piece]] = {t: [] for t in self.tiers}

    def route(self, row: int, start: int, length: int) -> None:
        """Put a piece into the smallest tier that holds it."""
        self.pools[min(t for t in self.tiers if t >= length)].append((row, start, length))

    def add(self, row: int, length: int) -> Iterator[list[Piece]]:
        """Add a document; yields the full windows cut from a long one."""
        longest = self.tiers[0]
        whole = length // longest * longest
        for start in range(0, whole, longest):
            yield [(row, start, longest)]
        if length > whole:
            self.route(row, whole, length - whole)

    def _filling(self, gap: int, own: int) -> Piece | None:
        """A piece for a gap: the longest kind that fits whole, else any
        shorter one to cut, else one of the window's own tier."""
        shorter = [t for t in self.tiers if t < own and self.pools[t]]
        fitting = [t for t in shorter if t <= gap]
        for tier in [*fitting[:1], *shorter[::-1][:1], own]:
            if self.pools[tier]:
                return self.pools[tier].pop()
        return None

    def windows(self) -> Iterator[list[Piece]]:
        """Pack everything; the last window of each tier may stay short."""
        for tier in self.tiers:
            while self.pools[tier]:
                window = [self.pools[tier].pop()]
                gap = tier - window[0][2]
                while gap and (piece := self._filling(gap, tier)):
                    row, start, length = piece
                    used = min(gap, length)
                    window.append((row, start, used))
                    gap -= used
                    if length > used:
                        self.route(row, start + used, length - used)
                yield window


def _tail(window: list[Piece], tiers: list[int]) -> Iterator[list[Piece]]:
    """Cut a window that is not full into full windows of shorter tiers and
    one rest."""
    pieces = window[::-1]
    left = sum(p[2] for p in window)
    while left:
        size = next((t for t in tiers if t <= left), left)
        left -= size
        part = []
        while size:
            row, start, length = pieces.pop()
            used = min(size, length)
            part.append((row, start, used))
            size -= used
            if length > used:
                pieces.append((row, start + used, length - used))
        yield part


def _steps(windows: list[list[Piece]], tiers: list[int], step_tokens: int) -> Iterator[tuple[int, int, list[Piece]]]:
    """``(step, window length, window)``: the windows of a tier, costliest
    first, are dealt back and forth over as many steps as they fill."""
    step = 0
    by_tier: dict[int, list[list[Piece]]] = {}
    for window in windows:
        size = sum(p[2] for p in window)
        by_tier.setdefault(size if size in tiers else tiers[0], []).append(window)
    for tier, group in sorted(by_tier.items(), reverse=True):
        n = -(-len(group) * tier // step_tokens)
        group.sort(key=lambda w: -sum(p[2] ** 2 for p in w))
        for i, window in enumerate(group):
            turn, place = divmod(i, n)
            yield step + (place if turn % 2 == 0 else n - 1 - place), tier, window
        step += n


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = END_ID,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Encode ``text`` of every row, append ``end_id`` and pack all ids.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its
    position in the document), ``length``, ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, ``window`` (the length to pad to) and ``step_id``.  Each id lies
    in exactly one piece.

    A null text counts as empty, so the document is its end id alone.
    Documents with a null or repeated id are packed like any other.  Other
    columns are ignored.  An empty table gives no rows.
    """
    lengths = sorted(tiers, reverse=True)
    if any(t & (t - 1) for t in lengths):
        raise ValueError(f"window lengths must be powers of two: {tiers}")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        sequence = step = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, offsets = encoder.encode(batch.column(1))
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            packer = TierPacker(tuple(lengths))
            full = [w for row, n in enumerate(np.diff(offsets).tolist()) for w in packer.add(row, n)]
            for window in packer.windows():
                size = sum(p[2] for p in window)
                full.extend([window] if size in lengths else _tail(window, lengths))
            rows, last = [], step
            for in_step, tier, window in _steps(full, lengths, step_tokens):
                at = 0
                for row, start, length in window:
                    rows.append((row, start, length, sequence, at, tier, step + in_step))
                    at += length
                sequence += 1
                last = max(last, step + in_step + 1)
            step = last
            yield from _pieces(batch.column(0), ids, offsets, np.array(rows, dtype=np.int64).reshape(-1, 7))

    schema = (
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long, window long, step_id long"
    )
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, schema)


def _pieces(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Result rows, about a million ids at a time."""
    row, start, length, sequence, at, window, step = rows.T
    cuts = np.unique(np.searchsorted(np.cumsum(length), np.arange(1 << 20, int(length.sum()), 1 << 20)))
    for part in np.split(np.arange(len(rows)), cuts):
        if not len(part):
            continue
        r, n = row[part], length[part]
        ends = np.cumsum(n)
        picked = ids[np.arange(int(ends[-1])) + np.repeat(offsets[r] + start[part] - (ends - n), n)].astype("<u4")
        bounds = (np.concatenate([[0], ends]) * 4).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                doc_ids.take(pa.array(r)),
                pa.array(start[part]),
                pa.array(n),
                pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(bounds), pa.py_buffer(picked)]),
                pa.array(np.diff(offsets)[r]),
                pa.array(sequence[part]),
                pa.array(at[part]),
                pa.array(window[part]),
                pa.array(step[part]),
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_id"],
        )


def packed_document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents and report every piece with its checksum."""
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_path(TOKENIZER))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id"
    )
