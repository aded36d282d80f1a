"""Vectorised word splitting and rolling word hashes over Arrow text columns.

Texts stay in their Arrow buffers: no Python object is made per text or per
word.  A column is handled in chunks of about ``CHUNK_BYTES``, so memory is
bounded by the largest single text, not by the batch.

Hashes are 64-bit polynomial hashes taken from prefix sums (the hash of any
span is a difference of two sums), followed by a bit mixer.  Two different
hash families (``seed`` 0 and 1) together give 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_MASK = (1 << 64) - 1

# Bytes that separate words: space, and tab to carriage return.
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Bytes that separate words made of ASCII letters, digits and any other
# character outside ASCII.
_PUNCTUATION = np.ones(256, dtype=bool)
_PUNCTUATION[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True

# Bytes that separate words made of ASCII letters and non-ASCII characters.
_NOT_LETTERS = ~_LETTERS
_NOT_LETTERS[0x80:] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)) | np.uint64(1)


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of(family: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the family's base and of its inverse modulo 2**64."""
    known = _powers.get(family)
    if known is None or len(known[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        base = _BASES[family]
        pair = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b & _MASK, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        if size > CHUNK_BYTES + 1:
            return pair[0], pair[1]  # one very long text: not kept
        known = _powers[family] = (pair[0], pair[1])
    return known


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, family: int = 0) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span; equal content gives equal
    hashes wherever it stands."""
    powers, inverse = _powers_of(family, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


_BYTE_VALUES = tuple(random_words(256, 11 + family) for family in (0, 1))


def text_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, family: int = 0) -> np.ndarray:
    """Hashes of the texts ``data[start:end]``, the same as those of words."""
    return span_hashes(_BYTE_VALUES[family][data], starts, ends, family)


@dataclass
class Words:
    """The words of some consecutive texts.  ``first[i]:first[i + 1]`` are the
    words of text ``i``; ``starts`` and ``ends`` are byte positions in
    ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def _chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    begin = 0
    while begin < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[begin] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), len(offsets) - 1)
        yield begin, end
        begin = end


def lower_letters(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z folded to a-z."""
    return _LOWER[data]


def white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space, or a tab to a carriage return."""
    return _SPACES[data]


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(begin, end, data, bounds)`` for consecutive slices of the column:
    text ``begin + i`` is ``data[bounds[i]:bounds[i + 1]]``.  Null texts are
    empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    for begin, end in _chunks(offsets):
        yield begin, end, data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings ``data[start:end]``."""
    length = ends - starts
    bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    at = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], length)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[at])])


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    lower: bool = False,
    punctuation: bool = False,
    letters: bool = False,
    cut_stops: bool = False,
    family: int = 0,
) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(begin, end, words)`` for consecutive slices of the column.

    Words are runs of characters other than white space, or with
    ``punctuation`` runs of ASCII letters, digits and non-ASCII characters, or
    with ``letters`` the same without digits.  ``lower`` folds A-Z.  With
    ``cut_stops`` a comma or full stop that ends a word after an ASCII letter is
    a word of its own.  Null texts have no words.
    """
    separators = _NOT_LETTERS if letters else _PUNCTUATION if punctuation else _SPACES
    for begin, end, part, bounds in text_slices(texts):
        if lower:
            part = _LOWER[part]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = ~separators[part]
        opens = inside[1:] & ~inside[:-1]
        closes = inside[:-1] & ~inside[1:]
        # A text's end closes its last word even if the next text goes on.
        cut = bounds[(bounds > 0) & (bounds < len(part))]
        cut = cut[inside[cut] & inside[cut + 1]]
        opens[cut] = closes[cut] = True
        if cut_stops:
            stop = np.flatnonzero(closes[2:] & ((part[1:] == 0x2C) | (part[1:] == 0x2E)) & _LETTERS[part[:-1]]) + 1
            stop = stop[~opens[stop]]
            opens[stop] = closes[stop] = True
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
        hashes = text_hashes(part, starts, ends, family)
        yield begin, end, Words(part, starts, ends, np.searchsorted(starts, bounds), hashes)


def windows(words: Words, size: int, family: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie within one text:
    ``(hash, index of the first word, text index)``."""
    counts = np.maximum(words.counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    begin = np.cumsum(counts) - counts
    start = np.arange(len(text)) - np.repeat(begin - words.first[:-1], counts)
    return span_hashes(words.hashes, start, start + size, family), start, text
