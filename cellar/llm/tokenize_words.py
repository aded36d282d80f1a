"""Token ids of whole texts, with one library call per distinct word.

Encoding a text costs about a microsecond per character.  For tokenizers that
drop white space and treat words independently, the ids of a text are the ids
of its words one after another, so each worker keeps the ids of the words it
has met and joins them with array operations.  Other tokenizers get the whole
text.  Both ways return what the library returns for the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cellar.llm.word_hashes import split_words

# Slots of the word cache of one worker; a word that has lost its slot to
# another one is simply encoded again.
CACHE_SLOTS = 1 << 22

# Byte-level models name the bytes that are no printable Latin-1 character by
# the code points from 256 on.
_UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
_BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(_UNPRINTABLE)}

# Texts on which a tokenizer must agree with its own word-by-word result
# before words are encoded apart.
_PROBES = (
    "a b", "The  cat,\n sat.\tOn it.", "don't it's, we'll. x' s", "ab, c. d ,e .f", "x1 22, 3.5 $4 a1b2.",
    "É è, ß ñ. Σ ΑΣ, ΟΔΟΣ", "á e ́b", "#tag &&& ,. .,", "中文 字, か", "one\r\ntwo\x0b\x0cthree",
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self._added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = not any(set(t) & set(" \t\n\x0b\x0c\r") for t in self._added) and self._words_are_independent()
        # Capitals need no cache entries of their own where case is dropped.
        self.lower = self.by_word and all(self._encode([p]) == self._encode([p.lower()]) for p in ("ABC", "Xy Z"))
        # Special tokens are told by their case, which the cache drops.
        self._special = "|".join(map(re.escape, self._added)) if self.lower else ""
        self._model, self._letters_only = self.tokenizer.model, False
        self._letters_only = self.lower and self._model_takes_letters()
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(CACHE_SLOTS, dtype=np.uint64)
        self._entry = np.zeros(CACHE_SLOTS, dtype=np.int32)
        self._start = np.zeros(1 << 16, dtype=np.int64)
        self._length = np.zeros(1 << 16, dtype=np.int64)
        self._pool = np.zeros(1 << 20, dtype=np.uint32)
        self._words = self._ids = 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _model_takes_letters(self) -> bool:
        """Whether the library's model, given a lower-case word of letters as
        byte symbols, returns what the full library call returns."""
        words = ["a", "the", "zqxj", "ß", "éèñ", "straße", "öffentlich", "中文", "жизнь", "internationalisation"]
        return self._encode(words) == [self._word(w) for w in words]

    def _word(self, word: str) -> list[int]:
        return [t.id for t in self._model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_SYMBOLS))]

    def _encode_distinct(self, words: list[str]) -> list[list[int]]:
        """Ids of single words.  Plain words of letters skip the library's
        normalisation, which costs more than the merges."""
        if not self._letters_only:
            return self._encode(words)
        ids: list = [None] * len(words)
        rest = []
        for i, word in enumerate(words):
            if word.isalpha() and (word.isascii() or word.islower() and is_normalized("NFC", word)):
                ids[i] = self._word(word)
            else:
                rest.append(i)
        for i, found in zip(rest, self._encode([words[i] for i in rest]), strict=True):
            ids[i] = found
        return ids

    def _words_are_independent(self) -> bool:
        for probe in _PROBES:
            parts = []
            for _, _, words in split_words(pa.array([probe]), cut_stops=True):
                parts += [bytes(words.data[s:e]).decode() for s, e in zip(words.starts, words.ends, strict=True)]
            if sum(self._encode(parts), []) != self._encode([probe])[0]:
                return False
        return True

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> np.ndarray:
        """Encode new words; return their entry numbers."""
        ids = self._encode_distinct(texts)
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(lengths.sum()))
        entries = np.arange(self._words, self._words + len(ids))
        while len(self._start) < self._words + len(ids):
            self._start, self._length = (np.concatenate([x, np.zeros_like(x)]) for x in (self._start, self._length))
        while len(self._pool) < self._ids + len(flat):
            self._pool = np.concatenate([self._pool, np.zeros_like(self._pool)])
        self._length[entries] = lengths
        self._start[entries] = self._ids + np.cumsum(lengths) - lengths
        self._pool[self._ids : self._ids + len(flat)] = flat
        self._words += len(ids)
        self._ids += len(flat)
        slots = self._slots(hashes)
        self._keys[slots] = hashes
        self._entry[slots] = entries
        # Of words that share a slot, the last one written keeps it.
        return entries

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: the ids of text ``i`` are
        ``ids[offsets[i]:offsets[i + 1]]``.  A null text has none."""
        if not self.by_word:
            return self._encode_whole(texts)
        if self._special and (special := pc.fill_null(pc.match_substring_regex(texts, self._special, ignore_case=True), False)).true_count:
            ids, offsets = self.encode(pc.if_else(special, None, texts))
            at = np.flatnonzero(special.to_numpy(zero_copy_only=False))
            more, ends = self._encode_whole(texts.take(pa.array(at)))
            counts = np.diff(offsets)
            counts[at] = np.diff(ends)
            return np.insert(ids, np.repeat(offsets[at], counts[at]), more), np.concatenate([[0], np.cumsum(counts)])
        ids, counts = [], []
        for _, _, words in split_words(texts, lower=self.lower, cut_stops=True):
            part, per_word = self._encode_words(words)
            ids.append(part)
            ends = np.concatenate([[0], np.cumsum(per_word)])[words.first]
            counts.append(np.diff(ends))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1, dtype=np.int64)
        return np.concatenate(ids) if ids else np.zeros(0, dtype=np.uint32), offsets.astype(np.int64)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = self._encode(texts.fill_null("").to_pylist())
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(counts.sum()))
        return ids, np.concatenate([[0], np.cumsum(counts)])

    def _encode_words(self, words) -> tuple[np.ndarray, np.ndarray]:
        if self._words > CACHE_SLOTS:
            self._forget()
        hashes = words.hashes | np.uint64(1 << 63)  # zero marks a free slot
        slots = self._slots(hashes)
        entry = self._entry[slots].astype(np.int64)
        missing = np.flatnonzero(self._keys[slots] != hashes)
        if len(missing):
            new, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            data, at = words.data.tobytes(), missing[at]
            texts = [
                data[s:e].decode("utf-8", "replace")
                for s, e in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
            ]
            entry[missing] = self._learn(new, texts)[back]
        lengths = self._length[entry]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(self._start[entry] - (ends - lengths), lengths)
        return self._pool[at], lengths


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this worker process; its word cache serves all tasks."""
    return TextEncoder(path)
