"""Vectorised hashing of the words of many texts at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All functions work on the byte buffer of an
Arrow string array, so no Python object is made per word.  Hashes are
polynomials modulo 2**64 over tabulated byte values, finished by a mixing step.
"""

from __future__ import annotations

from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD1342543DE82EF95
_PIECE = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of an odd base modulo 2**64, and their inverses."""
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(size, b, dtype=np.uint64)
        p[0] = 1
        both.append(np.cumprod(p))
    return both[0], both[1]


_kept_powers = lru_cache(maxsize=2)(_powers)


def _power_tables(base: int, at_least: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for at least that many places.  Workers keep only tables of the usual size."""
    usual = _PIECE + 1
    return _kept_powers(base, usual) if at_least <= usual else _powers(base, at_least)


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@cache
def _is_space() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(SPACES)] = True
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offsets between them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def word_bounds(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and per text the offset of its first word."""
    full = np.zeros(len(raw) + 1, dtype=bool)
    np.logical_not(_is_space()[raw], out=full[:-1])
    opens, closes = full.copy(), np.zeros_like(full)
    opens[1:] &= ~full[:-1]
    closes[1:] = full[:-1] & ~full[1:]
    borders = ends[(ends > 0) & (ends < len(raw))]
    inner = borders[full[borders] & full[borders - 1]]
    opens[inner] = closes[inner] = True
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes), np.searchsorted(starts, ends)


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and per text the offset of its first word.

    ``fold_case`` treats A-Z as a-z.  A null text has no words.
    """
    raw, ends = text_bytes(texts)
    starts, stops, firsts = word_bounds(raw, ends)
    hashes, values = np.empty(len(starts), np.uint64), _byte_values(fold_case)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(stops, at + _PIECE, side="right")))
        size = int(stops[j - 1] - at)
        up, down = _power_tables(_BASE, size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[raw[at : at + size]] * up[:size], out=sums[1:])
        a, b = starts[i:j] - at, stops[i:j] - at
        hashes[i:j] = mix((sums[b] - sums[a]) * down[a])
        i = j
    return hashes, firsts


def span_hasher(words: np.ndarray):
    """A function of arrays ``(begin, end)`` that hashes the word sequences between
    them; equal sequences have equal hashes wherever they stand."""
    up, down = _power_tables(_STEP, len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return lambda begin, end: mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, repeats included, and
    per text the offset of its first one.  A text with fewer words has its whole
    sequence as its only shingle, a text without words has none."""
    counts = np.diff(firsts)
    each = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(each)))
    begin = np.arange(offsets[-1]) + np.repeat(firsts[:-1] - offsets[:-1], each)
    end = np.minimum(begin + size, np.repeat(firsts[1:], each))
    return span_hasher(words)(begin, end), offsets


@F.arrow_udf(T.LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Words of each text of a string column; a null text has none."""
    return pa.array(np.diff(word_bounds(*text_bytes(texts))[2]).astype(np.int64))
