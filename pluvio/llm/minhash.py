"""MinHash fingerprints of texts.

A text is the set of its runs of five words.  ``PERMUTATIONS`` universal hash
functions ``a * x + b`` are applied to all shingles of a batch at once in numpy,
and the low byte of each minimum is kept.  The share of equal bytes estimates
the Jaccard similarity of two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.words import shingles, word_hashes

SHINGLE = 5
PERMUTATIONS = 128
_PIECE = 1 << 17


def slices(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """The texts in runs of about ``size`` bytes, to bound the memory of one step."""
    begin = 0
    weights = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    while begin < len(texts):
        reach = size + (weights[begin - 1] if begin else 0)
        end = max(begin + 1, int(np.searchsorted(weights, reach, side="right")))
        yield texts.slice(begin, end - begin)
        begin = end


def minima(values: np.ndarray, offsets: np.ndarray, permutations: int, seed: int = 1) -> np.ndarray:
    """Per set of 64-bit values and permutation, the smallest 32-bit image; sets
    are the runs of values between ``offsets``, and an empty set has the largest number."""
    pick = np.random.default_rng(seed)
    factors = pick.integers(0, 1 << 31, permutations, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = pick.integers(0, 1 << 32, permutations, dtype=np.uint32)
    out = np.full((len(offsets) - 1, permutations), 0xFFFFFFFF, np.uint32)
    folded = (values >> np.uint64(32)).astype(np.uint32)
    filled = np.flatnonzero(np.diff(offsets))
    at = 0
    while at < len(filled):
        begin = offsets[filled[at]]
        end = max(at + 1, int(np.searchsorted(offsets[filled + 1], begin + _PIECE, side="right")))
        rows = filled[at:end]
        piece, starts = folded[begin : offsets[rows[-1] + 1]], offsets[rows] - begin
        for k in range(permutations):
            image = piece * factors[k]
            image += shifts[k]
            image ^= image >> np.uint32(15)
            image *= np.uint32(0x2C1B3C6D)
            out[rows, k] = np.minimum.reduceat(image, starts)
        at = end
    return out


def signatures(texts: pa.Array) -> pa.Array:
    """The MinHash signature of each text of a string column, one byte per permutation.

    A text with fewer than five words is one shingle; texts without words, and
    null texts, share the signature of the empty set.
    """
    parts = [minima(*shingles(*word_hashes(part), SHINGLE), PERMUTATIONS) for part in slices(texts)]
    rows = np.concatenate([*parts, np.empty((0, PERMUTATIONS), np.uint32)]).astype(np.uint8)
    ends = pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * PERMUTATIONS)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, ends, pa.py_buffer(rows.tobytes())])


@F.arrow_udf(T.BinaryType())
def signature(texts: pa.Array) -> pa.Array:
    """``signatures`` of a string column."""
    return signatures(texts)


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated Jaccard similarity from 0 to 1 of two columns of signatures."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (left, right))
    by_chance = 1 / 256
    return pa.array(np.clip(((a == b).mean(axis=1) - by_chance) / (1 - by_chance), 0, 1) if len(a) else np.empty(0))


@F.arrow_udf(T.DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of the shingles of two string columns; 0 if a text has none."""

    def sets(texts: pa.Array) -> list[np.ndarray]:
        values, offsets = shingles(*word_hashes(texts), SHINGLE)
        return [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]

    out = []
    for a, b in zip(sets(left), sets(right)):
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(both / max(len(a) + len(b) - both, 1))
    return pa.array(out, pa.float64())


def fingerprint(signatures: Column) -> Column:
    """A signature as hexadecimal text."""
    return F.lower(F.hex(signatures))
