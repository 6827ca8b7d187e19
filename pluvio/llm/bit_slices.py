"""Exact nearest vectors by inner product from a bit-sliced index.

Vectors are quantised to integers.  The index cuts them into blocks of rows and
keeps, per component and binary digit, one bitmap over the rows of a block.  A
query adds the slices of all components, each shifted by the digits of the
query's own component, with carry-save adders: a handful of AND, OR and XOR
operations on whole bitmaps score all rows of a block at once.  The best rows
are then picked from the highest slice of the sums downward; rows that are
still equal after the lowest slice are taken in the order of their ids.

Queries are packed into blocks too, and every query block meets every block of
the index, so no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.session import stage_table
from pluvio.sources.tables import read_table

SCALE = 256
ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 256
LARGEST = 1 << 26
TOP = 5
QUERY_STEP = 50


def slices_of(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps ``[component, digit, word]`` of a matrix ``[row, component]`` of
    integers less their smallest, and that smallest; bit ``r`` of a bitmap is row ``r``."""
    low = int(values.min(initial=0))
    columns = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.uint64)
    columns[:, : len(values)] = (values - low).T
    digits = max(int(columns.max(initial=0)).bit_length(), 1)
    bits = (columns[:, None, :] >> np.arange(digits, dtype=np.uint64)[None, :, None]).astype(np.uint8) & 1
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64), low


def _reduced(terms: np.ndarray) -> np.ndarray:
    """At most two terms ``[term, digit, word]`` with the same sum; every digit of it must fit."""
    while len(terms) > 2:
        third = len(terms) // 3
        a, b, c = terms[:third], terms[third : 2 * third], terms[2 * third : 3 * third]
        odd = a ^ b
        carry = np.zeros_like(a)
        np.bitwise_or(a[:, :-1] & b[:, :-1], odd[:, :-1] & c[:, :-1], out=carry[:, 1:])
        odd ^= c
        terms = np.concatenate((odd, carry, terms[3 * third :]))
    return terms


def _added(terms: np.ndarray) -> np.ndarray:
    """The slices ``[digit, word]`` of the sum of at most two terms."""
    if len(terms) < 2:
        return terms.sum(axis=0, dtype=np.uint64)
    total, carry = np.empty_like(terms[0]), np.zeros_like(terms[0, 0])
    for digit, (a, b) in enumerate(zip(*terms)):
        odd = a ^ b
        total[digit] = odd ^ carry
        carry = (a & b) | (odd & carry)
    return total


def scores(slices: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, int]:
    """Slices of every row's inner product with ``query`` plus a constant, and that constant.

    Works through the binary digits of the query from the highest down: the sum so
    far moves up by one slice and the components that have the digit are added.  A
    negative component adds the complement of its slices, so all terms are positive.
    """
    digits, words = slices.shape[1:]
    size, total = np.abs(query), np.zeros((0, 1, words), np.uint64)
    for place in reversed(range(int(size.max(initial=0)).bit_length())):
        adding = np.flatnonzero(size >> place & 1)
        width = digits + int((size >> place).sum()).bit_length()
        terms = np.zeros((len(total) + len(adding), width, words), np.uint64)
        terms[: len(total), 1 : total.shape[1] + 1] = total
        terms[len(total) :, :digits] = slices[adding]
        terms[len(total) :, :digits][query[adding] < 0] ^= ~np.uint64(0)
        total = _reduced(terms)
    return _added(total), int(size[query < 0].sum()) * ((1 << digits) - 1)


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def best_rows(sums: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of bitmap ``rows`` with the highest sums, the first ones of equal rows."""
    sure, open_ = np.zeros_like(rows), rows
    for part in sums[::-1]:
        ahead = sure | (open_ & part)
        found = int(np.bitwise_count(ahead).sum())
        if found > k:
            open_ = open_ & part
        else:
            sure, open_ = ahead, open_ & ~part
            if found == k:
                return _rows(sure)
    sure = _rows(sure)
    return np.concatenate((sure, _rows(open_)[: k - len(sure)]))


def _matrix(rows: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and quantised components of a list of vectors; short vectors end in zeros,
    and of vectors with one id the first counts."""
    ids, vectors = rows.flatten()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), at] = np.clip(flat, -LARGEST, LARGEST)
    ids, first = np.unique(ids.to_numpy(zero_copy_only=False), return_index=True)
    return ids, out[first]


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """The usable vectors in blocks of about ``size``, each one row, ordered by id."""
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-usable.count() // size))))
    return usable.groupBy(block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("vec_id", "embedding"))).alias("rows"))


def bit_sliced_index(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """One row per block: its ``ids``, the number of ``components``, the ``low``
    value that was taken from all of them, and their ``slices``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch.column(0):
                ids, values = _matrix(rows.values, scale)
                slices, low = slices_of(values)
                yield pa.RecordBatch.from_pylist(
                    [{"ids": ids, "components": values.shape[1], "low": low, "slices": slices.tobytes()}], schema
                )

    schema = pa.schema([("ids", pa.list_(pa.int64())), ("components", pa.int32()), ("low", pa.int64()), ("slices", pa.binary())])
    blocks = _blocks(vectors, ROWS_PER_BLOCK).select("rows")
    return blocks.mapInArrow(build, "ids array<long>, components int, low long, slices binary")


def top_k(queries: DataFrame, vectors: DataFrame, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Both tables have ``vec_id`` and ``embedding``.  Components are multiplied by
    ``scale`` and rounded down; scaled components beyond 2**26 count as that.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the integer ``score``;
    of equal scores the smaller ``vec_id`` comes first, and a query never finds
    its own id.  Vectors that are null or have a null, infinite or undefined
    component take no part; a missing component counts as zero.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, ids, components, low, data in zip(*batch.columns):
                ids, components, low = ids.values.to_numpy(), components.as_py(), low.as_py()
                words = -(-len(ids) // 64)
                everyone = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(np.uint64)
                slices = np.frombuffer(data.as_py(), np.uint64)
                slices = slices.reshape(components, -1, words) if components else np.zeros((0, 1, words), np.uint64)
                found = []
                for query_id, query in zip(*_matrix(asked.values, scale)):
                    query = query[:components]
                    sums, extra = scores(slices[: len(query)], query)
                    others = everyone.copy()
                    own = int(np.searchsorted(ids, query_id))
                    if own < len(ids) and ids[own] == query_id:
                        others[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
                    best = best_rows(sums, others, k)
                    digits = (sums[:, best // 64] >> (best % 64).astype(np.uint64)) & np.uint64(1)
                    places = np.int64(1) << np.arange(len(digits), dtype=np.int64)
                    points = digits.astype(np.int64).T @ places - extra + low * int(query.sum())
                    found.append((np.full(len(best), query_id), ids[best], points))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    index = stage_table(bit_sliced_index(vectors, scale), "bit-slices")
    asked = stage_table(_blocks(queries, QUERIES_PER_BLOCK).select("rows"), "bit-slices")
    # One row per pair of blocks, not per pair of vectors.
    pairs = asked.crossJoin(index)
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, among all embeddings, of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
