"""Nearest vectors against plain inner products of made-up vectors."""

import math
import random

import numpy as np
import pytest

from pluvio.llm import bit_slices

SCHEMA = "vec_id long, embedding array<float>, score string, rank string"


def plainly(vectors, query_ids, k, scale):
    good = {
        i: [math.floor(scale * float(x)) for x in v]
        for i, v in vectors
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for q in query_ids:
        if q in good:
            ranked = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(ranked)]
    return sorted(out)


def found(spark, vectors, query_ids, k=5, scale=256):
    table = spark.createDataFrame([(i, v, "x", None) for i, v in vectors], SCHEMA)
    asked = table.where(table.vec_id.isin(query_ids))
    return sorted(map(tuple, bit_slices.top_k(asked, table, k, scale).collect()))


@pytest.mark.parametrize("rows_per_block, scale", [(8192, 256), (70, 10)])
def test_equals_plain_inner_products(spark, monkeypatch, rows_per_block, scale):
    monkeypatch.setattr(bit_slices, "ROWS_PER_BLOCK", rows_per_block)
    pick = random.Random(scale)
    vectors = [(i * 3 - 50, [float(np.float32(pick.gauss(0, 0.3))) for _ in range(12)]) for i in range(300)]
    same = vectors[7][1]
    vectors += [(2000 + i, same) for i in range(90)]
    vectors += [(5000, None), (5001, [None] * 12), (5002, [math.nan] + same[1:]), (5003, [math.inf] + same[1:])]
    vectors += [(5004, [0.0] * 12), (5005, [-1.0] * 12), (5006, [3.5] * 12), (5007, []), (5008, same[:4])]
    query_ids = [i for i, _ in vectors if i % 5 == 0] + [5001, 5002, 5003, 5004, 5006, 5007, 5008]
    assert found(spark, vectors, query_ids, 5, scale) == plainly(vectors, query_ids, 5, scale)


def test_fewer_vectors_than_asked_for(spark):
    vectors = [(1, [0.5, -0.5]), (2, [0.25, 1.0])]
    assert found(spark, vectors, [1]) == plainly(vectors, [1], 5, 256)
    assert found(spark, vectors[:1], [1]) == []


def test_a_repeated_row_counts_once(spark):
    vectors = [(1, [0.5]), (2, [0.25]), (2, [0.25])]
    assert found(spark, vectors, [1, 2]) == plainly(vectors[:2], [1, 2], 5, 256)


def test_an_empty_table(spark):
    assert found(spark, [], [1]) == []
