"""Merkle manifests against trees that are hashed one node at a time."""

import hashlib

import pytest

from pluvio.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes):
    """The root of ``nodes`` and the siblings on the path of each."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            if (k ^ 1) < len(nodes):
                paths[i].append(nodes[k ^ 1])
            at[i] = k // 2
        nodes = [sha(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0] if nodes else None, paths


def plainly(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted((r[0], leaf(r)) for r in rows if r[2] == x) for x in langs}
    roots = [grow([h for _, h in trees[x]]) for x in langs]
    root, tops = grow([r for r, _ in roots])
    return {
        i: (h, subroot, root, paths[k] + top)
        for x, (subroot, paths), top in zip(langs, roots, tops)
        for k, (i, h) in enumerate(trees[x])
    }


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, level int"


@pytest.mark.parametrize("size, at_once", [(1, 8), (2, 8), (333, 2), (700, 8)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, size, at_once):
    monkeypatch.setattr(merkle, "LEVELS_AT_ONCE", at_once)
    langs = [None, "de", "en", "en", "en", "Z", "é", "sw" if size > 500 else "en"]
    rows = [(i * 7 % 1009, None if i % 5 == 0 else "web", langs[i * i % 8], i or None, "ü " * (i % 9) or None) for i in range(size)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = merkle.verified(merkle.merkle_manifest(docs), docs.where("doc_id % 10 != 3").withColumn("n_chars", merkle.F.expr("n_chars + int(doc_id % 10 = 4)")))
    want = plainly(rows)
    found = got.collect()
    assert len(found) == len(rows)
    for r in found:
        siblings = [x.hex() for step in r.proof for x in (step.before, step.after) if x]
        assert (r.leaf.hex(), r.subroot.hex(), r.root.hex(), siblings) == want[r.doc_id]
        n_chars = next(x[3] for x in rows if x[0] == r.doc_id)
        assert r.verified == (r.doc_id % 10 != 3 and (r.doc_id % 10 != 4 or n_chars is None))


def test_repeated_rows_are_leaves_of_their_own(spark):
    row = (1, "web", "en", 2, "ab")
    docs = spark.createDataFrame([(*r, "x", 1) for r in [row, row, (1, "web", "en", 3, "abc")]], SCHEMA)
    rows = merkle.merkle_manifest(docs).collect()
    pair = sorted([leaf(row)] * 2 + [leaf((1, "web", "en", 3, "abc"))])
    assert sorted(r.leaf.hex() for r in rows) == pair
    assert {r.root.hex() for r in rows} == {grow(pair)[0]}


def test_an_empty_table(spark):
    assert merkle.merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
