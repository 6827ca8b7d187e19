"""Exact duplicates against a plain grouping of made-up texts."""

import hashlib
import re
from collections import defaultdict

from pluvio.llm.exact_copies import exact_copies


def test_groups_equal_a_plain_grouping(spark):
    long = "word " * 30_000
    texts = ["a b", "ab", " a\tb\n", None, "", " ", "ab ", "A b", long, long + "x", long.strip(), "é", "é", "ab"]
    docs = spark.createDataFrame(
        [(i * 3, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, size string, digest string"
    )
    groups = defaultdict(list)
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for i, b in enumerate(bare):
        groups[b].append((-len(texts[i] or ""), i * 3))
    got = {r.doc_id: r for r in exact_copies(docs).collect()}
    assert len(got) == len(texts)
    for i, b in enumerate(bare):
        row = got[i * 3]
        assert (row.keep_id, row.group_size) == (min(groups[b])[1], len(groups[b]))
        assert row.kept == (row.keep_id == row.doc_id)
        assert bytes(row.digest) == hashlib.sha256(b.encode()).digest()


def test_an_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
