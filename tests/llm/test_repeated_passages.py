"""Removal of repeated passages against a plain search over made-up texts."""

import random

import pyarrow as pa
import pytest

from pluvio.llm import repeated_passages


def plainly(texts, window):
    """Kept words per text, by comparing all windows."""
    seen, out = {}, []
    split = [(t or "").split() for t in texts]
    for i, words in enumerate(split):
        for j in range(len(words) - window + 1):
            seen.setdefault(tuple(words[j : j + window]), i)
    for i, words in enumerate(split):
        gone = set()
        for j in range(len(words) - window + 1):
            if seen[tuple(words[j : j + window])] < i:
                gone.update(range(j, j + window))
        out.append((len(words), [w for j, w in enumerate(words) if j not in gone]))
    return out


@pytest.mark.parametrize("window", [10, 50])
def test_equals_a_plain_search(spark, window):
    pick = random.Random(window)
    pool = [[pick.choice("abcdefghij") * pick.randrange(1, 4) for _ in range(pick.randrange(5, 160))] for _ in range(12)]
    texts = [None, "", " \n", "word " * 300, "word " * 200, "word " * (window - 1)]
    for _ in range(150):
        words = sum((pick.choice(pool)[pick.randrange(5) :] for _ in range(pick.randrange(1, 5))), [])
        if pick.random() < 0.5:
            words[pick.randrange(len(words))] = "É"
        texts.append(pick.choice(" \n\t").join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_passages.without_repeats(docs, window).collect()}
    for i, (n, kept) in enumerate(plainly(texts, window)):
        assert (got[i].n_words, got[i].text, got[i].n_removed) == (n, " ".join(kept), n - len(kept)), i


def test_an_empty_table(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_positions_may_start_over(monkeypatch):
    """Texts longer than the positions can count still get the anchors of their words."""
    pick = random.Random(7)
    texts = pa.array([" ".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=5000)) for _ in range(3)])
    want = [c.tolist() for c in repeated_passages._packets(texts, 50)]
    monkeypatch.setattr(repeated_passages, "POSITION_BITS", 6)
    assert [c.tolist() for c in repeated_passages._packets(texts, 50)] == want
