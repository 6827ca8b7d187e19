"""Periodic runs against a plain search over made-up texts."""

import random

import pytest

from pluvio.llm import periodic_runs


def plainly(words):
    """Runs by comparing every word with the one each period before it."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = q
        while i < len(words):
            if words[i] != words[i - q]:
                i += 1
                continue
            begin = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            length = i - begin + q
            if length >= max(24, 3 * q):
                found.setdefault((begin - q, length), q)
    return sorted((a, n, q) for (a, n), q in found.items())


def looping(pick, letters):
    words = []
    for _ in range(pick.randrange(1, 6)):
        part = [pick.choice(letters) for _ in range(pick.randrange(1, 40))]
        if pick.random() < 0.4:
            part = part * 2 + part[: pick.randrange(len(part) + 1)]
        words += part * pick.choice([1, 1, 2, 3, 4, 9])
        words += part[: pick.randrange(len(part))]
    return words


@pytest.mark.parametrize("letters", ["ab", "abc", "abcdefghijklmnop", ["the", "É", "rain"]])
def test_equals_a_plain_search(spark, letters):
    pick = random.Random(len(letters))
    texts = [None, "", " \n", "a " * 23, "a " * 24, "a b " * 4000, "x", "  a"]
    texts += [pick.choice(" \n\t").join(looping(pick, letters)) + pick.choice(["", " "]) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs int, words string")
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = plainly(words)
        dropped = {j for a, n, q in runs for j in range(a + q, a + n)}
        assert (got[i].n_words, [tuple(r) for r in got[i].runs]) == (len(words), runs), text
        assert got[i].text == " ".join(w for j, w in enumerate(words) if j not in dropped)


def test_frequent_words_and_long_texts_take_little_time(spark):
    pick = random.Random(1)
    noise = [pick.choice(["the", "the", "the", "rain", "fell"]) for _ in range(300_000)]
    phrase = [f"w{i}" for i in range(40_000)]
    docs = spark.createDataFrame([(1, " ".join(noise + phrase * 3)), (2, "la " * 1_000_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert tuple(got[1].runs[-1]) == (300_000, 120_000, 40_000)
    assert [tuple(r) for r in got[2].runs] == [(0, 1_000_000, 1)]
    assert got[2].text == "la"


def test_an_empty_table(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
