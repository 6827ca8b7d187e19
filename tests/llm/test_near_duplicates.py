"""Near duplicates against components of all similar pairs of made-up texts."""

import random
import re

import pytest

from pluvio.llm import near_duplicates


def shingle_set(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plainly(texts):
    sets = [shingle_set(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= 75 * (len(a) + len(sets[j]) - both) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label)]


def corpus():
    pick = random.Random(8)
    invent = lambda n: [pick.choice("abcdefgh") * pick.randrange(1, 9) + str(pick.randrange(99)) for _ in range(n)]
    shared, texts = invent(60), [None, "", " \n", "one two", "ONE two", "one two three", "w " * 200_000, "w " * 90]
    for _ in range(25):
        base = invent(pick.randrange(30, 300))
        for _ in range(pick.randrange(1, 14)):
            words = list(base)
            for _ in range(pick.randrange(0, 1 + len(words) // 25)):
                words[pick.randrange(len(words))] = "new" + str(pick.randrange(999))
            texts.append(" ".join(words + pick.choice([[], shared, ["END"]])))
    return texts


@pytest.mark.parametrize("leaf", [1024, 8])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(near_duplicates, "LEAF", leaf)
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    want = plainly(texts)
    wrong = [i for i, w in enumerate(want) if got[i] != w]
    assert len(got) == len(want) and not wrong, wrong


def test_texts_with_few_links_to_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAF", 16)
    pick = random.Random(5)
    base = [f"word{i}" for i in range(200)]
    texts = []
    for i in range(600):
        words = list(base)
        for k in pick.sample(range(200), pick.choice([3, 4, 5, 6])):
            words[k] = f"other{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plainly(texts)


def test_an_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
