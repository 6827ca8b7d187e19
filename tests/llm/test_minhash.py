"""MinHash estimates and near links against exact Jaccard similarities."""

import random

from pyspark.sql import functions as F

from pluvio.llm import minhash, near_duplicates


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similarity(a, b):
    a, b = shingle_set(a), shingle_set(b)
    return len(a & b) / max(len(a | b), 1)


def invented(pick, n):
    return " ".join(str(pick.randrange(10**6)) for _ in range(n))


def test_likeness_is_close_to_the_similarity(spark):
    pick = random.Random(1)
    pairs = []
    for i in range(200):
        text = invented(pick, pick.randrange(40, 600))
        cut = pick.randrange(len(text))
        pairs.append((text, text[:cut] + " " + invented(pick, 20)))
    pairs += [("a", "a"), ("a b", "a c"), ("w " * 300_000, "w " * 9)]
    frame = spark.createDataFrame(pairs, "a string, b string")
    got = frame.select("a", "b", minhash.likeness(minhash.signature("a"), minhash.signature("b")).alias("x")).collect()
    off = [abs(r.x - similarity(r.a, r.b)) for r in got]
    assert max(off) < 0.2 and sum(off) / len(off) < 0.04


def test_empty_and_null_texts_have_one_fingerprint(spark):
    frame = spark.createDataFrame([("",), (None,), (" \n",), ("a",)], "t string")
    prints = [r[0] for r in frame.select(minhash.fingerprint(minhash.signature("t"))).collect()]
    assert len(set(prints[:3])) == 1 and prints[3] != prints[0]


def test_near_links_find_the_similar_texts(spark):
    pick = random.Random(2)
    texts = [invented(pick, 200) for _ in range(30)]
    texts += [t + " end" for t in texts[:10]] + [texts[0]] * 20 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    links = near_duplicates.near_links(docs).collect()
    assert {r.doc_id for r in links} == set(range(30, 60))
    assert all(similarity(texts[r.doc_id], texts[r.like_id]) == r.similarity for r in links)
    assert near_duplicates.near_links(docs.where(F.lit(False))).count() == 0


def test_every_text_with_a_similar_one_has_a_link(spark):
    pick = random.Random(3)
    base, texts = invented(pick, 200).split(), []
    for i in range(200):
        words = list(base)
        for k in pick.sample(range(200), pick.choice([3, 4, 5])):
            words[k] = f"other{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    linked = {i for r in near_duplicates.near_links(docs).collect() for i in (r.doc_id, r.like_id)}
    assert linked == {i for i, a in enumerate(texts) if any(i != j and similarity(a, b) >= 0.75 for j, b in enumerate(texts))}


def test_a_crowd_of_copies_gives_few_links_to_follow(spark, monkeypatch):
    followed = []

    def counted(edges, components=near_duplicates.connected_components):
        followed.append(edges.distinct().count())
        return components(edges)

    monkeypatch.setattr(near_duplicates, "LEAF", 16)
    monkeypatch.setattr(near_duplicates, "connected_components", counted)
    text = invented(random.Random(4), 60)
    docs = spark.createDataFrame([(i, text) for i in range(100)], "doc_id long, text string")
    links = near_duplicates.near_links(docs).collect()
    assert {i for r in links for i in (r.doc_id, r.like_id)} == set(range(100))
    assert followed[0] == 99
