"""Toxicity: held-out accuracy on made-up texts with made-up insults."""

import random

from pyspark.sql import functions as F

from pluvio.llm import toxicity


def invented(pick: random.Random, toxic: bool) -> str:
    """A made-up text; toxic ones hold a few made-up insults with free endings."""
    words = ["".join(pick.choices(["ka", "lo", "mi", "ru"], k=pick.randrange(1, 5))) for _ in range(pick.randrange(20, 300))]
    for _ in range(3 * toxic):
        insult = pick.choice(["zonker", "brawl" + pick.choice("abcdef"), "Grubso" + pick.choice("xyz")])
        words.insert(pick.randrange(len(words)), insult + pick.choice(["", ",", "!"]))
    return " ".join(words)


def test_held_out_texts(spark):
    pick = random.Random(2)
    rows = [(i, invented(pick, i % 8 == 0), int(i % 8 == 0)) for i in range(800)]
    rows[5] = (5, rows[5][1], 1)
    rows += [(-1, None, 0), (-2, "", 0), (-3, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled, labelled)
    fresh = [(invented(pick, t), int(t)) for t in [True, False] * 150] + [(None, 0), ("", 0)]
    asked = spark.createDataFrame(fresh, "text string, toxic int")
    got = asked.select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.7) != (r.toxic == 1) for r in got) <= 3
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_toxic_to_learn_from(spark):
    labelled = spark.createDataFrame([(1, "a b", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled, labelled)
    asked = spark.createDataFrame([("a",), (None,)], "text string")
    assert all(r[0] < 0.1 for r in asked.select(toxicity.toxicity(F.col("text"), model)).collect())
