"""Language identification: normalised models and accuracy on made-up languages."""

import random

import numpy as np

from pluvio.llm import language_id

SYLLABLES = {"aa": "ka lo mi ru te", "bb": "sch ein ung ver ß", "cc": "ción ado ez ñ los", "dd": "кот дом она ли"}


def invented(lang: str, pick: random.Random) -> str:
    """A made-up text in a made-up language."""
    parts = SYLLABLES[lang].split()
    return " ".join("".join(pick.choices(parts, k=pick.randrange(1, 5))) for _ in range(pick.randrange(5, 60))) + "."


def test_accuracy_on_texts_not_seen(spark):
    pick = random.Random(3)
    rows = [(i, invented(lang, pick), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    models = language_id.fit(spark.createDataFrame(rows + [(-1, None, "aa"), (-2, "x", None)], "doc_id long, text string, lang string"))
    fresh = [(invented(lang, pick), lang) for lang in list(SYLLABLES) * 20] + [(None, "und"), ("", "und"), ("12 !?", "und")]
    asked = spark.createDataFrame(fresh, "text string, truth string")
    got = asked.select("truth", language_id.identify(asked.text, models).alias("f")).select("truth", "f.*").collect()
    assert all(r.truth == r.lang and 0 <= r.score <= 1 for r in got)
    assert sum(r.rejected for r in got) < 20


def test_probabilities_sum_to_one(spark):
    rows = [(i, t, "aa") for i, t in enumerate(["abc abd", "ab", "cab"] * 5)]
    models = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    context = language_id.grams(["ab"])[0][1] << np.uint64(16) & np.uint64((1 << 64) - 1)
    following = np.array([ord(c) for c in "abcd "], np.uint64) | context
    assert abs(np.exp(-models.entropies(following)).sum() - 1) < 0.01


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.fit(empty) is None
    asked = spark.createDataFrame([("a",)], "text string")
    assert asked.select(language_id.identify(asked.text, None).lang).first()[0] == "und"
