"""Toxicity by weak supervision.

Voters are words and word beginnings that stand out in toxic texts of the
labelled sample.  A generative label model, fitted by expectation maximisation,
estimates how often each voter fires on toxic and on clean texts; voters that
fire together beyond what the class explains share one vote.  The given label
is one more voter with an accuracy of its own.  The model's posteriors are the
labels of a logistic regression, which scores every text.

At most about ``LABELLED`` labelled texts are read for training, picked by a
hash of their id.  Spark counts the terms; the driver receives only the voters'
hits in that sample.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.lookups import with_texts
from pluvio.session import stage_table
from pluvio.sources.tables import read_table

LABELLED = 12_000
VOTERS = 600
BEGINNINGS = (4, 5, 6)
THRESHOLD = 0.7
_MARKS = string.punctuation + "¿¡«»„“”‘’…"


def terms(text: str | None) -> set[str]:
    """The words of a text in lower case, and the beginnings of words as ``abcd*``."""
    words = {w.strip(_MARKS) for w in set((text or "").lower().split())}
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in BEGINNINGS))


@dataclass
class ToxicityModel:
    voters: list[str]
    weights: np.ndarray
    bias: float


def posteriors(votes: np.ndarray, start: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Chance that each row is toxic, from a matrix of votes and first guesses."""
    chance = start.astype(float)
    for _ in range(rounds):
        toxic, clean = chance.sum() + 1, (1 - chance).sum() + 1
        fires = [(chance @ votes + 0.5) / (toxic + 0.5), ((1 - chance) @ votes + 0.01) / (clean + 0.5)]
        fires = [np.clip(f, 1e-6, 1 - 1e-6) for f in fires]
        rest = votes - np.outer(chance, fires[0]) - np.outer(1 - chance, fires[1])
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        share = 1 / np.maximum((together**2).sum(axis=0), 1)
        yes, no = np.log(fires[0] / fires[1]), np.log((1 - fires[0]) / (1 - fires[1]))
        evidence = votes @ (share * (yes - no)) + (share * no).sum() + np.log(toxic / clean)
        chance = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return chance


def regress(hits: np.ndarray, goal: np.ndarray, penalty: float = 0.02, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps."""
    x = np.column_stack([hits, np.ones(len(hits))])
    keep = np.full(x.shape[1], penalty)
    keep[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (goal - guess) - keep * weights
        curve = (x * (guess * (1 - guess) + 1e-4)[:, None]).T @ x + np.diag(keep)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def fit(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> ToxicityModel:
    """A model from documents (``doc_id``, ``text``) and their labels (``doc_id``,
    ``toxic``: 0 or 1; other rows are left out).

    Without toxic documents nothing is toxic.
    """
    marked = labels.select("doc_id", "toxic").where("toxic IN (0, 1)")
    size = marked.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    rows = stage_table(with_texts(marked.where(draw * F.lit(size) < most), docs), "toxicity")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic").text:
                seen = Counter(t for text in texts for t in terms(text))
                yield pd.DataFrame({"term": seen.keys(), "toxic": int(toxic), "n": seen.values()})

    of_class = [F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)).alias(name) for c, name in ((1, "bad"), (0, "good"))]
    counts = rows.mapInPandas(count, "term string, toxic int, n long").groupBy("term").agg(*of_class)
    odds = F.log((F.col("bad") + 0.1) / (F.col("good") + 0.1))
    best = counts.where("bad >= 2 AND bad > good").orderBy((F.col("bad") * odds).desc(), "term").limit(VOTERS)
    voters = [r.term for r in best.collect()]
    if not voters:
        return ToxicityModel([], np.zeros(0), -6.0)
    number = {t: i for i, t in enumerate(voters)}

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = [[number[t] for t in terms(text) & number.keys()] for text in batch.text]
            yield pd.DataFrame({"toxic": batch.toxic.astype("int32"), "hits": hits})

    sample = rows.mapInPandas(vote, "toxic int, hits array<int>").toPandas()
    hits = np.zeros((len(sample), len(voters)))
    for i, found in enumerate(sample.hits):
        hits[i, found] = 1
    label = sample.toxic.to_numpy(float)
    goal = posteriors(np.column_stack([hits, label]), np.clip(label, 0.05, 0.95))
    return ToxicityModel(voters, *regress(hits, goal))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for a string column; null and empty texts have no hits."""
    weight = dict(zip(model.voters, model.weights.tolist()))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        evidence = np.array([sum(map(weight.__getitem__, sorted(terms(t) & weight.keys()))) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(evidence + model.bias, -30, 30))))

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ids."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
