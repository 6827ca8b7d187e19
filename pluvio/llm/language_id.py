"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of the letters in its words, four characters deep.
The n-grams of all languages stand in sorted hash arrays with one column of
probabilities per language, so one binary search serves every language.  The
language with the lowest cross-entropy per character wins.  Texts that even
the best model finds stranger than nearly all calibration texts are marked as
rejected.

Training reads at most ``TEXTS_PER_LANGUAGE`` texts of each language, picked by
a hash of their id.  Spark counts the n-grams; what reaches Spark's driver is
bounded by that sample and not by the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.lookups import with_texts
from pluvio.llm.workers import per_worker
from pluvio.sources.tables import read_table

ORDER = 4
TEXTS_PER_LANGUAGE = 1500
REJECTED_SHARE = 0.002
REMEMBERED = 500_000
SLICE = 256


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``ORDER`` characters up to each character of the words and up
    to the end of each word, and how many there are per word.

    A character takes 16 bits, so the last k characters are the low 16 * k bits.
    """
    pad = " " * (ORDER - 1)
    points = np.frombuffer("".join(f"{pad}{w} " for w in words).encode("utf-32-le", "replace"), np.uint32)
    folded = ((points ^ points >> 16) & 0xFFFF).astype(np.uint64)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    at = np.arange(sizes.sum()) + np.repeat(np.arange(len(words)), sizes) * (ORDER - 1) + ORDER - 1
    codes = np.zeros(len(at), np.uint64)
    for back in range(ORDER):
        codes |= folded[at - back] << np.uint64(16 * back)
    return codes, sizes


def letters(word: str) -> str:
    """The letters of a word in lower case."""
    word = word.lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


@dataclass
class Level:
    """All n-grams of one length: probabilities where seen, back-off weights by context."""

    grams: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    languages: list[str]
    levels: list[Level]
    sharpness: float = 1.0
    strangest: tuple[float, ...] = ()

    def entropies(self, codes: np.ndarray) -> np.ndarray:
        """Nats per n-gram and language."""
        chance = np.full((len(codes), len(self.languages)), 1e-4)
        for k, level in enumerate(self.levels, start=1):
            last = codes & np.uint64((1 << 16 * k) - 1)
            at, known = _found(level.contexts, last >> np.uint64(16))
            chance[known] *= level.weights[at[known]]
            at, known = _found(level.grams, last)
            chance[known] = level.chances[at[known]]
        return -np.log(chance)


def train(counts: pd.DataFrame) -> LanguageModels:
    """Models from the counts of full-length n-grams: ``lang``, ``code``, ``n``.

    The longest n-grams use their counts, shorter ones the number of different
    characters seen before them.
    """
    languages = sorted(counts.lang.unique())
    tables, levels = [], []
    table = counts.assign(code=counts.code.astype("int64").to_numpy().view(np.uint64))
    for k in range(ORDER, 0, -1):
        tables.append(table)
        shorter = table.assign(code=table.code & np.uint64((1 << 16 * (k - 1)) - 1), n=1)
        table = shorter.groupby(["lang", "code"], as_index=False).n.sum()
    models = LanguageModels(languages, levels)
    for k, table in enumerate(reversed(tables), start=1):
        keys = np.unique(table.code.to_numpy())
        context = keys >> np.uint64(16)
        contexts = np.unique(context)
        weights = np.ones((len(contexts), len(languages)))
        seen = np.zeros((len(keys), len(languages)))
        for j, lang in enumerate(languages):
            own = table[table.lang == lang]
            n, code = own.n.to_numpy(float), own.code.to_numpy()
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = min(0.95, max(0.1, once / max(once + 2 * twice, 1)))
            of = np.searchsorted(contexts, code >> np.uint64(16))
            total = np.bincount(of, n, len(contexts))
            kinds = np.bincount(of, minlength=len(contexts))
            some = total > 0
            weights[some, j] = discount * kinds[some] / total[some]
            seen[np.searchsorted(keys, code), j] = (n - discount) / total[of]
        lower = np.exp(-models.entropies(keys))
        levels.append(Level(keys, seen + weights[np.searchsorted(contexts, context)] * lower, contexts, weights))
    return models


class Scorer:
    """Cross-entropies of texts; remembers the score of every word form."""

    def __init__(self, models: LanguageModels) -> None:
        self.models = models
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.models.languages) + 1))

    def _learn(self, words: list[str]) -> None:
        bare = [letters(w) for w in words]
        codes, sizes = grams(bare)
        sums = np.add.reduceat(self.models.entropies(codes), np.cumsum(sizes) - sizes)
        empty = np.array([not b for b in bare])
        sums[empty], sizes[empty] = 0, 0
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        self.scores = np.concatenate([self.scores, np.column_stack([sums, sizes])])

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character by text and language, and scored characters by text."""
        if len(self.rows) > REMEMBERED:
            self.forget()
        split = [t.split() for t in texts]
        new = set().union(*split).difference(self.rows)
        if new:
            self._learn(sorted(new))
        sums = np.array([self.scores[[*map(self.rows.__getitem__, words)]].sum(axis=0) if words else self.scores[:0].sum(axis=0) for words in split])
        sums = sums.reshape(len(texts), len(self.models.languages) + 1)
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1), sums[:, -1]


def likeliest(models: LanguageModels, nats: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best language's number and its calibrated probability."""
    evidence = -nats * models.sharpness * np.sqrt(sizes)[:, None]
    shares = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    return nats.argmin(axis=1), shares.max(axis=1) / shares.sum(axis=1)


def _sample(labelled: DataFrame, salt: int, most: int) -> DataFrame:
    """About ``most`` texts of each language at most, chosen by a hash of the id."""
    named = labelled.select("doc_id", "lang").where("lang IS NOT NULL")
    sizes = named.groupBy("lang").agg(F.count(F.lit(1)).alias("_n"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) / 1e6
    picked = named.join(sizes, "lang").where(draw * F.col("_n") < most).drop("_n")
    return with_texts(picked, labelled).withColumn("text", F.coalesce("text", F.lit("")))


def fit(labelled: DataFrame, most: int = TEXTS_PER_LANGUAGE) -> LanguageModels | None:
    """Models of the languages of ``labelled`` (``doc_id``, ``text``, ``lang``); none
    if no text has a letter and a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                for at in range(0, len(texts), SLICE):
                    bare = [b for t in texts.iloc[at : at + SLICE] for b in map(letters, t.split()) if b]
                    if bare:
                        codes, n = np.unique(grams(bare)[0], return_counts=True)
                        yield pd.DataFrame({"lang": lang, "code": codes.view(np.int64), "n": n})

    counts = _sample(labelled, 1, most).mapInPandas(count, "lang string, code long, n long")
    table = counts.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    if table.empty:
        return None
    models = train(table)
    held = _sample(labelled, 2, most // 5).toPandas()
    nats, sizes = Scorer(models).score(held.text.tolist())
    held, nats, sizes = held[sizes > 0], nats[sizes > 0], sizes[sizes > 0]
    if len(held):
        truth = held.lang.map({lang: j for j, lang in enumerate(models.languages)}).fillna(0).to_numpy(int)

        def loss(sharpness: float) -> float:
            models.sharpness = sharpness
            best, sure = likeliest(models, nats, sizes)
            return -np.log(np.where(best == truth, sure, 1 - sure).clip(1e-3)).mean()

        models.sharpness = min((0.25, 0.5, 1.0, 2.0, 4.0, 8.0), key=loss)
        best = nats.argmin(axis=1)
        models.strangest = tuple(
            float(np.quantile(nats[best == j].min(axis=1), 1 - REJECTED_SHARE)) if (best == j).any() else np.inf
            for j in range(len(models.languages))
        )
    return models


def identify(text: Column, models: LanguageModels | None) -> Column:
    """A struct of ``lang``, ``score`` from 0 to 1 and ``rejected`` for a string column.

    Null texts and texts without a letter are ``und`` with score 0, and rejected.
    """
    spark = SparkSession.getActiveSession()
    shared, key = spark.sparkContext.broadcast(models), uuid.uuid4().hex

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": "und", "score": 0.0, "rejected": True}, index=range(len(texts)))
        if shared.value is None:
            return out
        models = shared.value
        scorer = per_worker(("language", key), lambda: Scorer(models))
        names = np.array(models.languages, dtype=object)
        limits = np.array(models.strangest or [np.inf] * len(names))
        parts = []
        for at in range(0, len(texts), SLICE):
            nats, sizes = scorer.score([t or "" for t in texts.iloc[at : at + SLICE]])
            best, sure = likeliest(models, nats, sizes)
            none = sizes == 0
            strange = nats.min(axis=1) > limits[best]
            parts.append(pd.DataFrame({
                "lang": np.where(none, "und", names[best]), "score": np.where(none, 0.0, sure), "rejected": none | strange,
            }))
        return pd.concat(parts, ignore_index=True) if parts else out

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = docs.select("doc_id", identify(F.col("text"), fit(docs.where(~held_out))).alias("found"))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )
