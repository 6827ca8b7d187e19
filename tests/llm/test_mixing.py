"""Mixing to weights: exact shares, limits on repeats, and permutations."""

import numpy as np
from pyspark.sql import functions as F

from pluvio.llm import mixing


def test_shares_are_capped_and_the_excess_is_shared_out():
    assert mixing.share_out([10, 100, 100], [5, 2, 1]) == [30, 120, 60]
    assert mixing.share_out([0, 0], [5, 2]) == [0, 0]
    assert mixing.share_out([], []) == []


def test_permutations_hit_every_index_once():
    for size in (1, 2, 3, 17, 1000):
        out = mixing.permute(np.arange(size), np.full(size, size), np.full(size, 9, np.uint64))
        assert sorted(out) == list(range(size))


def test_totals_come_near_the_targets_and_reruns_agree(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 50 > 0, F.repeat(F.lit("w x\n"), (F.col("id") % 97 * 3).cast("int"))).alias("text"),
        F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") % 2 > 0, F.lit("b")).alias("source"),
        F.lit(1).alias("block"),
    )
    runs = []
    for _ in range(2):
        mixed, documents = mixing.mixed_pieces(docs)
        taken = mixed.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        runs.append(documents.join(taken, "doc_id", "left").fillna(0).toPandas().sort_values("doc_id"))
    frame = runs[0]
    assert frame.equals(runs[1].set_index(frame.index)) and len(frame) == 3000
    assert (frame.taken <= 3 * frame["size"]).all()
    for _, group in frame.groupby("source_no"):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 0.01 * group.target.iloc[0]
    texts = mixing.mixed_documents(docs)
    assert texts.columns == docs.columns
    assert texts.select(F.sum(mixing.count_words("text"))).first()[0] == frame.taken.sum()


def test_tables_without_words(spark):
    for rows in ([], [(1, None, None), (2, " ", "a")]):
        mixed, documents = mixing.mixed_pieces(spark.createDataFrame(rows, "doc_id long, text string, source string"))
        assert mixed.count() == 0 and documents.count() == len(rows)
