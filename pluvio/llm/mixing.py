"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of each source, document after document, are cut into blocks of
``BLOCK`` words.  The mix is a sequence of slots in shards of ``SHARD`` slots.
Every shard draws from a multinomial distribution how many of its slots go to
each source.  A source's slots are numbered through, and a keyed pseudorandom
permutation of the block numbers says which block each one holds; every pass
over the source has a permutation of its own, so no block is taken twice before
all were taken once.  Slots a source draws beyond its target are left out, and
what it lacks at the end follows in closing shards, so the totals are exact.

Only the list of sources reaches Spark's driver; it has one row per source.
Draws depend on the seed and the shard alone, so reruns and retried tasks agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.sums import running_total
from pluvio.llm.words import WORD_PATTERN, count_words, mix
from pluvio.session import stage_table
from pluvio.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK = 128
SHARD = 1024
ROWS_PER_PART = 20_000
SEED = 20


def share_out(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Split the sum of ``sizes`` by weight; no share exceeds ``most`` times its size,
    and what lies above goes to the others by weight."""
    left, open_weight = float(sum(sizes)), float(sum(weights))
    shares = [0.0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: most * sizes[i] / weights[i]):
        shares[i] = min(most * sizes[i], left * weights[i] / open_weight) if left > 0 else 0.0
        left -= shares[i]
        open_weight -= weights[i]
    return shares


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a permutation of ``range(size)`` chosen by ``key`` sends each index.

    A four-round Feistel network over the next even number of bits, repeated
    for results that fall outside the range.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2 + 1e-9).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + k + np.uint64(turn * 0x9E3779B9)) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def source_plan(sized: DataFrame) -> pd.DataFrame:
    """Per source, ordered by code point with null last: its number, size, target,
    blocks and slots."""
    found = [tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).collect()]
    found.sort(key=lambda r: (r[0] is None, (r[0] or "").encode("utf-32-be")))
    sizes = [int(r[1]) for r in found]
    plan = pd.DataFrame({"source": pd.Series([r[0] for r in found], dtype=object), "source_size": sizes})
    plan["source_no"] = np.arange(len(plan))
    plan["target"] = share_out(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))])
    plan["blocks"] = -(-plan.source_size // BLOCK)
    mean = plan.source_size / plan.blocks.clip(lower=1)
    plan["slots"] = np.minimum((plan.target / mean.clip(lower=1)).round(), MOST_REPEATS * plan.blocks).astype("int64")
    return plan


def draw_slots(spark: SparkSession, plan: pd.DataFrame, seed: int = SEED) -> DataFrame:
    """One row per slot of the mix: ``shard``, ``source_no``, ``pass`` and ``block``."""
    slots, blocks = plan.slots.to_numpy(), plan.blocks.to_numpy()
    total = int(slots.sum())
    shards = -(-total // SHARD)
    shares = slots / max(total, 1)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.id:
                size = min(SHARD, total - shard * SHARD)
                drawn = np.random.default_rng([seed, shard]).multinomial(size, shares)
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(drawn)), "drawn": drawn})

    counts = stage_table(
        spark.range(shards).mapInPandas(draw, "shard long, source_no long, drawn long"), "mix-counts"
    )
    numbered = running_total(counts, "source_no", F.floor(F.col("shard") / ROWS_PER_PART), ["shard"], "drawn", "first")
    drawn_in_all = {r[0]: r[1] for r in counts.groupBy("source_no").agg(F.sum("drawn")).collect()}
    closing = [
        (shards + (at - start) // SHARD, no, min(SHARD, want - at), at)
        for no, want in enumerate(slots.tolist())
        for start in [drawn_in_all.get(no, 0)]
        for at in range(start, want, SHARD)
    ]
    schema = "shard long, source_no long, drawn long, first long"
    runs = numbered.select("shard", "source_no", "drawn", "first").unionAll(spark.createDataFrame(closing, schema))

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            no = batch.source_no.to_numpy()
            size = np.clip(slots[no] - batch["first"].to_numpy(), 0, batch.drawn.to_numpy())
            row = np.repeat(np.arange(len(batch)), size)
            ordinal = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + batch["first"].to_numpy()[row]
            no = no[row]
            turn = ordinal // blocks[no]
            key = mix((no * 1_000_003 + turn + seed).astype(np.uint64))
            block = permute(ordinal % blocks[no], blocks[no], key)
            yield pd.DataFrame({"shard": batch.shard.to_numpy()[row], "source_no": no, "pass": turn, "block": block})

    return runs.mapInPandas(number, "shard long, source_no long, pass long, block long")


def mixed_pieces(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (``doc_id``, ``text``, ``source``), and its documents.

    The mix has one row per slot and document in it: ``shard``, ``pass``,
    ``doc_id``, ``first_word`` and ``n_words``.  The second table has ``doc_id``,
    ``size``, ``source_size`` and ``target`` of every document.  Documents
    without words are in no slot.
    """
    spark = docs.sparkSession
    sized = stage_table(
        docs.select("doc_id", "source", count_words("text").alias("size")), "mix-sizes"
    )
    plan = source_plan(sized)
    schema = "source string, source_size long, source_no long, target double, blocks long, slots long"
    sources = spark.createDataFrame(plan.astype(object).where(plan.notna(), None), schema)
    placed = sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    placed = placed.select("doc_id", "size", "source_no", "source_size", "target")
    parts = 1 + sized.count() // ROWS_PER_PART
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    streams = running_total(placed.where("size > 0"), "source_no", part, ["doc_id"], "size", "start")
    last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK)
    in_blocks = streams.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK), last)))
    begin = F.greatest(F.col("block") * BLOCK, F.col("start"))
    end = F.least((F.col("block") + 1) * BLOCK, F.col("start") + F.col("size"))
    pieces = in_blocks.select(
        "source_no", "block", "doc_id", (begin - F.col("start")).alias("first_word"), (end - begin).alias("n_words")
    )
    mixed = draw_slots(spark, plan).join(pieces, ["source_no", "block"])
    return mixed.select("shard", "pass", "doc_id", "first_word", "n_words"), placed


def words_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    mixed, documents = mixed_pieces(read_table(spark, data_dir, "documents"))
    taken = mixed.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


@F.pandas_udf(T.StringType())
def _cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """The texts cut down to runs of words; runs that touch stay in one piece."""

    def cut(text: str, runs: list) -> str:
        joined: list[list[int]] = []
        for first, count in sorted((r["first_word"], r["n_words"]) for r in runs):
            if joined and joined[-1][1] == first:
                joined[-1][1] += count
            else:
                joined.append([first, first + count])
        spans = [m.span() for m in re.finditer(WORD_PATTERN, text)]
        if joined == [[0, len(spans)]]:
            return text
        return "\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in joined)

    return pd.Series([cut(t, r) for t, r in zip(texts, runs)])


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    There is one row per document and pass over its source, with what the mix
    takes of the text; a document taken whole keeps its text as it is.
    ``n_chars`` is counted anew.
    """
    mixed, _ = mixed_pieces(docs)
    runs = mixed.groupBy("doc_id", "pass").agg(F.collect_list(F.struct("first_word", "n_words")).alias("_runs"))
    cut = docs.join(runs.drop("pass"), "doc_id").withColumn("text", _cut("text", "_runs"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)
