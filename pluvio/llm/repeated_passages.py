"""Remove passages that an earlier document already has.

A window is a run of ``WINDOW`` consecutive words.  Every window of every text
has a Rabin-Karp hash, and a word goes when any window over it also starts in a
document with a smaller id.  Windows that share their smallest eight-word hash
lie next to each other and travel as one packet with one hash over its words.
Spark counts the packets first: texts that agree for long stretches agree in
whole packets.  Only where packets differ although they share that smallest
hash, one copy of each is opened and its windows are counted one by one.  Equal
windows always lie in packets with the same smallest hash, so none is missed.

Every count keeps the smallest id per hash and task before the exchange, so a
passage in a third of all documents costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.lookups import with_texts
from pluvio.llm.minhash import slices
from pluvio.llm.words import span_hasher, text_bytes, word_bounds, word_hashes
from pluvio.session import stage_table
from pluvio.sources.tables import read_table

WINDOW = 50
GRAM = 8
POSITION_BITS = 24


def _packets(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Per packet: text number, first window, number of windows, anchor and packet hash."""
    words, firsts = word_hashes(texts)
    if len(words) < window:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    spans = span_hasher(words)
    gram = np.arange(len(words) - GRAM + 1)
    anchors = spans(gram, gram + GRAM)
    # The upper bits rank an eight-word run, the lower ones say where it stands.  They
    # start over in long texts, but never within one window.
    mask = np.uint64((1 << POSITION_BITS) - 1)
    low = (anchors & ~mask) | (gram.astype(np.uint64) & mask)
    width, reach = 1, window - GRAM + 1
    while width < reach:
        step = min(width, reach - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    window_at = np.arange(len(low))
    chosen = window_at + (((low & mask).astype(np.int64) - window_at) & int(mask))
    text = np.repeat(np.arange(len(texts)), np.diff(firsts))[: len(low)]
    inside = np.flatnonzero(np.arange(len(low)) + window <= firsts[text + 1])
    text, chosen = text[inside], chosen[inside]
    opens = np.flatnonzero(np.concatenate(([True], (np.diff(chosen) != 0) | (np.diff(text) != 0)))[: len(inside)])
    sizes = np.diff(np.concatenate((opens, [len(inside)])))
    begin = inside[opens]
    return text[opens], begin - firsts[text[opens]], sizes, anchors[chosen[opens]], spans(begin, begin + sizes + window - 1)


def packets(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``first``, ``size``, ``anchor`` and ``packet`` of every packet of windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0).to_numpy(zero_copy_only=False), 0
            for part in slices(batch.column(1)):
                text, first, size, anchor, packet = _packets(part, window)
                columns = [ids[at + text], first, size, anchor.view(np.int64), packet.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
                at += len(part)

    names = ["doc_id", "first", "size", "anchor", "packet"]
    return docs.select("doc_id", "text").mapInArrow(cut, ", ".join(f"{n} long" for n in names))


def _opened(texts: DataFrame, window: int) -> DataFrame:
    """The window hashes of chosen packets: ``text`` and ``runs`` of (first, size, anchor, packet)."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column(0).to_numpy(zero_copy_only=False), 0
            for part in slices(batch.column(1)):
                words, firsts = word_hashes(part)
                runs = batch.column(2).slice(at, len(part))
                counts = runs.value_lengths().to_numpy(zero_copy_only=False)
                flat = runs.flatten()
                first, size, anchor, packet = (f.to_numpy(zero_copy_only=False) for f in flat.flatten())
                of = np.repeat(np.arange(len(part)), counts)
                run = np.repeat(np.arange(len(size)), size)
                offset = np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
                begin = firsts[of[run]] + first[run] + offset
                value = span_hasher(words)(begin, begin + window).view(np.int64)
                columns = [ids[at + of[run]], anchor[run], packet[run], offset, value]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
                at += len(part)

    names = ["doc_id", "anchor", "packet", "offset", "value"]
    return texts.select("doc_id", "text", "runs").mapInArrow(hashes, ", ".join(f"{n} long" for n in names))


def repeated_runs(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``runs``: pieces (``begin``, ``end``) of word numbers to remove,
    for every document that repeats a window of a smaller ``doc_id``.  Runs may overlap."""
    found = stage_table(packets(docs, window), "passages")
    kinds = stage_table(
        found.groupBy("anchor", "packet").agg(
            F.min("doc_id").alias("holder"), F.max("doc_id").alias("last"), F.max("size").alias("size")
        ),
        "passages",
    )
    contested = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    open_kinds = kinds.join(contested, "anchor", "left_semi")
    where = found.select("doc_id", "anchor", "packet", "first", "size").join(
        open_kinds.select("anchor", "packet", F.col("holder").alias("doc_id")), ["anchor", "packet", "doc_id"]
    )
    one_copy = where.groupBy("doc_id", "anchor", "packet").agg(F.min("first").alias("first"), F.max("size").alias("size"))
    runs = one_copy.groupBy("doc_id").agg(F.collect_list(F.struct("first", "size", "anchor", "packet")).alias("runs"))
    values = stage_table(_opened(with_texts(runs, docs), window), "passages")
    holders = values.groupBy("value").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("other"))
    shared = values.join(holders.where("other > earliest").drop("other"), "value").where("earliest < doc_id")
    single = shared.select("anchor", "packet", F.col("offset").alias("from"), (F.col("offset") + 1).alias("to"), "earliest")
    whole = kinds.where("last > holder").select(
        "anchor", "packet", F.lit(0).cast("long").alias("from"), F.col("size").alias("to"), F.col("holder").alias("earliest")
    )
    covered = found.join(single.unionAll(whole), ["anchor", "packet"]).where("earliest < doc_id")
    run = F.struct((F.col("first") + F.col("from")).alias("begin"), (F.col("first") + F.col("to") + window - 1).alias("end"))
    return covered.select("doc_id", run.alias("run")).groupBy("doc_id").agg(F.collect_set("run").alias("runs"))


_KEPT = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
])


@F.arrow_udf(_KEPT)
def _without_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    kept, sizes, removed = [], [], []
    for text, cut in zip(texts, runs):
        raw, ends = text_bytes(pa.array([text.as_py()], pa.string()))
        starts, stops, _ = word_bounds(raw, ends)
        marks = np.zeros(len(starts) + 1, np.int64)
        for run in cut.as_py() or ():
            marks[run["begin"]] += 1
            marks[run["end"]] -= 1
        stay = np.flatnonzero(np.cumsum(marks[:-1]) == 0)
        data = raw.tobytes()
        kept.append(b" ".join([data[a:b] for a, b in zip(starts[stay].tolist(), stops[stay].tolist())]).decode())
        sizes.append(len(starts))
        removed.append(len(starts) - len(stay))
    columns = [pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, the ``text`` that stays (words joined by one space), ``n_words``
    before the removal and ``n_removed``, for every document.

    Texts with fewer words than a window lose nothing; a null text is empty.
    """
    joined = docs.select("doc_id", "text").join(repeated_runs(docs, window), "doc_id", "left")
    return joined.select("doc_id", _without_runs("text", "runs").alias("kept")).select("doc_id", "kept.*")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from every document, with a digest of the rest."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
