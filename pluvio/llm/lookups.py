"""Fetch the texts of some documents without shuffling those of all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def with_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` joined with the ``text`` of their ``doc_id``.

    A bitmap of the wanted ids' hashes drops nearly all other documents before
    the exchange.  It never drops a wanted one, and the join stays exact.  The
    bitmap is broadcast; it has at most ``BITS`` / 64 rows however many ids there are.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(BITS))
    word, bit = F.floor(place / 64), F.expr(f"shiftleft(1L, int(pmod(xxhash64(bigint(doc_id)), {BITS}) % 64))")
    bitmap = rows.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("_at", word)
    wanted = texts.join(F.broadcast(bitmap), F.col("_at") == F.col("_word")).where(F.col("_bits").bitwiseAND(bit) != 0)
    return rows.join(wanted.select("doc_id", "text"), "doc_id")
