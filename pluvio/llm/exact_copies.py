r"""Exact duplicates by progressive refinement.

One scan turns every text into a narrow row: its length, a hash of its first
characters and a digest of its whole content, all taken after white space
``[\x20\x09-\x0D]`` is deleted.  Rows are then grouped by length, the survivors
by length and prefix, and only what is still crowded is compared by digest.
Texts are never shuffled.  Each grouping keeps one row per group and task
before the exchange, so a group that holds a third of all rows costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.session import stage_table
from pluvio.sources.tables import read_table

PREFIX_LENGTH = 64


def without_space(text: Column) -> Column:
    """The text without white space; a null text counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def content_keys(docs: DataFrame) -> DataFrame:
    """One narrow row per document with the keys of every refinement level."""
    bare = docs.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), without_space(F.col("text")).alias("bare")
    )
    return bare.select(
        "doc_id",
        "n_chars",
        F.length("bare").alias("size"),
        F.xxhash64(F.substring("bare", 1, PREFIX_LENGTH)).alias("prefix"),
        F.unhex(F.sha2("bare", 256)).alias("digest"),
    )


def _crowded(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that share all ``keys`` with another row."""
    shared = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_of_key")).where("rows_of_key > 1")
    return rows.join(shared.drop("rows_of_key"), keys, "left_semi")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    Texts are equal when they differ in white space only.  The longest original
    text stays, then the smallest ``doc_id``.  Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``digest``; all empty and null texts are one group.
    """
    rows = stage_table(content_keys(docs), "exact-copies")
    crowded = _crowded(_crowded(rows, ["size"]), ["size", "prefix"])
    groups = (
        crowded.groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("group_size"),
            F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"))).alias("best"),
        )
        .where("group_size > 1")
        .select("digest", "group_size", (-F.col("best.order")).alias("keep_id"))
    )
    return rows.join(groups, "digest", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "digest",
    )


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy group of every document, with the digest of its text without white space."""
    groups = exact_copies(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
