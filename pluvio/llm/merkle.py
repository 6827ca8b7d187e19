"""A Merkle manifest: prove that a document belongs to a dataset, unchanged.

Every document is a leaf.  The leaves of a group (such as a language), in the
order of their ids, are paired level by level until one subroot is left, and the
subroots are paired the same way up to one root.  Whoever holds the root can
check any document with the digests beside its path.

Spark builds the trees in blocks of ``2 ** LEVELS_AT_ONCE`` nodes, so a level
costs little more than a pass over its nodes.  The proofs come from pointer
jumping: each node first holds the sibling on the step to its parent.  A
self-join then appends to each segment the one of the node it ends at, which
doubles its reach, until the leaves reach the root.  After each doubling only
nodes at every other remaining level are still needed, so the tables that are
joined shrink quickly.  Digests are stored as 32 bytes and hashed as lower-case
hexadecimal text.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.session import stage_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS_AT_ONCE = 8


def sha256(*parts: Column) -> Column:
    """The digest, 32 bytes, of the joined ``parts``."""
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def as_text(digest: Column) -> Column:
    """A digest as lower-case hexadecimal text; a missing one is empty."""
    return F.coalesce(F.lower(F.hex(digest)), F.lit(""))


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its
    value as text, or as ``-`` if it is null, so that no two rows look alike."""
    texts = [F.col(f).cast("string") for f in fields]
    return sha256(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Write ``rows`` with ``number``, their place from 0 in the given order, nulls first.

    Tasks number their own range of the order; only one count per task is added up together.
    """
    placed = F.monotonically_increasing_id()
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", placed)
    ranges = stage_table(ranges.withColumn("_range", F.shiftrightunsigned("_place", 33)), "merkle")
    sizes = ranges.groupBy("_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_range", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return ranges.join(F.broadcast(shifts), "_range").withColumn("number", F.col("_place") + F.col("_shift")).drop(
        "_range", "_place", "_shift"
    )


def _height(leaves: Column) -> Column:
    """Levels above that many leaves until one node is left."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _climb(nodes: DataFrame, base: int, levels: int) -> DataFrame:
    """Blocks of ``nodes`` (of level ``base``) with all levels above them up to ``base + levels``.

    A block has one array of digests per level: ``level_0``, ``level_1`` and so on.  Above
    its own height a tree keeps its single node, unchanged.
    """
    blocks = nodes.groupBy("tree", "height", F.shiftright("place", levels).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes")
    )
    blocks = blocks.select("tree", "height", "block", F.col("nodes.digest").alias("level_0"))
    for i in range(levels):
        below = F.col(f"level_{i}")
        pairs = F.sequence(F.lit(0), F.expr(f"(size(level_{i}) - 1) div 2"))
        parents = F.transform(pairs, lambda k: sha256(as_text(F.get(below, k * 2)), as_text(F.get(below, k * 2 + 1))))
        blocks = blocks.withColumn(f"level_{i + 1}", F.when(F.col("height") > base + i, parents).otherwise(below))
    return blocks


def _steps_in(base: int, levels: int) -> Column:
    """For every node of a block below its top level: where it is and its step to the parent."""

    def of_level(i: int) -> Column:
        nodes, first = F.col(f"level_{i}"), F.shiftleft("block", levels - i)

        def step(_: Column, k: Column) -> Column:
            before, after = F.when(k % 2 == 1, F.get(nodes, k - 1)), F.when(k % 2 == 0, F.get(nodes, k + 1))
            siblings = F.array(F.struct(before.alias("before"), after.alias("after")))
            segment = F.when(F.col("height") > base + i, siblings).otherwise(F.slice(siblings, 1, 0))
            return F.struct(F.lit(base + i).alias("level"), (first + k).alias("place"), segment.alias("segment"))

        return F.transform(nodes, step)

    return F.concat(*map(of_level, range(levels)))


def _joined_paths(steps: DataFrame, top: int) -> DataFrame:
    """``tree``, ``place`` and the whole ``segment`` from every leaf up to level ``top``."""
    reach = 1
    while reach < top:
        lower = steps.where(F.col("level") % (2 * reach) == 0).withColumn("end", F.shiftright("place", reach))
        upper = steps.where(F.col("level") % (2 * reach) == reach).select(
            "tree", (F.col("level") - reach).alias("level"), F.col("place").alias("end"), F.col("segment").alias("further")
        )
        # A segment that ends at the top level already finds nothing to append.
        longer = F.when(F.col("further").isNull(), F.col("segment")).otherwise(F.concat("segment", "further"))
        joined = lower.join(upper, ["tree", "level", "end"], "left")
        steps = stage_table(joined.select("tree", "level", "place", longer.alias("segment")), "merkle")
        reach *= 2
    return steps.where("level = 0").drop("level")


def _grown(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The path of every leaf to the root of its tree, and the roots.

    ``leaves`` has ``tree``, its ``height``, ``place`` and ``digest``.
    """
    top = max(leaves.agg(F.max("height")).first()[0] or 0, 1)
    nodes, steps = leaves, []
    for base in range(0, top, LEVELS_AT_ONCE):
        levels = min(LEVELS_AT_ONCE, top - base)
        blocks = stage_table(_climb(nodes, base, levels), "merkle")
        steps.append(blocks.select("tree", F.inline(_steps_in(base, levels))))
        nodes = blocks.select("tree", "height", F.col("block").alias("place"), F.get(f"level_{levels}", F.lit(0)).alias("digest"))
    return _joined_paths(functools.reduce(DataFrame.unionAll, steps), top), nodes.select("tree", "digest")


def merkle_manifest(docs: DataFrame, group: str = "lang", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every document.

    ``proof`` lists from the leaf to the root what stands ``before`` and ``after`` the node
    under its parent; both are null where it has no sibling.  Groups are ordered by their
    value, null first.  Rows with the same ``doc_id`` are ordered by their digest; a lone
    document is its own root, and an empty table has no rows.
    """
    rows = docs.select(F.col(group).alias("group"), "doc_id", leaf_digest(fields).alias("leaf"))
    leaves = _numbered(stage_table(rows, "merkle"), "group", "doc_id", "leaf")
    sizes = leaves.groupBy("group").agg(F.min("number").alias("first"), _height(F.count(F.lit(1))).alias("height"))
    trees = _numbered(sizes, "group").withColumnRenamed("number", "tree")
    placed = leaves.join(trees.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", "height", (F.col("number") - F.col("first")).alias("place"), "doc_id", "leaf"
    )
    placed = stage_table(placed, "merkle")
    paths, subroots = _grown(placed.select("tree", "height", "place", F.col("leaf").alias("digest")))
    forest = subroots.select(
        F.lit(0).cast("long").alias("tree"), _height(F.lit(trees.count())).alias("height"), F.col("tree").alias("place"), "digest"
    )
    upper, roots = _grown(stage_table(forest, "merkle"))
    ends = subroots.join(upper.select(F.col("place").alias("tree"), F.col("segment").alias("rest")), "tree").crossJoin(
        roots.select(F.col("digest").alias("root"))  # a single row
    )
    found = placed.drop("height").join(paths, ["tree", "place"]).join(ends, "tree")
    return found.select(
        "doc_id", "leaf", F.col("digest").alias("subroot"), "root", F.concat("segment", "rest").alias("proof")
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: sha256(as_text(step["before"]), as_text(node), as_text(step["after"])))


def verified(manifest: DataFrame, docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """The manifest with ``folded_root``, computed from the documents as they are now, and
    whether it is the root.  A document that is gone has no folded root and is not verified."""
    now = docs.select("doc_id", leaf_digest(fields).alias("leaf_now"))
    found = manifest.join(now, "doc_id", "left").withColumn("folded_root", folded(F.col("leaf_now"), F.col("proof")))
    return found.withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root"))).drop("leaf_now")
