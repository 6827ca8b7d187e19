"""Near duplicates by chosen paths through trees of minwise values.

A text is the set of its runs of five words, A-Z taken as a-z.  Texts with equal
sets are one from the start.  The others descend independent trees: in each
tree, texts with the same minwise value of one permutation share a node.  From a
crowded node each text goes on to ``PATHS`` children, one for each of as many
further values of its sketch.  Two texts with a similarity of 0.75 share 1.5
children on average, so their chance to stay together in a tree does not fall
with its depth, and in all ``TREES`` they part with practically none.

Near copies do not part by further values.  The texts of a crowded node are
therefore compared with one of them first, and once those it does not resemble
are few, these are compared with the whole node in blocks.

Small nodes are compared exhaustively by sketch.  What may be similar forms a
family, whose whole sets one task compares exactly.  A family too large for that
is compared in blocks: first each block with a few texts of the family, which
connects most of it, then all texts outside the largest component with the whole
family.  A comparison stops as soon as all texts of a group are connected, so a
large group of near copies gives one link for each text and not all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.lookups import with_texts
from pluvio.llm.minhash import SHINGLE, jaccard, likeness, minima, signature, slices
from pluvio.llm.words import mix, shingles, word_hashes
from pluvio.operators.graph import connected_components
from pluvio.session import stage_table
from pluvio.sources.tables import read_table

TREES = 16
SKETCH = 128
BAND_ROWS = 4
PATHS = 2
DEEPEST = 8
LEAF = 1024
MEAN_SHINGLES = 4096
PROBES = 16
LOOSE = 0.5
SIMILAR = 75


def distinct_shingles(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The shingle set of every text, sorted, and the offsets between them."""
    values, offsets = shingles(*word_hashes(texts, fold_case=fold_case), SHINGLE)
    sets = [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.concatenate(([0], np.cumsum([*map(len, sets)]))).astype(int)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document the size of its set, a 128-bit digest of the set in ``set_a`` and
    ``set_b``, its ``nodes`` at the top of each tree and its ``sketch``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                values, offsets = distinct_shingles(part)
                low = minima(values, offsets, SKETCH)
                tops = mix(low[:, :TREES].astype(np.uint64) << np.uint64(8) | np.arange(TREES, dtype=np.uint64))
                sums = [np.concatenate(([0], np.cumsum(mix(values ^ np.uint64(k))))).astype(np.uint64) for k in (1, 2)]
                digests = [pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums]
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * TREES)
                cells = pa.array([row.tobytes() for row in low.astype(np.uint8)], pa.binary())
                nodes = pa.ListArray.from_arrays(ends, pa.array(tops.ravel().view(np.int64)))
                columns = [batch.column(0).slice(at, len(part)), pa.array(np.diff(offsets)), *digests, nodes, cells]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "nodes", "sketch"])
                at += len(part)

    schema = "doc_id long, n_shingles long, set_a long, set_b long, nodes array<long>, sketch binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def spanning_links(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all of ``count`` items that chains of similar ones connect.

    ``similar(i, others)`` tells which others are similar to item i.  Every item
    is compared once with those that nothing has reached yet.
    """
    links, waiting, rest = [], [], np.arange(count)
    while len(rest):
        if not waiting:
            waiting.append(int(rest[0]))
            rest = rest[1:]
        i = waiting.pop()
        if len(rest):
            hit = similar(i, rest)
            links += [(i, int(j)) for j in rest[hit]]
            waiting += rest[hit].tolist()
            rest = rest[~hit]
    return links


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of rows sorted by their first column in which no group is cut, and
    the offsets of their groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(0)[-1].as_py() != keys[0]):
            yield _with_offsets([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield _with_offsets([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield _with_offsets(held)


def _with_offsets(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(0).to_numpy()
    return table, np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))


def _links(ids: np.ndarray, found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["src", "dst"])


def _compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, offsets in whole_groups(batches):
        ids = table.column(1).to_numpy()
        cells = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint8).reshape(-1, SKETCH)
        found = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            own = cells[a:b]
            alike = lambda i, rest, own=own: (own[rest] == own[i]).mean(axis=1) >= LOOSE
            found += [(a + i, a + j) for i, j in spanning_links(b - a, alike)]
        yield _links(ids, found)


def _compare_sets(batches: Iterator[pa.RecordBatch], fold_case: bool = True) -> Iterator[pa.RecordBatch]:
    for table, offsets in whole_groups(batches):
        ids = table.column(1).to_numpy()
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            values, ends = distinct_shingles(table.column(2).slice(a, b - a).combine_chunks(), fold_case)
            code = np.unique(values, return_inverse=True)[1]
            sizes = np.diff(ends)
            marked = np.zeros(code.max(initial=0) + 1, np.int64)

            def similar(i: int, rest: np.ndarray) -> np.ndarray:
                near = (100 * np.minimum(sizes[rest], sizes[i]) >= SIMILAR * np.maximum(sizes[rest], sizes[i])).nonzero()[0]
                hit = np.zeros(len(rest), bool)
                if len(near):
                    marked[code[ends[i] : ends[i + 1]]] = 1
                    some = rest[near]
                    own = sizes[some]
                    begin = np.cumsum(own) - own
                    at = np.arange(own.sum()) + np.repeat(ends[some] - begin, own)
                    both = np.add.reduceat(marked[code[at]], begin)
                    marked[code[ends[i] : ends[i + 1]]] = 0
                    hit[near] = 100 * both >= SIMILAR * (own + sizes[i] - both)
                return hit

            yield _links(ids[a:b], spanning_links(b - a, similar))


def _in_groups(rows: DataFrame, compare: Callable) -> DataFrame:
    """Apply ``compare`` to rows dealt out by their ``node`` and sorted by it and ``doc_id``."""
    return rows.repartition("node").sortWithinPartitions("node", "doc_id").mapInArrow(compare, "src long, dst long")


def blocks(rows: DataFrame) -> DataFrame:
    """``node`` and ``doc_id`` of blocks in which every ``open`` text of a node meets all its texts.

    The texts of a node are dealt into ``parts`` and its open texts into
    ``open_parts``; each pair of parts is a block.
    """
    own = "pmod(xxhash64(doc_id, 1), parts)"
    group = "pmod(xxhash64(doc_id, 2), open_parts)"
    met = f"transform(sequence(0L, open_parts - 1), k -> xxhash64(node, {own}, k))"
    meeting = f"transform(sequence(0L, parts - 1), k -> xxhash64(node, k, {group}))"
    keys = F.expr(f"CASE WHEN open THEN array_union({met}, {meeting}) ELSE {met} END")
    return rows.select(F.explode(keys).alias("node"), "doc_id")


def _parts(texts: str, total: str | None = None) -> Column:
    """How many parts keep two of them within the size of one comparison."""
    share = F.col(texts) / LEAF
    return F.greatest(F.lit(1), F.ceil(2 * (F.greatest(share, F.col(total) / (LEAF * MEAN_SHINGLES)) if total else share)))


def loose_groups(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups (``node``, ``doc_id``) to compare by sketch, and links (``src``, ``dst``) found on the way."""
    rows = texts.select(F.explode("nodes").alias("node"), "doc_id", "sketch")
    groups, links = [], [texts.select(F.col("doc_id").alias("src"), F.col("doc_id").alias("dst")).limit(0)]
    for level in range(DEEPEST + 1):
        sizes = stage_table(rows.groupBy("node").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "near-nodes")
        groups.append(stage_table(rows.join(sizes.where(F.col("texts") <= LEAF), "node").select("node", "doc_id"), "near-nodes"))
        # A table of its own, so that Spark knows how small it is before it plans the join.
        crowded = stage_table(sizes.where(F.col("texts") > LEAF), "near-nodes")
        if crowded.isEmpty():
            break
        rows = stage_table(rows.join(crowded, "node"), "near-nodes")
        first = F.min_by(F.struct(F.col("doc_id").alias("src"), F.col("sketch").alias("seen")), F.xxhash64("node", "doc_id"))
        firsts = stage_table(rows.groupBy("node").agg(first.alias("first")).select("node", "first.*"), "near-nodes")
        rows = stage_table(rows.join(firsts, "node").withColumn("open", likeness("sketch", "seen") < LOOSE).drop("seen"), "near-nodes")
        links.append(rows.where("NOT open").select("src", F.col("doc_id").alias("dst")))
        left = stage_table(rows.where("open").groupBy("node").agg(F.count(F.lit(1)).alias("left")), "near-nodes")
        few = (F.col("left") <= LEAF) | F.lit(level == DEEPEST)
        dealt = rows.join(left.where(few), "node").withColumns({"parts": _parts("texts"), "open_parts": _parts("left")})
        groups.append(stage_table(blocks(dealt), "near-nodes"))
        value = f"substring(sketch, (pmod(node, {SKETCH}) + %d) %% {SKETCH} + 1, 1)"
        children = F.array(*[F.xxhash64("node", F.lit(k), F.expr(value % k)) for k in range(PATHS)])
        rows = stage_table(rows.join(left.where(~few), "node").select(F.explode(children).alias("node"), "doc_id", "sketch"), "near-nodes")
    return reduce(DataFrame.unionAll, groups), reduce(DataFrame.unionAll, links)


def loose_links(texts: DataFrame) -> DataFrame:
    """Links that connect texts with similar sketches (``doc_id``, ``nodes``, ``sketch``) that share a node."""
    groups, links = loose_groups(texts)
    sketched = groups.join(texts.select("doc_id", "sketch"), "doc_id").select("node", "doc_id", "sketch")
    return _in_groups(sketched, _compare_sketches).unionAll(links)


def loose_links_with_twins(texts: DataFrame) -> DataFrame:
    """``loose_links`` where equal sketches go down the trees as one; the others are linked with the first."""
    delegates = texts.groupBy("sketch").agg(F.min("doc_id").alias("delegate"), F.count(F.lit(1)).alias("n"))
    twins = stage_table(
        texts.select("doc_id", "sketch").join(delegates.where("n > 1"), "sketch")
        .where("doc_id > delegate").select("delegate", "doc_id"),
        "near-twins",
    )
    travelling = stage_table(texts.join(twins, "doc_id", "left_anti"), "near-sketches")
    return loose_links(travelling).unionAll(twins.toDF("src", "dst"))


def exact_links(families: DataFrame, docs: DataFrame, fold_case: bool = True) -> DataFrame:
    """Links that connect the similar texts of each family (``doc_id``, ``family``, ``n_shingles``)."""
    compare = lambda groups: stage_table(
        _in_groups(with_texts(groups, docs).select("node", "doc_id", "text"), partial(_compare_sets, fold_case=fold_case)), "near-links"
    )
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("texts"), F.sum("n_shingles").alias("total"))
    large = (F.col("texts") > 4 * LEAF) | (F.col("texts") > 2) & (F.col("total") > LEAF * MEAN_SHINGLES)
    sizes = stage_table(sizes.withColumns({"large": large, "parts": _parts("texts", "total")}), "near-families")
    whole = families.join(sizes.where("NOT large"), "family").select(F.col("family").alias("node"), "doc_id")
    crowded = sizes.where("large")
    if crowded.isEmpty():
        return compare(whole)
    split = stage_table(families.join(crowded, "family").withColumnRenamed("family", "node"), "near-families")
    probe = F.expr(f"pmod(xxhash64(doc_id, 3), texts) < least({PROBES}, ceil(texts / parts))")
    probed = split.withColumns({"open": probe, "open_parts": F.lit(1).cast("long")})
    links = compare(whole.unionAll(blocks(probed)))
    labels = connected_components(links.join(split.select(F.col("doc_id").alias("src")), "src", "left_semi"))
    split = split.join(labels.toDF("doc_id", "label"), "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    split = stage_table(split, "near-families")
    largest = split.groupBy("node", "label").count().groupBy("node").agg(F.max_by("label", "count").alias("largest"))
    split = split.join(largest, "node").withColumn("open", F.col("label") != F.col("largest"))
    left = split.where("open").groupBy("node").agg(F.count(F.lit(1)).alias("left"), F.sum("n_shingles").alias("left_total"))
    rest = split.join(left, "node").withColumn("open_parts", _parts("left", "left_total"))
    return links.unionAll(compare(blocks(rest)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    The component is named by the smallest ``doc_id`` that links of at least
    0.75 similarity reach.  A text with fewer than five words is one shingle;
    texts without words, and null texts, are linked with nothing.
    """
    keys = stage_table(sketches(docs), "near-sketches")
    sets = keys.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    sets = stage_table(sets, "near-sets")
    distinct = stage_table(keys.join(sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "near-sketches")
    loose = loose_links_with_twins(distinct)
    families = connected_components(loose).toDF("doc_id", "family").join(keys.select("doc_id", "n_shingles"), "doc_id")
    links = exact_links(stage_table(families, "near-families"), docs)
    joined = connected_components(links).toDF("first", "label")
    named = sets.join(joined, "first", "left").select("set_a", "set_b", F.coalesce("label", "first").alias("component"))
    return keys.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_links(docs: DataFrame) -> DataFrame:
    """Links ``(doc_id, like_id, similarity)`` between documents with a similarity of 0.75 or more.

    Documents meet where they share a band of their signatures.  Every document
    that is similar to another one has a link, and links connect all that chains
    of similar documents connect; a large group does not give all its pairs.
    """
    signed = docs.select(F.col("doc_id").cast("long"), signature("text").alias("sketch"), F.length("text").alias("chars"))
    # The signature of a text without words has the largest byte everywhere.
    signed = stage_table(signed.where(f"sketch != unhex(repeat('ff', {SKETCH}))"), "near-sketches")
    band = f"xxhash64(band, substring(sketch, band * {BAND_ROWS} + 1, {BAND_ROWS}))"
    nodes = F.expr(f"transform(sequence(0, {SKETCH // BAND_ROWS - 1}), band -> {band})")
    loose = loose_links_with_twins(signed.withColumn("nodes", nodes))
    # A word and the space after it have two characters or more.
    most = signed.select("doc_id", F.ceil((F.col("chars") + 1) / 2).alias("n_shingles"))
    families = stage_table(connected_components(loose).toDF("doc_id", "family").join(most, "doc_id"), "near-families")
    links = exact_links(families, docs, fold_case=False).select(F.col("dst").alias("doc_id"), F.col("src").alias("like_id")).distinct()
    left = with_texts(links, docs).select(F.col("doc_id").alias("of"), F.col("like_id").alias("doc_id"), F.col("text").alias("own"))
    return with_texts(left, docs).select(
        F.col("of").alias("doc_id"), F.col("doc_id").alias("like_id"), jaccard("own", "text").alias("similarity")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document; its first document is kept."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
