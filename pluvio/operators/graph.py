"""Connected components, and the station identity groups built on them.

Components are found by alternating two star steps over a shrinking edge list.
The large step hangs every larger neighbour of a node on the node's smallest
neighbour, the small step hangs every smaller neighbour there.  Each pair of
steps about halves the length of a path, so a chain of a thousand nodes needs
some ten rounds, and the loop ends only when a round changes no edge.  Every
round is checkpointed to the shared folder, so lineage stays short and a lost
executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import cut_lineage

ID_COLUMNS = (("coop_id", "c"), ("ncdcstn_id", "n"), ("ghcnd_id", "g"))


def identifier_edges(history: DataFrame) -> DataFrame:
    """Rows ``(src, dst, coop_id)``: each identifier of a history row beside the
    row's first identifier, which is enough to connect them all."""
    ids = F.filter(
        F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(p + "|"), F.col(c))) for c, p in ID_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return (
        history.select(ids.alias("ids"), "coop_id")
        .where(F.size("ids") > 0)
        .select(F.explode("ids").alias("src"), F.col("ids")[0].alias("dst"), "coop_id")
        .distinct()
    )


def _to_smallest_neighbour(edges: DataFrame, at: str, other: str) -> DataFrame:
    """Each edge with the smallest node among ``at`` and all its ``other`` ends."""
    smallest = edges.groupBy(at).agg(F.min(other).alias("low")).withColumn("low", F.least(at, "low"))
    return edges.join(smallest, at)


def _star_round(edges: DataFrame) -> DataFrame:
    """One large and one small star step over edges ``(high, low)``."""
    both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(
        edges.select(F.col("low").alias("u"), F.col("high").alias("v"))
    )
    large = (
        _to_smallest_neighbour(both, "u", "v")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("high"), "low")
        .distinct()
    )
    hung = _to_smallest_neighbour(large.withColumnRenamed("low", "v"), "high", "v")
    ends = F.array(F.col("high"), F.col("v"))
    return hung.select(F.explode(ends).alias("high"), "low").where(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of an edge ``(src, dst)`` between two
    different nodes; the label is the smallest node of the component.

    Self edges and repeated edges add nothing; nodes that only have self edges
    are not returned, and neither are edges with a null end.
    """
    current = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    current = cut_lineage(current.distinct())
    before = None
    while True:
        mark = current.agg(
            F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))"), F.expr("bit_xor(xxhash64(low, high))")
        ).first()
        if mark == before:
            break
        before = mark
        current = cut_lineage(_star_round(current))
    roots = current.select(F.col("low").alias("node")).distinct().withColumn("label", F.col("node"))
    return current.select(F.col("high").alias("node"), F.col("low").alias("label")).unionAll(roots)


def station_identity_groups(history: DataFrame) -> DataFrame:
    """Per non-null coop id: the smallest coop id of its group and group size."""
    edges = cut_lineage(identifier_edges(history))
    labels = connected_components(edges)
    coops = (
        edges.where(F.col("coop_id").isNotNull())
        .select("coop_id", F.concat(F.lit("c|"), "coop_id").alias("node"))
        .distinct()
        .join(labels, "node", "left")
        .select("coop_id", F.coalesce("label", "node").alias("label"))
    )
    groups = coops.groupBy("label").agg(
        F.min("coop_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    return coops.join(groups, "label").select("coop_id", "group_id", "group_size")
