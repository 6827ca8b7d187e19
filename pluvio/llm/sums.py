"""Running totals that no single task computes alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, part: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    Rows are ordered by ``part`` and then by ``order``, nulls first.  Each part
    of a group is summed on its own and then shifted by the totals of the parts
    before it, so a group of any size is spread over as many tasks as it has parts.
    """
    rows = rows.withColumn("_part", part)
    totals = rows.groupBy(group, "_part").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_shift")
    )
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    matches = F.col(group).eqNullSafe(F.col("_group")) & F.col("_part").eqNullSafe(F.col("_of"))
    return summed.join(shifts, matches).withColumn(name, F.col("_within") + F.col("_shift")).drop(
        "_part", "_within", "_group", "_of", "_shift"
    )
