"""Deal rows out to tasks by their number.

Stored readings compress to a few bytes a row, on disk as well as in an exchange.
Spark plans by these bytes: it takes tables of millions of rows for small enough to
send whole to every executor, and it merges partitions until one task holds tens of
millions of rows.  Where the rows of a large table are compared or joined, they are
therefore counted and dealt out here.  Counting a stored table reads no column.

One task may read tens of millions of such rows.  Up to a number of parts Spark writes
each row straight to its part; beyond it, a task gathers and sorts all its rows in
memory first.  Rows are therefore never dealt into more parts than that, except to keep
all cores busy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_A_TASK = 500_000
UNSORTED_PARTS_SETTING = "spark.shuffle.sort.bypassMergeThreshold"


def tasks_for(rows: DataFrame) -> int:
    """The number of tasks that get about ``ROWS_A_TASK`` of ``rows`` each, or more where
    that would take too many parts to write rows unsorted."""
    context = rows.sparkSession.sparkContext
    unsorted_parts = int(context.getConf().get(UNSORTED_PARTS_SETTING, "200"))
    return max(context.defaultParallelism, min(unsorted_parts, 1 + rows.count() // ROWS_A_TASK))


def dealt(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """``rows`` with equal ``keys`` in one task, in ``tasks`` parts (by default as many as they need)."""
    return rows.repartition(tasks or tasks_for(rows), *keys)


def never_broadcast(side: DataFrame) -> DataFrame:
    """One side of a join that may be large however few bytes it takes on disk."""
    return side.hint("merge")
