"""Writing and reading the pipeline's Parquet tables.

Fact tables are partitioned by calendar year and rewritten with dynamic
partition overwrite, so a rerun replaces exactly the partitions it produces
and never appends a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


COMMIT_MARKER = "_committed"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table write at ``path`` finished.

    Dynamic partition overwrite leaves no success file at the table root, so
    ``write_table`` adds its own marker after the data is in place; Spark's
    file listing skips names starting with an underscore.
    """
    marker = f"{path.rstrip('/')}/{COMMIT_MARKER}"
    if not path_exists(spark, marker):
        return False
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(marker)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).getLen() > 0


def _mark(df: DataFrame, path: str, state: bytes) -> None:
    """Write the marker file; it is empty while a write is under way."""
    context = df.sparkSession.sparkContext
    p = context._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{COMMIT_MARKER}")
    out = p.getFileSystem(context._jsc.hadoopConfiguration()).create(p, True)
    out.write(bytearray(state))
    out.close()


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                cluster_by: list[str] | None = None, regroup: bool = False, in_place: bool = False) -> None:
    """Write ``df`` as Parquet, replacing the partitions it produces.

    Rows are dealt by ranges of the partition column and the first column of
    ``cluster_by`` and sorted, so the number of files follows the size of the
    data and a later filter on those columns skips whole files.  An interrupted
    rewrite leaves the table marked as incomplete.  ``regroup`` gathers each
    partition value into one task; use it only for small-grain tables whose
    partition values each hold a bounded number of rows (such as one row per
    station and month), never for raw facts.  ``in_place`` spares the exchange: each task
    writes one file per partition value of its rows, which must lie in few tasks.
    """
    w = df
    if partition_by:
        _mark(df, path, b"")
        keys = [partition_by, *(cluster_by or [])]
        if not in_place:
            w = w.repartition(partition_by) if regroup else w.repartitionByRange(*keys[:2])
        w = w.sortWithinPartitions(*keys)
        (w.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).parquet(path))
    else:
        if cluster_by:
            w = df.sortWithinPartitions(*cluster_by)
        w.write.mode("overwrite").parquet(path)
    _mark(df, path, b"complete")


def empty_partition(like: DataFrame, path: str, column: str, value: str) -> None:
    """Replace one partition of the table at ``path`` by one without rows; ``like``
    has the columns of the table."""
    none = like.sparkSession.createDataFrame([], like.drop(column).schema)
    none.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def with_year(df: DataFrame, date_col: str = "read_date") -> DataFrame:
    return df.withColumn("year", F.year(date_col))


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
