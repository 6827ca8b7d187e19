"""Read delivered observation and station-history files as text lines.

Observation archives arrive as yearly ``YYYY.txt`` and monthly ``3240monYYYY.dat``
files.  Reading them yields the same ``(file_name, line_no, received_at, value)``
shape as the ``gauge_lines`` table, so every downstream step works on either.

A large file is read in parts by many tasks.  Each task numbers the lines of its
part; the lines of the parts before it, added up from one narrow row per part,
then shift them to their place in the file.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.session import stage_table


def _relative_name(path: str):
    """The name of the file that a line comes from, relative to ``path``."""
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = urlparse(path).path.rstrip("/") + "/"
    return F.substring_index(decoded, folder, -1)


def read_text_files(
    spark: SparkSession, path: str, glob: str = "*.{dat,txt}", landings: DataFrame | None = None
) -> DataFrame:
    """Lines of every matching file below ``path``, numbered from 1 per file.

    A line ends at a line feed; a carriage return before it stays on the line and is
    removed by the line scanner.  ``file_name`` is relative to ``path``.  ``received_at``
    comes from ``landings`` (``file_name``, ``received_at``) if given, else it is the file's
    modification time.  How files are divided for reading never changes the result.

    The lines are staged once in the shared folder, because numbering needs the sizes of
    parts and the lines of the very same parts.
    """
    lines = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    placed = lines.select(
        _relative_name(path).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    staged = stage_table(placed, "text-lines")
    parts = staged.groupBy("file_name", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("file_name", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    if landings is not None:
        staged = staged.drop("received_at")
        shifts = shifts.join(landings.select("file_name", "received_at"), "file_name", "left")
    return staged.join(shifts, ["file_name", "part"]).select(
        "file_name", (F.col("place") + F.col("shift") + 1).cast("int").alias("line_no"), "received_at", "value"
    )
