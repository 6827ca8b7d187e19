"""Stored hourly and daily tables that every micro-batch of lines updates.

Both tables are kept in parts, one per calendar month of the observation day.  A
batch reads the parts that its lines touch, replaces the station-days it
delivers and writes these parts anew into a folder of its own.  One append to
``versions`` then names the folder that holds each of them from now on, for both
tables at once, so readers see a batch whole or not at all.  What a batch reads
and writes follows the months it touches, not the length of the history.

A batch that the engine runs again is skipped if its versions are recorded; if
not, its earlier folder is never read.  Stored station-days remember the line
they came from, so the latest line wins in whatever order batches bring them.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import ingest
from pluvio.plans import load, storage

VERSION_SCHEMA = "batch_id long, folder string, part string"
DAILY_SCHEMA = (
    "station string, read_date date, state_code string, units string, amount int, flag1 string, flag2 string, "
    "period string, source string, received_at timestamp_ntz, file_name string, line_no int, folder string, part string"
)
HOURLY_SCHEMA = (
    "station string, state_code string, units string, read_date date, read_hour int, amount int, flag1 string, "
    "flag2 string, period string, folder string, part string"
)
BEFORE_STREAM = -1
LINE = ["received_at", "file_name", "line_no"]


def _part() -> Column:
    return F.coalesce(F.date_format("read_date", "yyyy-MM"), F.lit("undated")).alias("part")


class StoredTables:
    """Tables under ``state_dir``; an instance is a hook of ``LineIngest``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.versions_path = f"{self.root}/versions"

    def initialise(self, hourly: DataFrame, daily: DataFrame) -> None:
        """Take over tables loaded earlier, unless that has been done; exact copies count once."""
        if self._holds(BEFORE_STREAM):
            return
        loaded = daily.select(*ingest.DAILY_COLUMNS).distinct().withColumns(
            {"source": F.lit("loaded"), "received_at": F.lit(None).cast("timestamp_ntz"),
             "file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("int")}
        )
        self._write(loaded, hourly.select(*ingest.HOURLY_COLUMNS).distinct(), BEFORE_STREAM)

    def __call__(self, batch_records: DataFrame, batch_id: int) -> None:
        """Replace the station-days that a batch delivers."""
        if self._holds(batch_id):
            return
        winners = ingest.winning_records(batch_records).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r.part for r in winners.select(_part()).distinct().collect()]
            if touched:
                self._replace(winners, touched, batch_id)
        finally:
            winners.unpersist()

    def _replace(self, winners: DataFrame, touched: list[str], batch_id: int) -> None:
        stored = self._current("daily", DAILY_SCHEMA, touched)
        later = stored.where(F.col("received_at").isNotNull()).select(*load.K, F.struct(*LINE).alias("stored_line"))
        fresh = (
            winners.join(later, load.K, "left")
            .where(F.col("stored_line").isNull() | (F.struct(*LINE) >= F.col("stored_line")))
            .drop("stored_line")
        )
        new_daily, new_hourly = ingest.fact_tables(fresh)
        new_daily = new_daily.drop("hours").join(fresh.select(*load.K, *LINE), load.K).withColumn("source", F.lit("line"))
        replaced = fresh.select(*load.K)
        self._write(
            stored.join(replaced, load.K, "left_anti").unionByName(new_daily),
            self._current("hourly", HOURLY_SCHEMA, touched).join(replaced, load.K, "left_anti").unionByName(new_hourly),
            batch_id,
        )

    def _write(self, daily: DataFrame, hourly: DataFrame, batch_id: int) -> None:
        folder = uuid.uuid4().hex
        for name, rows in (("daily", daily), ("hourly", hourly)):
            storage.write_table(rows.select("*", _part()), f"{self.root}/{name}/folder={folder}", "part", load.K)
        parts = None
        for name, schema in (("daily", DAILY_SCHEMA), ("hourly", HOURLY_SCHEMA)):
            found = self._files(name, schema).where(F.col("folder") == folder).select("part")
            parts = found if parts is None else parts.unionByName(found)
        version = parts.distinct().select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(folder).alias("folder"), "part")
        # One file, so that all parts change at once.
        version.coalesce(1).write.mode("append").parquet(self.versions_path)

    def _files(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def versions(self) -> DataFrame:
        """The parts that each batch wrote, and where: ``batch_id``, ``folder``, ``part``."""
        if storage.path_exists(self.spark, self.versions_path):
            return self.spark.read.schema(VERSION_SCHEMA).parquet(self.versions_path)
        return self.spark.createDataFrame([], VERSION_SCHEMA)

    def _holds(self, batch_id: int) -> bool:
        return not self.versions().where(F.col("batch_id") == batch_id).isEmpty()

    def _current(self, name: str, schema: str, parts: list[str] | None = None) -> DataFrame:
        """Rows of the latest version of each part; one row per calendar month reaches the driver."""
        known = self.versions()
        if parts is not None:
            known = known.where(F.col("part").isin(parts))
        latest = known.groupBy("part").agg(F.max_by("folder", "batch_id").alias("folder")).collect()
        if not latest:
            return self.spark.createDataFrame([], schema).drop("folder", "part")
        places = [f"{r.folder}/{r.part}" for r in latest]
        return self._files(name, schema).where(F.concat_ws("/", "folder", "part").isin(places)).drop("folder", "part")

    def daily(self) -> DataFrame:
        """The daily table as of the last batch; ``source`` tells loaded rows from those of lines."""
        return self._current("daily", DAILY_SCHEMA).select(*load.MERGED_DAILY_COLUMNS)

    def hourly(self) -> DataFrame:
        """The hourly table as of the last batch."""
        return self._current("hourly", HOURLY_SCHEMA)
