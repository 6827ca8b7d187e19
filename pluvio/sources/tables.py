"""Read the stored input tables of a data folder.

A data folder holds one Parquet table per name: ``gauge_lines`` (raw observation
lines with file name, line number and arrival time), ``station_lines`` (raw
station-history lines), and ``hourly_obs`` / ``daily_obs`` (facts written by
earlier loads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GAUGE_LINES = "gauge_lines"
STATION_LINES = "station_lines"
HOURLY_OBS = "hourly_obs"
DAILY_OBS = "daily_obs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def gauge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GAUGE_LINES)


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATION_LINES)


def hourly_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOURLY_OBS)


def daily_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DAILY_OBS)
