"""Station history, station master and checks of observations against history.

A station-history line describes one version of a station; ``coop_id`` links it
to the observation station id.  The master keeps, for every observed station,
the versions with the latest ``begin_date`` (ties kept) projected to nine
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.functions import geo, layout, text

LINE_KEY = ["file_name", "line_no"]
TYPED_FIELDS = [name for name, _, _, kind in layout.STATION_FIELDS if kind != "string"]
MASTER_COLUMNS = [
    "station", "state", "nws_st_code", "fips_country_code", "elev_ground",
    "lat", "lon", "utc_offset", "county_fips_code",
]


def station_lines_scan(lines: DataFrame) -> DataFrame:
    """Non-blank history lines, each ``(file_name, line_no)`` once."""
    return lines.where(~F.col("value").rlike(r"^\s*$")).distinct()


def _raw_fields(lines: DataFrame) -> DataFrame:
    return lines.select(
        *LINE_KEY,
        *[
            text.clean_str(F.substring("value", start, length)).alias(name)
            for name, start, length, _ in layout.STATION_FIELDS
        ],
    )


def station_history(lines: DataFrame) -> DataFrame:
    """The typed 26-column history table, with file name and line number."""
    raw = _raw_fields(station_lines_scan(lines))
    typed = {"date": text.to_date8, "double": text.to_double}
    return raw.select(
        *LINE_KEY,
        *[
            typed[kind](F.col(name)).alias(name) if kind in typed else F.col(name)
            for name, _, _, kind in layout.STATION_FIELDS
        ],
    )


def field_parse_failures(lines: DataFrame) -> DataFrame:
    """History fields whose trimmed text is present but cannot be typed."""
    raw = _raw_fields(station_lines_scan(lines))
    typed = {"date": text.to_date8, "double": text.to_double}
    kinds = {name: kind for name, _, _, kind in layout.STATION_FIELDS}
    pairs = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col(name).alias("raw_value"),
                typed[kinds[name]](F.col(name)).isNull().alias("failed"),
            )
            for name in TYPED_FIELDS
        ]
    )
    return (
        raw.select(*LINE_KEY, F.inline(pairs))
        .where(F.col("raw_value").isNotNull() & F.col("failed"))
        .select(*LINE_KEY, "field", "raw_value")
    )


def latest_station_versions(history: DataFrame) -> DataFrame:
    """History rows whose ``begin_date`` is the latest for their ``coop_id``.

    A window per ``coop_id``; history is small per station, so partitions are
    bounded by the number of versions of one station.
    """
    w = Window.partitionBy("coop_id")
    return (
        history.where(F.col("coop_id").isNotNull())
        .withColumn("_latest", F.max("begin_date").over(w))
        .where(F.col("begin_date") == F.col("_latest"))
        .drop("_latest")
    )


def observed_stations(*frames: DataFrame) -> DataFrame:
    """Distinct station ids of the given observation frames."""
    out = frames[0].select("station")
    for f in frames[1:]:
        out = out.unionByName(f.select("station"))
    return out.distinct()


def station_master(history: DataFrame, observed: DataFrame) -> DataFrame:
    """Distinct nine-column rows of the latest versions of observed stations."""
    latest = latest_station_versions(history)
    return (
        latest.join(observed.withColumnRenamed("station", "coop_id"), "coop_id", "left_semi")
        .select(F.col("coop_id").alias("station"), *MASTER_COLUMNS[1:])
        .distinct()
    )


def station_master_ties(master: DataFrame) -> DataFrame:
    """Stations with more than one master row."""
    return (
        master.groupBy("station")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def observed_days(*frames: DataFrame) -> DataFrame:
    out = frames[0].select("station", "read_date")
    for f in frames[1:]:
        out = out.unionByName(f.select("station", "read_date"))
    return out.distinct()


def observed_without_history(days: DataFrame, history: DataFrame) -> DataFrame:
    """Observed stations that no history row names, with their span."""
    ids = history.where(F.col("coop_id").isNotNull()).select(F.col("coop_id").alias("station"))
    return (
        days.join(ids, "station", "left_anti")
        .groupBy("station")
        .agg(
            F.min("read_date").alias("first_date"),
            F.max("read_date").alias("last_date"),
            F.count("read_date").alias("days"),
        )
    )


def history_never_observed(history: DataFrame, observed: DataFrame) -> DataFrame:
    """History coop ids that no observation uses."""
    return (
        history.where(F.col("coop_id").isNotNull())
        .groupBy("coop_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.max("begin_date").alias("latest_begin"))
        .join(observed.withColumnRenamed("station", "coop_id"), "coop_id", "left_anti")
    )


def _in_effect(h: DataFrame, day_col: str):
    return (F.col("begin_date") <= F.col(day_col)) & (
        F.col("end_date").isNull() | (F.col("end_date") >= F.col(day_col))
    )


def observations_outside_history(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Observed station-days covered by no history version of their station.

    Only stations named by some history row are checked.  The anti join is an
    equi-join on the station with a date-range condition.
    """
    h = history.where(F.col("coop_id").isNotNull()).select(
        F.col("coop_id").alias("h_station"), "begin_date", "end_date"
    )
    named = h.select(F.col("h_station").alias("station")).distinct()
    days = daily.select("station", "read_date").distinct().join(named, "station", "left_semi")
    cover = (F.col("station") == F.col("h_station")) & _in_effect(h, "read_date")
    return days.join(h, cover, "left_anti")


def station_version_asof(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct daily row with the history version in effect on its date.

    Among versions in effect the latest ``begin_date`` wins; ties give one row
    each; days without a version keep one row with NULL version columns.
    """
    h = history.where(F.col("coop_id").isNotNull() & F.col("begin_date").isNotNull()).select(
        F.col("coop_id").alias("h_station"),
        F.col("begin_date").alias("version_begin"),
        "end_date", "lat", "lon", "elev_ground",
    )
    d = daily.distinct()
    cond = (
        (F.col("station") == F.col("h_station"))
        & (F.col("version_begin") <= F.col("read_date"))
        & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("read_date")))
    )
    j = d.join(h, cond, "left")
    latest = F.max("version_begin").over(Window.partitionBy(*d.columns))
    return (
        j.withColumn("_latest", latest)
        .where(F.col("_latest").isNull() | (F.col("version_begin") == F.col("_latest")))
        .select(
            "station", "read_date", "amount", "flag1", "version_begin",
            "lat", "lon", "elev_ground",
        )
    )


def station_relocations(history: DataFrame) -> DataFrame:
    """Version changes that move a station, with the great-circle distance."""
    v = (
        history.where(
            F.col("coop_id").isNotNull() & F.col("begin_date").isNotNull()
            & F.col("lat").isNotNull() & F.col("lon").isNotNull()
        )
        .select("coop_id", "begin_date", "lat", "lon")
        .distinct()
    )
    w = (
        Window.partitionBy("coop_id")
        .orderBy(F.unix_date("begin_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    cur = v.withColumn("prev_begin", F.max("begin_date").over(w)).where(
        F.col("prev_begin").isNotNull()
    )
    prev = v.select(
        F.col("coop_id").alias("p_coop"),
        F.col("begin_date").alias("p_begin"),
        F.col("lat").alias("prev_lat"),
        F.col("lon").alias("prev_lon"),
    )
    j = cur.join(
        prev,
        (F.col("coop_id") == F.col("p_coop")) & (F.col("prev_begin") == F.col("p_begin")),
    )
    return j.where(
        (F.col("lat") != F.col("prev_lat")) | (F.col("lon") != F.col("prev_lon"))
    ).select(
        "coop_id", "begin_date", "prev_lat", "prev_lon", "lat", "lon",
        geo.haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")).alias(
            "distance_km"
        ),
    )
