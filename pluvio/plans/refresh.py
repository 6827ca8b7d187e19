"""Writing jobs after the load: repair, coverage, totals, dimensions, refresh.

``run_full_refresh`` chains every step in dependency order on the merged facts.
Each step writes one table into the state folder and is skipped when that
table has already committed, so a refresh stopped at any point and started
again over the same folder finishes with the same tables and counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import (
    audit, coverage, dimensions, ingest, quality, stations, totals,
)
from pluvio.plans import load, storage
from pluvio.session import cut_lineage, stage_table


def hourly_range(
    hourly: DataFrame, start_station: str, start_period: str,
    end_station: str | None = None, end_period: str | None = None,
) -> DataFrame:
    """Inclusive station and period ranges; each end defaults to its start.

    The filter reaches the Parquet scan; for year-partitioned tables the year
    bounds of the period range are added so whole partitions are pruned.
    """
    end_station = start_station if end_station is None else end_station
    end_period = start_period if end_period is None else end_period
    cond = F.col("station").between(start_station, end_station) & F.col("period").between(
        start_period, end_period
    )
    if "year" in hourly.columns:
        cond = cond & F.col("year").between(int(start_period[:4]), int(end_period[:4]))
    return hourly.where(cond)


def compute_period_coverage(
    spark: SparkSession, hourly: DataFrame, table_path: str,
    start_station: str, start_period: str,
    end_station: str | None = None, end_period: str | None = None,
) -> DataFrame:
    """Score a station and period range and store it in the coverage table.

    The table is partitioned by period.  Rows of the range replace earlier
    rows of the same range: the affected period partitions are rebuilt from
    the kept rows outside the station range plus the new rows, materialised
    in the checkpoint folder first so the table is never read while it is
    being rewritten.  A stored month of the range that has no rows any more is
    replaced by an empty one.  Returns the new rows.
    """
    end_station = start_station if end_station is None else end_station
    end_period = start_period if end_period is None else end_period
    rows = hourly_range(hourly, start_station, start_period, end_station, end_period)
    new = cut_lineage(coverage.station_coverage(rows))
    merged, emptied = new, []
    if storage.is_complete(spark, table_path):
        stored = spark.read.schema(new.schema).parquet(table_path).where(
            F.col("period").between(start_period, end_period)
        )
        old = stored.where(~F.col("station").between(start_station, end_station))
        merged = cut_lineage(new.unionByName(old))
        # One row per calendar month at most.
        gone = stored.select("period").distinct().join(merged, "period", "left_anti")
        emptied = [r.period for r in gone.collect()]
    storage.write_table(merged, table_path, "period", ["station"], regroup=True)
    for period in emptied:
        storage.empty_partition(new, table_path, "period", period)
    return new


def repair_daily_error_flags(
    hourly: DataFrame, daily: DataFrame, out_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    """Write the mismatch table and the repaired daily table; return the log.

    All reasons are computed and written before the repair reads them.
    """
    spark = daily.sparkSession
    paths = {"error_days_miss": f"{out_dir}/error_days_miss", "daily_repaired": f"{out_dir}/daily_repaired"}
    storage.write_table(quality.flag_mismatches(hourly, daily), paths["error_days_miss"])
    mism = spark.read.parquet(paths["error_days_miss"])
    storage.write_table(
        storage.with_year(quality.repair_daily_flags(daily, mism)), paths["daily_repaired"],
        "year", ["station", "read_date"],
    )
    return quality.repair_log(daily, mism), paths


def total_complete_periods(
    hourly: DataFrame, repaired_daily: DataFrame, out_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    """Write daily-basis and hourly-basis monthly totals; return both with a basis."""
    spark = hourly.sparkSession
    paths = {"station_period_d": f"{out_dir}/station_period_d", "station_period_h": f"{out_dir}/station_period_h"}
    storage.write_table(totals.complete_months_daily(repaired_daily), paths["station_period_d"],
                        cluster_by=["station", "period"])
    storage.write_table(totals.complete_months_hourly(hourly), paths["station_period_h"],
                        cluster_by=["station", "period"])
    d = spark.read.parquet(paths["station_period_d"])
    h = spark.read.parquet(paths["station_period_h"])
    return totals.total_complete_periods(d, h), paths


def fact_span(*frames: DataFrame) -> DataFrame:
    """One row with the earliest (``lo``) and latest (``hi``) read_date."""
    days = frames[0].select("read_date")
    for f in frames[1:]:
        days = days.unionByName(f.select("read_date"))
    return days.agg(F.min("read_date").alias("lo"), F.max("read_date").alias("hi"))


def load_calendar_and_states(
    spark: SparkSession, span: DataFrame, out_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    paths = {"date": f"{out_dir}/date", "state": f"{out_dir}/state"}
    storage.write_table(dimensions.date_dimension_over(span), paths["date"], cluster_by=["id"])
    storage.write_table(dimensions.state_dimension(spark), paths["state"])
    return spark.read.parquet(paths["date"]), paths


def load_station_master(
    spark: SparkSession, station_lines: DataFrame, observed: DataFrame, out_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    paths = {"station_hist": f"{out_dir}/station_hist", "station": f"{out_dir}/station"}
    storage.write_table(stations.station_history(station_lines), paths["station_hist"])
    hist = spark.read.parquet(paths["station_hist"])
    storage.write_table(stations.station_master(hist, observed), paths["station"])
    return spark.read.parquet(paths["station"]), paths


_TOTALS_SCHEMA = "station string, period string, amount long, units_flag int"
REFRESH_TABLES = (
    "hourly", "daily", "rejects", "station_hist", "station", "date", "state",
    "error_days_miss", "station_period_coverage", "station_period_d", "station_period_h",
)


def input_stamp(rows: DataFrame, *columns: str) -> str:
    """A short text that changes when rows of ``columns`` (all by default) come, go or change.

    It does not depend on the order of rows, and only one partial result per task is shuffled.
    """
    key = F.xxhash64(*(columns or rows.columns))
    found = rows.agg(F.count(F.lit(1)), F.bit_xor(key), F.sum(F.pmod(key, F.lit(1 << 31)))).first()
    return "/".join(map(str, found))


def run_full_refresh(
    spark: SparkSession,
    lines: DataFrame,
    station_lines: DataFrame,
    hourly_obs: DataFrame,
    daily_obs: DataFrame,
    state_dir: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Run facts, audit, stations, calendar, repair, coverage and totals.

    Every step keeps a stamp of the input it was made from.  A step is skipped when
    its tables are complete and its input has not changed, so a second call over the
    same folder resumes a stopped run, new files are noticed, and a call without news
    writes nothing.  Delivered lines are told apart by file, number and arrival.  ``stop_after``
    ends the run after that many steps have run (to exercise a restart).
    Returns one row per written table with its row count.
    """
    d = state_dir.rstrip("/")
    p = {name: f"{d}/{name}" for name in REFRESH_TABLES + ("audit", "daily_repaired")}
    ran = 0
    delivered = input_stamp(lines, *ingest.LINE_KEY, "received_at")
    facts_input = " ".join((delivered, input_stamp(hourly_obs), input_stamp(daily_obs)))
    stations_input = f"{facts_input} {input_stamp(station_lines)}"

    def is_current(names: tuple[str, ...], stamp: str) -> bool:
        path = f"{d}/inputs/{names[0]}"
        if not all(storage.is_complete(spark, p[n]) for n in names) or not storage.path_exists(spark, path):
            return False
        kept = spark.read.schema("stamp string").parquet(path).first()
        return kept is not None and kept.stamp == stamp

    def step(names: tuple[str, ...], fn: Callable[[], None]) -> bool:
        nonlocal ran
        stamp = stations_input if "station" in names else facts_input
        if is_current(names, stamp):
            return True
        if stop_after is not None and ran >= stop_after:
            return False
        fn()
        spark.range(1).select(F.lit(stamp).alias("stamp")).write.mode("overwrite").parquet(f"{d}/inputs/{names[0]}")
        ran += 1
        return True

    # Lines are checked once for the facts, the quarantine and the audit; the
    # result is kept in memory, spilling to disk, while those steps run.
    checked = ingest.checked_lines(ingest.scan_lines(lines, dedupe=False)).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def facts():
        winners = ingest.winning_lines(checked).persist(StorageLevel.MEMORY_AND_DISK)
        md, mh = load.merge_resent(winners, hourly_obs, daily_obs)
        storage.write_table(storage.with_year(md), p["daily"], "year", ["station", "read_date"], in_place=True)
        storage.write_table(storage.with_year(mh), p["hourly"], "year", ["station", "read_date", "read_hour"], in_place=True)
        winners.unpersist()

    def rejects():
        storage.write_table(ingest.rejects_from_checked(checked), p["rejects"])

    if not (step(("daily", "hourly"), facts) and step(("rejects",), rejects)):
        checked.unpersist()
        return None
    daily = spark.read.parquet(p["daily"]).select(*ingest.DAILY_COLUMNS)
    hourly = spark.read.parquet(p["hourly"]).select(*ingest.HOURLY_COLUMNS)

    def audit_step():
        storage.write_table(audit.audit_from_checked(checked, daily, hourly), p["audit"])

    def station_step():
        load_station_master(spark, station_lines, stations.observed_stations(daily), d)

    def calendar_step():
        load_calendar_and_states(spark, fact_span(daily), d)

    def repair_step():
        repair_daily_error_flags(hourly, daily, d)

    def coverage_step():
        storage.write_table(
            coverage.station_coverage(hourly), p["station_period_coverage"], "period", ["station"],
            regroup=True,
        )

    def totals_step():
        repaired = spark.read.parquet(p["daily_repaired"]).select(*ingest.DAILY_COLUMNS)
        total_complete_periods(hourly, repaired, d)

    steps = [
        (("audit",), audit_step),
        (("station_hist", "station"), station_step),
        (("date", "state"), calendar_step),
        (("error_days_miss", "daily_repaired"), repair_step),
        (("station_period_coverage",), coverage_step),
        (("station_period_d", "station_period_h"), totals_step),
    ]
    for names, fn in steps:
        if not step(names, fn):
            checked.unpersist()
            return None
    checked.unpersist()
    counts = [
        spark.read.parquet(p[name]).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in REFRESH_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_new_deliveries(
    spark: SparkSession, lines: DataFrame, station_lines: DataFrame, hourly_obs: DataFrame, daily_obs: DataFrame, state_dir: str
) -> DataFrame:
    """Refresh the tables in ``state_dir`` and return the monthly totals that this revised.

    One row per basis, station and period that is new, gone or different, with the old and
    the new amount and units flag.  Without new input nothing is written and no row returned.
    """
    paths = [f"{state_dir.rstrip('/')}/station_period_{basis}" for basis in "dh"]

    def stored() -> DataFrame:
        return totals.total_complete_periods(*[spark.read.schema(_TOTALS_SCHEMA).parquet(path) for path in paths])

    if all(storage.is_complete(spark, path) for path in paths):
        before = stage_table(stored(), "revisions")  # the refresh replaces the tables
    else:
        before = spark.createDataFrame([], f"basis string, {_TOTALS_SCHEMA}")
    run_full_refresh(spark, lines, station_lines, hourly_obs, daily_obs, state_dir)
    old, new = before.alias("old"), stored().alias("new")
    key, values = ("basis", "station", "period"), ("amount", "units_flag")
    same = F.lit(True)
    for column in key:
        same &= F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
    changed = F.col("old.basis").isNull() | F.col("new.basis").isNull()
    for column in values:
        changed |= ~F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
    return old.join(new, same, "full").where(changed).select(
        *[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in key],
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in values],
    )
