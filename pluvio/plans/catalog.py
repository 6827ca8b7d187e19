"""Named jobs over a data folder.

Every function takes a Spark session and the folder holding the input tables
(``gauge_lines``, ``station_lines``, ``hourly_obs``, ``daily_obs``) and returns
a DataFrame.  Jobs that write tables write them into a fresh folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import (
    approx, audit, comparison, coverage, dimensions, export, extremes, graph, grid, imputation, ingest, neighbors,
    quality, stations, storms, totals,
)
from pluvio.plans import load, refresh, storage
from pluvio.session import new_run_dir
from pluvio.sources import tables

PARSED_COLUMNS = ["file_name", "line_no", "station", "state_code", "units", "read_date", "n", "groups"]


# ------------------------------------------------------------------ inputs


def _hourly(spark, d):
    return tables.hourly_obs(spark, d)


def _daily(spark, d):
    return tables.daily_obs(spark, d)


def _scanned(spark, d, dedupe=True):
    return ingest.scan_lines(tables.gauge_lines(spark, d), dedupe=dedupe)


def _records(spark, d):
    return ingest.parse_day_records(_scanned(spark, d))


def _history(spark, d):
    return stations.station_history(tables.station_lines(spark, d))


def _observed_with_lines(spark, d):
    return stations.observed_stations(_daily(spark, d), _records(spark, d))


def _repaired_daily(spark, d):
    h, dl = _hourly(spark, d), _daily(spark, d)
    return quality.repair_daily_flags(dl, quality.flag_mismatches(h, dl))


def _winners(spark, d):
    return ingest.winning_lines(ingest.checked_lines(_scanned(spark, d, dedupe=False)))


def _written(df: DataFrame, name: str, cluster_by: list[str]) -> DataFrame:
    """Write a job's table into a fresh run folder and read it back."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    storage.write_table(df, path, cluster_by=cluster_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# -------------------------------------------------------------- ingestion


def scan_observation_files(spark: SparkSession, d: str) -> DataFrame:
    return _scanned(spark, d).select("file_name", "line_no", "value")


def parse_day_records(spark: SparkSession, d: str) -> DataFrame:
    return _records(spark, d).select(*PARSED_COLUMNS)


def hourly_readings(spark: SparkSession, d: str) -> DataFrame:
    return ingest.hourly_readings(_records(spark, d))


def daily_totals(spark: SparkSession, d: str) -> DataFrame:
    return ingest.daily_totals(_records(spark, d))


def rejected_observation_lines(spark: SparkSession, d: str) -> DataFrame:
    return ingest.rejected_lines(_scanned(spark, d))


def load_observation_files(spark: SparkSession, d: str) -> DataFrame:
    paths = load.load_observation_files(tables.gauge_lines(spark, d), new_run_dir(spark, "load"))
    return load.read_daily(spark, paths["daily"])


def write_partitioned_tables(spark: SparkSession, d: str) -> DataFrame:
    paths = load.load_observation_files(tables.gauge_lines(spark, d), new_run_dir(spark, "facts"))
    return load.partition_counts(spark, paths)


def strict_load(spark: SparkSession, d: str) -> DataFrame:
    """The log of a load that stops at the first malformed line."""
    out = new_run_dir(spark, "strict")
    try:
        log = load.strict_load(tables.gauge_lines(spark, d), out)["log"]
    except load.LoadStopped as stopped:
        log = stopped.log_path
    return spark.read.parquet(log)


def _merged_tables(spark: SparkSession, d: str) -> dict[str, str]:
    """Write the loaded tables with the delivered days merged in; return their paths."""
    winners = _winners(spark, d).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        md, mh = load.merge_resent(winners, _hourly(spark, d), _daily(spark, d))
        return load.write_merged(md, mh, new_run_dir(spark, "merge"))
    finally:
        winners.unpersist()


def merge_resent_observations(spark: SparkSession, d: str) -> DataFrame:
    paths = _merged_tables(spark, d)
    return spark.read.parquet(paths["daily"]).select(*load.MERGED_DAILY_COLUMNS)


def restart_interrupted_load(spark: SparkSession, d: str) -> DataFrame:
    """Incremental load stopped after one batch, then restarted to the end."""
    state = new_run_dir(spark, "incremental")
    lines = tables.gauge_lines(spark, d)
    load.IncrementalLoad(spark, lines, state).run(stop_after=1)
    job = load.IncrementalLoad(spark, lines, state)
    job.run()
    job.write_facts()
    return job.ledger_view()


def export_fixed_width_lines(spark: SparkSession, d: str) -> DataFrame:
    return export.export_fixed_width_lines(_hourly(spark, d), _daily(spark, d))


# --------------------------------------------------------------- stations


def station_history(spark: SparkSession, d: str) -> DataFrame:
    return _history(spark, d)


def field_parse_failures(spark: SparkSession, d: str) -> DataFrame:
    return stations.field_parse_failures(tables.station_lines(spark, d))


def latest_station_versions(spark: SparkSession, d: str) -> DataFrame:
    return stations.latest_station_versions(_history(spark, d)).select(
        "file_name", "line_no", "coop_id", "begin_date", "end_date", "lat", "lon"
    )


def station_master(spark: SparkSession, d: str) -> DataFrame:
    return stations.station_master(_history(spark, d), stations.observed_stations(_daily(spark, d)))


def station_master_ties(spark: SparkSession, d: str) -> DataFrame:
    return stations.station_master_ties(station_master(spark, d))


def load_station_master(spark: SparkSession, d: str) -> DataFrame:
    master, _ = refresh.load_station_master(
        spark, tables.station_lines(spark, d), _observed_with_lines(spark, d),
        new_run_dir(spark, "stations"),
    )
    return master


def observed_without_history(spark: SparkSession, d: str) -> DataFrame:
    days = stations.observed_days(_daily(spark, d), _records(spark, d))
    return stations.observed_without_history(days, _history(spark, d))


def history_never_observed(spark: SparkSession, d: str) -> DataFrame:
    return stations.history_never_observed(_history(spark, d), _observed_with_lines(spark, d))


def station_version_asof(spark: SparkSession, d: str) -> DataFrame:
    return stations.station_version_asof(_daily(spark, d), _history(spark, d))


def station_relocations(spark: SparkSession, d: str) -> DataFrame:
    return stations.station_relocations(_history(spark, d))


def observations_outside_history(spark: SparkSession, d: str) -> DataFrame:
    return stations.observations_outside_history(_daily(spark, d), _history(spark, d))


def station_identity_groups(spark: SparkSession, d: str) -> DataFrame:
    return graph.station_identity_groups(_history(spark, d))


def nearest_stations(spark: SparkSession, d: str) -> DataFrame:
    return neighbors.nearest_stations(station_master(spark, d))


# ------------------------------------------------------------ dimensions


def date_dimension(spark: SparkSession, d: str) -> DataFrame:
    return dimensions.date_dimension_over(refresh.fact_span(_daily(spark, d)))


def load_calendar_and_states(spark: SparkSession, d: str) -> DataFrame:
    span = refresh.fact_span(_daily(spark, d), _records(spark, d))
    out, _ = refresh.load_calendar_and_states(spark, span, new_run_dir(spark, "calendar"))
    return out


# ---------------------------------------------------------------- quality


def daily_error_days(spark: SparkSession, d: str) -> DataFrame:
    return quality.daily_error_days(_daily(spark, d))


def hourly_error_days(spark: SparkSession, d: str) -> DataFrame:
    return quality.hourly_error_days(_hourly(spark, d))


def accumulation_marker_counts(spark: SparkSession, d: str) -> DataFrame:
    return quality.accumulation_marker_counts(_hourly(spark, d))


def unflagged_error_days(spark: SparkSession, d: str) -> DataFrame:
    return quality.unflagged_error_days(_hourly(spark, d), _daily(spark, d))


def odd_accumulation_days(spark: SparkSession, d: str) -> DataFrame:
    return quality.odd_accumulation_days(_hourly(spark, d), _daily(spark, d))


def carried_accumulation_days(spark: SparkSession, d: str) -> DataFrame:
    return quality.carried_accumulation_days(_hourly(spark, d), _daily(spark, d))


def flag_mismatches(spark: SparkSession, d: str) -> DataFrame:
    found = quality.flag_mismatches(_hourly(spark, d), _daily(spark, d))
    return _written(found, "error_days_miss", ["station", "read_date"])


def repair_daily_flags(spark: SparkSession, d: str) -> DataFrame:
    return _written(_repaired_daily(spark, d), "daily_repaired", ["station", "read_date"])


def repair_daily_error_flags(spark: SparkSession, d: str) -> DataFrame:
    log, _ = refresh.repair_daily_error_flags(
        _hourly(spark, d), _daily(spark, d), new_run_dir(spark, "repair")
    )
    return log


def unknown_flag_values(spark: SparkSession, d: str) -> DataFrame:
    return quality.unknown_flag_values(_hourly(spark, d), _daily(spark, d))


def daily_hourly_total_mismatch(spark: SparkSession, d: str) -> DataFrame:
    return quality.daily_hourly_total_mismatch(_hourly(spark, d), _daily(spark, d))


def daily_without_hourly(spark: SparkSession, d: str) -> DataFrame:
    return quality.daily_without_hourly(_hourly(spark, d), _daily(spark, d))


def invalid_hour_values(spark: SparkSession, d: str) -> DataFrame:
    return quality.invalid_hour_values(_hourly(spark, d))


def key_consistency_check(spark: SparkSession, d: str) -> DataFrame:
    return quality.key_consistency_check(_hourly(spark, d), _daily(spark, d))


def months_missing_first_day(spark: SparkSession, d: str) -> DataFrame:
    return quality.months_missing_first_day(_hourly(spark, d), _daily(spark, d))


def units_changes(spark: SparkSession, d: str) -> DataFrame:
    return quality.units_changes(_hourly(spark, d), _daily(spark, d))


def duplicate_hourly_keys(spark: SparkSession, d: str) -> DataFrame:
    return quality.duplicate_keys(_hourly(spark, d), ["station", "read_date", "read_hour"])


def duplicate_daily_keys(spark: SparkSession, d: str) -> DataFrame:
    return quality.duplicate_keys(_daily(spark, d), ["station", "read_date"])


# --------------------------------------------------------------- coverage


def flag_intervals(spark: SparkSession, d: str) -> DataFrame:
    return coverage.flag_intervals(_hourly(spark, d))


def missing_hours(spark: SparkSession, d: str) -> DataFrame:
    return coverage.missing_hours(_hourly(spark, d))


def marker_anomalies(spark: SparkSession, d: str) -> DataFrame:
    return coverage.marker_anomalies(_hourly(spark, d))


def period_hours(spark: SparkSession, d: str) -> DataFrame:
    return coverage.period_hours(_hourly(spark, d))


def station_coverage(spark: SparkSession, d: str) -> DataFrame:
    return coverage.station_coverage(_hourly(spark, d))


def coverage_by_state_year(spark: SparkSession, d: str) -> DataFrame:
    return coverage.coverage_by_state_year(station_coverage(spark, d))


def accumulation_spans(spark: SparkSession, d: str) -> DataFrame:
    return coverage.accumulation_spans(_hourly(spark, d))


def _full_range(hourly: DataFrame) -> tuple[str, str, str, str]:
    r = hourly.agg(
        F.min("station").alias("s1"), F.max("station").alias("s2"),
        F.min("period").alias("p1"), F.max("period").alias("p2"),
    ).first()
    return r.s1, r.p1, r.s2, r.p2


def hourly_range(spark: SparkSession, d: str) -> DataFrame:
    """The whole table as one range, sorted."""
    h = _hourly(spark, d)
    s1, p1, s2, p2 = _full_range(h)
    return refresh.hourly_range(h, s1, p1, s2, p2).orderBy("station", "period", "read_date", "read_hour")


def compute_period_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Score the whole station and period range; returns the table's rows."""
    h = _hourly(spark, d)
    s1, p1, s2, p2 = _full_range(h)
    path = f"{new_run_dir(spark, 'coverage')}/station_period_coverage"
    refresh.compute_period_coverage(spark, h, path, s1, p1, s2, p2)
    return spark.read.parquet(path).select(
        "station", "period", "hours", "missing_hours", "coverage", "cov_flag", "units_flag"
    )


# ----------------------------------------------------------------- totals


def complete_months_daily(spark: SparkSession, d: str) -> DataFrame:
    return _written(totals.complete_months_daily(_repaired_daily(spark, d)), "station_period_d", ["station", "period"])


def complete_months_hourly(spark: SparkSession, d: str) -> DataFrame:
    return _written(totals.complete_months_hourly(_hourly(spark, d)), "station_period_h", ["station", "period"])


def complete_years_daily(spark: SparkSession, d: str) -> DataFrame:
    months = totals.complete_months_daily(_repaired_daily(spark, d))
    return _written(totals.complete_years(months), "station_year_d", ["station", "year"])


def complete_years_hourly(spark: SparkSession, d: str) -> DataFrame:
    months = totals.complete_months_hourly(_hourly(spark, d))
    return _written(totals.complete_years(months), "station_year_h", ["station", "year"])


def total_complete_periods(spark: SparkSession, d: str) -> DataFrame:
    out, _ = refresh.total_complete_periods(
        _hourly(spark, d), _repaired_daily(spark, d), new_run_dir(spark, "totals")
    )
    return out


def state_monthly_totals(spark: SparkSession, d: str) -> DataFrame:
    return totals.state_monthly_totals(totals.complete_months_hourly(_hourly(spark, d)))


def station_month_summary(spark: SparkSession, d: str) -> DataFrame:
    h, dl = _hourly(spark, d), _daily(spark, d)
    repaired = _repaired_daily(spark, d)
    return totals.station_month_summary(
        h, dl, repaired, coverage.station_coverage(h),
        totals.complete_months_daily(repaired), totals.complete_months_hourly(h),
    )


def top_wettest_days(spark: SparkSession, d: str) -> DataFrame:
    return totals.top_wettest_days(_daily(spark, d))


def diurnal_profile(spark: SparkSession, d: str) -> DataFrame:
    return totals.diurnal_profile(_hourly(spark, d))


def station_activity_spans(spark: SparkSession, d: str) -> DataFrame:
    return totals.station_activity_spans(_daily(spark, d))


# ------------------------------------------------------------------ audits


def raw_record_counts(spark: SparkSession, d: str) -> DataFrame:
    return audit.raw_record_counts(_scanned(spark, d))


def table_counts_by_year(spark: SparkSession, d: str) -> DataFrame:
    return audit.table_counts_by_year(_hourly(spark, d), _daily(spark, d))


def audit_load_counts(spark: SparkSession, d: str) -> DataFrame:
    """Load the files, then store the reconciliation next to the loaded tables."""
    out_dir = new_run_dir(spark, "audit")
    paths = load.load_observation_files(tables.gauge_lines(spark, d), out_dir)
    rec = audit.audit_load_counts(
        _scanned(spark, d), load.read_daily(spark, paths["daily"]),
        load.read_hourly(spark, paths["hourly"]),
    )
    storage.write_table(rec, f"{out_dir}/audit")
    return spark.read.parquet(f"{out_dir}/audit")


def doubled_deliveries(spark: SparkSession, d: str) -> DataFrame:
    return audit.doubled_deliveries(tables.gauge_lines(spark, d))


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return audit.late_arrivals(_records(spark, d))


def changed_days_audit(spark: SparkSession, d: str) -> DataFrame:
    return audit.changed_days_audit(_records(spark, d), _daily(spark, d))


# ------------------------------------------------------------------ approx


def approx_stations_by_period(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_stations_by_period(_hourly(spark, d))


def approx_amount_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_amount_quantiles(_hourly(spark, d))


def approx_coverage_percentiles(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_coverage_percentiles(station_coverage(spark, d))


# ----------------------------------------------------------------- refresh


def run_full_refresh(spark: SparkSession, d: str) -> DataFrame:
    return refresh.run_full_refresh(
        spark, tables.gauge_lines(spark, d), tables.station_lines(spark, d),
        _hourly(spark, d), _daily(spark, d), new_run_dir(spark, "refresh"),
    )


def missing_span_imputation(spark: SparkSession, d: str) -> DataFrame:
    return imputation.missing_span_imputation(_hourly(spark, d), _daily(spark, d), station_master(spark, d))


# -------------------------------------------------------------- comparison


def neighbor_consistency_check(spark: SparkSession, d: str) -> DataFrame:
    """Days of the gauge network that disagree with the nearest stations."""
    daily, master = (tables.read_table(spark, d, t) for t in ("network_daily", "network_stations"))
    return comparison.neighbor_consistency_check(daily, master)


def station_month_imputed_totals(spark: SparkSession, d: str) -> DataFrame:
    """Monthly totals of the gauge network with lost hours filled from neighbours."""
    hourly, master = (tables.read_table(spark, d, t) for t in ("network_hourly", "network_stations"))
    return comparison.station_month_imputed_totals(hourly, master)


def monthly_rainfall_anomalies(spark: SparkSession, d: str) -> DataFrame:
    """Complete months of stored and delivered data against the station's normals."""
    paths = _merged_tables(spark, d)
    hourly = load.read_hourly(spark, paths["hourly"])
    daily = spark.read.parquet(paths["daily"]).select(*ingest.DAILY_COLUMNS)
    repaired = quality.repair_daily_flags(daily, quality.flag_mismatches(hourly, daily))
    return comparison.monthly_rainfall_anomalies(repaired)


# -------------------------------------------------------------- rainfall


def storm_systems(spark: SparkSession, d: str) -> DataFrame:
    """Storms of the gauge network, connected in space and time."""
    return storms.storm_systems(tables.read_table(spark, d, "network_hourly"), tables.read_table(spark, d, "network_stations"))


def gridded_monthly_rainfall(spark: SparkSession, d: str) -> DataFrame:
    """A map grid of the gauge network's monthly totals."""
    return grid.gridded_monthly_rainfall(station_month_imputed_totals(spark, d), tables.read_table(spark, d, "network_stations"))


def design_rainfall_depths(spark: SparkSession, d: str) -> DataFrame:
    """Design rainfall of every station with stored and delivered data together; writes the yearly maxima."""
    hourly = load.read_hourly(spark, _merged_tables(spark, d)["hourly"])
    path = f"{new_run_dir(spark, 'extremes')}/yearly_maxima"
    storage.write_table(extremes.yearly_maxima(hourly), path, cluster_by=["station", "year", "duration_hours"])
    return extremes.design_rainfall_depths(spark.read.parquet(path))
