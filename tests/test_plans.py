"""Plan checks: no Python evaluation, few exchanges, filters reach the scan."""

import re

import pytest

from pluvio.operators import coverage, quality
from pluvio.plans import catalog, load, refresh
from pluvio.session import new_run_dir
from pluvio.sources import tables
from tests import support

READ_ONLY_JOBS = [
    "parse_day_records", "hourly_readings", "daily_totals", "rejected_observation_lines",
    "station_history", "latest_station_versions", "station_master", "flag_mismatches",
    "repair_daily_flags", "flag_intervals", "missing_hours", "marker_anomalies",
    "station_coverage", "complete_months_daily", "complete_months_hourly", "complete_years_hourly",
    "top_wettest_days", "diurnal_profile", "station_month_summary", "table_counts_by_year",
    "audit_load_counts", "export_fixed_width_lines", "station_version_asof", "approx_amount_quantiles",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, name):
    df = getattr(catalog, name)(spark, support.data_dir("sf0.001"))
    text = plan(df)
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_coverage_shuffles_marker_rows_only(spark):
    hourly = tables.hourly_obs(spark, support.data_dir("sf0.001"))
    assert len(re.findall(r"Exchange hashpartitioning", plan(coverage.flag_intervals(hourly)))) == 1
    text = plan(coverage.station_coverage(hourly))
    # The markers, and one partly aggregated row per month and task.
    assert len(re.findall(r"Exchange hashpartitioning", text)) <= 3
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_mismatch_evidence_is_one_aggregation_per_day(spark):
    d = support.data_dir("sf0.001")
    df = quality.flag_mismatches(tables.hourly_obs(spark, d), tables.daily_obs(spark, d))
    text = plan(df)
    assert "Expand" not in text
    assert len(re.findall(r"Exchange hashpartitioning", text)) <= 4


def test_range_filter_prunes_partitions_and_pushes_down(spark):
    d = support.data_dir("sf0.001")
    paths = load.load_observation_files(tables.gauge_lines(spark, d), new_run_dir(spark, "test-plan"))
    hourly = spark.read.parquet(paths["hourly"])
    df = refresh.hourly_range(hourly, "010000", "2006-01", "040000", "2006-03")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in text
    assert re.search(r"PushedFilters: \[.*station", text)
    assert df.count() > 0


def test_top_k_limits_before_the_exchange(spark):
    df = catalog.top_wettest_days(spark, support.data_dir("sf0.001"))
    assert "WindowGroupLimit" in plan(df)
