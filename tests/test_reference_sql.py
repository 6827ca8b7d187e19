"""Every job with a fixed result equals its DuckDB statement on the small data
folder and on the folder of odd rows (nulls, repeats, repeated keys)."""

import pytest

from pluvio.plans import catalog, reference_sql
from tests import support

# Jobs checked on the odd folder too; the rest are covered on sf0.001.
ODD = [
    "flag_intervals", "missing_hours", "station_coverage", "marker_anomalies", "accumulation_spans",
    "top_wettest_days", "export_fixed_width_lines", "hourly_range", "key_consistency_check",
    "duplicate_hourly_keys", "daily_hourly_total_mismatch", "merge_resent_observations",
    "station_version_asof", "changed_days_audit", "table_counts_by_year", "unknown_flag_values",
]

CASES = [(name, "sf0.001") for name in sorted(reference_sql.QUERIES)] + [(n, "odd") for n in ODD]


@pytest.fixture(scope="module")
def cons():
    return {}


@pytest.mark.parametrize("name,folder", CASES)
def test_matches_reference_sql(spark, cons, name, folder):
    path = support.data_dir(folder)
    if folder not in cons:
        cons[folder] = support.duck(path)
    df = getattr(catalog, name)(spark, path)
    got = support.spark_rows(df)
    want = support.duck_rows(cons[folder], reference_sql.QUERIES[name], df.columns)
    assert got == want, support.diff(got, want)
