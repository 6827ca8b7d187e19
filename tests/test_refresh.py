"""A refresh notices new files and redoes only what they affect."""

from pyspark.sql import functions as F

from pluvio.plans import refresh
from pluvio.session import new_run_dir
from pluvio.sources import tables
from tests import support


def contents(spark, folder):
    return {name: support.spark_rows(spark.read.parquet(f"{folder}/{name}")) for name in refresh.REFRESH_TABLES}


def totals_of(spark, folder):
    rows = {basis: spark.read.parquet(f"{folder}/station_period_{basis[0]}").collect() for basis in ("daily", "hourly")}
    return {(basis, r.station, r.period): (r.amount, r.units_flag) for basis, of in rows.items() for r in of}


def test_new_files_bring_every_table_up_to_date(spark):
    d = support.data_dir("sf0.001")
    lines, *stored = (read(spark, d) for read in (tables.gauge_lines, tables.station_lines, tables.hourly_obs, tables.daily_obs))
    first = lines.where(F.col("received_at") < "2012-01-01")
    assert 0 < first.count() < lines.count()
    grown, fresh = new_run_dir(spark, "test-grown"), new_run_dir(spark, "test-fresh")
    refresh.run_full_refresh(spark, first, *stored, grown)
    assert refresh.run_full_refresh(spark, first, *stored, grown, stop_after=0) is not None  # nothing to do
    assert refresh.run_full_refresh(spark, lines, *stored, grown, stop_after=0) is None  # new files
    before = totals_of(spark, grown)
    revised = refresh.refresh_new_deliveries(spark, lines, *stored, grown).collect()
    after = totals_of(spark, grown)
    keys = {k for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    assert keys and len(revised) == len(keys)
    for r in revised:
        key = (r.basis, r.station, r.period)
        assert (r.old_amount, r.old_units_flag) == before.get(key, (None, None))
        assert (r.new_amount, r.new_units_flag) == after.get(key, (None, None))
    assert refresh.refresh_new_deliveries(spark, lines, *stored, grown).count() == 0
    refresh.run_full_refresh(spark, lines, *stored, fresh)
    got, want = contents(spark, grown), contents(spark, fresh)
    for name in refresh.REFRESH_TABLES:
        assert got[name] == want[name], name


def test_new_station_lines_only_redo_the_stations(spark):
    d = support.data_dir("sf0.001")
    lines, station_lines, *stored = (
        read(spark, d) for read in (tables.gauge_lines, tables.station_lines, tables.hourly_obs, tables.daily_obs)
    )
    folder = new_run_dir(spark, "test-stations")
    refresh.run_full_refresh(spark, lines, station_lines.where("line_no % 2 = 0"), *stored, folder)
    assert refresh.run_full_refresh(spark, lines, station_lines, *stored, folder, stop_after=1) is not None
