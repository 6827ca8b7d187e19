"""Stored tables follow the stream batch by batch."""

import datetime as dt

from pyspark.sql import functions as F

from pluvio.operators import ingest
from pluvio.session import new_run_dir
from pluvio.streaming import upserts

HOURLY = "station string, state_code string, units string, read_date date, read_hour int, amount int, flag1 string, flag2 string, period string"
DAILY = "station string, state_code string, units string, read_date date, amount int, flag1 string, flag2 string, period string"


def _lines(spark, rows):
    """Records of made-up lines (file, month, day, amount, arrival day); amount None sends only the daily total."""
    values = []
    for file_name, month, day, amount, arrived in rows:
        groups = [] if amount is None else [f"0300 {amount:05}  "]
        groups.append(f"2500 {amount or 0:05}  ")
        value = f"HPD01000100HPCPHI2007{month:02}00{day:02}{len(groups):03}" + "".join(groups)
        values.append((file_name, 1, dt.datetime(2008, 1, arrived), value))
    lines = spark.createDataFrame(values, "file_name string, line_no int, received_at timestamp_ntz, value string")
    return ingest.parse_day_records(ingest.scan_lines(lines))


def test_each_batch_changes_the_stored_tables(spark):
    # Made-up days of one gauge: two loaded earlier (one of them twice) and one without a date.
    days = [dt.date(2007, 1, 1), dt.date(2007, 2, 1), dt.date(2007, 2, 1), None]
    hourly = spark.createDataFrame([("010001", "01", "HI", d, 300, 5, " ", " ", "2007-01") for d in days], HOURLY)
    daily = spark.createDataFrame([("010001", "01", "HI", d, 5, " ", " ", "2007-01") for d in days], DAILY)
    stored = upserts.StoredTables(spark, new_run_dir(spark, "test-upserts"))
    stored.initialise(hourly, daily)
    stored.initialise(hourly, daily)

    def now(table):
        return sorted((str(r.read_date), r.amount) for r in table.collect())

    first = [("2007-01-01", 5), ("2007-02-01", 5), ("None", 5)]
    assert now(stored.daily()) == now(stored.hourly()) == first

    batch = _lines(spark, [("b", 1, 1, 20, 5), ("b2", 3, 1, 7, 5)])
    stored(batch, 0)
    second = [("2007-01-01", 20), ("2007-02-01", 5), ("2007-03-01", 7), ("None", 5)]
    assert now(stored.daily()) == now(stored.hourly()) == second
    # Only the months of the batch were written, and a repeated batch changes nothing.
    stored(batch, 0)
    assert sorted(r.part for r in stored.versions().where("batch_id = 0").collect()) == ["2007-01", "2007-03"]
    # A line that landed earlier comes too late; a later one without hours empties its month.
    stored(_lines(spark, [("a", 1, 1, 99, 4), ("c", 3, 1, None, 6)]), 1)
    assert now(stored.daily()) == [("2007-01-01", 20), ("2007-02-01", 5), ("2007-03-01", 0), ("None", 5)]
    assert now(stored.hourly()) == [("2007-01-01", 20), ("2007-02-01", 5), ("None", 5)]
    assert {r.source for r in stored.daily().where(F.year("read_date").isNull()).collect()} == {"loaded"}
