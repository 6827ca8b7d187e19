"""Large tables stay dealt out among tasks, however few bytes they take on disk."""

import datetime as dt
import re

import pytest

from pluvio.functions import dealing
from pluvio.operators import quality

ROWS = [("010001", "01", "HI", dt.date(2007, 1, n), 5, " ", " ", "2007-01") for n in range(1, 21)]
DAILY = "station string, state_code string, units string, read_date date, amount int, flag1 string, flag2 string, period string"


@pytest.fixture
def daily(spark):
    return spark.createDataFrame(ROWS, DAILY)


@pytest.fixture
def hourly(spark):
    columns = DAILY.replace("read_date date,", "read_date date, read_hour int,")
    return spark.createDataFrame([(*r[:4], 300, *r[4:]) for r in ROWS], columns)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_totals_are_compared_without_a_broadcast(hourly, daily):
    assert "Broadcast" not in plan(quality.daily_hourly_total_mismatch(hourly, daily))
    assert "Broadcast" not in plan(quality.daily_without_hourly(hourly, daily))


def test_number_of_tasks_follows_the_rows(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_A_TASK", 10)
    assert dealing.tasks_for(spark.range(1000)) == 101


def test_rows_are_dealt_into_as_many_parts_as_are_written_unsorted(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_A_TASK", 10)
    assert dealing.tasks_for(spark.range(10_000)) == 200


def test_flags_are_repaired_without_a_broadcast(hourly, daily):
    mismatches = quality.flag_mismatches(hourly, daily)
    assert "Broadcast" not in plan(quality.repair_daily_flags(daily, mismatches))
    assert "Broadcast" not in plan(quality.repair_log(daily, mismatches))
