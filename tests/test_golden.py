"""Hand-worked cases: one observation line per situation of the flag rules.

The lines are made up for the test; every expected value below was derived by
hand from the rules in the package documentation.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pluvio.operators import coverage, ingest, quality

# The final "|" only protects trailing blanks and is removed.
GOLDEN_LINES = """
HPD01000100HPCPHI20070100010020100 00000g 2500 00000  |
HPD01000100HPCPHI20070100050030300 00010  0400 00025  2500 00035  |
HPD01000200HPCPHI20070100020030200 99999a 0500 00040A 2500 00040  |
HPD01000300HPCPHI20070100030022200 99999[ 2500 00000  |
HPD01000300HPCPHI20070100040020300 99999] 2500 00000I |
HPD01000400HPCPHI20070100060022300 99999a 2500 00000  |
HPD01000400HPCPHI20070100070030200 00030A 2200 99999a 2500 00030  |
HPD01000400HPCPHI20070100080020100 00010A 2500 00010  |
HPD01000500HPCPHI20070100090030100 99999a 0400 00020AQ2500 00000  |
HPD01000600HPCPHI20070100100030100 00005 Q0200 00005 q2500 00000P |
HPD01000700HPCPHT20080200010020100 99999[ 2500 00000I |
HPD01000700HPCPHT20080200290022400 99999] 2500 00000I |
HPD01000800HPCPHI20070100010020100 00010  2500 00010  |
HPD01000800HPCPHT20070100020020100 00020  2500 00020  |
HPD01000900HPCPHI20070100110050100 99999{ 0200 99999[ 0300 00005 Q0500 99999} 2500 00000I |
HPD01001000HPCPHI20070100310022000 99999[ 2500 00000I |
HPD01001100HPCPHI20070100120020600 00015AQ2500 00015  |
HPD01001200HPCPHI20070100130020600 99999] 2500 00000I |
HPD01001300HPCPHI20070100010020100 99999, 2500 00000  |
HPD01001400HPCPHI20070100140030100 99999[ 0400 00010A 2500 00010I |
HPD01001500HPCPHI20070100010012500 00000  |
"""

MISSING = {
    "010001": (0, "F"), "010002": (0, "F"), "010003": (6, "P"), "010004": (0, "F"),
    "010005": (4, "P"), "010006": (2, "P"), "010007": (696, "M"), "010008": (0, "F"),
    "010009": (6, "P"), "010010": (0, "F"), "010011": (0, "F"), "010012": (0, "F"),
    "010013": (0, "F"), "010014": (0, "F"),
}
MISMATCHES = {
    ("010003", "2007-01-03", "F"), ("010004", "2007-01-06", "O"), ("010004", "2007-01-07", "E"),
    ("010004", "2007-01-08", "O"), ("010005", "2007-01-09", "F"), ("010011", "2007-01-12", "F"),
    ("010011", "2007-01-12", "O"),
}
DAILY_TOTALS = {"010001": 35, "010002": 40, "010008": 30, "010013": 0, "010015": 0}
HOURLY_TOTALS = {"010001": 35, "010008": 30}
ANOMALIES = {
    ("010009", "duplicate_start"), ("010010", "unclosed"), ("010011", "missing_start"),
    ("010012", "orphan_close"),
}


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        ("golden.txt", i + 1, line[:-1])
        for i, line in enumerate(l for l in GOLDEN_LINES.splitlines() if l)
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, value string").withColumn(
        "received_at", F.lit("2008-03-01 00:00:00").cast("timestamp_ntz")
    )
    records = ingest.parse_day_records(ingest.scan_lines(lines))
    daily, hourly = ingest.fact_tables(ingest.winning_records(records))
    return daily.drop("hours").cache(), hourly.cache()


def test_counts(facts):
    daily, hourly = facts
    by_year = lambda df: {r[0]: r[1] for r in df.groupBy(F.year("read_date")).count().collect()}
    assert by_year(daily) == {2007: 19, 2008: 2}
    assert by_year(hourly) == {2007: 27, 2008: 2}


def test_coverage(facts):
    _, hourly = facts
    cov = {r.station: r for r in coverage.station_coverage(hourly).collect()}
    assert {s: (r.missing_hours, r.cov_flag) for s, r in cov.items()} == MISSING
    assert cov["010007"].hours == 696 and cov["010007"].period == "2008-02"
    assert all(r.hours == 744 for s, r in cov.items() if s != "010007")
    assert {s for s, r in cov.items() if r.units_flag == 2} == {"010007"}


def test_mismatches(facts):
    daily, hourly = facts
    got = {(r.station, r.read_date.isoformat(), r.reason)
           for r in quality.flag_mismatches(hourly, daily).collect()}
    assert got == MISMATCHES


def test_repair_is_idempotent(facts):
    daily, hourly = facts
    once = quality.repair_daily_flags(daily, quality.flag_mismatches(hourly, daily))
    twice = quality.repair_daily_flags(once, quality.flag_mismatches(hourly, once))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == daily.count()


def test_anomalies(facts):
    _, hourly = facts
    got = {(r.station, r.kind) for r in coverage.marker_anomalies(hourly).collect()}
    assert got == ANOMALIES


def test_spans(facts):
    _, hourly = facts
    spans = {r.station: r for r in coverage.accumulation_spans(hourly).collect()}
    assert spans["010002"].length_hours == 4 and spans["010002"].amount == 40
    assert not spans["010002"].crosses_day
    assert spans["010005"].length_hours == 4 and spans["010005"].crosses_day is False
    assert spans["010004"].crosses_day


def test_rejects_first_reason(spark):
    # Deliberately corrupted lines, made up for the test from one good line.
    good = "HPD01000100HPCPHI20070100050030300 00010  0400 00025  2500 00035  "
    rows = [
        ("f.txt", 1, good),
        ("f.txt", 2, good[:27] + "0x3" + good[30:]),            # letter in the count
        ("f.txt", 3, good[:25] + "31" + good[27:]),             # 31 January
        ("f.txt", 4, good[:50]),                                 # truncated groups
        ("f.txt", 5, good[:36] + "O" + good[37:]),               # letter in an amount
        ("f.txt", 6, "   \r"),                                   # blank line
        ("f.txt", 7, "HPD01000100HPCPHI20070400310020100 00000  2500 00000  "),  # 31 April
        ("f.txt", 8, good + "\r"),                               # carriage return
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, value string")
    got = {r.line_no: r.reason for r in ingest.rejected_lines(ingest.scan_lines(lines)).collect()}
    assert got == {2: "bad_count", 4: "short_line", 5: "bad_number", 7: "bad_date"}
    valid = ingest.parse_day_records(ingest.scan_lines(lines))
    assert sorted(r.line_no for r in valid.collect()) == [1, 3, 8]


def test_right_trimmed_line_reads_blank_flags(spark):
    rows = [("f.txt", 1, "HPD01000100HPCPHI20070100050020300 00010  2500 00010")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, value string")
    rec = ingest.parse_day_records(ingest.scan_lines(lines)).first()
    assert [(g.read_hour, g.amount, g.flag1, g.flag2) for g in rec.groups] == [
        (300, 10, " ", " "), (2500, 10, " ", " ")
    ]


def test_a_marker_without_an_hour_comes_last_in_its_month(spark):
    day = lambda n: dt.date(2000, 1, n)
    rows = [("010001", "HI", day(1), 100, 99999, "[", " "), ("010001", "HI", day(1), None, 99999, "]", " "), ("010001", "HI", day(8), 400, 99999, "]", " ")]
    hourly = spark.createDataFrame(
        [(*r, "2000-01") for r in rows],
        "station string, units string, read_date date, read_hour int, amount int, flag1 string, flag2 string, period string",
    )
    spans = {r.segment: (r.open_date, r.close_date, r.length_hours, r.charged) for r in coverage.flag_intervals(hourly).collect()}
    assert spans == {0: (day(1), day(8), 172, True), 1: (None, day(1), None, False)}
    assert coverage.missing_hours(hourly).first().missing_hours == 172
