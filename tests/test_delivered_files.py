"""Delivered text files read in parts, doubled files, and loads that stop at a malformed line."""

import datetime as dt

import pytest

from pluvio.operators import ingest
from pluvio.plans import load
from pluvio.session import new_run_dir
from pluvio.sources import files

SCHEMA = "file_name string, line_no int, received_at timestamp_ntz, value string"


def line(day, amount=10, station="010001"):
    """A made-up line with one hourly reading and the daily total."""
    return f"HPD{station}00HPCPHI200701{day:04}0020300 {amount:05}  2500 {amount:05}  "


@pytest.fixture
def part_size(spark):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    yield lambda size: spark.conf.set(setting, size)
    spark.conf.set(setting, before)


def test_line_numbers_do_not_depend_on_the_parts(spark, tmp_path, part_size):
    folder = tmp_path / "a b+c"
    (folder / "x").mkdir(parents=True)
    texts = {
        "x/2007.txt": "".join(f"row {i}{' ' * (i % 70)}\r\n" if i % 9 else "\n" for i in range(3000)),
        "2008.dat": "\n".join(f"é {i}" for i in range(500)), "empty.txt": "", "notes.csv": "no line\n",
    }
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    want = {(n, i + 1, v) for n, t in texts.items() if n != "notes.csv" for i, v in enumerate(t.removesuffix("\n").split("\n")) if t}
    for size in ("128m", "10000b", "997b"):
        part_size(size)
        got = files.read_text_files(spark, str(folder))
        assert {(r.file_name, r.line_no, r.value) for r in got.collect()} == want
        assert got.count() == len(want)


def test_the_file_that_landed_last_wins(spark, tmp_path, part_size):
    part_size("200b")
    noon = lambda day: dt.datetime(2008, 1, day, 12)
    (tmp_path / "a.txt").write_text("\n".join([line(1), line(2), line(2, 11), "junk"]) + "\n")
    (tmp_path / "b.dat").write_text(line(1, 20) + "\r\n")
    (tmp_path / "c.dat").write_text(line(2, 30) + "\n")
    landings = spark.createDataFrame([("a.txt", noon(5)), ("b.dat", noon(5)), ("c.dat", noon(1))], "file_name string, received_at timestamp_ntz")
    paths = load.load_text_files(spark, str(tmp_path), new_run_dir(spark, "test-text"), landings)
    daily = {r.read_date.day: (r.amount, r.hours) for r in load.read_daily(spark, paths["daily"]).collect()}
    assert daily == {1: (20, 1), 2: (11, 1)}
    assert [tuple(r) for r in spark.read.parquet(paths["rejects"]).collect()] == [("a.txt", 4, "junk", "bad_count")]
    assert load.read_hourly(spark, paths["hourly"]).count() == 2


def test_only_lines_of_doubled_files_are_compared(spark):
    when = dt.datetime(2008, 1, 1)
    rows = [(f, i, when, f"{f} {i}") for f in ("once.txt", "twice.txt") for i in range(1, 40_000, 7)]
    lines = spark.createDataFrame(rows + [r for r in rows if r[0] == "twice.txt"], SCHEMA)
    assert ingest._doubled_files(lines) == ["twice.txt"]
    assert sorted(tuple(r) for r in ingest.scan_lines(lines).collect()) == sorted(rows)
    once = ingest.scan_lines(lines.where("file_name = 'once.txt'"))
    assert "Exchange" not in once._jdf.queryExecution().executedPlan().toString()


def strict(spark, rows):
    out = new_run_dir(spark, "test-strict")
    try:
        log = load.strict_load(spark.createDataFrame(rows, SCHEMA), out)["log"]
    except load.LoadStopped as stopped:
        log = stopped.log_path
    stored = [r.amount for r in load.read_daily(spark, f"{out}/daily").collect()]
    return {r.file_name: tuple(r)[1:] for r in spark.read.parquet(log).collect()}, sorted(stored)


def test_a_malformed_line_stops_the_load(spark):
    at = lambda minute: dt.datetime(2008, 1, 1, 0, minute)
    rows = [
        ("d", 1, at(1), line(1)), ("d", 1, at(1), line(1)), ("d", 2, at(1), " "), ("blank", 1, at(0), ""),
        ("c", 1, at(2), line(2, 20)), ("c", 3, at(2), "junk"), ("c", 2, at(2), line(40)),
        ("b", 1, at(2), line(3, 30)), ("a", 1, at(3), "junk"),
    ]
    log, stored = strict(spark, rows)
    assert log == {
        "d": ("loaded", 1, 1, None, None), "blank": ("loaded", 0, 0, None, None), "b": ("loaded", 1, 1, None, None),
        "c": ("failed", None, None, 2, "bad_date"), "a": ("not_started", None, None, None, None),
    }
    assert stored == [10, 30]
    with pytest.raises(load.LoadStopped, match="c, line 2: bad_date"):
        load.strict_load(spark.createDataFrame(rows, SCHEMA), new_run_dir(spark, "test-strict"))


def test_a_strict_load_of_sound_files_and_one_that_fails_at_once(spark):
    when = dt.datetime(2008, 1, 1)
    log, stored = strict(spark, [("a", 1, when, line(1))])
    assert (log, stored) == ({"a": ("loaded", 1, 1, None, None)}, [10])
    log, stored = strict(spark, [("a", 1, when, "junk"), ("b", 1, when, line(1))])
    assert (log["a"][0], log["b"][0], stored) == ("failed", "not_started", [])
