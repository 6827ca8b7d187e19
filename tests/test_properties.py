"""Round trips, idempotence, restart equivalence and brute-force checks."""

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from pluvio.operators import coverage, export, graph, ingest, neighbors
from pluvio.plans import load, refresh, storage
from pluvio.session import new_run_dir
from pluvio.sources import tables
from tests import support

SMALL = "sf0.001"


def test_export_then_parse_gives_rows_back(spark):
    d = support.data_dir(SMALL)
    hourly, daily = tables.hourly_obs(spark, d), tables.daily_obs(spark, d)
    lines = export.export_fixed_width_lines(hourly, daily).select(
        F.lit("export").alias("file_name"),
        F.monotonically_increasing_id().cast("int").alias("line_no"),
        "value",
    )
    records = ingest.parse_day_records(ingest.scan_lines(lines, dedupe=False))
    assert records.count() == daily.distinct().count()
    back = ingest.hourly_readings(records).select(
        "station", "read_date", "read_hour", "amount", "flag1", "flag2"
    ).distinct()
    norm = lambda c: F.when(F.col(c) == "", " ").otherwise(F.col(c)).alias(c)
    want = hourly.select("station", "read_date", "read_hour", "amount", norm("flag1"), norm("flag2")).distinct()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_hourly_rows_equal_sum_of_groups(spark):
    d = support.data_dir(SMALL)
    records = ingest.parse_day_records(ingest.scan_lines(tables.gauge_lines(spark, d)))
    expected = records.agg(F.sum(F.col("n") - 1)).first()[0]
    assert ingest.hourly_readings(records).count() == expected


def test_load_rerun_and_input_order_change_nothing(spark):
    d = support.data_dir(SMALL)
    lines = tables.gauge_lines(spark, d)
    out = new_run_dir(spark, "test-load")
    p1 = load.load_observation_files(lines, out)
    first = sorted(load.read_daily(spark, p1["daily"]).collect())
    first_h = load.read_hourly(spark, p1["hourly"]).count()
    shuffled = lines.orderBy(F.rand(7)).repartition(5)
    p2 = load.load_observation_files(shuffled, out)
    assert sorted(load.read_daily(spark, p2["daily"]).collect()) == first
    assert load.read_hourly(spark, p2["hourly"]).count() == first_h


def test_restart_equals_uninterrupted_load(spark):
    d = support.data_dir(SMALL)
    lines = tables.gauge_lines(spark, d)
    full = new_run_dir(spark, "test-full")
    paths = load.load_observation_files(lines, full)
    state = new_run_dir(spark, "test-incremental")
    # What a stop within the very first ledger append leaves behind.
    os.makedirs(f"{state}/ledger/_temporary")
    load.IncrementalLoad(spark, lines, state).run(files_per_batch=3, stop_after=2)
    # Simulate a stop after staging a batch but before its ledger rows.
    job = load.IncrementalLoad(spark, lines, state)
    original = job.ledger_path
    job.ledger_path = new_run_dir(spark, "discarded-ledger")
    job.run_batch([r.file_name for r in job.pending_files().limit(2).collect()])
    job.ledger_path = original
    job.run(files_per_batch=3)
    daily, hourly, rejects = job.facts()
    assert sorted(daily.collect()) == sorted(load.read_daily(spark, paths["daily"]).collect())
    assert hourly.count() == load.read_hourly(spark, paths["hourly"]).count()
    assert rejects.count() == spark.read.parquet(paths["rejects"]).count()
    ledger = job.ledger_view()
    assert ledger.count() == lines.select("file_name").distinct().count()
    written = job.write_facts()
    for name in ("daily", "hourly", "rejects"):
        assert spark.read.parquet(written[name]).count() == spark.read.parquet(paths[name]).count()


HOURLY_SCHEMA = (
    "station string, state_code string, units string, read_date date, read_hour int, "
    "amount int, flag1 string, flag2 string, period string"
)


def test_scoring_a_range_again_drops_months_without_rows(spark):
    # Made-up readings: station 1 in two months, station 2 in the second only.
    rows = [
        ("000001", "00", "HI", dt.date(2007, 1, 1), 300, 10, " ", " ", "2007-01"),
        ("000001", "00", "HI", dt.date(2007, 2, 1), 300, 10, " ", " ", "2007-02"),
        ("000002", "00", "HI", dt.date(2007, 2, 1), 300, 10, " ", " ", "2007-02"),
        ("000001", "00", "HI", dt.date(2007, 3, 1), 300, 10, " ", " ", "2007-03"),
    ]
    path = new_run_dir(spark, "test-coverage")

    def stored():
        return sorted((r.station, r.period) for r in spark.read.parquet(path).collect())

    whole = spark.createDataFrame(rows, HOURLY_SCHEMA)
    refresh.compute_period_coverage(spark, whole, path, "000001", "2007-01", "000002", "2007-03")
    assert len(stored()) == 4
    fewer = spark.createDataFrame(rows[3:], HOURLY_SCHEMA)
    refresh.compute_period_coverage(spark, fewer, path, "000001", "2007-01", "000001", "2007-02")
    assert stored() == [("000001", "2007-03"), ("000002", "2007-02")]


def test_a_neighbour_that_accumulates_tells_nothing(spark):
    from pluvio.operators import imputation

    # Made-up gauges: A misses 0300-0500 while B accumulates 0200-0600 and C reports.
    day = dt.date(2007, 1, 1)
    hourly = spark.createDataFrame(
        [
            ("000001", "00", "HI", day, 300, 99999, "[", " ", "2007-01"),
            ("000001", "00", "HI", day, 500, 99999, "]", " ", "2007-01"),
            ("000002", "00", "HI", day, 200, 99999, "a", " ", "2007-01"),
            ("000002", "00", "HI", day, 600, 90, "A", " ", "2007-01"),
            ("000003", "00", "HI", day, 400, 20, " ", " ", "2007-01"),
        ],
        HOURLY_SCHEMA,
    )
    master = spark.createDataFrame(
        [("000001", 35.0, -100.0), ("000002", 35.0, -100.1), ("000003", 35.0, -100.3)],
        "station string, lat double, lon double",
    )
    daily = hourly.select("station", "period").distinct()
    out = imputation.missing_span_imputation(hourly, daily, master).collect()
    assert {r.read_hour: (round(r.est_amount, 6), r.neighbors_used) for r in out} == {300: (0, 1), 400: (20, 1), 500: (0, 1)}


def _brute_nearest(points, k):
    out = {}
    for s, (la, lo) in points.items():
        ds = []
        for t, (lb, lob) in points.items():
            if s == t:
                continue
            p1, p2 = math.radians(la), math.radians(lb)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lob - lo) / 2) ** 2
            ds.append((2 * 6371.0 * math.asin(min(1.0, math.sqrt(a))), t))
        out[s] = [t for _, t in sorted(ds)[:k]]
    return out


def test_nearest_stations_match_brute_force(spark):
    # Made-up positions: a dense cluster, a sparse ring and a few far points.
    rnd = random.Random(3)
    pts = {}
    for i in range(60):
        pts[f"{i:06d}"] = (35 + rnd.random() * 0.3, -100 + rnd.random() * 0.3)
    for i in range(60, 90):
        pts[f"{i:06d}"] = (rnd.uniform(-60, 70), rnd.uniform(-180, 180))
    pts["000900"] = (89.9, 10.0)
    pts["000901"] = (-89.9, -170.0)
    master = spark.createDataFrame(
        [(s, la, lo) for s, (la, lo) in pts.items()], "station string, lat double, lon double"
    )
    got = {}
    for r in neighbors.nearest_stations(master).collect():
        got.setdefault(r.station, []).append((r.rank, r.neighbor))
    want = _brute_nearest(pts, 5)
    assert {s: [n for _, n in sorted(v)] for s, v in got.items()} == want


def test_identity_groups_match_union_find(spark):
    # Made-up history identifiers chained through shared ids.
    rows = [
        ("A1", "N1", None), ("A2", "N1", "G1"), ("A3", None, "G1"), ("A4", None, None),
        ("A5", "N5", None), (None, "N5", "G6"), ("A6", None, "G6"), ("A4", "N9", None),
    ]
    hist = spark.createDataFrame(rows, "coop_id string, ncdcstn_id string, ghcnd_id string")
    got = {r.coop_id: (r.group_id, r.group_size) for r in graph.station_identity_groups(hist).collect()}
    assert got == {
        "A1": ("A1", 3), "A2": ("A1", 3), "A3": ("A1", 3), "A4": ("A4", 1),
        "A5": ("A5", 2), "A6": ("A5", 2),
    }


def test_a_long_chain_of_identifiers_is_one_group(spark):
    # Made-up history in which each row shares one identifier with the next.
    rows = [(f"A{i:03}", f"N{i // 2:03}", f"G{(i + 1) // 2:03}") for i in range(300)]
    hist = spark.createDataFrame(rows, "coop_id string, ncdcstn_id string, ghcnd_id string")
    got = graph.station_identity_groups(hist).collect()
    assert len(got) == 300 and {(r.group_id, r.group_size) for r in got} == {("A000", 300)}


def test_missing_flags_are_no_markers(spark):
    # Made-up hours: an unusable hour without flag1, and a closed accumulation without flag2.
    day = dt.date(2001, 4, 1)
    rows = [("010001", "HI", day, 100, 5, None, "Q"), ("010001", "HI", day, 200, 0, "a", None), ("010001", "HI", day, 400, 9, "A", None)]
    hourly = spark.createDataFrame(
        [(*r, "2001-04") for r in rows],
        "station string, units string, read_date date, read_hour int, amount int, flag1 string, flag2 string, period string",
    )
    assert [r.missing_hours for r in coverage.missing_hours(hourly).collect()] == [1]
    assert [(r.length_hours, r.charged) for r in coverage.flag_intervals(hourly).collect()] == [(3, False)]


def test_partitioned_write_reads_back_and_replaces(spark):
    d = support.data_dir(SMALL)
    out = new_run_dir(spark, "test-partitions")
    paths = load.load_observation_files(tables.gauge_lines(spark, d), out)
    before = sorted(load.partition_counts(spark, paths).collect())
    load.load_observation_files(tables.gauge_lines(spark, d), out)
    assert sorted(load.partition_counts(spark, paths).collect()) == before
    assert storage.is_complete(spark, paths["daily"])


def test_imputation_matches_hand_computation(spark):
    from pluvio.operators import imputation

    # Made-up gauges: A has a missing span 0300-0500; B and C report nearby.
    hourly = spark.createDataFrame(
        [
            ("000001", "00", "HI", dt.date(2007, 1, 1), 300, 99999, "[", " ", "2007-01"),
            ("000001", "00", "HI", dt.date(2007, 1, 1), 500, 99999, "]", " ", "2007-01"),
            ("000002", "00", "HI", dt.date(2007, 1, 1), 300, 10, " ", " ", "2007-01"),
            ("000002", "00", "HI", dt.date(2007, 1, 1), 400, 20, " ", "Q", "2007-01"),
            ("000003", "00", "HT", dt.date(2007, 1, 1), 300, 254, " ", " ", "2007-01"),
            ("000003", "00", "HT", dt.date(2007, 1, 1), 500, 127, " ", " ", "2007-01"),
        ],
        "station string, state_code string, units string, read_date date, read_hour int, "
        "amount int, flag1 string, flag2 string, period string",
    )
    daily = hourly.select("station", "period").distinct()
    master = spark.createDataFrame(
        [("000001", 35.0, -100.0), ("000002", 35.0, -100.1), ("000003", 35.0, -100.3)],
        "station string, lat double, lon double",
    )
    out = {r.read_hour: r for r in imputation.missing_span_imputation(hourly, daily, master).collect()}
    assert sorted(out) == [300, 400, 500]

    def km(lon):
        p = math.radians(35.0)
        a = math.cos(p) ** 2 * math.sin(math.radians(lon + 100.0) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(a))

    wb, wc = 1 / km(-100.1) ** 2, 1 / km(-100.3) ** 2
    # 0300: B read 10, C read 254 tenths of a millimetre = 100 hundredths of an inch.
    assert math.isclose(out[300].est_amount, (10 * wb + 100 * wc) / (wb + wc), rel_tol=1e-9)
    # 0400: B's reading is unusable, so only C counts, and C has no row (dry): 0.
    assert out[400].est_amount == 0 and out[400].neighbors_used == 1
    # 0500: B has no row (dry), C read 127 tenths = 50 hundredths.
    assert math.isclose(out[500].est_amount, (0 * wb + 50 * wc) / (wb + wc), rel_tol=1e-9)


def test_delivered_text_files_read_with_line_numbers(spark, tmp_path):
    from pluvio.sources import files

    # Made-up delivered files: a yearly file with CRLF endings and a blank
    # line, and a monthly file; a .csv file in the folder is ignored.
    good = "HPD01000100HPCPHI20070100050030300 00010  0400 00025  2500 00035  "
    (tmp_path / "2007.txt").write_bytes((good + "\r\n\r\n" + good.replace("0005", "0006") + "\r\n").encode())
    (tmp_path / "3240feb2008.dat").write_text(good.replace("200701", "200802") + "\n")
    (tmp_path / "notes.csv").write_text("not,a,line\n")
    lines = files.read_text_files(spark, str(tmp_path))
    scanned = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.value for r in ingest.scan_lines(lines).collect()}
    assert sorted(scanned) == [("2007.txt", 1), ("2007.txt", 3), ("3240feb2008.dat", 1)]
    assert all(not v.endswith("\r") for v in scanned.values())
    records = ingest.parse_day_records(ingest.scan_lines(lines, dedupe=False))
    assert sorted(r.read_date.isoformat() for r in records.collect()) == ["2007-01-05", "2007-01-06", "2008-02-05"]


def test_winners_are_picked_in_place_and_equal_those_of_unpacked_records(spark):
    # Made-up lines: two stations, each day sent twice, the second time with another total.
    line = "HPD{:06}00HPCPHI200701{:04}0030300 00010  0400 00025  2500 {:05}  "
    rows = [
        (f"{sent}.txt", day, dt.datetime(2007, 2, sent), line.format(station, day, 35 + sent) + "\r" * (sent % 2))
        for station in (10001, 20002) for day in (5, 6, 7) for sent in (1, 2)
    ]
    lines = spark.createDataFrame(rows + [("1.txt", 9, dt.datetime(2007, 2, 1), "no line")], "file_name string, line_no int, received_at timestamp_ntz, value string")
    scanned = ingest.scan_lines(lines, dedupe=False)
    want = ingest.winning_records(ingest.parse_day_records(scanned))
    found = ingest.winners_from_checked(ingest.checked_lines(scanned))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert found.select(want.columns).exceptAll(want).isEmpty()
    assert sorted((r.station, r.read_date.day, r.groups[-1].amount) for r in found.collect()) == [
        (station, day, 37) for station in ("010001", "020002") for day in (5, 6, 7)
    ]


def test_a_table_written_in_place_has_a_file_per_task_and_year(spark):
    rows = spark.range(0, 40, 1, 2).select(F.col("id").alias("station"), (2000 + F.col("id") % 2).alias("year"))
    path = f"{new_run_dir(spark, 'test-in-place')}/rows"
    for _ in range(2):
        storage.write_table(rows, path, "year", ["station"], in_place=True)
    found = spark.read.parquet(path)
    assert len(found.inputFiles()) == 4
    assert sorted((r.station, r.year) for r in found.collect()) == [(i, 2000 + i % 2) for i in range(40)]
