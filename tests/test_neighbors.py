"""Nearest stations in crowded places, and estimates that use a gauge's own level."""

import datetime as dt
import random

from pluvio.operators import imputation, neighbors

POSITIONS = "station string, lat double, lon double"


def test_a_dense_cluster_is_not_compared_with_itself(spark):
    # Made-up positions: 3,000 gauges within 3 km and a few far away.
    rnd = random.Random(5)
    rows = [(f"A{i:05}", 35 + rnd.random() * 0.03, -100 + rnd.random() * 0.03) for i in range(3000)]
    rows += [(f"B{i:05}", rnd.uniform(25, 48), rnd.uniform(-120, -75)) for i in range(30)]
    points = neighbors._with_xyz(spark.createDataFrame(rows, POSITIONS))
    k = 5
    # A flat cube with at most 4 (k + 1) gauges, four of them in each of nine larger cubes.
    assert neighbors.candidate_pairs(points, k).count() < 9 * 4 * 4 * (k + 1) * len(rows)


def test_gauges_at_one_position_are_neighbours_by_name(spark):
    # Made-up positions: 50 gauges on one spot and one nearby.
    rows = [(f"A{i:05}", 35.0, -100.0) for i in range(50)] + [("B00000", 35.1, -100.0)]
    found = {}
    for r in neighbors.nearest_stations(spark.createDataFrame(rows, POSITIONS), 2).orderBy("rank").collect():
        found.setdefault(r.station, []).append(r.neighbor)
    assert len(found) == 51
    assert found["A00000"] == ["A00001", "A00002"] and found["A00001"] == ["A00000", "A00002"]
    assert found["A00049"] == found["B00000"] == ["A00000", "A00001"]


def test_fewer_stations_than_asked_for(spark):
    one = spark.createDataFrame([("A", 35.0, -100.0), ("B", None, -100.0)], POSITIONS)
    assert neighbors.nearest_stations(one).collect() == []
    two = spark.createDataFrame([("A", 35.0, -100.0), ("B", -35.0, 80.0)], POSITIONS)
    assert sorted((r.station, r.rank, r.neighbor) for r in neighbors.nearest_stations(two).collect()) == [("A", 1, "B"), ("B", 1, "A")]


def test_own_readings_set_the_level_of_an_estimate(spark):
    # Made-up gauges: for a year A reads three times as much as B, then A misses an hour in which B reads 20.
    rows = []
    for month in range(1, 13):
        day = dt.date(2006, month, 1)
        rows.append(("000001", "00", "HI", day, 100, 30, " ", " ", f"2006-{month:02}"))
        rows.append(("000002", "00", "HI", day, 100, 10, " ", " ", f"2006-{month:02}"))
    day = dt.date(2007, 1, 1)
    rows += [
        ("000001", "00", "HI", day, 300, 99999, "[", " ", "2007-01"),
        ("000001", "00", "HI", day, 400, 99999, "]", " ", "2007-01"),
        ("000002", "00", "HI", day, 400, 20, " ", " ", "2007-01"),
    ]
    hourly = spark.createDataFrame(
        rows,
        "station string, state_code string, units string, read_date date, read_hour int, "
        "amount int, flag1 string, flag2 string, period string",
    )
    master = spark.createDataFrame([("000001", 35.0, -100.0), ("000002", 35.0, -100.1)], POSITIONS)
    out = imputation.missing_span_imputation(hourly, hourly.select("station", "period").distinct(), master)
    assert {r.read_hour: round(r.est_amount, 6) for r in out.collect()} == {300: 0, 400: 60}
