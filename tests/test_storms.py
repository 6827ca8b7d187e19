"""Storms, map grid and design rainfall against plain computations on made-up gauges."""

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from pluvio.operators import extremes, grid

HOURLY = "station string, units string, period string, read_date date, read_hour int, amount int, flag1 string, flag2 string"
MASTER = "station string, lat double, lon double, utc_offset double"


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def reading(station, hour, amount, units="HT", flag1=" ", flag2=" "):
    day = dt.date(2000, 1, 1) + dt.timedelta(days=(hour - 1) // 24)
    return (station, units, day.strftime("%Y-%m"), day, ((hour - 1) % 24 + 1) * 100, amount, flag1, flag2)


def plain_storms(rows, places):
    """Storms by comparing all pairs of readings."""
    wet = []
    for station, units, _, day, hour, amount, _, _ in dict.fromkeys(rows):
        start = dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hour / 100 - places[station][2])
        wet.append((start, station, amount * (0.254 if units == "HI" else 0.1)))
    group = list(range(len(wet)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (t, s, _) in enumerate(wet):
        for j in range(i):
            if abs(t - wet[j][0]) <= dt.timedelta(hours=1) and km(places[s], places[wet[j][1]]) <= 50:
                group[root(i)] = root(j)
    found = {}
    for i, row in enumerate(wet):
        found.setdefault(root(i), []).append(row)
    return sorted(
        (min(m)[0], min(m)[1], max(m)[0], len({s for _, s, _ in m}), len(m), round(sum(x for *_, x in m), 6), round(max(x for *_, x in m), 6))
        for m in found.values()
    )


def test_grid_equals_a_comparison_of_all_gauges_and_cells(spark):
    places = {"a": (40.0, -100.0), "b": (40.3, -100.2), "c": (40.13, 179.9), "d": (89.9, 10.0), "e": (-90.0, 0.0), "f": (40.125, -100.125)}
    totals = [(s, p, 10.0 * i + len(p)) for i, s in enumerate(places) for p in ("2000-01", "2000-02") if (s, p) != ("b", "2000-01")]
    rows = spark.createDataFrame([*totals, ("a", "2000-03", None)], "station string, period string, total_mm double")
    master = spark.createDataFrame([(s, *p, 0.0) for s, p in places.items()] + [("x", None, None, None)], MASTER)
    got = {(r.cell_lat, r.cell_lon, r.period): (r.rain_mm, r.gauges, r.nearest_km) for r in grid.gridded_monthly_rainfall(rows, master).collect()}
    want = {}
    for i in range(720):
        lat = i * 0.25 - 89.875
        if min(abs(lat - p[0]) for p in places.values()) > 0.6:
            continue
        for j in range(1440):
            centre = (lat, j * 0.25 - 179.875)
            near = {s: d for s, p in places.items() if (d := km(centre, p)) <= 50}
            for period in ("2000-01", "2000-02") if near else ():
                parts = [(near[s], mm) for s, q, mm in totals if s in near and q == period]
                if parts:
                    weights = [1 / max(d, 1) ** 2 for d, _ in parts]
                    mean = sum(w * mm for w, (_, mm) in zip(weights, parts)) / sum(weights)
                    want[(*centre, period)] = (pytest.approx(mean), len(parts), pytest.approx(min(parts)[0], abs=1e-6))
    assert got == want


def test_design_rainfall_equals_a_hand_computation(spark):
    rows = []
    for year, storm in ((2001, [50, 0, 30, 20]), (2002, [10, 10, 10, 80]), (2003, [1]), (2004, [500])):
        for month in range(1, 13):
            if (year, month) != (2004, 6):  # a year with a missing month does not count
                rows.append(("A", "HT", f"{year}-{month:02}", dt.date(year, month, 1), 100, 0, " ", " "))
        for i, amount in enumerate(storm):
            rows.append(("A", "HT", f"{year}-12", dt.date(year, 12, 31), 2100 + i * 100, amount, " ", " "))
        rows.append(("A", "HT", f"{year}-07", dt.date(year, 7, 2), 100, 99999, " ", " "))
    rows += [("A", "HT", "2002-01", dt.date(2002, 1, 1), 100, 70, " ", " "), ("A", "HT", "2002-01", dt.date(2002, 1, 1), 200, 900, " ", "Q")]
    maxima = extremes.yearly_maxima(spark.createDataFrame(rows, HOURLY))
    found = {(r.year, r.duration_hours): r.max_mm for r in maxima.collect()}
    expected = {1: (5.0, 8.0, 0.1), 2: (5.0, 9.0, 0.1), 3: (8.0, 10.0, 0.1), 6: (10.0, 11.0, 0.1), 12: (10.0, 11.0, 0.1), 24: (10.0, 11.0, 0.1)}
    assert found == {(2001 + i, d): pytest.approx(mm) for d, each in expected.items() for i, mm in enumerate(each)}
    depths = {(r.duration_hours, r.return_years): (r.years, r.depth_mm) for r in extremes.design_rainfall_depths(maxima).collect()}
    for d, each in expected.items():
        for t in (2, 5, 10, 25, 50, 100):
            depth = statistics.mean(each) - statistics.stdev(each) * math.sqrt(6) / math.pi * (0.5772156649 + math.log(math.log(t / (t - 1))))
            assert depths[d, t] == (3, pytest.approx(depth))
