"""Groups of observation lines: which are valid and what they hold."""

import pytest

from pluvio.operators import ingest

HEADER = "HPD01000100HPCPHI20070100010"
GROUPS = {
    "0100 00010  ": (100, 10, " ", " "),
    "0100-00010aQ": (100, -10, "a", "Q"),
    "0100    12  ": (100, 12, " ", " "),
    "010012     g": (100, 12, " ", "g"),
    "0100   -12  ": (100, -12, " ", " "),
    "0100 00 10  ": None,
    "0100 0001x  ": None,
    "0100 -     ": None,
    "01x0 00010  ": None,
    "0100- 0010  ": None,
}


@pytest.mark.parametrize("last", ["2500 00010  ", "2500 00010", "2500 00010I"])
def test_groups_are_checked_and_read_one_by_one(spark, last):
    lines = [("f", i, f"{HEADER}03{'0200 00007  '}{group:12}{last}") for i, group in enumerate(GROUPS)]
    scanned = ingest.scan_lines(spark.createDataFrame(lines, "file_name string, line_no int, value string"))
    reasons = {r.line_no: r.reason for r in ingest.checked_lines(scanned).collect()}
    assert reasons == {i: None if held else "bad_number" for i, held in enumerate(GROUPS.values())}
    read = {r.line_no: [tuple(g) for g in r.groups] for r in ingest.parse_day_records(scanned).collect()}
    total = (2500, 10, last[10:11] or " ", " ")
    assert read == {i: [(200, 7, " ", " "), held, total] for i, held in enumerate(GROUPS.values()) if held}
