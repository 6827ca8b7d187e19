"""Fact rows are read straight from the winning lines, which were made up for these tests."""

import datetime as dt

import pytest

from pluvio.operators import ingest
from pluvio.plans import load

LINES = [
    ("a.txt", 1, "HPD01000100HPCPHI20070100010030100 00010aQ0200-00012  2500 00022"),
    ("a.txt", 2, "HPD01000100HPCPHI20070100020012500 00000I "),
    ("a.txt", 3, "HPD02000100HPCPHT20070200010020300     7  2500     7P "),
    ("b.txt", 1, "HPD01000100HPCPHI20070100010020100 00011  2500 00011  "),
    ("b.txt", 2, "short"),
]


@pytest.fixture
def lines(spark):
    rows = [(name, number, dt.datetime(2007, 3, 1 + (name == "b.txt")), value) for name, number, value in LINES]
    return spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp_ntz, value string")


def _rows(tables):
    return [sorted(map(repr, t.collect())) for t in tables]


def test_facts_of_lines_equal_facts_of_unpacked_groups(lines):
    for rows in (lines, lines.where("file_name = 'a.txt'")):
        checked = ingest.checked_lines(ingest.scan_lines(rows))
        want = _rows(ingest.fact_tables(ingest.winning_records(ingest.records_from_checked(checked))))
        assert _rows(ingest.fact_tables(ingest.winning_records(ingest.packed_records(checked)))) == want
        gathered = ingest.checked_lines(ingest.scan_lines(rows, dedupe=False, tasks=2))
        assert _rows(ingest.fact_tables(ingest.winning_lines(gathered))) == want


def test_loaded_facts_are_written_without_another_exchange(lines, tmp_path, monkeypatch):
    monkeypatch.setattr(type(lines), "repartitionByRange", lambda *_: pytest.fail("dealt out again"))
    paths = load.load_observation_files(lines, str(tmp_path))
    assert lines.sparkSession.read.parquet(paths["daily"]).count() == 3


def test_batches_are_staged_as_lines(spark, lines, tmp_path):
    job = load.IncrementalLoad(spark, lines, str(tmp_path))
    job.run(files_per_batch=1)
    staged = job.ledger().first().staged
    assert "value" in spark.read.parquet(staged).columns and "groups" not in spark.read.parquet(staged).columns
    assert [t.count() for t in job.facts()] == [3, 2, 1]
