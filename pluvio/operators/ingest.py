"""Observation lines to typed station-day records and fact rows.

A delivered line describes one station-day.  Lines are scanned (copies of a
re-delivered file collapse, blank lines drop), classified as valid or rejected
with the first failing check, and valid lines are unnested into hourly rows and
projected into daily rows.  Nothing is recomputed: the daily total is read from
the last group of the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import layout

LINE_KEY = ["file_name", "line_no"]
DAY_KEY = ["station", "read_date"]

# Reasons a line is rejected, in the order the checks run.
REJECT_REASONS = ("bad_count", "bad_date", "short_line", "bad_number")

HOURLY_COLUMNS = [
    "station", "state_code", "units", "read_date", "read_hour",
    "amount", "flag1", "flag2", "period",
]
DAILY_COLUMNS = [
    "station", "state_code", "units", "read_date",
    "amount", "flag1", "flag2", "period",
]


def _strip_cr(c):
    return F.when(c.endswith("\r"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(c)


# Doubled files that are named one by one in a filter; with more, all lines are compared.
MOST_NAMED_FILES = 1000


def _doubled_files(lines: DataFrame) -> list[str]:
    """Files with a line number that occurs twice, at most one more than ``MOST_NAMED_FILES``.

    Line numbers are counted in bitmaps, so only a few bytes per file and task are shuffled.
    """
    number = F.col("line_no").cast("long")
    seen = lines.groupBy("file_name", F.bitmap_bucket_number(number)).agg(
        F.count("line_no").alias("rows"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(number))).alias("numbers"),
    )
    doubled = seen.where("rows > numbers").select("file_name").distinct().limit(MOST_NAMED_FILES + 1)
    return [r.file_name for r in doubled.collect()]


def _each_line_once(lines: DataFrame, scanned: DataFrame) -> DataFrame:
    doubled = _doubled_files(lines)
    if not doubled:
        return scanned
    if len(doubled) > MOST_NAMED_FILES:
        return scanned.distinct()
    again = F.col("file_name").isin(doubled)
    return scanned.where(~again).unionAll(scanned.where(again).distinct())


def gathered_by_station(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lines with their ``station``, those of a station in one task; ``tasks`` fixes the number of parts."""
    named = lines.withColumn("station", layout.field(F.col("value"), layout.OBS_STATION))
    return named.repartition(tasks, "station") if tasks else named.repartition("station")


def scan_lines(lines: DataFrame, dedupe: bool = True, tasks: int | None = None) -> DataFrame:
    """Non-blank lines with one trailing carriage return removed.

    ``dedupe`` keeps each ``(file_name, line_no)`` once.  Rows sharing that
    key are exact copies of one delivered line (a file landed twice).  A first
    pass over the line numbers finds such files, and only their lines are compared.
    Without it the lines of a station are gathered in one task first, which
    parses them and later picks the winner of each day in place; the ``station``
    they were dealt out by stays as a column.  ``tasks`` is the number of such tasks.
    """
    kept = ["received_at"] if "received_at" in lines.columns else []
    if not dedupe:
        lines = gathered_by_station(lines, tasks)
        kept.append("station")
    out = lines.select(*LINE_KEY, *kept, _strip_cr(F.col("value")).alias("value"))
    out = out.where(~F.col("value").rlike(r"^\s*$"))
    return _each_line_once(lines, out) if dedupe else out


def _checked(scanned: DataFrame) -> DataFrame:
    """Add ``n``, ``read_date`` and ``reason`` (NULL when the line is valid).

    Checks run in order: the count field, the date, the line length, then
    every group's hour and amount.
    """
    df = scanned.withColumn("n", layout.count_expr()).withColumn("read_date", layout.date_expr())
    count_bad = (F.length("value") < 30) | F.col("n").isNull() | (F.col("n") < 1)
    reason = (
        F.when(count_bad, F.lit("bad_count"))
        .when(F.col("read_date").isNull(), F.lit("bad_date"))
        .when(F.length("value") < layout.min_length_expr(), F.lit("short_line"))
        .when(~layout.groups_valid_expr(), F.lit("bad_number"))
    )
    return df.withColumn("reason", reason)


def _fields(valid: DataFrame, guard=None) -> DataFrame:
    """Station, state code, units and all groups of valid lines."""
    g = (lambda c: F.when(guard, c)) if guard is not None else (lambda c: c)
    return valid.select(
        "*",
        *([] if "station" in valid.columns else [g(layout.field(F.col("value"), layout.OBS_STATION)).alias("station")]),
        g(layout.field(F.col("value"), layout.OBS_STATE)).alias("state_code"),
        g(layout.field(F.col("value"), layout.OBS_UNITS)).alias("units"),
        g(layout.groups_expr()).alias("groups"),
    )


def checked_lines(scanned: DataFrame) -> DataFrame:
    """Lines with ``n``, ``read_date`` and ``reason`` (NULL when valid)."""
    return _checked(scanned)


def records_from_checked(checked: DataFrame) -> DataFrame:
    """Typed records of the valid lines among already checked lines."""
    cols = [*LINE_KEY, "station", "state_code", "units", "read_date", "n", "groups"]
    if "received_at" in checked.columns:
        cols.insert(2, "received_at")
    return _fields(checked.where(F.col("reason").isNull())).select(*cols)


def rejects_from_checked(checked: DataFrame) -> DataFrame:
    """Invalid lines with their reason, each line once."""
    return checked.where(F.col("reason").isNotNull()).select(*LINE_KEY, "value", "reason").distinct()


def classify_lines(scanned: DataFrame) -> DataFrame:
    """Every line with ``n``, ``read_date``, ``reason`` and, for valid lines,
    ``station``, ``state_code``, ``units`` and ``groups``."""
    return _fields(_checked(scanned), F.col("reason").isNull())


def parse_day_records(scanned: DataFrame) -> DataFrame:
    """Valid lines as typed station-day records with all their groups.

    The fields are built after the validity filter, so each line is checked
    once and only valid lines are unpacked.
    """
    return records_from_checked(_checked(scanned))


def rejected_lines(scanned: DataFrame) -> DataFrame:
    """Invalid lines with the first check they fail."""
    return (
        _checked(scanned)
        .where(F.col("reason").isNotNull())
        .select(*LINE_KEY, "value", "reason")
    )


def _period(c: str = "read_date"):
    return F.date_format(c, "yyyy-MM")


def hourly_readings(records: DataFrame) -> DataFrame:
    """One row per group of a record except the last, numbered from 1."""
    return records.select(
        *LINE_KEY,
        "station", "state_code", "units", "read_date",
        F.posexplode(F.slice("groups", 1, F.col("n") - 1)).alias("pos", "g"),
    ).select(
        *LINE_KEY,
        (F.col("pos") + 1).cast("int").alias("group_no"),
        "station", "state_code", "units", "read_date",
        F.col("g.read_hour").alias("read_hour"),
        F.col("g.amount").alias("amount"),
        F.col("g.flag1").alias("flag1"),
        F.col("g.flag2").alias("flag2"),
        _period().alias("period"),
    )


def daily_totals(records: DataFrame) -> DataFrame:
    """One row per record from its last group, the reported daily total."""
    last = F.element_at("groups", -1)
    return records.select(
        *LINE_KEY,
        "station", "state_code", "units", "read_date",
        _period().alias("period"),
        last["amount"].alias("amount"),
        last["flag1"].alias("flag1"),
        last["flag2"].alias("flag2"),
    )


def winning_records(records: DataFrame) -> DataFrame:
    """Keep one record per station-day: latest ``received_at``, then larger
    ``file_name``, then larger ``line_no``.

    A single aggregation on the station-day with map-side partial maxima; exact
    copies of a line collapse in the same step, so no separate de-duplication
    of the lines is needed.  Records have their ``groups``, or still the ``value`` of
    their line, which takes a fraction of the room.
    """
    content = "groups" if "groups" in records.columns else "value"
    payload = F.struct(
        "received_at", "file_name", "line_no", "state_code", "units", "n", content
    )
    return (
        records.groupBy(*DAY_KEY)
        .agg(F.max(payload).alias("w"))
        .select(*DAY_KEY, "w.*")
    )


def packed_records(checked: DataFrame) -> DataFrame:
    """Records of the valid lines among checked lines, with the ``value`` of the line in place of its groups."""
    value = F.col("value")
    return checked.where(F.col("reason").isNull()).select(
        *LINE_KEY, "received_at", layout.field(value, layout.OBS_STATION).alias("station"),
        layout.field(value, layout.OBS_STATE).alias("state_code"), layout.field(value, layout.OBS_UNITS).alias("units"),
        "read_date", "n", "value",
    )


def winning_lines(checked: DataFrame) -> DataFrame:
    """The winner of each day among checked lines that were gathered by station, picked in place and as text."""
    line = F.struct("received_at", "file_name", "line_no", "value", "n")
    winners = checked.where(F.col("reason").isNull()).groupBy(*DAY_KEY).agg(F.max(line).alias("w")).select(*DAY_KEY, "w.*")
    value = F.col("value")
    return winners.select(
        *DAY_KEY, "received_at", "file_name", "line_no", layout.field(value, layout.OBS_STATE).alias("state_code"),
        layout.field(value, layout.OBS_UNITS).alias("units"), "n", "value",
    )


def winners_from_checked(checked: DataFrame) -> DataFrame:
    """``winning_lines`` with their groups unpacked, as ``winning_records`` has them."""
    return winning_lines(checked).withColumn("groups", layout.groups_expr()).drop("value")


def fact_tables(winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily (with ``hours = n - 1``) and hourly fact rows of winning records or lines."""
    # The period is formatted once a day, not once an hour.
    winners = winners.withColumn("period", _period())
    head = ["station", "read_date", "state_code", "units"]
    if "groups" in winners.columns:
        last = F.element_at("groups", -1)
        total = [last[c].alias(c) for c in ("amount", "flag1", "flag2")]
        hourly = winners.select(*head, "period", F.inline(F.slice("groups", 1, F.col("n") - 1)))
    else:
        total = layout.group_columns(F.col("n") - 1)[1:]
        hours = winners.where(F.col("n") > 1).select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 2)).alias("i"))
        hourly = hours.select(*head, "period", *layout.group_columns(F.col("i")))
    daily = winners.select(*head, *total, "period", (F.col("n") - 1).cast("int").alias("hours"))
    return daily, hourly.select(*HOURLY_COLUMNS)
