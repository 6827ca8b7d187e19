"""Flag audit, flag repair and consistency checks of the stored facts.

The daily flag of a station-day should agree with its hourly flags.  Three
disagreements are detected:

* ``F``: the hours carry a missing-span or unusable flag, the day is unflagged;
* ``O``: the day has an odd number of accumulation markers, and is unflagged;
* ``E``: an even number of markers whose first is an accumulation end, so the
  accumulation began on an earlier day.

Repair sets daily flag1 to ``P`` on every such day.  All evidence for a day is
gathered by one aggregation keyed on the station-day, and the daily error days
are removed with one anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import flags
from pluvio.functions.dealing import dealt, never_broadcast, tasks_for

K = ["station", "read_date"]
M = ["station", "period"]


def daily_error_days(daily: DataFrame) -> DataFrame:
    """Station-days with a daily row flagged ``I`` or ``P``."""
    return daily.where(F.col("flag1").isin(*flags.DAILY_ERROR_FLAG1)).select(*K).distinct()


def hourly_error_days(hourly: DataFrame) -> DataFrame:
    """Station-days with an hourly missing-span flag or an unusable hour."""
    bad = F.col("flag1").isin(*flags.HOURLY_ERROR_FLAG1) | F.col("flag2").isin(
        *flags.UNUSABLE_FLAG2
    )
    return hourly.where(bad).select(*K).distinct()


def accumulation_marker_counts(hourly: DataFrame) -> DataFrame:
    """Distinct ``(read_hour, flag1)`` accumulation markers per station-day."""
    return (
        hourly.where(F.col("flag1").isin(*flags.ACCUMULATION))
        .select(*K, "read_hour", "flag1")
        .distinct()
        .groupBy(*K)
        .agg(F.count(F.lit(1)).alias("count1"))
    )


def day_evidence(hourly: DataFrame) -> DataFrame:
    """Per station-day with error flags or markers: ``has_error``, ``count1``
    (distinct markers) and ``end_first``: some ``A`` has no ``a`` at an earlier
    hour of the day, so the accumulation it ends began on an earlier day.

    Rows are first reduced to distinct ``(station, read_date, read_hour, flag1)``
    with map-side partial aggregation, then folded per day.  An ``A`` without
    an hour is never preceded by a known ``a``.
    """
    is_err = F.col("flag1").isin(*flags.HOURLY_ERROR_FLAG1) | F.col("flag2").isin(
        *flags.UNUSABLE_FLAG2
    )
    is_marker = F.col("flag1").isin(*flags.ACCUMULATION)
    per_hour = (
        hourly.where(is_err | is_marker)
        .groupBy(*K, "read_hour", "flag1")
        .agg(F.max(is_err).alias("err"))
    )
    start, end = F.col("flag1") == "a", F.col("flag1") == "A"
    day = per_hour.groupBy(*K).agg(
        F.max("err").alias("has_error"),
        F.count(F.when(F.col("flag1").isin(*flags.ACCUMULATION), 1)).alias("count1"),
        F.min(F.when(start, F.col("read_hour"))).alias("first_start"),
        F.min(F.when(end, F.col("read_hour"))).alias("first_end"),
        F.max(end & F.col("read_hour").isNull()).alias("end_no_hour"),
        F.max(end).alias("has_end"),
    )
    end_first = F.coalesce(F.col("has_end"), F.lit(False)) & (
        F.coalesce(F.col("end_no_hour"), F.lit(False))
        | F.col("first_start").isNull()
        | (F.col("first_end") <= F.col("first_start"))
    )
    return day.select(*K, "has_error", "count1", end_first.alias("first_is_end"))


def _unflagged_evidence(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    return day_evidence(hourly).join(never_broadcast(daily_error_days(daily)), K, "left_anti")


def flag_mismatches(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """All mismatch days with reasons ``F``, ``O`` and ``E``, one row per reason."""
    ev = _unflagged_evidence(hourly, daily)
    reasons = F.array(
        F.when(F.col("has_error"), F.lit("F")),
        F.when((F.col("count1") > 0) & (F.col("count1") % 2 == 1), F.lit("O")),
        F.when(
            (F.col("count1") > 0) & (F.col("count1") % 2 == 0) & F.col("first_is_end")
            & F.col("read_date").isNotNull(),
            F.lit("E"),
        ),
    )
    return (
        ev.select(*K, F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    )


def unflagged_error_days(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Reason ``F`` days."""
    return flag_mismatches(hourly, daily).where(F.col("reason") == "F")


def odd_accumulation_days(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Reason ``O`` days."""
    return flag_mismatches(hourly, daily).where(F.col("reason") == "O")


def carried_accumulation_days(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Reason ``E`` days."""
    return flag_mismatches(hourly, daily).where(F.col("reason") == "E")


def mismatch_days(mismatches: DataFrame) -> DataFrame:
    """Distinct mismatch station-days with their sorted, comma-joined reasons."""
    return mismatches.groupBy(*K).agg(
        F.array_join(F.array_sort(F.collect_set("reason")), ",").alias("reasons")
    )


def repair_daily_flags(daily: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Set flag1 to ``P`` on every mismatch day; rows and other columns unchanged.

    The mismatch keys are made distinct before the join so that a day with two
    reasons cannot multiply its rows.  The keys grow with the data, so they are
    never sent whole to every task.
    """
    keys = mismatches.select(*K).distinct().withColumn("_hit", F.lit(True))
    cols = daily.columns
    return daily.join(never_broadcast(keys), K, "left").select(
        *[
            F.when(F.col("_hit"), F.lit(flags.REPAIRED_FLAG)).otherwise(F.col("flag1")).alias("flag1")
            if c == "flag1"
            else F.col(c)
            for c in cols
        ]
    )


def repair_log(daily: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Distinct daily rows whose flag1 the repair changes, with the day's reasons."""
    days = mismatch_days(mismatches)
    return (
        dealt(daily, *K).distinct()
        .join(never_broadcast(days), K)
        .where(~F.col("flag1").eqNullSafe(F.lit(flags.REPAIRED_FLAG)))
        .select(
            *K,
            "amount",
            F.col("flag1").alias("old_flag1"),
            F.lit(flags.REPAIRED_FLAG).alias("new_flag1"),
            "reasons",
        )
    )


def unknown_flag_values(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Rows per table, flag column and value the quality rules do not know."""
    parts = []
    for (table, column), known in flags.KNOWN_FLAGS.items():
        src = hourly if table == "hourly_obs" else daily
        parts.append(
            src.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).alias("value"),
            ).where(~F.coalesce(F.col("value").isin(*known), F.lit(False)))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def daily_hourly_total_mismatch(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Distinct daily rows whose total differs from the sum of distinct hours.

    Marker placeholders are left out of the hourly sum.  Both tables are dealt out
    by station-day once, and everything else happens in place.
    """
    tasks = tasks_for(hourly)
    sums = (
        dealt(hourly, *K, tasks=tasks).distinct()
        .groupBy(*K)
        .agg(
            F.coalesce(
                F.sum(F.when(F.col("amount") != flags.PLACEHOLDER_AMOUNT, F.col("amount"))),
                F.lit(0),
            ).cast("long").alias("hourly_sum")
        )
    )
    return (
        dealt(daily.select(*K, F.col("amount").alias("daily_amount")), *K, tasks=tasks)
        .distinct()
        .join(never_broadcast(sums), K)
        .where(F.col("daily_amount") != F.col("hourly_sum"))
    )


def daily_without_hourly(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Distinct daily rows whose station-day has no hourly row."""
    return (
        daily.select(*K, "amount", "flag1")
        .distinct()
        .join(never_broadcast(hourly.select(*K)), K, "left_anti")
    )


def invalid_hour_values(hourly: DataFrame) -> DataFrame:
    """Hourly rows whose hour is not a whole hour from 0100 to 2400."""
    h = F.col("read_hour")
    ok = h.between(100, 2400) & (h % 100 == 0)
    return hourly.where(~F.coalesce(ok, F.lit(False))).select(*K, "read_hour")


def key_consistency_check(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Rows whose state code, period or units disagree with station and date."""

    def problems(df: DataFrame, name: str) -> DataFrame:
        p = F.array(
            F.when(~F.col("state_code").eqNullSafe(F.substring("station", 1, 2)), F.lit("state_code")),
            F.when(
                F.col("read_date").isNull()
                | ~F.col("period").eqNullSafe(F.date_format("read_date", "yyyy-MM")),
                F.lit("period"),
            ),
            F.when(~F.coalesce(F.col("units").isin("HI", "HT"), F.lit(False)), F.lit("units")),
        )
        return df.select(
            F.lit(name).alias("table_name"),
            "station",
            "read_date",
            F.explode(F.filter(p, lambda x: x.isNotNull())).alias("problem"),
        )

    return problems(hourly, "hourly_obs").unionByName(problems(daily, "daily_obs"))


def months_missing_first_day(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Station-months without a row on the first day of their month."""

    def check(df: DataFrame, name: str) -> DataFrame:
        first = F.try_to_date(F.concat(F.col("period"), F.lit("-01")), "yyyy-MM-dd")
        return (
            df.groupBy(*M)
            .agg(
                F.max(F.coalesce(F.col("read_date") == first, F.lit(False))).alias("has_first"),
                F.min("read_date").alias("first_present"),
            )
            .where(~F.col("has_first"))
            .select(F.lit(name).alias("table_name"), *M, "first_present")
        )

    return check(hourly, "hourly_obs").unionByName(check(daily, "daily_obs"))


def units_changes(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Station-months of either table that mix ``HI`` with another unit."""

    def check(df: DataFrame, name: str) -> DataFrame:
        return (
            df.distinct()
            .groupBy(*M)
            .agg(
                F.count(F.when(F.col("units") == "HI", 1)).alias("hi_rows"),
                F.count(F.when(F.col("units") != "HI", 1)).alias("other_rows"),
                F.min("units").alias("umin"),
                F.max("units").alias("umax"),
            )
            .where((F.col("hi_rows") > 0) & (F.col("other_rows") > 0))
            .select(
                F.lit(name).alias("table_name"),
                *M,
                "hi_rows",
                "other_rows",
                F.when(F.col("umin") == "HI", 1).otherwise(2).alias("min_rule_flag"),
                F.when(F.col("umax") == "HI", 1).otherwise(2).alias("max_rule_flag"),
            )
        )

    return check(hourly, "hourly_obs").unionByName(check(daily, "daily_obs"))


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by more than one row: ``rows`` and distinct ``variants``.

    Rows are first counted per distinct row (map-side partial counts), then
    per key.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*key)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("rows") > 1)
    )
