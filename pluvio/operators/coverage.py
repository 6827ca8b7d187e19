"""Missing hours and coverage per station-month.

Span markers pair up within a station-month.  Openers (``a``, ``[``, ``{``)
start a span and closers (``A``, ``]``, ``}``) end it.  Because every closer
leaves nothing open, the rows between two closers form one *segment*: the
segment number of a row is the count of closers strictly before it.  Per
segment the earliest opener and the closer give an inclusive length in hours,
charged as missing when the closer is ``]`` or ``}``, or ``A`` with flag2
``Q``.  Unusable hours (flag2 ``Q``/``q``) that are neither openers nor closers
add one hour each, even inside a charged span.

Only markers and unusable hours cross the one exchange on ``(station, period)``;
every later window and aggregate reuses that partitioning.  The months
themselves and their units come from a partial aggregation over all rows.  A
station-month holds at most 744 distinct hours, so the window partitions are
small and bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pluvio.functions import flags

M = ["station", "period"]
SEGMENT_KEY = ["station", "period", "segment"]
ROW_KEY = ["station", "period", "read_date", "read_hour", "flag1", "flag2"]

# Row orders within a station-month, missing values last.  Spans go by the clock, which
# places a row only if it has both a date and an hour; anomalies are listed day by day.
BY_CLOCK = ("clock", "flag1", "flag2", "read_date", "read_hour")
BY_DAY = ("read_date", "read_hour", "flag1", "flag2")


def _row_order(columns: tuple[str, ...]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def _earliest(*cols: str) -> Column:
    """A struct whose minimum is the earliest row, NULL dates and hours last."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def _is_in(column: str, values: tuple[str, ...]) -> Column:
    """Whether a flag is one of ``values``; a missing flag is none of them."""
    return F.coalesce(F.col(column).isin(*values), F.lit(False))


def distinct_marker_rows(hourly: DataFrame) -> DataFrame:
    """Openers, closers and unusable hours, distinct on station, date, hour and
    flags, with the smallest amount of each and tags for the three kinds.

    All other readings are dropped before the exchange; they are the bulk of
    the table and take part in no span.
    """
    tagged = hourly.select(
        *ROW_KEY,
        "amount",
        _is_in("flag1", flags.OPENERS).alias("is_open"),
        _is_in("flag1", flags.CLOSERS).alias("is_close"),
        _is_in("flag2", flags.UNUSABLE_FLAG2).alias("is_unusable"),
    ).where(F.col("is_open") | F.col("is_close") | F.col("is_unusable"))
    tags = ["is_open", "is_close", "is_unusable"]
    rows = tagged.repartition(*M).groupBy(*ROW_KEY, *tags).agg(F.min("amount").alias("amount"))
    return rows.withColumn("clock", F.unix_date("read_date") * 2400 + F.col("read_hour"))


def segmented_rows(hourly: DataFrame, order: tuple[str, ...] = BY_CLOCK) -> DataFrame:
    """Distinct rows with their segment number within the station-month."""
    rows = distinct_marker_rows(hourly)
    w = (
        Window.partitionBy(*M)
        .orderBy(*_row_order(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumn(
        "segment",
        F.coalesce(F.sum(F.col("is_close").cast("int")).over(w), F.lit(0)).cast("int"),
    )


def _segment_summary(seg: DataFrame) -> DataFrame:
    opener = F.when(F.col("is_open"), _earliest(*BY_CLOCK))
    closer = F.when(F.col("is_close"), F.struct("read_date", "read_hour", "flag1", "flag2", "amount"))
    return seg.groupBy(*SEGMENT_KEY).agg(
        F.min(opener).alias("o"),
        F.min(closer).alias("c"),
        F.count(
            F.when(F.col("is_unusable") & ~F.col("is_open") & ~F.col("is_close"), 1)
        ).alias("unusable_hours"),
    )


def flag_intervals_from(seg: DataFrame) -> DataFrame:
    s = _segment_summary(seg)
    both = F.col("o").isNotNull() & F.col("c").isNotNull()
    length = F.when(
        both,
        F.datediff("c.read_date", "o.read_date").cast("long") * 24
        + F.floor(F.col("c.read_hour") / 100)
        - F.floor(F.col("o.read_hour") / 100)
        + 1,
    )
    charged = both & (
        F.col("c.flag1").isin("]", "}")
        | ((F.col("c.flag1") == "A") & F.col("c.flag2").eqNullSafe(F.lit("Q")))
    )
    return s.select(
        *SEGMENT_KEY,
        F.col("o.read_date").alias("open_date"),
        F.col("o.read_hour").alias("open_hour"),
        F.col("c.read_date").alias("close_date"),
        F.col("c.read_hour").alias("close_hour"),
        F.col("c.flag1").alias("closer"),
        length.cast("long").alias("length_hours"),
        F.coalesce(charged, F.lit(False)).alias("charged"),
        F.col("o.flag1").alias("opener"),
        F.col("c.amount").alias("close_amount"),
        "unusable_hours",
        F.col("o").isNotNull().alias("has_open"),
        F.col("c").isNotNull().alias("has_close"),
    )


def flag_intervals(hourly: DataFrame) -> DataFrame:
    """One row per station-month segment holding an opener or a closer."""
    return (
        flag_intervals_from(segmented_rows(hourly))
        .where(F.col("has_open") | F.col("has_close"))
        .select(
            *SEGMENT_KEY, "open_date", "open_hour", "close_date", "close_hour",
            "closer", "length_hours", "charged",
        )
    )


def _hi_first(below_hi: Column, is_hi: Column) -> Column:
    """True when the smallest units value is ``HI``: nothing sorts below it
    and some value equals it."""
    return ~F.coalesce(below_hi, F.lit(False)) & F.coalesce(is_hi, F.lit(False))


def month_hours(period: Column) -> Column:
    """Hours in the calendar month of a ``YYYY-MM`` period."""
    first = F.try_to_date(F.concat(period, F.lit("-01")), "yyyy-MM-dd")
    return (F.dayofmonth(F.last_day(first)) * 24).cast("int")


def month_units(hourly: DataFrame) -> DataFrame:
    """Per station-month ``min_is_hi``: whether its smallest units value is ``HI``."""
    return hourly.groupBy(*M).agg(
        _hi_first(F.max(F.col("units") < "HI"), F.max(F.col("units") == "HI")).alias("min_is_hi")
    )


def _month_scores(hourly: DataFrame) -> DataFrame:
    months = month_units(hourly)
    spans = flag_intervals_from(segmented_rows(hourly)).groupBy(*M).agg(
        (
            F.coalesce(F.sum(F.when(F.col("charged"), F.col("length_hours"))), F.lit(0))
            + F.sum("unusable_hours")
        ).cast("long").alias("missing_hours")
    ).toDF("of_station", "of_period", "missing_hours")
    same = (F.col("station") == F.col("of_station")) & F.col("period").eqNullSafe(F.col("of_period"))
    return months.join(spans, same, "left").select(
        *M, F.coalesce("missing_hours", F.lit(0)).cast("long").alias("missing_hours"), "min_is_hi"
    )


def missing_hours(hourly: DataFrame) -> DataFrame:
    """Charged span hours plus single unusable hours, per station-month."""
    return _month_scores(hourly).select(*M, "missing_hours")


def period_hours(hourly: DataFrame) -> DataFrame:
    """Length in hours of every station-month with hourly rows."""
    return hourly.select(*M).distinct().select(*M, month_hours(F.col("period")).alias("hours"))


def station_coverage(hourly: DataFrame) -> DataFrame:
    """Hours, missing hours, coverage, class and units flag per station-month.

    Coverage is ``1 - missing / hours`` and is not clamped.  The class is
    ``F`` with nothing missing, ``M`` when everything is, else ``P``.  The units
    flag is 1 when the smallest units value of the month is ``HI``.
    """
    s = _month_scores(hourly)
    hours = month_hours(F.col("period"))
    return s.select(
        *M,
        hours.alias("hours"),
        "missing_hours",
        (F.lit(1.0) - F.col("missing_hours") / hours).alias("coverage"),
        F.when(F.col("missing_hours") == 0, "F")
        .when(F.col("missing_hours") == hours, "M")
        .otherwise("P")
        .alias("cov_flag"),
        F.when(F.col("min_is_hi"), 1).otherwise(2).alias("units_flag"),
    )


def marker_anomalies(hourly: DataFrame) -> DataFrame:
    """Unbalanced markers as rows: ``duplicate_start``, ``missing_start``,
    ``orphan_close`` and ``unclosed``.

    Segment facts come from a second window over the same partitioning, so no
    further exchange is planned.
    """
    seg = segmented_rows(hourly, BY_DAY)
    ws = Window.partitionBy(*SEGMENT_KEY)
    wo = Window.partitionBy(*SEGMENT_KEY, "is_open").orderBy(*_row_order(BY_DAY))
    tagged = seg.where(F.col("is_open") | F.col("is_close")).select(
        *ROW_KEY,
        "is_open",
        "is_close",
        F.max(F.col("is_open").cast("int")).over(ws).alias("seg_has_open"),
        F.max(F.col("is_close").cast("int")).over(ws).alias("seg_has_close"),
        F.row_number().over(wo).alias("open_rank"),
    )
    kind = (
        F.when(F.col("is_open") & (F.col("open_rank") > 1), "duplicate_start")
        .when(F.col("is_open") & (F.col("seg_has_close") == 0), "unclosed")
        .when(F.col("is_close") & (F.col("seg_has_open") == 0) & (F.col("flag1") == "A"), "missing_start")
        .when(F.col("is_close") & (F.col("seg_has_open") == 0), "orphan_close")
    )
    return (
        tagged.select(*M, kind.alias("kind"), "read_date", "read_hour")
        .where(F.col("kind").isNotNull())
    )


def accumulation_spans(hourly: DataFrame) -> DataFrame:
    """Spans opened by ``a`` (earliest opener) and closed by ``A``, with the
    closer's amount as the accumulated total."""
    iv = flag_intervals_from(segmented_rows(hourly))
    return iv.where((F.col("opener") == "a") & (F.col("closer") == "A")).select(
        *M,
        F.col("open_date").alias("start_date"),
        F.col("open_hour").alias("start_hour"),
        F.col("close_date").alias("end_date"),
        F.col("close_hour").alias("end_hour"),
        "length_hours",
        F.col("close_amount").alias("amount"),
        (F.col("close_date") > F.col("open_date")).alias("crosses_day"),
    )


def coverage_by_state_year(coverage: DataFrame) -> DataFrame:
    """Counts of full, partial and missing months and mean coverage per state-year."""
    return (
        coverage.withColumn("state_code", F.substring("station", 1, 2))
        .withColumn("year", F.substring("period", 1, 4).try_cast("int"))
        .groupBy("state_code", "year")
        .agg(
            F.count(F.lit(1)).alias("station_months"),
            F.count(F.when(F.col("cov_flag") == "F", 1)).alias("full"),
            F.count(F.when(F.col("cov_flag") == "P", 1)).alias("partial"),
            F.count(F.when(F.col("cov_flag") == "M", 1)).alias("missing"),
            F.count_distinct("station").alias("stations"),
            F.avg("coverage").alias("mean_coverage"),
        )
    )
