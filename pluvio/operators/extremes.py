"""Design rainfall: depths that are exceeded on average once in a number of years.

The yearly maxima of every duration are taken from sliding sums over the sparse
hourly readings.  A largest sum always ends in a wet hour, so windows over the
readings alone find it.  A station-year is one window partition of at most 8,784
hours.  Mean and spread of a station's maxima then give an extreme-value curve.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions import flags
from pluvio.operators import coverage
from pluvio.operators.comparison import millimetres

DURATIONS = (1, 2, 3, 6, 12, 24)
RETURN_YEARS = (2, 5, 10, 25, 50, 100)
LEAST_COVERAGE = 0.9
EULER_GAMMA = 0.5772156649


def counted_years(hourly: DataFrame) -> DataFrame:
    """``station`` and ``year`` where all twelve months are covered well enough."""
    months = coverage.station_coverage(hourly).where(F.col("coverage") >= LEAST_COVERAGE)
    year = F.substring("period", 1, 4).try_cast("int")
    return months.groupBy("station", year.alias("year")).count().where("count = 12").select("station", "year")


def yearly_maxima(hourly: DataFrame, durations: tuple[int, ...] = DURATIONS) -> DataFrame:
    """``station``, ``year``, ``duration_hours`` and ``max_mm`` of every counted year.

    Placeholders, unusable hours and ends of spans are no readings.  Of different
    readings of one hour the largest depth counts, and hours without one are dry.
    """
    usable = hourly.where(
        F.col("read_date").isNotNull() & F.col("read_hour").isNotNull() & F.col("amount").isNotNull()
        & (F.col("amount") != flags.PLACEHOLDER_AMOUNT)
        & ~F.coalesce(F.col("flag2").isin(*flags.UNUSABLE_FLAG2), F.lit(False))
        & ~F.coalesce(F.col("flag1").isin(*flags.OPENERS, *flags.CLOSERS), F.lit(False))
    )
    hour = F.unix_date("read_date") * 24 + F.col("read_hour") / 100
    hours = usable.groupBy("station", F.year("read_date").alias("year"), hour.alias("hour")).agg(
        F.max(millimetres(F.col("amount"), F.col("units") == "HI")).alias("mm")
    )
    in_time = Window.partitionBy("station", "year").orderBy("hour")
    sums = [F.sum("mm").over(in_time.rangeBetween(1 - d, 0)).alias(f"mm_{d}") for d in durations]
    largest = hours.repartition("station", "year").select("station", "year", *sums).groupBy("station", "year").agg(
        *[F.max(f"mm_{d}").alias(f"mm_{d}") for d in durations]
    )
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("duration_hours"), F.coalesce(f"mm_{d}", F.lit(0.0)).alias("max_mm")) for d in durations]))
    return counted_years(hourly).join(largest, ["station", "year"], "left").select("station", "year", each.alias("m")).select(
        "station", "year", "m.*"
    )


def design_rainfall_depths(maxima: DataFrame, return_years: tuple[int, ...] = RETURN_YEARS) -> DataFrame:
    """Depth per station, duration and return period, from at least two yearly maxima.

    A Gumbel distribution is fitted by the mean and the sample standard deviation.
    """
    fitted = maxima.groupBy("station", "duration_hours").agg(
        F.count(F.lit(1)).alias("years"), F.avg("max_mm").alias("mean"), F.stddev_samp("max_mm").alias("spread")
    ).where("years > 1")
    factor = lambda t: -math.sqrt(6) / math.pi * (EULER_GAMMA + math.log(math.log(t / (t - 1))))
    curve = F.explode(F.array(*[F.struct(F.lit(t).alias("return_years"), F.lit(factor(t)).alias("factor")) for t in return_years]))
    return fitted.select("*", curve.alias("c")).select(
        "station", "duration_hours", "c.return_years", "years", (F.col("mean") + F.col("spread") * F.col("c.factor")).alias("depth_mm")
    )
