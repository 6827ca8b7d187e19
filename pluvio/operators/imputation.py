"""Estimates for hours inside charged missing spans.

Each charged span (see ``pluvio.operators.coverage``) is expanded into its
hours; a span never leaves its station-month, so one span yields at most 744
rows.  Every missing hour is paired with the station's nearest stations
(exact k nearest, see ``pluvio.operators.neighbors``).  A neighbour takes part
when it reported in that month and was neither missing nor accumulating at that hour; in the
sparse series an hour without a row is a dry hour, so its reading is 0.  An
hour whose row is unusable, a span marker or an accumulated total tells
nothing about that hour, and that neighbour is left out for it.
Readings are converted to the station's units (one hundredth of an inch is
2.54 tenths of a millimetre) and combined with inverse-square-distance
weights.  Hours without a usable neighbour keep a NULL estimate.

The station's own readings set the level: a neighbour's reading is multiplied by
how much more or less rain the station reads than that neighbour, over the months
that both read without a gap (the normal-ratio method).  Pairs with too few such
months, or without rain in them, are taken as equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import flags
from pluvio.operators import coverage, neighbors
from pluvio.session import cut_lineage

# Tenths of a millimetre per hundredth of an inch.
TENTHS_MM_PER_HUNDREDTH_INCH = 2.54
# Distances below this are treated as this, so a co-located gauge does not
# take all the weight.
MIN_DISTANCE_KM = 1.0
# Common complete months that a comparison of two gauges needs.
MIN_COMMON_MONTHS = 12


def span_hours(hourly: DataFrame) -> DataFrame:
    """One row per hour between an opener and its closer: station, period, date,
    hour, the station-month's units (``HI`` when its smallest units value is
    ``HI``, else ``HT``), and whether the span is ``charged`` as missing."""
    iv = coverage.flag_intervals_from(coverage.segmented_rows(hourly)).where(F.col("length_hours") > 0)
    start = F.unix_date("open_date").cast("long") * 24 + F.floor(F.col("open_hour") / 100)
    end = F.unix_date("close_date").cast("long") * 24 + F.floor(F.col("close_hour") / 100)
    month = coverage.month_units(hourly).toDF("of_station", "of_period", "min_is_hi")
    same = (F.col("station") == F.col("of_station")) & F.col("period").eqNullSafe(F.col("of_period"))
    units = F.when(F.col("min_is_hi"), "HI").otherwise("HT")
    hours = iv.join(month, same).select(
        "station", "period", units.alias("units"), "charged",
        F.explode(F.sequence(start, end)).alias("abs_hour"),
    )
    return hours.select(
        "station", "period", "units", "charged",
        F.date_from_unix_date(F.floor((F.col("abs_hour") - 1) / 24).cast("int")).alias("read_date"),
        (((F.col("abs_hour") - 1) % 24 + 1) * 100).cast("int").alias("read_hour"),
    ).distinct()


def _to_units(amount, from_units, to_units):
    factor = (
        F.when(from_units == to_units, F.lit(1.0))
        .when((from_units == "HI") & (to_units == "HT"), F.lit(TENTHS_MM_PER_HUNDREDTH_INCH))
        .when((from_units == "HT") & (to_units == "HI"), F.lit(1 / TENTHS_MM_PER_HUNDREDTH_INCH))
    )
    return amount * factor


def rain_ratios(near: DataFrame, readings: DataFrame, min_months: int = MIN_COMMON_MONTHS) -> DataFrame:
    """How much rain a station reads for each unit that a neighbour reads: ``ratio``.

    ``near`` has pairs of ``station`` and ``neighbor``.  ``readings`` has one row per
    ``neighbor``, ``read_date`` and ``read_hour`` with its reading ``r`` and whether it is
    ``unusable``.  Only months without an unusable hour on either side count.
    """
    depth = _to_units(F.col("r.amount").cast("double"), F.col("r.units"), F.lit("HT"))
    months = (
        readings.groupBy("neighbor", F.trunc("read_date", "month").alias("month"))
        .agg(F.sum(depth).alias("depth"), F.max("unusable").alias("gap"))
        .where(~F.col("gap") & F.col("depth").isNotNull())
        .drop("gap")
    )
    own = months.select(F.col("neighbor").alias("station"), "month", F.col("depth").alias("own_depth"))
    return (
        near.select("station", "neighbor")
        .join(own, "station")
        .join(months, ["neighbor", "month"])
        .groupBy("station", "neighbor")
        .agg(F.sum("own_depth").alias("own"), F.sum("depth").alias("other"), F.count(F.lit(1)).alias("months"))
        .where((F.col("months") >= min_months) & (F.col("own") > 0) & (F.col("other") > 0))
        .select("station", "neighbor", (F.col("own") / F.col("other")).alias("ratio"))
    )


def missing_span_imputation(hourly: DataFrame, daily: DataFrame, master: DataFrame, k: int = 5) -> DataFrame:
    """Estimated amount for every hour inside a charged missing span."""
    spans = span_hours(hourly)
    missing = spans.where("charged").drop("charged").distinct()
    pairs = cut_lineage(neighbors.nearest_stations(master, k).select("station", "neighbor", "distance_km"))
    active = (
        hourly.select(F.col("station").alias("neighbor"), "period")
        .unionByName(daily.select(F.col("station").alias("neighbor"), "period"))
        .distinct()
    )
    unusable = (
        F.coalesce(F.col("flag2").isin(*flags.UNUSABLE_FLAG2), F.lit(False))
        | F.coalesce(F.col("flag1").isin(*flags.OPENERS, *flags.CLOSERS), F.lit(False))
        | F.col("amount").eqNullSafe(F.lit(flags.PLACEHOLDER_AMOUNT))
        | F.col("amount").isNull()
    )
    readings = (
        hourly.groupBy(F.col("station").alias("neighbor"), "read_date", "read_hour")
        .agg(
            F.min(F.when(~unusable, F.struct("units", "amount"))).alias("r"),
            F.max(unusable).alias("unusable"),
        )
    )
    near = pairs.join(rain_ratios(pairs, readings), ["station", "neighbor"], "left").fillna(1.0, ["ratio"])
    # An accumulation tells its total only, so its hours are as unknown as missing ones.
    gaps = spans.select(
        F.col("station").alias("neighbor"), "read_date", "read_hour", F.lit(True).alias("gap")
    ).distinct()
    cand = (
        missing.join(near, "station")
        .join(active, ["neighbor", "period"], "left_semi")
        .join(gaps, ["neighbor", "read_date", "read_hour"], "left")
        .where(F.col("gap").isNull())
        .join(readings, ["neighbor", "read_date", "read_hour"], "left")
        .where(~F.coalesce(F.col("unusable"), F.lit(False)))
    )
    value = F.coalesce(_to_units(F.col("r.amount").cast("double"), F.col("r.units"), F.col("units")), F.lit(0.0))
    value = value * F.col("ratio")
    weight = 1.0 / F.pow(F.greatest(F.col("distance_km"), F.lit(MIN_DISTANCE_KM)), 2)
    est = cand.groupBy("station", "period", "read_date", "read_hour", "units").agg(
        (F.sum(value * weight) / F.sum(weight)).alias("est_amount"),
        F.count(F.lit(1)).alias("neighbors_used"),
    )
    return (
        missing.join(est, ["station", "period", "read_date", "read_hour", "units"], "left")
        .select(
            "station", "period", "read_date", "read_hour", "units", "est_amount",
            F.coalesce("neighbors_used", F.lit(0)).alias("neighbors_used"),
        )
    )
