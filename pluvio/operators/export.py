"""Render stored facts back into fixed-width observation lines.

One line per distinct daily row, carrying the distinct hourly rows of its
station-day in hour order and the daily total last, in the delivered layout
(see ``pluvio.functions.layout``).  Parsing the output gives the rows back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K = ["station", "read_date"]


def _flag(c):
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(" ")).otherwise(F.col(c))


def _group_text(hour, amount, f1, f2):
    return F.concat(
        F.format_string("%04d", hour), F.lit(" "), F.format_string("%05d", amount), f1, f2
    )


def export_fixed_width_lines(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Hourly rows without an hour or an amount cannot be written in the
    format and are left out of the line; a daily row without a total gives a
    NULL line."""
    hours = (
        hourly.where(F.col("read_hour").isNotNull() & F.col("amount").isNotNull())
        .distinct()
        .select(*K, "read_hour", "amount", _flag("flag1").alias("flag1"), _flag("flag2").alias("flag2"))
        .groupBy(*K)
        .agg(F.array_sort(F.collect_list(F.struct("read_hour", "amount", "flag1", "flag2"))).alias("hrs"))
    )
    d = daily.distinct().join(hours, K, "left")
    groups = F.coalesce(F.col("hrs"), F.array().cast(hours.schema["hrs"].dataType))
    hour_text = F.array_join(
        F.transform(
            groups,
            lambda g: F.concat(
                F.format_string("%04d", g["read_hour"]), F.lit(" "),
                F.format_string("%05d", g["amount"]), g["flag1"], g["flag2"],
            ),
        ),
        "",
    )
    value = F.concat(
        F.lit("HPD"), F.col("station"), F.lit("00HPCP"), F.col("units"),
        F.date_format("read_date", "yyyy"), F.date_format("read_date", "MM"), F.lit("00"),
        F.date_format("read_date", "dd"),
        F.format_string("%03d", F.size(groups) + 1),
        hour_text,
        _group_text(F.lit(2500), F.col("amount"), _flag("flag1"), _flag("flag2")),
    )
    return d.select(*K, F.when(F.col("amount").isNotNull(), value).alias("value"))
