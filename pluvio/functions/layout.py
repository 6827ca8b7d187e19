"""Fixed-width layouts of observation and station-history lines.

An observation line holds one station-day.  Positions are 1-based characters:

* station 4-9 (its first two characters are the state code), units 16-17,
  year 18-21, month 22-23, day 26-27;
* n, the number of value groups including the daily total, 28-30;
* group i (0 <= i < n) starts at 31 + 12 i: hour (4), amount (6, a sign
  blank or minus and digits), flag1 (1), flag2 (1).

The last group is the daily total; its hour (``2500``) is kept but never used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start and length of the header fields of an observation line.
OBS_STATION = (4, 6)
OBS_STATE = (4, 2)
OBS_UNITS = (16, 2)
OBS_YEAR = (18, 4)
OBS_MONTH = (22, 2)
OBS_DAY = (26, 2)
OBS_COUNT = (28, 3)
# First group starts here; each group is this wide.
GROUP_START = 31
GROUP_WIDTH = 12

# Station-history layout: (field, start, length, type), in table order.
STATION_FIELDS = (
    ("source_id", 1, 20, "string"),
    ("source", 22, 10, "string"),
    ("begin_date", 33, 8, "date"),
    ("end_date", 42, 8, "date"),
    ("station_status", 51, 20, "string"),
    ("ncdcstn_id", 72, 20, "string"),
    ("coop_id", 198, 20, "string"),
    ("ghcnd_id", 240, 20, "string"),
    ("name_pr_sh", 362, 30, "string"),
    ("name_coop_sh", 494, 30, "string"),
    ("nws_climate_div", 727, 10, "string"),
    ("state", 779, 10, "string"),
    ("county", 790, 50, "string"),
    ("nws_st_code", 841, 2, "string"),
    ("fips_country_code", 844, 2, "string"),
    ("nws_region", 948, 30, "string"),
    ("elev_ground", 990, 40, "double"),
    ("elev_barom", 1052, 40, "double"),
    ("lat", 1300, 20, "double"),
    ("lon", 1321, 20, "double"),
    ("relocation", 1353, 62, "string"),
    ("utc_offset", 1416, 16, "double"),
    ("ghcnmlt_id", 1575, 20, "string"),
    ("county_fips_code", 1596, 5, "string"),
    ("igra_id", 1755, 30, "string"),
    ("hpd_id", 1786, 20, "string"),
)


def field(value: Column, start_len: tuple[int, int]) -> Column:
    start, length = start_len
    return F.substring(value, start, length)


def count_expr(value: str = "value") -> Column:
    """n, when the count field is three digits, else NULL."""
    s, ln = OBS_COUNT
    return F.expr(
        f"CASE WHEN substring({value}, {s}, {ln}) RLIKE '^[0-9]{{3}}$' "
        f"THEN CAST(substring({value}, {s}, {ln}) AS INT) END"
    )


def date_expr(value: str = "value") -> Column:
    """The observation day when its digits form a real date from year 1."""
    ys, yl = OBS_YEAR
    ms, ml = OBS_MONTH
    ds, dl = OBS_DAY
    y = f"substring({value}, {ys}, {yl})"
    m = f"substring({value}, {ms}, {ml})"
    d = f"substring({value}, {ds}, {dl})"
    return F.expr(
        f"CASE WHEN {y} RLIKE '^[0-9]{{4}}$' AND {y} <> '0000' "
        f"AND {m} RLIKE '^[0-9]{{2}}$' AND {d} RLIKE '^[0-9]{{2}}$' "
        f"THEN try_to_date(concat({y}, '-', {m}, '-', {d}), 'yyyy-MM-dd') END"
    )


def _group_pos(offset: int) -> str:
    return f"{GROUP_START + offset} + {GROUP_WIDTH} * i"


def groups_valid_expr(value: str = "value", n: str = "n") -> Column:
    """True when every group's hour is four digits and amount is a signed integer.

    Most lines have all amounts padded with zeros, which one pattern tells; only the
    others are checked group by group.  The line must be long enough for ``n`` groups.
    """
    hour = f"substring({value}, {_group_pos(0)}, 4)"
    amount = f"trim(substring({value}, {_group_pos(4)}, 6))"
    padded = "[0-9]{4}[ -][0-9]{5}"
    return F.expr(
        f"substring({value}, {GROUP_START}) RLIKE '^(?:{padded}..)*+(?:{padded}.?)?$' "
        f"OR forall(sequence(0, {n} - 1), i -> {hour} RLIKE '^[0-9]{{4}}$' "
        f"AND {amount} RLIKE '^-?[0-9]+$')"
    )


def groups_expr(value: str = "value", n: str = "n") -> Column:
    """All n groups as ``array<struct<read_hour, amount, flag1, flag2>>``.

    Flags past the end of a right-trimmed line read as a blank.  Each group is cut out
    of the line once, since finding a character means counting from the line's start.
    """
    group = f"rpad(substring({value}, {_group_pos(0)}, {GROUP_WIDTH}), {GROUP_WIDTH}, ' ')"
    return F.expr(
        f"transform(transform(sequence(0, {n} - 1), i -> {group}), g -> named_struct("
        "'read_hour', CAST(substring(g, 1, 4) AS INT), 'amount', CAST(trim(substring(g, 5, 6)) AS INT), "
        "'flag1', substring(g, 11, 1), 'flag2', substring(g, 12, 1)))"
    )


def group_columns(index: Column, value: str = "value") -> list[Column]:
    """``read_hour``, ``amount``, ``flag1`` and ``flag2`` of the group at ``index``, as in ``groups_expr``.

    Without an array in between, Spark compiles these expressions, which reads lines several times faster.
    """
    group = F.rpad(F.substring(F.col(value), GROUP_START + GROUP_WIDTH * index, F.lit(GROUP_WIDTH)), GROUP_WIDTH, " ")
    return [
        F.substring(group, 1, 4).cast("int").alias("read_hour"),
        F.trim(F.substring(group, 5, 6)).cast("int").alias("amount"),
        F.substring(group, 11, 1).alias("flag1"),
        F.substring(group, 12, 1).alias("flag2"),
    ]


def min_length_expr(n: str = "n") -> Column:
    """Characters a line with n groups needs: up to the last group's amount."""
    return F.expr(f"{GROUP_START + 9} + {GROUP_WIDTH} * ({n} - 1)")
