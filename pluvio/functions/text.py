"""Typing of fixed-width text fields.

Fields are trimmed of white space at both ends and empty text becomes NULL.
Numbers and dates are typed only when the whole text has the expected shape;
anything else is NULL rather than an error, so a bad field never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"
_DATE8 = r"^[0-9]{8}$"


def clean_str(c: Column) -> Column:
    """Trim white space (tabs included) at both ends; empty becomes NULL."""
    t = F.regexp_replace(c, _EDGE_SPACE, "")
    return F.when(t != "", t)


def to_double(c: Column) -> Column:
    """Sign, digits and at most one decimal point; otherwise NULL."""
    t = clean_str(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def to_date8(c: Column) -> Column:
    """Eight digits ``yyyyMMdd`` forming a real date from year 1; otherwise NULL."""
    t = clean_str(c)
    return F.when(
        t.rlike(_DATE8) & (F.substring(t, 1, 4) != "0000"),
        F.try_to_date(t, "yyyyMMdd"),
    )
