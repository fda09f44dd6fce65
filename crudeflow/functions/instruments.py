"""Instrument (delivery-period) label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crudeflow.functions.parsing import ColumnOrName, _col

# Three-letter English month abbreviations, January to December; a label
# containing any of them names single months.
MONTH_ABBREVIATIONS = [
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
]

# Substrings that mark a label as anything but a single delivery month:
# a dual period, a half year, a quarter or a calendar year (case-sensitive).
NON_MONTHLY_MARKERS = ["/", "H", "Q", "Cal"]


def is_monthly(c: ColumnOrName) -> Column:
    """True when the label contains none of the non-monthly markers.

    Case-sensitive, so ``'JUNE 2020'`` is monthly and ``'MARCH 2020'`` (an
    ``H``) is not.  A null label is never monthly.
    """
    c = _col(c)
    has_marker = F.lit(False)
    for marker in NON_MONTHLY_MARKERS:
        has_marker = has_marker | c.contains(marker)
    return F.coalesce(~has_marker, F.lit(False))


def classify_instrument(c: ColumnOrName) -> Column:
    """``Monthly``, ``Half year``, ``Calendar year`` or ``Quarter``, by the first
    case-sensitive match in that order, with ``_dual`` for labels containing
    ``/``; null when nothing matches.
    """
    c = _col(c)
    names_month = F.lit(False)
    for month in MONTH_ABBREVIATIONS:
        names_month = names_month | c.contains(month)
    base = (
        F.when(names_month, F.lit("Monthly"))
        .when(c.contains("H"), F.lit("Half year"))
        .when(c.contains("Cal"), F.lit("Calendar year"))
        .when(c.contains("Q"), F.lit("Quarter"))
    )
    return F.when(c.contains("/"), F.concat(base, F.lit("_dual"))).otherwise(base)
