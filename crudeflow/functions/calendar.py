"""Calendar expressions: bid-week labels, notice-of-shipments days, periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crudeflow.functions.parsing import ColumnOrName, _col


def parse_delivery_month(c: ColumnOrName) -> Column:
    """``'April 2014 Delivery'`` to 2014-04-01; outer spaces ignored; else null."""
    label = F.regexp_replace(F.trim(_col(c)), r"\s*Delivery$", "")
    return F.try_to_date(F.concat(F.lit("1 "), label), "d MMMM yyyy")


def next_weekday(d: ColumnOrName) -> Column:
    """First Monday-to-Friday strictly after ``d``; holidays are not considered."""
    d = _col(d)
    dow = F.dayofweek(d)  # 1 = Sunday ... 6 = Friday, 7 = Saturday
    return F.date_add(d, F.when(dow == 6, 3).when(dow == 7, 2).otherwise(1))


def parse_observed_holiday(c: ColumnOrName) -> Column:
    """``'Monday February 17, 2020'`` to 2020-02-17; null when it does not parse.

    Outer spaces are removed, then the first word (the weekday) and one space.
    """
    rest = F.regexp_replace(F.trim(_col(c)), r"^[^ ]* ?", "")
    return F.try_to_date(rest, "MMMM d, yyyy")


def first_of_month(d: ColumnOrName) -> Column:
    return F.trunc(_col(d), "month")


def contract_period(d: ColumnOrName) -> Column:
    """A delivery month as the report label ``'(M, yyyy)'``, e.g. ``'(1, 2020)'``."""
    d = _col(d)
    return F.format_string("(%d, %d)", F.month(d), F.year(d))
