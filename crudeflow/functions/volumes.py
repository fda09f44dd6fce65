"""Traded volume in mixed units to barrels per day over the delivery period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crudeflow.functions.parsing import ColumnOrName, _col

# Barrels in one cubic metre, and in one exchange contract.
BARRELS_PER_CUBIC_METRE = 6.2898
BARRELS_PER_CONTRACT = 1000

# Units a trade volume can be converted from, compared exactly.
KNOWN_UNITS = ["BBLS", "M3", "CONTRACT", "BBLS_PER_DAY"]


def delivery_days(start: ColumnOrName, end: ColumnOrName, inclusive: bool = False) -> Column:
    """Days in the delivery period: ``end - start``, plus one when inclusive."""
    days = F.datediff(_col(end), _col(start))
    return days + 1 if inclusive else days


def volume_reject_reason(volume: ColumnOrName, uom: ColumnOrName, start: ColumnOrName,
                         end: ColumnOrName, days: ColumnOrName) -> Column:
    """Why a volume cannot become a daily rate, or null when it can."""
    volume, uom, start, end, days = map(_col, (volume, uom, start, end, days))
    return (
        F.when(volume.isNull() | start.isNull() | end.isNull() | uom.isNull(), F.lit("missing_value"))
        .when(~uom.isin(KNOWN_UNITS), F.lit("unknown_unit"))
        .when((days == 0) & (uom != "BBLS_PER_DAY"), F.lit("zero_days"))
    )


def barrels_per_day(volume: ColumnOrName, uom: ColumnOrName, days: ColumnOrName,
                    reject_reason: ColumnOrName) -> Column:
    """The daily rate in barrels, null for rejected volumes.

    ``BBLS`` volume/days, ``M3`` volume*6.2898/days, ``CONTRACT``
    volume*1000/days, ``BBLS_PER_DAY`` as it is.  Negative days give negative
    rates.
    """
    volume, uom, days, reject_reason = map(_col, (volume, uom, days, reject_reason))
    v = volume.cast("double")
    d = days.cast("double")
    rate = (
        F.when(uom == "BBLS", F.try_divide(v, d))
        .when(uom == "M3", F.try_divide(v * F.lit(BARRELS_PER_CUBIC_METRE), d))
        .when(uom == "CONTRACT", F.try_divide(v * F.lit(float(BARRELS_PER_CONTRACT)), d))
        .when(uom == "BBLS_PER_DAY", v)
    )
    return F.when(reject_reason.isNull(), rate)


def delivery_months(start: ColumnOrName, end: ColumnOrName, inclusive: bool = False) -> Column:
    """First days of the months holding a delivery day, ascending.

    Delivery days are ``(start, end]`` by default, so a January contract from
    the 1st to the 31st touches January only; with ``inclusive`` they are
    ``[start, end]``.  Empty when the period holds no day.
    """
    start, end = _col(start), _col(end)
    step = F.expr("INTERVAL 1 MONTH")
    if inclusive:
        first, has_days = F.trunc(start, "month"), end >= start
    else:
        first, has_days = F.trunc(F.date_add(start, 1), "month"), end > start
    months = F.sequence(first, F.trunc(end, "month"), step)
    return F.when(has_days, months).otherwise(F.array().cast("array<date>"))
