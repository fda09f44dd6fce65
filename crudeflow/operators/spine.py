"""Expected settlement days, and the ones with nothing stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default look-back of the settlement download, in calendar months.
LOOKBACK_MONTHS = 3


def date_spine(spark: SparkSession, start: dt.date | None = None, end: dt.date | None = None,
               as_of: dt.date | None = None, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Expected days as ``settlement_date``.

    With both ``start`` and ``end``: every day from start to end inclusive,
    weekends too; none when end is before start.  Otherwise the Monday-to-
    Friday days from yesterday (``as_of`` minus one day) minus ``months``
    calendar months to yesterday, inclusive.  Holidays are not removed.
    """
    if start is not None and end is not None:
        lo, hi = F.lit(start), F.lit(end)
        days = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
        return spark.range(1).select(F.explode(days).alias("settlement_date"))
    if as_of is None:
        as_of = dt.date.today()
    yesterday = F.date_sub(F.lit(as_of), 1)
    first = F.add_months(yesterday, -months)
    spine = spark.range(1).select(F.explode(F.sequence(first, yesterday)).alias("settlement_date"))
    return spine.filter(~F.dayofweek("settlement_date").isin(1, 7))


def missing_dates(spine: DataFrame, stored_dates: DataFrame) -> DataFrame:
    """Spine days with no stored row; one stored row of any market marks a day."""
    # The spine is a few dozen days: broadcast it to prune the stored dates
    # before they are made distinct.
    loaded = (
        stored_dates.select("settlement_date")
        .join(F.broadcast(spine), "settlement_date", "left_semi")
        .distinct()
    )
    return spine.join(loaded, "settlement_date", "left_anti")
