"""Which settlement days to download next, and from where."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crudeflow.operators import date_spine, missing_dates
from crudeflow.plans.calendars import HOLIDAY

DEFAULT_TEMPLATE = "exports/settlements/YYYY/MM/settle_YYYYMMDD.csv"


def missing_settlement_dates(settlements: DataFrame, as_of: dt.date | None = None,
                             start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Expected days (see :func:`date_spine`) with no stored row of any market."""
    spine = date_spine(settlements.sparkSession, start=start, end=end, as_of=as_of)
    return missing_dates(spine, settlements)


def missing_dates_excluding_holidays(settlements: DataFrame, holidays: DataFrame,
                                     as_of: dt.date | None = None, start: dt.date | None = None,
                                     end: dt.date | None = None) -> DataFrame:
    """Missing days less full exchange holidays (early closes stay), so that
    holidays are not requested on every run."""
    closed = holidays.filter(F.col("holiday_type") == HOLIDAY).select(
        F.col("observed_date").alias("settlement_date")
    )
    missing = missing_settlement_dates(settlements, as_of=as_of, start=start, end=end)
    return missing.join(closed, "settlement_date", "left_anti")


def request_manifest(dates: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """One export location per date: every ``YYYY``, ``MM`` and ``DD`` in the
    template replaced by the zero-padded year, month and day."""
    d = F.col("settlement_date")
    location = F.lit(template)
    for token, fmt in (("YYYY", "yyyy"), ("MM", "MM"), ("DD", "dd")):
        location = F.replace(location, F.lit(token), F.date_format(d, fmt))
    return dates.select("settlement_date", location.alias("location"))


# Reference SQL (DuckDB) over the received tables for the default as-of date
# 2021-01-04 (yesterday 2021-01-03).

def _sql():
    from crudeflow.plans.calendars import BUILD_HOLIDAYS_SQL
    from crudeflow.plans.settlements import STORED_SETTLEMENTS_SQL

    missing = f"""
SELECT CAST(d AS DATE) AS settlement_date
FROM (SELECT unnest(generate_series(DATE '2021-01-03' - INTERVAL 3 MONTH, DATE '2021-01-03',
                                    INTERVAL 1 DAY)) AS d)
WHERE dayofweek(d) NOT IN (0, 6)
  AND CAST(d AS DATE) NOT IN (SELECT settlement_date FROM ({STORED_SETTLEMENTS_SQL}) s)
"""
    excluding = f"""
SELECT * FROM ({missing}) m
WHERE settlement_date NOT IN (SELECT observed_date FROM ({BUILD_HOLIDAYS_SQL}) h
                              WHERE holiday_type = 'Holiday' AND observed_date IS NOT NULL)
"""
    manifest = f"""
SELECT settlement_date,
       replace(replace(replace('{DEFAULT_TEMPLATE}', 'YYYY', strftime(settlement_date, '%Y')),
                       'MM', strftime(settlement_date, '%m')), 'DD', strftime(settlement_date, '%d'))
         AS location
FROM ({missing}) m
"""
    return missing, excluding, manifest


MISSING_SETTLEMENT_DATES_SQL, MISSING_DATES_EXCLUDING_HOLIDAYS_SQL, SETTLEMENT_REQUEST_MANIFEST_SQL = _sql()
