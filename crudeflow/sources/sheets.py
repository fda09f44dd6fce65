"""Readers for the small hand-kept sheets, one CSV file per sheet.

Columns are found by heading, in any order, ignoring case and taking spaces
and underscores as equal; unknown ones are ignored.  A sheet that lacks a
heading, or holds a date that cannot be read, fails the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crudeflow.functions.parsing import any_date, strict
from crudeflow.sources.exports import DATE_FORMS

# Accepted headings of each column; a sheet may put words before them.
BID_WEEK_HEADINGS = {"bid_week": ["Bid Week"], "start_date": ["Start Date"], "end_date": ["End Date"]}
CALENDAR_HEADINGS = {
    "year": ["Year"],
    "delivery_month": ["Delivery Month"],
    "first_trade": ["First Trade"],
    "last_trade": ["Last Trade"],
    "nos_date": ["NOS Date", "Notice of Shipments (NOS)"],
}
HOLIDAY_HEADINGS = {
    "year": ["Year"],
    "holiday": ["Holiday", "Holidays"],
    "observed": ["Observed", "Observed Holiday or Early Close"],
}


def _sheet(spark: SparkSession, path: str, headings: Mapping[str, Sequence[str]]) -> DataFrame:
    sheet = spark.read.csv(path, header=True, escape='"', multiLine=True)
    found = {c.strip("\ufeff ").lower().replace("_", " "): c for c in sheet.columns}
    columns = []
    for name, accepted in headings.items():
        endings = tuple(h.lower() for h in accepted)
        match = [found[h] for h in endings if h in found] or [c for h, c in found.items() if h.endswith(endings)]
        if not match:
            raise ValueError(f"{path} has no column {accepted[0]!r}")
        columns.append(sheet[f"`{match[0]}`"].alias(name))
    return sheet.select(*columns)


def read_bid_weeks(spark: SparkSession, path: str) -> DataFrame:
    """The bid-week history sheet, as text (parse it with ``bid_weeks_parsed``)."""
    return _sheet(spark, path, BID_WEEK_HEADINGS)


def read_calendar_sheet(spark: SparkSession, path: str, date_forms: Sequence[str] = DATE_FORMS) -> DataFrame:
    """The current nomination calendar sheet with its declared types."""
    sheet = _sheet(spark, path, CALENDAR_HEADINGS)
    dates = {c: strict(any_date(c, date_forms), c, c) for c in CALENDAR_HEADINGS if c != "year"}
    return sheet.withColumns({"year": F.col("year").cast("int"), **dates})


def read_holiday_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The holiday sheet; year typed, the rest kept as text."""
    return _sheet(spark, path, HOLIDAY_HEADINGS).withColumn("year", F.col("year").cast("int"))
