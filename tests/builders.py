"""Small export tables built by the tests; every row is made up for the test."""

from __future__ import annotations

import datetime as dt

from crudeflow.schemas import SETTLEMENT_EXPORT, TRADE_EXPORT


def settlement_line(file, landed, line, date, market, instrument, price,
                    start="2020-03-01", end="2020-03-31"):
    return (file, landed, line, date, "Made-up Crude", "Somewhere", "Pipeline", "Index", market,
            "X-1", instrument, price, start, end)


def settlement_exports(spark, lines):
    return spark.createDataFrame(lines, SETTLEMENT_EXPORT)


def trade_line(file, downloaded, row, ref_no, market="WCX", volume=310000, uom="BBLS",
               start=dt.date(2020, 3, 1), end=dt.date(2020, 3, 31), price=-10.0,
               traded=dt.datetime(2020, 2, 10, 9, 30), instrument="Mar-20"):
    return (file, downloaded, row, ref_no, market, "Terminal", "Line", "CMA", instrument, start, end,
            volume, uom, price, traded, "Physical", "Physical Delivery", "BBLS", "N")


def trade_exports(spark, lines):
    return spark.createDataFrame(lines, TRADE_EXPORT)


def ts(day: str, hour: int = 18) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)
