"""The bid-window index rebuilt from trades, on hand-built trades."""

import datetime as dt

import pytest

from builders import trade_exports, trade_line
from crudeflow.plans.trades import stored_trades
from crudeflow.plans.volumes import bid_window_index
from crudeflow.schemas import CALENDAR

D = dt.date
T = dt.datetime


def test_counts_whole_month_trades_inside_the_bid_week(spark):
    calendar = spark.createDataFrame(
        [(2020, D(2020, 3, 1), D(2020, 2, 3), D(2020, 2, 14), D(2020, 2, 17)),
         (2020, D(2020, 3, 1), D(2020, 2, 3), D(2020, 2, 14), D(2020, 2, 17))], CALENDAR)
    got_at = T(2020, 2, 10, 8)
    lines = [
        # inside the window, whole March: counted
        trade_line("e", got_at, 2, 1, market="WCX", volume=310000, price=-10.0, traded=T(2020, 2, 5, 9)),
        trade_line("e", got_at, 3, 2, market="WCX", volume=100, uom="BBLS_PER_DAY", price=-12.0,
                   traded=T(2020, 2, 14, 16)),
        # outside the window, a partial month, a rejected unit: not counted
        trade_line("e", got_at, 4, 3, market="WCX", volume=310000, traded=T(2020, 2, 17, 9)),
        trade_line("e", got_at, 5, 4, market="WCX", start=D(2020, 3, 2), traded=T(2020, 2, 5, 9)),
        trade_line("e", got_at, 6, 5, market="WCX", uom="TONNES", traded=T(2020, 2, 5, 9)),
        trade_line("e", got_at, 7, 6, market="LSX", volume=620000, price=-5.0, traded=T(2020, 2, 3, 9)),
    ]
    trades = stored_trades(trade_exports(spark, lines))
    rows = {r["market"]: r for r in bid_window_index(trades, calendar).collect()}
    assert set(rows) == {"WCX", "LSX"}
    wcx = rows["WCX"]
    assert wcx["trades"] == 2
    assert wcx["bbl_per_day"] == pytest.approx(round(310000 / 30 + 100, 1))
    assert wcx["m3"] == pytest.approx(round((310000 / 30 + 100) / 6.2898, 1))
    weighted = (310000 / 30 * -10.0 + 100 * -12.0) / (310000 / 30 + 100)
    assert wcx["avg_price"] == pytest.approx(round(weighted, 4))
    assert (wcx["bid_window"], wcx["window_start"], wcx["window_end"]) == ("Mar-20", D(2020, 2, 3), D(2020, 2, 14))
    assert rows["LSX"]["trades"] == 1
