"""Readers: the exchange tables as received, landed export files, sheets."""
from crudeflow.sources.sheets import read_bid_weeks, read_calendar_sheet, read_holiday_sheet
from crudeflow.sources.tables import read_source

__all__ = [
    "read_bid_weeks",
    "read_calendar_sheet",
    "read_holiday_sheet",
    "read_source",
]
