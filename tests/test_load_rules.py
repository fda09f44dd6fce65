"""Rules of the loads and of the spot series, each on a few made-up rows."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from builders import settlement_exports, settlement_line, trade_exports, ts
from crudeflow.operators.store import load_counts, read_table
from crudeflow.plans.prices import spot_prices
from crudeflow.plans.settlements import load_settlement_exports, stored_settlements
from crudeflow.schemas import CALENDAR
from crudeflow.sources import read_source


def test_spot_fails_on_any_date_after_the_calendar(spark):
    calendar = spark.createDataFrame([(2020, dt.date(2020, 3, 1), dt.date(2020, 2, 3), dt.date(2020, 2, 14), dt.date(2020, 2, 18))], CALENDAR)
    lines = [settlement_line("f", ts("2020-02-17"), 2, "2020-02-17", "WCX", "Mar-20", "-10")]
    assert spot_prices(stored_settlements(settlement_exports(spark, lines)), calendar).count() == 1
    # A quarter is never spot, but its date needs a notice date all the same.
    lines.append(settlement_line("f", ts("2020-02-18"), 3, "2020-02-18", "WCX", "Q2-2020", "-9"))
    with pytest.raises(PySparkException, match="no later notice-of-shipments date for 2020-02-18"):
        spot_prices(stored_settlements(settlement_exports(spark, lines)), calendar).collect()


def test_counts_of_every_load_are_stored(spark, scratch):
    lines = [
        settlement_line("f1", ts("2020-02-03"), 2, "2020-02-03", "WCX", "Mar-20", "-10.5"),
        settlement_line("f1", ts("2020-02-03"), 3, "2020-02-03", "WCX", "Mar-20", "-10.6"),
        settlement_line("f1", ts("2020-02-03"), 4, "0000-00-00", "WCX", "Mar-20", "1"),
    ]
    for _ in range(2):
        load_settlement_exports(settlement_exports(spark, lines), f"{scratch}/s")
    found = load_counts(spark, f"{scratch}/s").orderBy("load_batch").select("inserted", "duplicate", "invalid")
    assert [tuple(r) for r in found.collect()] == [(1, 1, 1), (0, 2, 1)]


def test_exports_are_read_with_their_schema(spark, scratch):
    # A table written without one of its columns and with another one.
    spark.sql("SELECT 'f' AS export_file, 1 AS surplus").write.parquet(f"{scratch}/trade_exports.parquet")
    row = read_source(spark, scratch, "trade_exports").first()
    assert row["export_file"] == "f" and row["ref_no"] is None and "surplus" not in row
