"""The one-pass replay of the daily spot job equals running the job day by day."""

import datetime as dt

from pyspark.sql import functions as F

from builders import settlement_exports, settlement_line, ts
from crudeflow.operators import read_table
from crudeflow.plans.calendars import build_calendar
from crudeflow.plans.prices import append_spot, repair_spot, spot_backfill_gaps, spot_incremental, spot_prices
from crudeflow.plans.settlements import (
    load_settlement_exports,
    settlement_winners,
    stored_settlements,
)
from crudeflow.schemas import CALENDAR, SPOT

D = dt.date


def _calendar(spark):
    current = spark.createDataFrame(
        [(2020, D(2020, 3, 1), D(2020, 2, 3), D(2020, 2, 14), D(2020, 2, 17)),
         (2020, D(2020, 4, 1), D(2020, 3, 2), D(2020, 3, 18), D(2020, 3, 19)),
         (2020, D(2020, 5, 1), D(2020, 4, 1), D(2020, 4, 17), D(2020, 4, 20))], CALENDAR)
    bid_weeks = spark.createDataFrame([("January 2020 Delivery", "12/2/2019", "12/13/2019")],
                                      "bid_week string, start_date string, end_date string")
    return build_calendar(current, bid_weeks)


def _exports(spark):
    lines = []
    days = ["2020-02-12", "2020-02-13", "2020-02-14", "2020-02-18", "2020-02-19"]
    for i, day in enumerate(days):
        for market, price in (("WCX", "-12.1"), ("CS", "0.3")):
            lines.append(settlement_line(f"d{day}", ts(day), 2 + len(lines), day, market, "Mar-20", price))
            lines.append(settlement_line(f"d{day}", ts(day), 3 + len(lines), day, market, "Apr-20", price,
                                         "2020-04-01", "2020-04-30"))
    # 2020-02-13 for a new market lands late, after later days reached spot
    lines.append(settlement_line("late", ts("2020-02-20"), 2, "2020-02-13", "LSX", "Mar-20", "-5"))
    # a day landed late but newer than anything in spot still enters
    lines.append(settlement_line("next", ts("2020-02-21"), 2, "2020-02-20", "LSX", "Apr-20", "-6",
                                 "2020-04-01", "2020-04-30"))
    return settlement_exports(spark, lines)


def test_replay_equals_daily_runs(spark, scratch):
    exports = _exports(spark)
    calendar = _calendar(spark)
    table, spot_path = f"{scratch}/settlements", f"{scratch}/spot"
    landing_days = sorted({r[0] for r in exports.select(F.to_date("landed_at")).collect()})
    for day in landing_days:
        load_settlement_exports(exports.filter(F.to_date("landed_at") <= F.lit(day)), table)
        append_spot(spot_prices(read_table(spark, table, None).drop("load_batch"), calendar), spot_path)
    daily = sorted(tuple(r) for r in read_table(spark, spot_path, SPOT).collect())

    stored = settlement_winners(exports).withColumn("landed_on", F.to_date("landed_at"))
    full = spot_prices(stored_settlements(exports), calendar)
    incremental = spot_incremental(spot_prices(stored, calendar, carry=["landed_on"]))
    replay = sorted(tuple(r) for r in incremental.collect())
    assert replay == daily
    gaps = spot_backfill_gaps(full, incremental).collect()
    assert [(r["settlement_date"], r["market"]) for r in gaps] == [(D(2020, 2, 13), "LSX")]
    assert (D(2020, 2, 20), "LSX") in {(r[0], r[1]) for r in replay}


def test_repaired_spot_table_equals_the_full_rebuild(spark, scratch):
    winners = settlement_winners(_exports(spark)).withColumn("landed_on", F.to_date("landed_at"))
    full = spot_prices(winners, _calendar(spark), carry=["landed_on"])
    path = f"{scratch}/spot"
    append_spot(spot_incremental(full), path)
    gaps = spot_backfill_gaps(full.select(*SPOT.fieldNames()), read_table(spark, path, SPOT))
    audit, _ = repair_spot(gaps, path)
    assert audit.inserted == 1
    stored = read_table(spark, path, SPOT).collect()
    assert sorted(map(str, stored)) == sorted(map(str, full.select(*SPOT.fieldNames()).collect()))
