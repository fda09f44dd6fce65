"""One settlement job a day: the replay equals running the job day by day."""

import datetime as dt

from builders import settlement_exports, settlement_line, ts
from crudeflow.operators import read_table
from crudeflow.plans.daily import replay_daily_runs, run_daily_settlements
from crudeflow.schemas import CALENDAR, SETTLEMENTS, SPOT

DAY = dt.timedelta(days=1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_replay_equals_daily_runs(spark, scratch):
    # made-up files: the 3rd lands late, the 4th is republished after its load,
    # the 7th is a Saturday, and the last one is too old to be requested
    exports = settlement_exports(spark, [
        settlement_line("a", ts("2020-03-02"), 2, "2020-03-02", "WCX", "Mar-20", "-10"),
        settlement_line("b", ts("2020-03-04"), 2, "2020-03-04", "WCX", "Mar-20", "-11"),
        settlement_line("b", ts("2020-03-04"), 3, "2020-03-04", "WCX", "Apr-20", "-9", "2020-04-01", "2020-04-30"),
        settlement_line("c", ts("2020-03-06"), 2, "2020-03-03", "WCX", "Mar-20", "-12"),
        settlement_line("d", ts("2020-03-06"), 2, "2020-03-04", "NEW", "Mar-20", "-13"),
        settlement_line("e", ts("2020-03-07"), 2, "2020-03-07", "WCX", "Mar-20", "-14"),
        settlement_line("f", ts("2020-03-07"), 2, "2019-11-01", "WCX", "Mar-20", "-15"),
    ])
    months = [dt.date(2020, 3, 1), dt.date(2020, 4, 1)]
    calendar = spark.createDataFrame(
        [(2020, m, m, m + 20 * DAY, m + 24 * DAY) for m in months], CALENDAR)
    log, day = [], dt.date(2020, 3, 2)
    while day <= dt.date(2020, 3, 8):
        run = run_daily_settlements(exports, calendar, f"{scratch}/s", f"{scratch}/spot", day)
        loaded = run.requested_days - len(run.days_without_data)
        log.append((day, run.requested_days, loaded, run.audit.inserted, run.spot_rows_appended))
        day += DAY
    assert [r[2:] for r in log] == [(0, 0, 0), (1, 1, 1), (0, 0, 0), (1, 2, 1), (1, 1, 0), (0, 0, 0), (0, 0, 0)]
    replayed = replay_daily_runs(exports, calendar, f"{scratch}/s2", f"{scratch}/spot2")
    assert _rows(replayed) == log
    for name, schema in (("s", SETTLEMENTS), ("spot", SPOT)):
        assert _rows(read_table(spark, f"{scratch}/{name}", schema)) == _rows(read_table(spark, f"{scratch}/{name}2", schema))

    again = run_daily_settlements(exports, calendar, f"{scratch}/s", f"{scratch}/spot", dt.date(2020, 3, 8))
    assert again.audit.inserted == 0 and again.spot_rows_appended == 0
