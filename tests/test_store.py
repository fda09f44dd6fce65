"""Key-checked loads: first row wins, stored rows never change, reruns and
replays insert nothing twice."""

import datetime as dt

from pyspark.sql import functions as F

from builders import settlement_exports, settlement_line, trade_exports, trade_line, ts
from crudeflow.operators import append_after_high_water, insert_new_rows, read_table, replace_table
from crudeflow.plans.settlements import load_settlement_exports, stored_settlements
from crudeflow.plans.trades import load_trade_exports, stored_trades
from crudeflow.schemas import SETTLEMENTS, TRADES


def _lines():
    return [
        settlement_line("f1", ts("2020-02-03"), 2, "2020-02-03", "WCX", "Mar-20", "-10.5"),
        settlement_line("f1", ts("2020-02-03"), 3, "2020-02-03", "CS", "Mar-20", "0.25"),
        # a later republication with a changed price: ignored
        settlement_line("f2", ts("2020-02-04"), 2, "2020-02-03", "WCX", "Mar-20", "-11.0"),
        # a made-up error page line and bad date, as a failed download gives: invalid
        settlement_line("f3", ts("2020-02-04"), 2, "<html>", None, None, None, None, None),
        settlement_line("f3", ts("2020-02-04"), 3, "#VALUE!", "WCX", "Mar-20", "1"),
        # codes keep case and spaces
        settlement_line("f4", ts("2020-02-05"), 2, "2020-02-04", "wcx ", "Mar-20", "N/A"),
    ]


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_first_row_wins_and_counts(spark, scratch):
    exports = settlement_exports(spark, _lines())
    audit, _ = load_settlement_exports(exports, f"{scratch}/s")
    assert (audit.inserted, audit.duplicate, audit.invalid) == (3, 1, 2)
    stored = read_table(spark, f"{scratch}/s", SETTLEMENTS)
    assert _sorted(stored) == _sorted(stored_settlements(exports))
    wcx = stored.filter((F.col("market") == "WCX")).first()
    assert float(wcx["settlement_value"]) == -10.5


def test_rerun_and_split_runs_equal_one_run(spark, scratch):
    exports = settlement_exports(spark, _lines())
    path = f"{scratch}/s"
    load_settlement_exports(exports.filter(F.col("landed_at") < ts("2020-02-04", 0)), path)
    load_settlement_exports(exports.filter(F.col("landed_at") >= ts("2020-02-04", 0)), path)
    again, _ = load_settlement_exports(exports, path)
    assert again.inserted == 0
    assert _sorted(read_table(spark, path, SETTLEMENTS)) == _sorted(stored_settlements(exports))


def test_replayed_batch_rewrites_instead_of_duplicating(spark, scratch):
    exports = settlement_exports(spark, _lines())
    path = f"{scratch}/s"
    load_settlement_exports(exports, path, batch_id=1)
    load_settlement_exports(exports, path, batch_id=1)
    assert read_table(spark, path).count() == 3


def test_trades_skip_footers_and_amendments(spark, scratch):
    day1, day2 = dt.datetime(2020, 2, 10, 8), dt.datetime(2020, 2, 12, 8)
    lines = [
        trade_line("e1", day1, 2, 11, volume=100),
        trade_line("e1", day1, 3, 12),
        trade_line("e1", day1, 4, None, market="Total"),
        trade_line("e2", day2, 2, 11, volume=999),  # amended copy: ignored
        trade_line("e2", day2, 3, 13, market=None),
    ]
    exports = trade_exports(spark, lines)
    audit, _ = load_trade_exports(exports, f"{scratch}/t")
    assert (audit.inserted, audit.duplicate, audit.invalid) == (3, 1, 1)
    stored = read_table(spark, f"{scratch}/t", TRADES)
    assert stored.filter("ref_no = 11").first()["volume"] == 100
    assert _sorted(stored) == _sorted(stored_trades(exports))


def test_high_water_append(spark, scratch):
    path = f"{scratch}/spot"
    rows = spark.createDataFrame([(dt.date(2020, 1, d), d) for d in (2, 3)], "settlement_date date, v int")
    assert append_after_high_water(rows, path, "settlement_date") == 2
    later = spark.createDataFrame([(dt.date(2020, 1, d), d) for d in (1, 3, 6)], "settlement_date date, v int")
    assert append_after_high_water(later, path, "settlement_date") == 1
    assert append_after_high_water(later, path, "settlement_date") == 0
    assert sorted(r[1] for r in spark.read.parquet(path).collect()) == [2, 3, 6]


def test_append_insert_and_append_keep_every_row(spark, scratch):
    path = f"{scratch}/spot"

    def rows(*days):
        return spark.createDataFrame([(dt.date(2020, 1, d), d) for d in days], "settlement_date date, v int")

    key = ["settlement_date"]
    replace_table(rows(2), path)
    assert append_after_high_water(rows(2, 5), path, "settlement_date") == 1
    audit, _ = insert_new_rows(rows(3, 5), path, key, key, F.lit(True), ["settlement_date", "v"], rows(1).schema)
    assert (audit.inserted, audit.duplicate) == (1, 1)
    assert append_after_high_water(rows(4, 6), path, "settlement_date") == 1
    assert sorted(r["v"] for r in read_table(spark, path).collect()) == [2, 3, 5, 6]


def test_append_of_nothing_leaves_an_empty_table(spark, scratch):
    none = spark.createDataFrame([], "settlement_date date, v int")
    assert append_after_high_water(none, f"{scratch}/spot", "settlement_date") == 0
    assert read_table(spark, f"{scratch}/spot", none.schema).count() == 0
    assert replace_table(none, f"{scratch}/replaced").count() == 0
