"""As-of lookups against a search over all facts, volumes that follow amended
trades, and series checked by hand.  All trades and prices are made up."""

import datetime as dt
import random

from builders import settlement_exports, settlement_line, trade_exports, trade_line, ts
from crudeflow.operators import last_known
from crudeflow.plans.prices import continuous_prices
from crudeflow.plans.settlements import stored_settlements
from crudeflow.plans.trades import stored_trades
from crudeflow.plans.volumes import delivery_schedule
from crudeflow.schemas import CALENDAR
from crudeflow.streaming.amended_volumes import amended_volumes, stream_amended_volumes


def test_last_known_equals_a_search_over_all_facts(spark):
    draw = random.Random(3)
    start = dt.datetime(2020, 1, 1)

    def time():
        return None if draw.random() < 0.05 else start + dt.timedelta(hours=12 * draw.randrange(12))

    events = [(k, draw.choice(["a", "b", None]), time()) for k in range(200)]
    facts = [(draw.choice(["a", "b"]), start + dt.timedelta(hours=12 * draw.randrange(12)), draw.randrange(9), n) for n in range(60)]
    got = last_known(
        spark.createDataFrame(events, "id int, key string, at timestamp_ntz").repartition(3),
        spark.createDataFrame(facts, "key string, since timestamp_ntz, rank int, value int").repartition(3),
        ["key"], "at", "since", ["rank", "value"],
    )
    got = {r.id: r.known and tuple(r.known) for r in got.collect()}
    assert got == {
        k: max(((rank, n) for fact_key, since, rank, n in facts if fact_key == key and at and since <= at), default=None)
        for k, key, at in events
    }


def test_volumes_follow_amended_trades(spark, scratch):
    feb, mar = dt.date(2020, 2, 1), dt.date(2020, 3, 1)
    month = {feb: (feb, dt.date(2020, 2, 29)), mar: (mar, dt.date(2020, 3, 31))}

    def line(day, ref, delivered, volume, market="WCX"):
        start, end = month[delivered]
        return trade_line(f"e{day:02}", dt.datetime(2020, 1, day), ref or 0, ref, market, volume, "BBLS_PER_DAY", start, end)

    def land(name, *lines):
        trade_exports(spark, lines).coalesce(1).write.parquet(f"{scratch}/inbox/{name}")

    def run(checkpoint="checkpoint"):
        stream_amended_volumes(spark, f"{scratch}/inbox", f"{scratch}/store", f"{scratch}/{checkpoint}")
        rows = amended_volumes(spark, f"{scratch}/store").collect()
        return {(r.delivery_month, r.market): (r.first_volume, r.current_volume) for r in rows}

    land("a", line(10, 1, feb, 100), line(10, 2, feb, 50), line(10, None, feb, 7))
    assert run() == {(feb, "WCX"): (150, 150)}
    # Trade 1 moves to March, trade 2 to another market, and both come twice.
    land("b", line(12, 1, mar, 110), line(12, 2, feb, 50, "CS"), line(11, 1, feb, 105))
    moved = {(feb, "WCX"): (150, 0), (mar, "WCX"): (0, 110), (feb, "CS"): (0, 50)}
    assert run() == moved
    assert run() == moved
    # An older export arrives late: it holds the true first version of trade 1.
    land("c", line(9, 1, mar, 90), line(9, 3, feb, 1))
    late = {(feb, "WCX"): (51, 1), (mar, "WCX"): (90, 110), (feb, "CS"): (0, 50)}
    assert run() == late
    # Everything is delivered again, to a stream that knows nothing of the others.
    assert run("new-checkpoint") == late


def test_each_barrel_is_due_once(spark):
    day = dt.date(2020, 2, 27)
    lines = [
        trade_line("e", dt.datetime(2020, 1, 1), k, k, market, volume, uom, day, day + dt.timedelta(days=days))
        for k, (market, volume, uom, days) in enumerate([
            ("WCX", 300, "BBLS", 3), ("WCX", 10, "BBLS", 1), ("WCX", 5, "BBLS_PER_DAY", 0), ("WCX", 5, "BBLS_PER_DAY", -2),
            ("CS", 1, "BBLS", 3), (None, 8, "BBLS", 2), ("CS", None, "BBLS", 3),
        ])
    ]
    got = {(r.market, r.delivery_date.day, r.delivery_date.month): (round(r.barrels, 9), r.trades)
           for r in delivery_schedule(stored_trades(trade_exports(spark, lines))).collect()}
    third = round(1 / 3, 9)
    assert got == {("WCX", 28, 2): (110, 2), ("WCX", 29, 2): (100, 1), ("WCX", 1, 3): (100, 1),
                   ("CS", 28, 2): (third, 1), ("CS", 29, 2): (third, 1), ("CS", 1, 3): (third, 1)}


def test_continuous_prices_have_no_jump_at_a_roll(spark):
    months = {"Mar-20": "2020-03-01", "Apr-20": "2020-04-01", "May-20": "2020-05-01"}
    rolls = [(dt.date(2020, 3, 1), dt.date(2020, 2, 5)), (dt.date(2020, 4, 1), dt.date(2020, 2, 7)), (dt.date(2020, 5, 1), dt.date(2020, 3, 9))]
    calendar = spark.createDataFrame([(2020, month, nos, nos, nos) for month, nos in rolls], CALENDAR)
    quotes = [("2020-02-03", "Mar-20", 10), ("2020-02-04", "Mar-20", 11), ("2020-02-04", "Apr-20", 15),
              ("2020-02-05", "Apr-20", 16), ("2020-02-06", "Apr-20", 17), ("2020-02-07", "May-20", 30), ("2020-02-10", "May-20", 31)]
    lines = [settlement_line("f", ts(day), k, day, "WCX", label, str(price), months[label]) for k, (day, label, price) in enumerate(quotes)]
    series = continuous_prices(stored_settlements(settlement_exports(spark, lines)), calendar).orderBy("settlement_date").collect()
    assert [r.price for r in series] == [10, 11, 16, 17, 30, 31]
    # April cost 4 more than March the day before that roll; May had no earlier price.
    assert [r.adjusted_price for r in series] == [27, 28, 29, 30, 30, 31]
