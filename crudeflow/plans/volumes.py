"""Traded barrels per day by contract and by delivery month.

Every trade's volume is converted to a daily rate in barrels over its delivery
period.  Rates are summed per contract first (market, instrument, start, end),
and only then spread over the delivery months each contract covers, crediting
the full daily rate to every month.  Aggregating before expanding keeps the
explode proportional to the number of distinct contracts, not of trades, and
the hash aggregates combine on the map side, so a hot market or contract is
reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crudeflow.functions import (
    barrels_per_day as rate_expr,
    contract_period,
    delivery_days,
    delivery_months,
    iso_date,
    plain_double,
    plain_whole_number,
    volume_reject_reason,
)
from crudeflow.functions.volumes import BARRELS_PER_CUBIC_METRE
from crudeflow.plans.trades import RANKED_TRADES_SQL, STORED_TRADES_SQL, TRAILING_TRADES_SQL

ALL_MARKETS = "All Markets"
# Daily rates where sums must not depend on the order of rows.
EXACT_RATE = "decimal(38,12)"
RATE_UNITS = "bbls per day"
REPORT_COLUMNS = ["contract_period", "month", "year", "market", "units", "volume"]


def barrels_per_day(trades: DataFrame, inclusive: bool = False) -> DataFrame:
    """Each trade's daily rate in barrels, or the reason it has none."""
    days = delivery_days("start_date", "end_date", inclusive)
    with_days = trades.withColumn("days", days)
    reason = volume_reject_reason("volume", "trade_uom", "start_date", "end_date", "days")
    with_reason = with_days.withColumn("reject_reason", reason)
    return with_reason.withColumn(
        "bbl_per_day", rate_expr("volume", "trade_uom", "days", "reject_reason")
    )


def barrels_per_day_report(trades: DataFrame) -> DataFrame:
    return barrels_per_day(trades).select(
        "ref_no", "market", "trade_uom", "volume", "start_date", "end_date", "days",
        "bbl_per_day", "reject_reason",
    )


def volume_rejects(trades: DataFrame) -> DataFrame:
    """Trades whose volume cannot become a daily rate, with the reason."""
    return barrels_per_day(trades).filter(F.col("reject_reason").isNotNull()).select(
        "ref_no", "market", "trade_uom", "volume", "days", "reject_reason"
    )


def contract_volumes(trades: DataFrame, by_market: bool = False) -> DataFrame:
    """Summed daily rates and trade counts per contract (and market)."""
    rated = barrels_per_day(trades).filter(
        F.col("bbl_per_day").isNotNull() & F.col("instrument").isNotNull()
    )
    keys = ["instrument", "start_date", "end_date"]
    if by_market:
        rated = rated.filter(F.col("market").isNotNull())
        keys = ["market", *keys]
    return rated.groupBy(*keys).agg(
        F.sum("bbl_per_day").alias("bbl_per_day"), F.count(F.lit(1)).alias("trades")
    )


def contract_delivery_months(trades: DataFrame) -> DataFrame:
    """The delivery months each trade's period touches, ascending."""
    dated = trades.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    return dated.select("ref_no", delivery_months("start_date", "end_date").alias("delivery_months"))


def monthly_volumes(trades: DataFrame, by_market: bool = True, inclusive: bool = False) -> DataFrame:
    """Summed daily rates per delivery month (and market), as a report.

    Without ``by_market`` every trade counts whatever its market, under the
    market label ``All Markets``.
    """
    rated = barrels_per_day(trades, inclusive).filter(
        F.col("bbl_per_day").isNotNull() & F.col("instrument").isNotNull()
    )
    if by_market:
        rated = rated.filter(F.col("market").isNotNull())
    market = F.col("market") if by_market else F.lit(ALL_MARKETS)
    # Partial sums per contract period before the months are listed.
    per_period = rated.groupBy(market.alias("market"), "start_date", "end_date").agg(
        F.sum("bbl_per_day").alias("rate")
    )
    months = per_period.select(
        "market", "rate",
        F.explode(delivery_months("start_date", "end_date", inclusive)).alias("delivery_month"),
    )
    per_month = months.groupBy("delivery_month", "market").agg(F.sum("rate").alias("volume"))
    return volume_report(per_month)


def delivery_schedule(trades: DataFrame) -> DataFrame:
    """Barrels due on each calendar day in each market, and the trades behind them.

    A trade delivers its daily rate after ``start_date`` up to ``end_date``.  Only
    the changes at both ends are listed.  They are summed by market and day, and
    running sums over those days, of which there are no more than the calendar has,
    give each stretch between two changes.  Rates are summed as decimals, so that
    what a trade adds is taken away in full.
    """
    delivering = barrels_per_day(trades).filter(
        F.col("bbl_per_day").isNotNull() & F.col("instrument").isNotNull() & F.col("market").isNotNull()
        & (F.col("end_date") > F.col("start_date"))
    )
    # Partial sums per contract period before its two ends are listed.
    periods = delivering.groupBy("market", "start_date", "end_date").agg(
        F.sum(F.col("bbl_per_day").cast(EXACT_RATE)).cast(EXACT_RATE).alias("rate"), F.count("*").alias("n")
    )
    ends = F.array(
        F.struct(F.date_add("start_date", 1).alias("day"), F.col("rate"), F.col("n")),
        F.struct(F.date_add("end_date", 1).alias("day"), (-F.col("rate")).alias("rate"), (-F.col("n")).alias("n")),
    )
    changes = periods.select("market", F.inline(ends)).groupBy("market", "day").agg(F.sum("rate").alias("rate"), F.sum("n").alias("n"))
    days = Window.partitionBy("market").orderBy("day")
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = changes.select(
        "market", "day", F.date_sub(F.lead("day").over(days), 1).alias("last"),
        F.sum("rate").over(so_far).cast("double").alias("barrels"), F.sum("n").over(so_far).alias("trades"),
    )
    return stretches.filter("trades > 0").select(
        F.explode(F.sequence("day", "last")).alias("delivery_date"), "market", "barrels", "trades"
    )


def trading_sessions(trades: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The bursts in which each market trades.

    A session ends when nothing trades for more than ``gap_minutes``.  Trades in the
    same slot of that length always share a session, so they are summed by slot
    first.  What is then put in order has a row per market and slot, not per trade.
    """
    timed = barrels_per_day(trades).filter(F.col("market").isNotNull() & F.col("traded_at").isNotNull())
    slots = timed.groupBy("market", F.to_date("traded_at").alias("day"), F.floor(_minute("traded_at") / gap_minutes).alias("slot")).agg(
        F.min("traded_at").alias("first"), F.max("traded_at").alias("last"), F.count("*").alias("trades"),
        F.sum("bbl_per_day").alias("bbl_per_day"),
    )
    order = Window.partitionBy("market").orderBy("first")
    pause = F.col("first") - F.lag("last").over(order)
    opens = F.coalesce(pause > F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True)).cast("int")
    numbered = slots.withColumn("opens", opens).withColumn("session", F.sum("opens").over(order))
    return numbered.groupBy("market", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("trades").alias("trades"),
        F.sum("bbl_per_day").alias("bbl_per_day"),
    ).drop("session")


def _minute(time: str) -> Column:
    return F.hour(time) * 60 + F.minute(time)


def volume_report(per_month: DataFrame) -> DataFrame:
    """Report columns: ``'(M, yyyy)'`` period, month, year, market, units, volume."""
    d = F.col("delivery_month")
    return per_month.select(
        contract_period(d).alias("contract_period"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        "market",
        F.lit(RATE_UNITS).alias("units"),
        F.col("volume").cast("double").alias("volume"),
    )


def write_volume_report(report: DataFrame, path: str) -> None:
    """Write the report as CSV with a header, rows by month, then year, then
    market (a range-partitioned sort, so part files follow one another)."""
    report.orderBy("month", "year", "market").write.mode("overwrite").csv(path, header=True)


def volume_totals_check(trades: DataFrame) -> DataFrame:
    """The all-market monthly total next to the per-market sum and the volume
    of trades with no market, in one aggregation."""
    rated = barrels_per_day(trades).filter(
        F.col("bbl_per_day").isNotNull() & F.col("instrument").isNotNull()
    )
    has_market = F.col("market").isNotNull()
    per_period = rated.groupBy(has_market.alias("has_market"), "start_date", "end_date").agg(
        F.sum("bbl_per_day").alias("rate")
    )
    months = per_period.select(
        "has_market", "rate",
        F.explode(delivery_months("start_date", "end_date")).alias("delivery_month"),
    )
    return months.groupBy("delivery_month").agg(
        F.sum("rate").alias("total_volume"),
        F.coalesce(F.sum(F.when(F.col("has_market"), F.col("rate"))), F.lit(0.0)).alias("market_volume"),
        F.coalesce(F.sum(F.when(~F.col("has_market"), F.col("rate"))), F.lit(0.0)).alias("unassigned_volume"),
    )


def _month_number(c: str):
    return F.year(c) * 12 + F.month(c)


def liquidity_by_tenor(trades: DataFrame) -> DataFrame:
    """Traded volume by months between trade date and delivery start."""
    rated = barrels_per_day(trades).filter(
        F.col("bbl_per_day").isNotNull() & F.col("traded_at").isNotNull()
    )
    ahead = (_month_number("start_date") - _month_number("traded_at")).alias("months_ahead")
    return rated.groupBy(ahead).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("bbl_per_day").alias("bbl_per_day"),
        F.sum(F.col("bbl_per_day") * F.col("days")).alias("barrels"),
    )


def steep_discount_exposure(by_market: DataFrame, differentials: DataFrame,
                            threshold: float = -15.0) -> DataFrame:
    """Traded barrels per day by delivery month, and the part of it in markets
    whose mean prompt differential that month was below ``threshold``."""
    volumes = by_market.select(
        F.make_date("year", "month", F.lit(1)).alias("delivery_month"), "market", "volume"
    )
    steep = differentials.filter(F.col("mean_differential") < threshold).select(
        "market", "delivery_month", F.lit(True).alias("steep")
    )
    joined = volumes.join(steep, ["market", "delivery_month"], "left")
    exposed = F.coalesce(F.col("steep"), F.lit(False))
    return joined.groupBy("delivery_month").agg(
        F.sum("volume").alias("total_volume"),
        F.coalesce(F.sum(F.when(exposed, F.col("volume"))), F.lit(0.0)).alias("exposed_volume"),
        F.count(F.when(exposed, F.lit(1))).alias("exposed_markets"),
    )


def bid_window_index(trades: DataFrame, calendar: DataFrame) -> DataFrame:
    """The exchange's bid-window index rebuilt from stored trades.

    A bid window is a delivery month's bid week.  Trades for a whole single
    delivery month (start on its first day, end on its last) executed inside
    that month's bid week are counted: trades, summed barrels per day, the
    same in cubic metres per day, and the rate-weighted average price, per
    market and window.  The calendar has one row per delivery month and is
    broadcast.
    """
    windows = calendar.groupBy("delivery_month").agg(
        F.min("first_trade").alias("window_start"), F.max("last_trade").alias("window_end")
    )
    rated = barrels_per_day(trades).filter(
        F.col("bbl_per_day").isNotNull() & F.col("market").isNotNull()
        & F.col("traded_at").isNotNull()
        & (F.dayofmonth("start_date") == 1)
        & (F.col("end_date") == F.last_day("start_date"))
    ).withColumn("delivery_month", F.col("start_date"))
    inside = rated.join(F.broadcast(windows), "delivery_month").filter(
        F.to_date("traded_at").between(F.col("window_start"), F.col("window_end"))
    )
    grouped = inside.groupBy("market", "delivery_month", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("bbl_per_day").alias("bbl_per_day"),
        F.sum(F.col("bbl_per_day") * F.col("price")).alias("_weighted"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("bbl_per_day"))).alias("_priced"),
    )
    return grouped.select(
        "market",
        "trades",
        F.round("bbl_per_day", 1).alias("bbl_per_day"),
        F.round(F.col("bbl_per_day") / F.lit(BARRELS_PER_CUBIC_METRE), 1).alias("m3"),
        F.round(F.try_divide("_weighted", "_priced"), 4).alias("avg_price"),
        F.date_format("delivery_month", "MMM-yy").alias("bid_window"),
        "window_start",
        "window_end",
    )


def typed_bid_window_index(index: DataFrame) -> DataFrame:
    """The downloaded bid-window index with numbers and dates typed; bad input
    (``-``, thousands separators, ``n/a``) becomes null."""
    return index.select(
        "market",
        plain_whole_number("trades").alias("trades"),
        plain_double("bbl_per_day").alias("bbl_per_day"),
        plain_double("m3").alias("m3"),
        plain_double("avg_price").alias("avg_price"),
        "bid_window",
        iso_date("window_start").alias("window_start"),
        iso_date("window_end").alias("window_end"),
        iso_date("as_of_date").alias("as_of_date"),
    )


# Reference SQL (DuckDB) over the received tables, stating what the
# functions above return; rates per trade, months listed per trade.

def _rated_trades_sql(inclusive: bool = False, trades_sql: str = STORED_TRADES_SQL) -> str:
    extra = " + 1" if inclusive else ""
    return f"""
SELECT *,
       CASE WHEN reject_reason IS NULL THEN
         CASE trade_uom WHEN 'BBLS' THEN CAST(volume AS DOUBLE) / days
                        WHEN 'M3' THEN CAST(volume AS DOUBLE) * 6.2898 / days
                        WHEN 'CONTRACT' THEN CAST(volume AS DOUBLE) * 1000 / days
                        WHEN 'BBLS_PER_DAY' THEN CAST(volume AS DOUBLE) END END AS bbl_per_day
FROM (
  SELECT *,
         CASE WHEN volume IS NULL OR start_date IS NULL OR end_date IS NULL OR trade_uom IS NULL
                THEN 'missing_value'
              WHEN trade_uom NOT IN ('BBLS', 'M3', 'CONTRACT', 'BBLS_PER_DAY') THEN 'unknown_unit'
              WHEN days = 0 AND trade_uom <> 'BBLS_PER_DAY' THEN 'zero_days' END AS reject_reason
  FROM (SELECT *, CAST(date_diff('day', start_date, end_date){extra} AS INTEGER) AS days
        FROM ({trades_sql}) s) d) x
"""


def _months_sql(inclusive: bool = False) -> str:
    if inclusive:
        first, cond = "date_trunc('month', start_date)", "end_date >= start_date"
    else:
        first, cond = "date_trunc('month', start_date + INTERVAL 1 DAY)", "end_date > start_date"
    return (f"CASE WHEN {cond} THEN generate_series(CAST({first} AS DATE), "
            f"CAST(date_trunc('month', end_date) AS DATE), INTERVAL 1 MONTH) END")


def _monthly_report_sql(rated: str, by_market: bool, inclusive: bool = False) -> str:
    market = "market" if by_market else "'All Markets'"
    market_filter = " AND market IS NOT NULL" if by_market else ""
    return f"""
WITH m AS (
  SELECT {market} AS market, bbl_per_day, unnest({_months_sql(inclusive)}) AS delivery_month
  FROM ({rated}) r WHERE bbl_per_day IS NOT NULL AND instrument IS NOT NULL{market_filter})
SELECT printf('(%d, %d)', month(delivery_month), year(delivery_month)) AS contract_period,
       CAST(month(delivery_month) AS INTEGER) AS month, CAST(year(delivery_month) AS INTEGER) AS year,
       market, 'bbls per day' AS units, sum(bbl_per_day) AS volume
FROM m GROUP BY delivery_month, market
"""


BARRELS_PER_DAY_SQL = f"""
SELECT ref_no, market, trade_uom, volume, start_date, end_date, days, bbl_per_day, reject_reason
FROM ({_rated_trades_sql()}) r
"""

VOLUME_REJECTS_SQL = f"""
SELECT ref_no, market, trade_uom, volume, days, reject_reason
FROM ({_rated_trades_sql()}) r WHERE reject_reason IS NOT NULL
"""

CONTRACT_VOLUMES_SQL = f"""
SELECT instrument, start_date, end_date, sum(bbl_per_day) AS bbl_per_day, count(*) AS trades
FROM ({_rated_trades_sql()}) r WHERE bbl_per_day IS NOT NULL AND instrument IS NOT NULL
GROUP BY instrument, start_date, end_date
"""

CONTRACT_VOLUMES_BY_MARKET_SQL = f"""
SELECT market, instrument, start_date, end_date, sum(bbl_per_day) AS bbl_per_day, count(*) AS trades
FROM ({_rated_trades_sql()}) r
WHERE bbl_per_day IS NOT NULL AND instrument IS NOT NULL AND market IS NOT NULL
GROUP BY market, instrument, start_date, end_date
"""

CONTRACT_DELIVERY_MONTHS_SQL = f"""
SELECT ref_no,
       CASE WHEN end_date > start_date THEN
         list_transform(generate_series(CAST(date_trunc('month', start_date + INTERVAL 1 DAY) AS DATE),
                                        CAST(date_trunc('month', end_date) AS DATE), INTERVAL 1 MONTH),
                        lambda x: CAST(x AS DATE))
       ELSE CAST([] AS DATE[]) END AS delivery_months
FROM ({_rated_trades_sql()}) r WHERE start_date IS NOT NULL AND end_date IS NOT NULL
"""

MONTHLY_VOLUMES_BY_MARKET_SQL = _monthly_report_sql(_rated_trades_sql(), by_market=True)
MONTHLY_VOLUMES_ALL_MARKETS_SQL = _monthly_report_sql(_rated_trades_sql(), by_market=False)
MONTHLY_VOLUMES_INCLUSIVE_DAYS_SQL = _monthly_report_sql(
    _rated_trades_sql(inclusive=True), by_market=True, inclusive=True
)
TRAILING_MONTHLY_VOLUMES_SQL = _monthly_report_sql(
    _rated_trades_sql(trades_sql=TRAILING_TRADES_SQL), by_market=True
)

VOLUME_TOTALS_CHECK_SQL = f"""
WITH m AS (
  SELECT market, bbl_per_day, unnest({_months_sql()}) AS delivery_month
  FROM ({_rated_trades_sql()}) r WHERE bbl_per_day IS NOT NULL AND instrument IS NOT NULL)
SELECT CAST(delivery_month AS DATE) AS delivery_month, sum(bbl_per_day) AS total_volume,
       coalesce(sum(bbl_per_day) FILTER (WHERE market IS NOT NULL), 0) AS market_volume,
       coalesce(sum(bbl_per_day) FILTER (WHERE market IS NULL), 0) AS unassigned_volume
FROM m GROUP BY delivery_month
"""

LIQUIDITY_BY_TENOR_SQL = f"""
SELECT CAST((year(start_date) * 12 + month(start_date)) - (year(traded_at) * 12 + month(traded_at))
            AS INTEGER) AS months_ahead,
       count(*) AS trades, sum(bbl_per_day) AS bbl_per_day, sum(bbl_per_day * days) AS barrels
FROM ({_rated_trades_sql()}) r WHERE bbl_per_day IS NOT NULL AND traded_at IS NOT NULL
GROUP BY 1
"""

TYPED_BID_WINDOW_INDEX_SQL = r"""
SELECT market,
       CASE WHEN regexp_full_match(trades, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(TRY_CAST(trades AS DECIMAL(38,10)) AS BIGINT) END AS trades,
       CASE WHEN regexp_full_match(bbl_per_day, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(bbl_per_day AS DOUBLE) END AS bbl_per_day,
       CASE WHEN regexp_full_match(m3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(m3 AS DOUBLE) END AS m3,
       CASE WHEN regexp_full_match(avg_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(avg_price AS DOUBLE) END AS avg_price,
       bid_window,
       CASE WHEN regexp_full_match(window_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(window_start, '%Y-%m-%d') AS DATE) END AS window_start,
       CASE WHEN regexp_full_match(window_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(window_end, '%Y-%m-%d') AS DATE) END AS window_end,
       CASE WHEN regexp_full_match(as_of_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(as_of_date, '%Y-%m-%d') AS DATE) END AS as_of_date
FROM bid_window_index
"""


def _steep_discount_exposure_sql() -> str:
    from crudeflow.plans.prices import MARKET_MONTH_DIFFERENTIALS_SQL

    return f"""
WITH v AS (SELECT make_date(year, month, 1) AS delivery_month, market, volume
           FROM ({MONTHLY_VOLUMES_BY_MARKET_SQL}) m),
     d AS ({MARKET_MONTH_DIFFERENTIALS_SQL})
SELECT v.delivery_month, sum(v.volume) AS total_volume,
       coalesce(sum(v.volume) FILTER (WHERE d.mean_differential < -15.0), 0) AS exposed_volume,
       count(*) FILTER (WHERE d.mean_differential < -15.0) AS exposed_markets
FROM v LEFT JOIN d ON d.market = v.market AND d.delivery_month = v.delivery_month
GROUP BY v.delivery_month
"""


STEEP_DISCOUNT_EXPOSURE_SQL = _steep_discount_exposure_sql()


def _bid_window_index_sql() -> str:
    from crudeflow.plans.calendars import BUILD_CALENDAR_SQL

    return f"""
WITH r AS ({_rated_trades_sql()}),
     w AS (SELECT delivery_month, min(first_trade) AS window_start, max(last_trade) AS window_end
           FROM ({BUILD_CALENDAR_SQL}) c GROUP BY delivery_month),
     g AS (
  SELECT r.market, w.delivery_month, w.window_start, w.window_end, count(*) AS trades,
         sum(bbl_per_day) AS bbl, sum(bbl_per_day * price) AS weighted,
         sum(bbl_per_day) FILTER (WHERE price IS NOT NULL) AS priced
  FROM r JOIN w ON w.delivery_month = r.start_date
  WHERE bbl_per_day IS NOT NULL AND market IS NOT NULL AND traded_at IS NOT NULL
    AND day(start_date) = 1 AND end_date = last_day(start_date)
    AND CAST(traded_at AS DATE) BETWEEN w.window_start AND w.window_end
  GROUP BY r.market, w.delivery_month, w.window_start, w.window_end)
SELECT market, trades, round(bbl, 1) AS bbl_per_day, round(bbl / 6.2898, 1) AS m3,
       round(weighted / priced, 4) AS avg_price, strftime(delivery_month, '%b-%y') AS bid_window,
       window_start, window_end
FROM g
"""


BID_WINDOW_INDEX_FROM_TRADES_SQL = _bid_window_index_sql()

# Every delivery day of every trade, one by one.
DELIVERY_SCHEDULE_SQL = f"""
SELECT CAST(day AS DATE) AS delivery_date, market, sum(bbl_per_day) AS barrels, count(*) AS trades
FROM (SELECT market, bbl_per_day,
             unnest(generate_series(start_date + INTERVAL 1 DAY, CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS day
      FROM ({_rated_trades_sql()}) r
      WHERE bbl_per_day IS NOT NULL AND instrument IS NOT NULL AND market IS NOT NULL AND end_date > start_date)
GROUP BY day, market
"""


def _amended_volumes_sql() -> str:
    last = RANKED_TRADES_SQL.replace("downloaded_at, export_file, row_no", "downloaded_at DESC, export_file DESC, row_no DESC")

    def monthly(ranked: str) -> str:
        versions = f"SELECT * FROM ({ranked}) v WHERE pos = 1"
        return _monthly_report_sql(_rated_trades_sql(trades_sql=versions), by_market=True)

    return f"""
SELECT make_date(year, month, 1) AS delivery_month, market,
       round(coalesce(f.volume, 0), 6) AS first_volume, round(coalesce(l.volume, 0), 6) AS current_volume
FROM ({monthly(RANKED_TRADES_SQL)}) f FULL JOIN ({monthly(last)}) l USING (year, month, market)
"""


AMENDED_MONTHLY_VOLUMES_SQL = _amended_volumes_sql()

TRADING_SESSIONS_SQL = f"""
WITH t AS (SELECT market, traded_at, bbl_per_day, ref_no,
                  CASE WHEN traded_at - lag(traded_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
           FROM ({_rated_trades_sql()}) r WHERE market IS NOT NULL AND traded_at IS NOT NULL
           WINDOW w AS (PARTITION BY market ORDER BY traded_at, ref_no)),
     s AS (SELECT *, sum(opens) OVER (PARTITION BY market ORDER BY traded_at, ref_no) AS session FROM t)
SELECT market, min(traded_at) AS session_start, max(traded_at) AS session_end, count(*) AS trades, sum(bbl_per_day) AS bbl_per_day
FROM s GROUP BY market, session
"""
