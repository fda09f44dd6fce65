"""Prompt-month (spot) prices, implied outright prices and benchmarks.

Spot keeps each day's settlement rows for the single delivery month that is
prompt by the nomination calendar.  A differential market's implied outright
price is its spot differential plus the same day's calendar-month average
(``CS``) for that instrument.  Benchmarks are the public WTI (Cushing) and
Brent spot series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crudeflow.functions import classify_instrument, is_monthly
from crudeflow.operators import assign_prompt_month
from crudeflow.operators.store import append_after_high_water, insert_new_rows, read_table, replace_table
from crudeflow.plans.calendars import build_calendar, prompt_month_by_date
from crudeflow.plans.settlements import stored_settlements
from crudeflow.sources import read_bid_weeks, read_calendar_sheet, read_settlement_files, refused_files
from crudeflow.schemas import (
    ROUNDED_PRICE,
    SETTLEMENT_COLUMNS,
    SETTLEMENT_KEY,
    SPOT,
    SPOT_COLUMNS,
)

# Market code of the WTI calendar-month average, and of the WTI outright.
CMA_MARKET = "CS"
OUTRIGHT_MARKET = "CL"

SPOT_DELIVERY_PERIOD = "Spot Price FOB"
# Benchmark series: public market label (compared ignoring case and trailing
# spaces) and the series name used here.
BENCHMARK_SERIES = {"cushing, ok": "WTI", "europe brent": "Brent"}

IMPLIED_COLUMNS = [
    "settlement_date", "market", "instrument", "differential", "implied_price", "wti_cma",
    "instrument_start", "instrument_end", "first_trade", "last_trade", "nos_date",
]

# Names of the SQL views registered for analysts.
IMPLIED_VIEW = "implied_prices"
BENCHMARK_VIEW = "benchmark_spot_series"
PRICES_VIEW = "prices_with_benchmarks"


def monthly_instruments(settlements: DataFrame) -> DataFrame:
    """Stored rows whose instrument label names a single delivery month."""
    return settlements.filter(is_monthly("instrument"))


def instrument_types(settlements: DataFrame) -> DataFrame:
    """Each distinct instrument label with its type and whether it is monthly."""
    labels = settlements.select("instrument").filter(F.col("instrument").isNotNull()).distinct()
    return labels.select(
        "instrument",
        classify_instrument("instrument").alias("instrument_type"),
        is_monthly("instrument").alias("is_monthly"),
    )


def spot_prices(settlements: DataFrame, calendar: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Monthly rows for the contract prompt on their date, with its bid week
    and NOS date.  Fails when a stored date has no later NOS date, whatever its
    rows are.  Columns named in ``carry`` are kept after the spot columns."""
    stored = settlements.select(*SETTLEMENT_COLUMNS, *carry)
    prompt = assign_prompt_month(stored, calendar, "settlement_date", on_missing="error")
    # The month comes first: looking it up is what fails, so no other filter may go before.
    kept = F.when(F.col("instrument_start") == F.col("delivery_month"), is_monthly("instrument"))
    return prompt.filter(F.coalesce(kept, F.lit(False))).select(*SPOT_COLUMNS, *carry)


def store_spot(spot: DataFrame, path: str) -> DataFrame:
    """Replace the stored spot table with a full rebuild."""
    return replace_table(spot, path)


def spot_from_files(spark: SparkSession, settlement_files: str, calendar_sheet: str,
                    bid_weeks_sheet: str) -> tuple[DataFrame, DataFrame]:
    """The spot series built from the landed CSV files and the two sheets, and
    the settlement files refused for lacking a needed heading."""
    lines = read_settlement_files(spark, settlement_files, multi_line=True)
    calendar = build_calendar(read_calendar_sheet(spark, calendar_sheet), read_bid_weeks(spark, bid_weeks_sheet))
    stored = stored_settlements(lines.filter("header_ok"))
    return spot_prices(stored, calendar), refused_files(lines)


def append_spot(spot: DataFrame, path: str) -> int:
    """The daily step: append spot rows later than the table's latest date.

    A day stored after a later day reached spot never enters it; see
    :func:`spot_backfill_gaps` to repair those.
    """
    return append_after_high_water(spot, path, "settlement_date")


def spot_incremental(spot: DataFrame) -> DataFrame:
    """The spot table as the daily job leaves it after one run per landing day.

    ``spot`` is the full rebuild with ``landed_on``, the landing date of each
    row's stored settlement (see :func:`spot_prices` ``carry``).  Run *r*
    appends the rows stored by then that are later than every date already in
    spot, so a row enters spot exactly when its date is later than every spot
    date stored on earlier landing days.  That replays all runs in one pass:
    the latest date per landing day, a running maximum over landing days, one
    filter.
    """
    per_day = spot.groupBy("landed_on").agg(F.max("settlement_date").alias("_latest"))
    # One row per landing day (at most 366 a year): ordering them in one
    # partition, and broadcasting the marks, is bounded by the calendar.
    earlier = Window.orderBy("landed_on").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select("landed_on", F.max("_latest").over(earlier).alias("_mark"))
    kept = spot.join(F.broadcast(marks), "landed_on").filter(
        F.col("_mark").isNull() | (F.col("settlement_date") > F.col("_mark"))
    )
    return kept.select(*SPOT_COLUMNS)


def spot_backfill_gaps(spot: DataFrame, incremental: DataFrame) -> DataFrame:
    """Rebuild rows missing from the incrementally kept spot table."""
    return spot.join(incremental.select(*SETTLEMENT_KEY), SETTLEMENT_KEY, "left_anti")


def repair_spot(gaps: DataFrame, path: str):
    """Insert the back-filled rows into the stored spot table by key."""
    return insert_new_rows(gaps, path, SETTLEMENT_KEY, SETTLEMENT_KEY, F.lit(True),
                           SPOT_COLUMNS, SPOT)


def _cma_leg(settlements: DataFrame) -> DataFrame:
    """The ``CS`` settlements, one row per date and label.

    They stay small while the other markets grow; adaptive execution broadcasts
    them once it has seen their size.
    """
    return settlements.filter(F.col("market") == CMA_MARKET).select(
        "settlement_date", "instrument", F.col("settlement_value").alias("wti_cma")
    )


def implied_from_cma(rows: DataFrame, settlements: DataFrame) -> DataFrame:
    """``rows`` with ``wti_cma``, ``differential`` and ``implied_price``.

    ``wti_cma`` is the same day's ``CS`` settlement for the same instrument
    label; rows without one drop out.  ``differential`` is the settlement value
    rounded to 3 places (half away from zero), and ``implied_price`` the sum of
    both rounded again.
    """
    differential = F.round("settlement_value", 3)
    return rows.join(_cma_leg(settlements), ["settlement_date", "instrument"]).withColumns({
        "differential": differential.cast(ROUNDED_PRICE),
        "implied_price": F.round(F.col("wti_cma") + differential, 3).cast(ROUNDED_PRICE),
    })


def implied_prices(spot: DataFrame, settlements: DataFrame) -> DataFrame:
    """Outright prices of the prompt-month differentials."""
    differentials = spot.filter(~F.col("market").isin(CMA_MARKET, OUTRIGHT_MARKET))
    return implied_from_cma(differentials, settlements).select(*IMPLIED_COLUMNS)


def benchmark_spot_series(quotes: DataFrame) -> DataFrame:
    """Daily WTI and Brent spot quotes; repeats and null values stay."""
    label = F.lower(F.rtrim("market"))
    series = None
    for public, name in BENCHMARK_SERIES.items():
        series = (F.when(label == public, F.lit(name)) if series is None
                  else series.when(label == public, F.lit(name)))
    return (
        quotes.filter(F.col("delivery_period") == SPOT_DELIVERY_PERIOD)
        .select("price_date", series.alias("series"), "value")
        .filter(F.col("series").isNotNull())
    )


def _series(benchmarks: DataFrame, name: str, alias: str) -> DataFrame:
    return benchmarks.filter(F.col("series") == name).select(
        F.col("price_date").alias("settlement_date"), F.col("value").alias(alias)
    )


def prices_with_benchmarks(implied: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Implied prices next to the same day's WTI and Brent spot quotes.

    Days lacking either drop out; repeated quotes give repeated rows.  The
    benchmark legs are daily public series and normally small; whether they
    are broadcast is left to Spark's size threshold (and adaptive execution),
    since repeated quotes give them no hard bound.
    """
    wti = _series(benchmarks, "WTI", "wti_spot")
    brent = _series(benchmarks, "Brent", "brent_spot")
    return (
        implied.join(wti, "settlement_date")
        .join(brent, "settlement_date")
        .select(*IMPLIED_COLUMNS, "wti_spot", "brent_spot")
    )


def register_price_views(spark: SparkSession, implied: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Drop and recreate the price views for SQL users; returns the top view."""
    for view in (PRICES_VIEW, IMPLIED_VIEW, BENCHMARK_VIEW):
        spark.catalog.dropTempView(view)
    implied.createOrReplaceTempView(IMPLIED_VIEW)
    benchmarks.createOrReplaceTempView(BENCHMARK_VIEW)
    prices_with_benchmarks(spark.table(IMPLIED_VIEW), spark.table(BENCHMARK_VIEW)).createOrReplaceTempView(PRICES_VIEW)
    return spark.table(PRICES_VIEW)


def discount_to_benchmarks(prices: DataFrame) -> DataFrame:
    """How far each implied price sits above (positive) or below the day's
    WTI and Brent spot prices."""
    implied = F.col("implied_price").cast("double")
    return prices.select(
        "settlement_date", "market", "instrument",
        implied.alias("implied_price"), "wti_spot", "brent_spot",
        (implied - F.col("wti_spot")).alias("discount_to_wti"),
        (implied - F.col("brent_spot")).alias("discount_to_brent"),
    )


def market_month_differentials(implied: DataFrame) -> DataFrame:
    """Each market's differential per delivery month over its prompt days."""
    return implied.groupBy("market", F.col("instrument_start").alias("delivery_month")).agg(
        F.count("differential").alias("days"),
        F.avg(F.col("differential").cast("double")).alias("mean_differential"),
        F.min(F.col("differential").cast("double")).alias("min_differential"),
        F.max(F.col("differential").cast("double")).alias("max_differential"),
        F.avg(F.col("implied_price").cast("double")).alias("mean_implied"),
    )


def benchmark_missing_days(implied: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Implied-price dates lacking a WTI or a Brent spot quote."""
    per_day = implied.groupBy("settlement_date").agg(F.count(F.lit(1)).alias("implied_rows"))
    quoted = benchmarks.groupBy(F.col("price_date").alias("settlement_date")).agg(
        F.max((F.col("series") == "WTI").cast("int")).alias("_wti"),
        F.max((F.col("series") == "Brent").cast("int")).alias("_brent"),
    )
    joined = per_day.join(quoted, "settlement_date", "left")
    missing_wti = F.coalesce(F.col("_wti"), F.lit(0)) == 0
    missing_brent = F.coalesce(F.col("_brent"), F.lit(0)) == 0
    return joined.filter(missing_wti | missing_brent).select(
        "settlement_date", missing_wti.alias("missing_wti"), missing_brent.alias("missing_brent"),
        "implied_rows",
    )


def continuous_prices(settlements: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each market's prompt-month prices as one series without jumps at the rolls.

    The gap of a roll is what the new month costs more than the old one on the last
    day before it, or on the first day after it when it had no price before.  Gaps
    are added to all earlier prices, so the prices since the last roll stand.
    Several quotes of one month count with their mean.  Fails when a stored date has
    no later notice-of-shipments date.
    """
    quoted = monthly_instruments(settlements).filter(F.col("settlement_value").isNotNull() & F.col("instrument_start").isNotNull())
    mean = (F.sum("settlement_value").cast("double") / F.count("*")).alias("price")
    months = quoted.groupBy("settlement_date", "market", "instrument_start").agg(mean)
    # One row per market and day, with the prices of its few dozen months.
    curve = months.groupBy("settlement_date", "market").agg(
        F.map_from_entries(F.collect_list(F.struct("instrument_start", "price"))).alias("by_month")
    )
    prompt = prompt_month_by_date(settlements, calendar).select("settlement_date", "delivery_month")
    series = curve.join(prompt, "settlement_date").withColumn("price", F.try_element_at("by_month", F.col("delivery_month")))
    days = Window.partitionBy("market").orderBy("settlement_date")
    new_month = F.lead("delivery_month").over(days)
    new_price = F.coalesce(F.try_element_at("by_month", new_month), F.lead("price").over(days))
    gap = F.when(new_month != F.col("delivery_month"), new_price - F.col("price")).otherwise(0.0)
    rolled = series.filter(F.col("price").isNotNull()).withColumn("gap", F.coalesce(gap, F.lit(0.0)))
    later = F.sum("gap").over(days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return rolled.select(
        "settlement_date", "market", "delivery_month", F.round("price", 9).alias("price"),
        F.round(F.col("price") + later, 9).alias("adjusted_price"),
    )


def read_spot(spark: SparkSession, path: str) -> DataFrame | None:
    return read_table(spark, path, SPOT)


def spot_roll_report(spot: DataFrame) -> DataFrame:
    """Each market's roll from one prompt delivery month to the next: the last
    spot date and value of the old month, the first of the new one, and the
    change across the roll.

    Per market and delivery month the first and last spot rows are picked by
    date (instrument label breaking ties) with a grouped min/max; the months of
    one market, at most one row each, are then paired with the previous month.
    """
    per_month = spot.groupBy("market", F.col("instrument_start").alias("delivery_month")).agg(
        F.min(F.struct("settlement_date", "instrument", "settlement_value")).alias("first"),
        F.max(F.struct("settlement_date", "instrument", "settlement_value")).alias("last"),
    )
    by_market = Window.partitionBy("market").orderBy("delivery_month")
    paired = per_month.select(
        "market",
        F.lag("delivery_month").over(by_market).alias("from_month"),
        F.col("delivery_month").alias("to_month"),
        F.lag("last").over(by_market).alias("previous"),
        "first",
    ).filter(F.col("from_month") == F.add_months("to_month", -1))
    return paired.select(
        "market", "from_month", "to_month",
        F.col("previous.settlement_date").alias("last_date"),
        F.col("previous.settlement_value").alias("last_value"),
        F.col("first.settlement_date").alias("first_date"),
        F.col("first.settlement_value").alias("first_value"),
        (F.col("first.settlement_value") - F.col("previous.settlement_value")).cast("decimal(19,6)")
        .alias("roll_change"),
    )


# Reference SQL (DuckDB) over the received tables, stating what the
# functions above return; the prompt lookup is an ASOF join.

def _sql():
    from crudeflow.plans.calendars import PROMPT_CALENDAR_SQL
    from crudeflow.plans.settlements import RANKED_SETTLEMENTS_SQL, STORED_SETTLEMENTS_SQL

    monthly = f"""
SELECT * FROM ({STORED_SETTLEMENTS_SQL}) s
WHERE instrument IS NOT NULL AND NOT (contains(instrument, '/') OR contains(instrument, 'H')
      OR contains(instrument, 'Q') OR contains(instrument, 'Cal'))
"""
    spot = f"""
SELECT m.settlement_date, m.market, m.instrument, m.settlement_value, m.instrument_start,
       m.instrument_end, p.first_trade, p.last_trade, p.nos_date
FROM ({monthly}) m ASOF JOIN ({PROMPT_CALENDAR_SQL}) p ON m.settlement_date < p.nos_date
WHERE m.instrument_start = p.delivery_month
"""
    implied = f"""
SELECT d.settlement_date, d.market, d.instrument,
       CAST(round(d.settlement_value, 3) AS DECIMAL(18,3)) AS differential,
       CAST(round(c.settlement_value + round(d.settlement_value, 3), 3) AS DECIMAL(18,3)) AS implied_price,
       c.settlement_value AS wti_cma, d.instrument_start, d.instrument_end, d.first_trade,
       d.last_trade, d.nos_date
FROM ({spot}) d
JOIN (SELECT * FROM ({STORED_SETTLEMENTS_SQL}) s WHERE market = 'CS') c
  ON c.settlement_date = d.settlement_date AND c.instrument = d.instrument
WHERE d.market NOT IN ('CS', 'CL')
"""
    benchmarks = """
SELECT price_date,
       CASE lower(rtrim(market)) WHEN 'cushing, ok' THEN 'WTI' ELSE 'Brent' END AS series, value
FROM benchmark_quotes
WHERE delivery_period = 'Spot Price FOB' AND lower(rtrim(market)) IN ('cushing, ok', 'europe brent')
"""
    with_benchmarks = f"""
SELECT i.*, w.value AS wti_spot, b.value AS brent_spot
FROM ({implied}) i
JOIN (SELECT * FROM ({benchmarks}) x WHERE series = 'WTI') w ON w.price_date = i.settlement_date
JOIN (SELECT * FROM ({benchmarks}) x WHERE series = 'Brent') b ON b.price_date = i.settlement_date
"""
    landed = f"""
SELECT settlement_date, market, instrument, CAST(landed_at AS DATE) AS landed_on
FROM ({RANKED_SETTLEMENTS_SQL}) r WHERE is_first
"""
    incremental = f"""
WITH s AS (SELECT * FROM ({spot}) x JOIN ({landed}) l USING (settlement_date, market, instrument)),
     d AS (SELECT landed_on, max(settlement_date) AS latest FROM s GROUP BY landed_on),
     m AS (SELECT landed_on, max(latest) OVER (ORDER BY landed_on ROWS BETWEEN UNBOUNDED PRECEDING
                                               AND 1 PRECEDING) AS mark FROM d)
SELECT settlement_date, market, instrument, settlement_value, instrument_start, instrument_end,
       first_trade, last_trade, nos_date
FROM s JOIN m USING (landed_on) WHERE mark IS NULL OR settlement_date > mark
"""
    differentials = f"""
SELECT market, instrument_start AS delivery_month, count(differential) AS days,
       avg(CAST(differential AS DOUBLE)) AS mean_differential,
       min(CAST(differential AS DOUBLE)) AS min_differential,
       max(CAST(differential AS DOUBLE)) AS max_differential,
       avg(CAST(implied_price AS DOUBLE)) AS mean_implied
FROM ({implied}) i GROUP BY market, instrument_start
"""
    return {
        "monthly_instruments": monthly,
        "spot_prices": spot,
        "implied_prices": implied,
        "benchmark_spot_series": benchmarks,
        "prices_with_benchmarks": with_benchmarks,
        "spot_incremental": incremental,
        "spot_backfill_gaps": f"""
SELECT * FROM ({spot}) s
WHERE (settlement_date, market, instrument) NOT IN
      (SELECT (settlement_date, market, instrument) FROM ({incremental}) i)
""",
        "market_month_differentials": differentials,
        "spot_roll_report": f"""
WITH m AS (
  SELECT market, instrument_start AS delivery_month,
         min(settlement_date) AS first_date, max(settlement_date) AS last_date
  FROM ({spot}) s GROUP BY market, instrument_start),
f AS (SELECT DISTINCT ON (market, instrument_start) market, instrument_start, settlement_value
      FROM ({spot}) s ORDER BY market, instrument_start, settlement_date, instrument),
l AS (SELECT DISTINCT ON (market, instrument_start) market, instrument_start, settlement_value
      FROM ({spot}) s ORDER BY market, instrument_start, settlement_date DESC, instrument DESC),
j AS (SELECT m.*, f.settlement_value AS first_value, l.settlement_value AS last_value
      FROM m JOIN f ON f.market = m.market AND f.instrument_start = m.delivery_month
             JOIN l ON l.market = m.market AND l.instrument_start = m.delivery_month),
p AS (SELECT market, lag(delivery_month) OVER w AS from_month, delivery_month AS to_month,
             lag(last_date) OVER w AS last_date, lag(last_value) OVER w AS last_value,
             first_date, first_value
      FROM j WINDOW w AS (PARTITION BY market ORDER BY delivery_month))
SELECT market, from_month, to_month, last_date, last_value, first_date, first_value,
       CAST(first_value - last_value AS DECIMAL(19,6)) AS roll_change
FROM p WHERE from_month = CAST(to_month - INTERVAL 1 MONTH AS DATE)
""",
        "discount_to_benchmarks": f"""
SELECT settlement_date, market, instrument, CAST(implied_price AS DOUBLE) AS implied_price,
       wti_spot, brent_spot, CAST(implied_price AS DOUBLE) - wti_spot AS discount_to_wti,
       CAST(implied_price AS DOUBLE) - brent_spot AS discount_to_brent
FROM ({with_benchmarks}) p
""",
        "benchmark_missing_days": f"""
WITH i AS (SELECT settlement_date, count(*) AS implied_rows FROM ({implied}) x GROUP BY 1),
     b AS ({benchmarks})
SELECT settlement_date,
       NOT EXISTS (SELECT 1 FROM b WHERE b.series = 'WTI' AND b.price_date = i.settlement_date)
         AS missing_wti,
       NOT EXISTS (SELECT 1 FROM b WHERE b.series = 'Brent' AND b.price_date = i.settlement_date)
         AS missing_brent,
       implied_rows
FROM i
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.series = 'WTI' AND b.price_date = i.settlement_date)
   OR NOT EXISTS (SELECT 1 FROM b WHERE b.series = 'Brent' AND b.price_date = i.settlement_date)
""",
        "instrument_types": f"""
SELECT instrument,
       CASE WHEN base IS NOT NULL AND contains(instrument, '/') THEN base || '_dual' ELSE base END
         AS instrument_type,
       NOT (contains(instrument, '/') OR contains(instrument, 'H') OR contains(instrument, 'Q')
            OR contains(instrument, 'Cal')) AS is_monthly
FROM (SELECT instrument,
             CASE WHEN regexp_matches(instrument, 'Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec')
                    THEN 'Monthly'
                  WHEN contains(instrument, 'H') THEN 'Half year'
                  WHEN contains(instrument, 'Cal') THEN 'Calendar year'
                  WHEN contains(instrument, 'Q') THEN 'Quarter' END AS base
      FROM (SELECT DISTINCT instrument FROM ({STORED_SETTLEMENTS_SQL}) s WHERE instrument IS NOT NULL))
""",
    }


_PRICE_SQL = _sql()
MONTHLY_INSTRUMENTS_SQL = _PRICE_SQL["monthly_instruments"]
SPOT_PRICES_SQL = _PRICE_SQL["spot_prices"]
IMPLIED_PRICES_SQL = _PRICE_SQL["implied_prices"]
BENCHMARK_SPOT_SERIES_SQL = _PRICE_SQL["benchmark_spot_series"]
PRICES_WITH_BENCHMARKS_REFERENCE_SQL = _PRICE_SQL["prices_with_benchmarks"]
SPOT_INCREMENTAL_SQL = _PRICE_SQL["spot_incremental"]
SPOT_BACKFILL_GAPS_SQL = _PRICE_SQL["spot_backfill_gaps"]
MARKET_MONTH_DIFFERENTIALS_SQL = _PRICE_SQL["market_month_differentials"]
SPOT_ROLL_REPORT_SQL = _PRICE_SQL["spot_roll_report"]
DISCOUNT_TO_BENCHMARKS_SQL = _PRICE_SQL["discount_to_benchmarks"]
BENCHMARK_MISSING_DAYS_SQL = _PRICE_SQL["benchmark_missing_days"]
INSTRUMENT_TYPES_SQL = _PRICE_SQL["instrument_types"]


def _continuous_prices_sql() -> str:
    from crudeflow.plans.calendars import PROMPT_MONTH_BY_DATE_SQL

    return f"""
WITH m AS (SELECT settlement_date, market, instrument_start AS month, avg(CAST(settlement_value AS DOUBLE)) AS price
           FROM ({MONTHLY_INSTRUMENTS_SQL}) x WHERE settlement_value IS NOT NULL GROUP BY ALL),
     s AS (SELECT m.settlement_date, market, delivery_month, price
           FROM m JOIN ({PROMPT_MONTH_BY_DATE_SQL}) p ON p.settlement_date = m.settlement_date AND p.delivery_month = m.month),
     n AS (SELECT *, lead(delivery_month) OVER w AS new_month, lead(price) OVER w AS new_price
           FROM s WINDOW w AS (PARTITION BY market ORDER BY settlement_date)),
     g AS (SELECT n.settlement_date, n.market, coalesce(m.price, n.new_price) - n.price AS gap
           FROM n LEFT JOIN m ON m.settlement_date = n.settlement_date AND m.market = n.market AND m.month = n.new_month
           WHERE n.new_month <> n.delivery_month)
SELECT settlement_date, market, delivery_month, round(price, 9) AS price,
       round(price + coalesce((SELECT sum(gap) FROM g WHERE g.market = s.market AND g.settlement_date >= s.settlement_date), 0), 9)
         AS adjusted_price
FROM s
"""


CONTINUOUS_PRICES_SQL = _continuous_prices_sql()
