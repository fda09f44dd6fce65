"""The pipeline nomination calendar and the exchange holiday table.

The calendar has one row per delivery month: its bid week (first and last
trade day) and the notice-of-shipments (NOS) date on which the prompt month
rolls.  It is spliced from the current calendar sheet and the bid-week
history, the sheet always winning.
"""

from __future__ import annotations

from pyspark.sql import Window, DataFrame
from pyspark.sql import functions as F

from crudeflow.functions import (
    next_weekday,
    parse_delivery_month,
    parse_observed_holiday,
    strict,
    us_date,
)
from crudeflow.operators import assign_prompt_month
from crudeflow.schemas import CALENDAR_COLUMNS

HOLIDAY = "Holiday"
EARLY_CLOSE = "Early Close"


def bid_weeks_parsed(bid_weeks: DataFrame) -> DataFrame:
    """Bid-week rows with the delivery month and both trade days parsed.

    A value that does not parse fails the job rather than becoming null.
    """
    return bid_weeks.select(
        "bid_week",
        strict(parse_delivery_month("bid_week"), "bid_week", "bid week").alias("delivery_month"),
        strict(us_date("start_date"), "start_date", "bid-week start").alias("start_date"),
        strict(us_date("end_date"), "end_date", "bid-week end").alias("end_date"),
    )


def bid_week_calendar(bid_weeks: DataFrame) -> DataFrame:
    """Calendar rows from the bid-week history.

    The NOS date is the first weekday after the bid week's last day, and the
    year is that of the bid week's first day (not of the delivery month).
    """
    parsed = bid_weeks_parsed(bid_weeks)
    return parsed.select(
        F.year("start_date").alias("year"),
        "delivery_month",
        F.col("start_date").alias("first_trade"),
        F.col("end_date").alias("last_trade"),
        next_weekday("end_date").alias("nos_date"),
    )


def build_calendar(current: DataFrame, bid_weeks: DataFrame) -> DataFrame:
    """The full calendar: every current row, plus history rows strictly before
    the current sheet's first delivery month.  Gaps inside the current range
    are not filled; repeated rows stay."""
    history = bid_week_calendar(bid_weeks)
    first_current = current.agg(F.min("delivery_month").alias("_first_current"))
    # A one-row bound: the join condition only compares against a scalar.
    older = history.join(
        F.broadcast(first_current),
        F.col("_first_current").isNull() | (F.col("delivery_month") < F.col("_first_current")),
    ).select(*CALENDAR_COLUMNS)
    return current.select(*CALENDAR_COLUMNS).unionByName(older)


def calendar_missing_months(calendar: DataFrame) -> DataFrame:
    """First-of-month dates between the calendar's first and last delivery
    month that no calendar row has."""
    months = calendar.select("delivery_month").distinct()
    span = calendar.agg(F.min("delivery_month").alias("lo"), F.max("delivery_month").alias("hi"))
    expected = span.select(
        F.explode(
            F.when(F.col("lo").isNotNull(), F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
            .otherwise(F.array().cast("array<date>"))
        ).alias("delivery_month")
    )
    return expected.join(months, "delivery_month", "left_anti")


def build_holidays(sheet: DataFrame) -> DataFrame:
    """Typed holiday table: observed date (null when it does not parse, e.g.
    ``TBD``) and ``Holiday`` or ``Early Close``."""
    early = F.lower("holiday").contains("early close")
    return sheet.select(
        F.col("year").cast("int").alias("year"),
        "holiday",
        parse_observed_holiday("observed").alias("observed_date"),
        F.when(early, F.lit(EARLY_CLOSE)).otherwise(F.lit(HOLIDAY)).alias("holiday_type"),
    )


def holidays_without_date(holidays: DataFrame) -> DataFrame:
    """Holiday rows whose observed date could not be read."""
    return holidays.filter(F.col("observed_date").isNull())


def prompt_month_by_date(settlements: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each distinct stored date with its prompt calendar row; fails when a
    date has no later NOS date."""
    dates = settlements.select("settlement_date").distinct()
    return assign_prompt_month(dates, calendar, "settlement_date", on_missing="error")


def roll_distance(settlements: DataFrame, calendar: DataFrame) -> DataFrame:
    """Signed days from each stored date to the last trade day of three
    calendar rows: its prompt month's and those before and after it.

    Rows are chosen by their place in the calendar, so a date keeps its prompt
    row however long the calendar's gaps are.
    """
    per_nos = calendar.filter(F.col("nos_date").isNotNull()).groupBy("nos_date").agg(
        F.min(F.struct("delivery_month", "first_trade", "last_trade")).alias("row")
    )
    # One row per delivery month, so one partition orders them.
    order = Window.orderBy("nos_date")
    near = per_nos.withColumn(
        "rows", F.array(F.lag("row").over(order), F.col("row"), F.lead("row").over(order))
    ).select("nos_date", F.explode("rows").alias("near")).filter(F.col("near").isNotNull())
    prompt = prompt_month_by_date(settlements, calendar).select("settlement_date", "nos_date")
    return prompt.join(near, "nos_date").select(
        "settlement_date", "near.delivery_month", "near.last_trade",
        F.datediff("near.last_trade", "settlement_date").alias("days_to_last_trade"),
    )


# Reference SQL (DuckDB) over the received tables, stating what the
# functions above return.

BID_WEEKS_PARSED_SQL = r"""
SELECT bid_week,
       CAST(strptime('1 ' || regexp_replace(trim(bid_week), '\s*Delivery$', ''), '%d %B %Y') AS DATE)
         AS delivery_month,
       CAST(strptime(start_date, '%m/%d/%Y') AS DATE) AS start_date,
       CAST(strptime(end_date, '%m/%d/%Y') AS DATE) AS end_date
FROM bid_weeks
"""

BID_WEEK_CALENDAR_SQL = f"""
SELECT CAST(year(start_date) AS INTEGER) AS year, delivery_month, start_date AS first_trade,
       end_date AS last_trade,
       CAST(end_date + CASE dayofweek(end_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS DATE)
         AS nos_date
FROM ({BID_WEEKS_PARSED_SQL}) p
"""

BUILD_CALENDAR_SQL = f"""
SELECT year, delivery_month, first_trade, last_trade, nos_date FROM nos_calendar
UNION ALL
SELECT * FROM ({BID_WEEK_CALENDAR_SQL}) h
WHERE delivery_month < (SELECT min(delivery_month) FROM nos_calendar)
"""

CALENDAR_MISSING_MONTHS_SQL = f"""
WITH c AS ({BUILD_CALENDAR_SQL})
SELECT CAST(m AS DATE) AS delivery_month
FROM (SELECT unnest(generate_series(min(delivery_month), max(delivery_month), INTERVAL 1 MONTH)) AS m FROM c)
WHERE CAST(m AS DATE) NOT IN (SELECT delivery_month FROM c)
"""

BUILD_HOLIDAYS_SQL = """
SELECT year, holiday,
       CAST(try_strptime(regexp_replace(trim(observed), '^[^ ]* ?', ''), '%B %d, %Y') AS DATE)
         AS observed_date,
       CASE WHEN contains(lower(holiday), 'early close') THEN 'Early Close' ELSE 'Holiday' END
         AS holiday_type
FROM holiday_sheet
"""

# One calendar row per NOS date: the lowest delivery month among ties.
PROMPT_CALENDAR_SQL = f"""
SELECT DISTINCT ON (nos_date) nos_date, delivery_month, first_trade, last_trade
FROM ({BUILD_CALENDAR_SQL}) c
ORDER BY nos_date, delivery_month, first_trade, last_trade
"""


def _prompt_month_by_date_sql() -> str:
    from crudeflow.plans.settlements import STORED_SETTLEMENTS_SQL

    return f"""
WITH d AS (SELECT DISTINCT settlement_date FROM ({STORED_SETTLEMENTS_SQL}) s),
     p AS ({PROMPT_CALENDAR_SQL})
SELECT d.settlement_date, p.delivery_month, p.first_trade, p.last_trade, p.nos_date
FROM d ASOF JOIN p ON d.settlement_date < p.nos_date
"""


PROMPT_MONTH_BY_DATE_SQL = _prompt_month_by_date_sql()


def _roll_distance_sql() -> str:
    from crudeflow.plans.settlements import STORED_SETTLEMENTS_SQL

    return f"""
WITH d AS (SELECT DISTINCT settlement_date FROM ({STORED_SETTLEMENTS_SQL}) s),
     p AS (SELECT *, row_number() OVER (ORDER BY nos_date) AS place FROM ({PROMPT_CALENDAR_SQL}) c),
     a AS (SELECT d.settlement_date, p.place FROM d ASOF JOIN p ON d.settlement_date < p.nos_date)
SELECT a.settlement_date, n.delivery_month, n.last_trade,
       CAST(date_diff('day', a.settlement_date, n.last_trade) AS INTEGER) AS days_to_last_trade
FROM a JOIN p n ON n.place BETWEEN a.place - 1 AND a.place + 1
"""


ROLL_DISTANCE_SQL = _roll_distance_sql()
