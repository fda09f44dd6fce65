"""Forward as-of lookup of the prompt delivery month by notice-of-shipments date.

A date takes the calendar row with the smallest ``nos_date`` strictly after it
(lowest ``delivery_month`` among rows sharing that NOS date).  Instead of a
range join, the calendar is turned into a day map: one row per day from the
first NOS date minus one to the last NOS date minus one, each carrying the row
that is prompt on that day.  Dates before the calendar are clamped onto its
first day, and the lookup is then an equi-join on the day.  The map's size is
bounded by the calendar's span in days (about 365 rows a year), checked before
it is broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest day map broadcast to every executor (rows of four dates, ~40 B each).
MAX_BROADCAST_DAYS = 2_000_000

PROMPT_COLUMNS = ["delivery_month", "first_trade", "last_trade", "nos_date"]


def prompt_day_map(calendar: DataFrame) -> tuple[DataFrame, dt.date | None, int]:
    """The day map, the first day it covers, and its number of days."""
    bounds = calendar.agg(F.min("nos_date").alias("lo"), F.max("nos_date").alias("hi")).first()
    first_nos, last_nos = bounds["lo"], bounds["hi"]
    per_nos = calendar.filter(F.col("nos_date").isNotNull()).groupBy("nos_date").agg(
        F.min(F.struct("delivery_month", "first_trade", "last_trade")).alias("row")
    )
    # The calendar holds one row per delivery month, so ordering it in one
    # partition is cheap and bounded.
    previous = F.lag("nos_date").over(Window.orderBy("nos_date"))
    intervals = per_nos.withColumn(
        "from_day", F.coalesce(previous, F.date_sub("nos_date", 1))
    )
    days = intervals.select(
        F.explode(F.sequence("from_day", F.date_sub("nos_date", 1))).alias("prompt_day"),
        F.col("row.delivery_month").alias("delivery_month"),
        F.col("row.first_trade").alias("first_trade"),
        F.col("row.last_trade").alias("last_trade"),
        F.col("nos_date"),
    )
    if first_nos is None:
        return days, None, 0
    first_day = first_nos - dt.timedelta(days=1)
    return days, first_day, (last_nos - first_day).days


def assign_prompt_month(df: DataFrame, calendar: DataFrame, date_col: str = "settlement_date",
                        on_missing: str = "error") -> DataFrame:
    """Add ``delivery_month``, ``first_trade``, ``last_trade`` and ``nos_date``
    of the prompt calendar row for each row's ``date_col``.

    ``on_missing='error'`` fails the job when a date has no later NOS date;
    ``'drop'`` drops such rows instead.
    """
    if on_missing not in ("error", "drop"):
        raise ValueError("on_missing must be 'error' or 'drop'")
    days, first_day, n_days = prompt_day_map(calendar)
    lookup = days.select(*[F.col(c).alias(f"_prompt_{c}") for c in ("prompt_day", *PROMPT_COLUMNS)])
    if n_days <= MAX_BROADCAST_DAYS:
        lookup = F.broadcast(lookup)
    day = F.col(date_col)
    if first_day is not None:
        day = F.greatest(day, F.lit(first_day))
    how = "left" if on_missing == "error" else "inner"
    joined = df.join(lookup, day == F.col("_prompt_prompt_day"), how)
    found = F.col("_prompt_prompt_day").isNotNull()
    out = []
    for c in PROMPT_COLUMNS:
        value = F.col(f"_prompt_{c}")
        if on_missing == "error":
            value = F.when(
                F.col(date_col).isNotNull() & ~found,
                F.raise_error(F.concat(F.lit("no later notice-of-shipments date for "),
                                       F.col(date_col).cast("string"))),
            ).otherwise(value)
        out.append(value.alias(c))
    return joined.select(*df.columns, *out)


def last_known(events: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, known_at: str,
               rank: Sequence[str], carry: Sequence[str] = (), unit: str = "DAY") -> DataFrame:
    """Each event with the highest ranking fact of its keys known at its time.

    A fact counts from its time ``known_at`` on, for events at ``at`` or later; the
    greatest ``rank`` wins.  ``known`` holds its rank and ``carry`` columns, or is
    null.  Keys compare exactly, and an event without a key or time has none.

    Both tables may be large.  Time is cut into slices of ``unit``, and each slice
    of a key is searched by itself: it starts with the best fact of the earlier
    slices, which come from one row per key and slice.  So no task holds all events
    or facts of a key.
    """
    fact, event = F.struct(*rank, *carry), F.struct(*events.columns)
    known_rows = facts.select(*keys, F.col(known_at).alias("_at"), F.lit(1).alias("_kind"), fact.alias("_fact"))
    event_rows = events.select(*keys, F.col(at).alias("_at"), F.lit(2).alias("_kind"), event.alias("_event"))
    both = known_rows.unionByName(event_rows, allowMissingColumns=True)
    both = both.withColumn("_slice", F.date_trunc(unit, "_at"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = both.groupBy(*keys, "_slice").agg(F.max("_fact").alias("_fact"))
    carried = slices.withColumn("_fact", F.max("_fact").over(earlier)).filter(F.col("_fact").isNotNull())
    rows = both.unionByName(carried.withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    # A slice starts with what was carried; facts go before events at the same time.
    so_far = Window.partitionBy(*keys, "_slice").orderBy((F.col("_kind") > 0), "_at", "_kind")
    known = F.max("_fact").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("known", known).filter(F.col("_kind") == 2).select("_event.*", "known")
