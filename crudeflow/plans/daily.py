"""The daily settlement run: missing days, landed files, load, spot.

Each run requests the expected days that have no stored row, loads what has
landed for them, and appends the spot rows later than the stored spot table's
latest date.  Days back-filled at or before that date are left to
:func:`crudeflow.plans.prices.spot_backfill_gaps`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crudeflow.functions import iso_date
from crudeflow.operators.spine import LOOKBACK_MONTHS
from crudeflow.operators.store import LoadAudit, create_table, new_batch, read_batch, read_table
from crudeflow.plans.prices import append_spot, spot_incremental, spot_prices
from crudeflow.plans.requests import missing_settlement_dates
from crudeflow.plans.settlements import load_settlement_exports, settlement_winners, with_settlement_types
from crudeflow.schemas import SETTLEMENTS, SETTLEMENT_COLUMNS


@dataclass(frozen=True)
class DailyRun:
    """One run; ``days_without_data`` are the requested days that stay missing."""

    audit: LoadAudit
    requested_days: int
    days_without_data: list[dt.date]
    spot_rows_appended: int


def run_daily_settlements(exports: DataFrame, calendar: DataFrame, settlements_path: str,
                          spot_path: str, as_of: dt.date) -> DailyRun:
    """The run of day ``as_of`` over the export lines landed by then.

    Spot is recomputed even when nothing new was loaded, so a calendar change
    reaches it on the next run.  Repeating a run adds nothing.
    """
    spark = exports.sparkSession
    create_table(spark, settlements_path, SETTLEMENTS)
    stored = read_table(spark, settlements_path, SETTLEMENTS)
    # At most three months of days, so the list is safe to hold here.
    requested = sorted(r[0] for r in missing_settlement_dates(stored, as_of=as_of).collect())
    landed = exports.filter(
        (F.to_date("landed_at") <= F.lit(as_of)) & iso_date("settlement_date").isin(requested)
    )
    batch = new_batch()
    audit, _ = load_settlement_exports(landed, settlements_path, batch)
    loaded = read_batch(spark, settlements_path, batch, SETTLEMENTS).select("settlement_date").distinct()
    found = {r[0] for r in loaded.collect()}
    stored = read_table(spark, settlements_path, SETTLEMENTS)
    appended = append_spot(spot_prices(stored, calendar), spot_path)
    return DailyRun(audit, len(requested), [d for d in requested if d not in found], appended)


def _loading_days(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All run dates, and each settlement date with the run that loads it.

    A day is loaded by the first run after it that finds a valid line of it,
    provided that the day is a weekday still inside that run's look-back.
    """
    runs = exports.agg(F.to_date(F.min("landed_at")).alias("first"), F.to_date(F.max("landed_at")).alias("last"))
    runs = runs.filter(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", F.date_add("last", 1))).alias("run_date")
    )
    days = with_settlement_types(exports).filter("valid").groupBy("settlement_date").agg(
        F.to_date(F.min("landed_at")).alias("landed")
    )
    run = F.greatest("landed", F.date_add("settlement_date", 1))
    in_reach = F.col("settlement_date") >= F.add_months(F.date_sub("run_date", 1), -LOOKBACK_MONTHS)
    weekday = ~F.dayofweek("settlement_date").isin(1, 7)
    loading = days.select("settlement_date", run.alias("run_date")).filter(weekday & in_reach)
    return runs, loading.join(runs, "run_date", "left_semi")


def replay_daily_runs(exports: DataFrame, calendar: DataFrame, settlements_path: str,
                      spot_path: str) -> DataFrame:
    """The log of one run per day, from the first landing to the day after the
    last, starting with empty tables.

    Equals calling :func:`run_daily_settlements` for every day, but takes one
    pass: a day is loaded by exactly one run, so each stored row's run is known
    from its date.  Writes both tables and returns a row per run.
    """
    spark = exports.sparkSession
    runs, loading = _loading_days(exports)
    # At most one row per calendar day.
    by_day = F.broadcast(loading.select(F.col("settlement_date").alias("_day"), F.col("run_date").alias("landed_on")))
    lines = exports.join(by_day, iso_date("settlement_date") == F.col("_day"))
    lines = lines.filter(F.to_date("landed_at") <= F.col("landed_on")).select(*exports.columns)
    settlement_winners(lines).select(*SETTLEMENT_COLUMNS).write.parquet(f"{settlements_path}/load_batch={new_batch()}")

    stored = read_table(spark, settlements_path, SETTLEMENTS)
    dated = stored.join(by_day, F.col("settlement_date") == F.col("_day")).drop("_day")
    append_spot(spot_incremental(spot_prices(dated, calendar, carry=["landed_on"])), spot_path)

    per_day = dated.groupBy("settlement_date", F.col("landed_on").alias("run_date")).agg(F.count("*").alias("rows"))
    spot_days = read_table(spark, spot_path).groupBy("settlement_date").agg(F.count("*").alias("spot"))
    inserted = per_day.join(spot_days, "settlement_date", "left").groupBy("run_date").agg(
        F.count("*").alias("loaded_days"), F.sum("rows").alias("inserted_rows"), F.sum("spot").alias("spot_rows")
    )
    yesterday = F.date_sub("run_date", 1)
    spine = runs.select("run_date", F.explode(F.sequence(F.add_months(yesterday, -LOOKBACK_MONTHS), yesterday)).alias("settlement_date"))
    requested = (
        spine.filter(~F.dayofweek("settlement_date").isin(1, 7))
        .join(loading.withColumnRenamed("run_date", "loaded_on"), "settlement_date", "left")
        .filter(F.col("loaded_on").isNull() | (F.col("loaded_on") >= F.col("run_date")))
        .groupBy("run_date").agg(F.count("*").alias("requested_days"))
    )
    none = F.lit(0).cast("long")
    counts = ["requested_days", "loaded_days", "inserted_rows", "spot_rows"]
    log = runs.join(requested, "run_date", "left").join(inserted, "run_date", "left")
    return log.select("run_date", *[F.coalesce(c, none).alias(c) for c in counts])
