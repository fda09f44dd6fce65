"""One function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the exchange data as received, one Parquet table per
name (see :mod:`crudeflow.sources.tables`).  Jobs that store something write
it to a fresh folder under the cluster's shared checkpoint folder and return
what they stored, read back; the others return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crudeflow.operators.store import read_batch, read_table
from crudeflow.plans import calendars, daily, market_reports, price_quantiles, prices, requests, settlements, sql_tables, trades, volumes
from crudeflow.schemas import CALENDAR, HOLIDAYS, SETTLEMENTS, SPOT, TRADES
from crudeflow.session import new_workspace
from crudeflow.sources import read_source

log = logging.getLogger(__name__)

# Default "today" of the settlement download jobs, and the default as-of date
# of the trailing trade window.
DEFAULT_REQUEST_AS_OF = dt.date(2021, 1, 4)
DEFAULT_TRAILING_AS_OF = dt.date(2020, 12, 31)
# Default split between an already loaded table and a later batch.
DEFAULT_MERGE_CUTOFF = dt.datetime(2020, 7, 1)
# Mean prompt differential below which a market counts as steeply discounted.
DEFAULT_STEEP_DISCOUNT = -15.0


# -- shared inputs -------------------------------------------------------------

def _settlement_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "settlement_exports")


def _trade_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "trade_exports")


def _settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlements.stored_settlements(_settlement_exports(spark, tables_dir))


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.stored_trades(_trade_exports(spark, tables_dir))


def _calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendars.build_calendar(
        read_source(spark, tables_dir, "nos_calendar"), read_source(spark, tables_dir, "bid_weeks")
    )


def _holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendars.build_holidays(read_source(spark, tables_dir, "holiday_sheet"))


def _benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.benchmark_spot_series(read_source(spark, tables_dir, "benchmark_quotes"))


def _spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.spot_prices(_settlements(spark, tables_dir), _calendar(spark, tables_dir))


def _implied(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = _settlements(spark, tables_dir)
    return prices.implied_prices(prices.spot_prices(stored, _calendar(spark, tables_dir)), stored)


def _prices_with_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.prices_with_benchmarks(_implied(spark, tables_dir), _benchmarks(spark, tables_dir))


# -- calendars -----------------------------------------------------------------

def bid_weeks_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendars.bid_weeks_parsed(read_source(spark, tables_dir, "bid_weeks"))


def bid_week_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendars.bid_week_calendar(read_source(spark, tables_dir, "bid_weeks"))


def build_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the nomination calendar and replace the stored calendar table."""
    path = f"{new_workspace(spark, 'calendar')}/calendar"
    calendars.build_calendar(
        read_source(spark, tables_dir, "nos_calendar"), read_source(spark, tables_dir, "bid_weeks")
    ).write.mode("overwrite").parquet(path)
    return read_table(spark, path, CALENDAR)


def calendar_missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendars.calendar_missing_months(_calendar(spark, tables_dir))


def build_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the typed holiday table, replace the stored one, and report the
    rows whose observed date could not be read."""
    path = f"{new_workspace(spark, 'holidays')}/holidays"
    _holidays(spark, tables_dir).write.mode("overwrite").parquet(path)
    stored = read_table(spark, path, HOLIDAYS)
    undated = calendars.holidays_without_date(stored).count()
    if undated:
        log.warning("%d holiday rows have no observed date", undated)
    return stored


def prompt_month_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendars.prompt_month_by_date(_settlements(spark, tables_dir), _calendar(spark, tables_dir))


def roll_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendars.roll_distance(_settlements(spark, tables_dir), _calendar(spark, tables_dir))


# -- settlements -----------------------------------------------------------------

def typed_settlement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlements.typed_settlement_rows(_settlement_exports(spark, tables_dir))


def load_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every settlement export into a new settlements table, report the
    files with no valid line next to it, and return the stored table."""
    workspace = new_workspace(spark, "settlements")
    exports = _settlement_exports(spark, tables_dir)
    audit, _ = settlements.load_settlement_exports(exports, f"{workspace}/settlements")
    log.info("settlements loaded: %s", audit)
    settlements.failed_settlement_files(exports).write.mode("overwrite").parquet(f"{workspace}/failed_files")
    return read_table(spark, f"{workspace}/settlements", SETTLEMENTS)


def settlement_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlements.settlement_load_audit(_settlement_exports(spark, tables_dir))


def settlement_batch_merge(spark: SparkSession, tables_dir: str,
                           cutoff: dt.datetime = DEFAULT_MERGE_CUTOFF) -> DataFrame:
    """Load the exports landed before ``cutoff`` into a new table, merge the
    later ones into it, and return the rows the merge inserted."""
    path = f"{new_workspace(spark, 'settlement-merge')}/settlements"
    inserted, audit = settlements.merge_settlement_batch(
        _settlement_exports(spark, tables_dir), path, cutoff
    )
    log.info("settlement merge: %s", audit)
    return inserted


def settlement_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-file load report and return it."""
    path = f"{new_workspace(spark, 'settlement-files')}/file_status"
    settlements.settlement_file_status(_settlement_exports(spark, tables_dir)).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def settlement_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantined lines to their own table and return it."""
    path = f"{new_workspace(spark, 'settlement-quarantine')}/quarantine"
    settlements.settlement_quarantine(_settlement_exports(spark, tables_dir)).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def settlement_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlements.settlement_corrections(_settlement_exports(spark, tables_dir))


def settlement_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all published price versions to their own table and return it."""
    path = f"{new_workspace(spark, 'price-history')}/price_history"
    settlements.settlement_price_history(_settlement_exports(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of one settlement job a day over all landed exports, with the
    settlements and spot tables as those runs leave them."""
    workspace = new_workspace(spark, "daily-runs")
    return daily.replay_daily_runs(
        _settlement_exports(spark, tables_dir), _calendar(spark, tables_dir),
        f"{workspace}/settlements", f"{workspace}/spot",
    )


def late_settlement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlements.late_settlement_files(_settlement_exports(spark, tables_dir))


def loaded_settlement_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlements.loaded_settlement_dates(_settlements(spark, tables_dir))


def settlement_market_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlements.settlement_market_gaps(_settlements(spark, tables_dir))


def settlement_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlements.settlement_outliers(_settlements(spark, tables_dir))


def settlement_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlements.settlement_high_water(_settlements(spark, tables_dir))


def missing_settlement_dates(spark: SparkSession, tables_dir: str,
                             as_of: dt.date = DEFAULT_REQUEST_AS_OF, start: dt.date | None = None,
                             end: dt.date | None = None) -> DataFrame:
    """Days to request: those from ``start`` to ``end`` when both are given, else
    the look-back window of ``as_of``."""
    return requests.missing_settlement_dates(_settlements(spark, tables_dir), as_of, start, end)


def missing_dates_excluding_holidays(spark: SparkSession, tables_dir: str,
                                     as_of: dt.date = DEFAULT_REQUEST_AS_OF) -> DataFrame:
    return requests.missing_dates_excluding_holidays(
        _settlements(spark, tables_dir), _holidays(spark, tables_dir), as_of=as_of
    )


def settlement_request_manifest(spark: SparkSession, tables_dir: str,
                                as_of: dt.date = DEFAULT_REQUEST_AS_OF,
                                template: str = requests.DEFAULT_TEMPLATE) -> DataFrame:
    missing = requests.missing_settlement_dates(_settlements(spark, tables_dir), as_of=as_of)
    return requests.request_manifest(missing, template)


# -- prices ----------------------------------------------------------------------

def monthly_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.monthly_instruments(_settlements(spark, tables_dir))


def instrument_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.instrument_types(_settlements(spark, tables_dir))


def spot_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the spot series and replace the stored spot table."""
    path = f"{new_workspace(spark, 'spot')}/spot"
    return prices.store_spot(_spot(spark, tables_dir), path)


def _spot_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    # One pass of the first-row dedup gives both the stored rows and the day
    # each was landed.
    winners = settlements.settlement_winners(_settlement_exports(spark, tables_dir))
    stored = winners.withColumn("landed_on", F.to_date("landed_at"))
    spot = prices.spot_prices(stored, _calendar(spark, tables_dir), carry=["landed_on"])
    return prices.spot_incremental(spot)


def spot_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spot table as the daily job leaves it, stored through the daily
    high-water append into a new spot table."""
    path = f"{new_workspace(spark, 'spot-incremental')}/spot"
    prices.append_spot(_spot_incremental(spark, tables_dir), path)
    return read_table(spark, path, SPOT)


def spot_backfill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the spot table that the daily job left: insert the rows it lacks
    by key, and return them."""
    path = f"{new_workspace(spark, 'spot-repair')}/spot"
    prices.append_spot(_spot_incremental(spark, tables_dir), path)
    gaps = prices.spot_backfill_gaps(_spot(spark, tables_dir), read_table(spark, path, SPOT))
    audit, batch = prices.repair_spot(gaps, path)
    log.info("spot repair: %s", audit)
    return read_batch(spark, path, batch, SPOT)


def forward_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.forward_curve(_settlements(spark, tables_dir), _calendar(spark, tables_dir))


def trade_vs_last_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.trade_vs_last_settlement(_trades(spark, tables_dir), _settlement_exports(spark, tables_dir))


def continuous_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.continuous_prices(_settlements(spark, tables_dir), _calendar(spark, tables_dir))


def settlement_vs_traded_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.settlement_vs_traded_price(
        _settlements(spark, tables_dir), _trades(spark, tables_dir)
    )


def discount_dollar_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    by_market = volumes.monthly_volumes(_trades(spark, tables_dir), by_market=True)
    differentials = prices.market_month_differentials(_implied(spark, tables_dir))
    return market_reports.discount_dollar_impact(by_market, differentials)


def spot_roll_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.spot_roll_report(_spot(spark, tables_dir))


def implied_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implied outright prices, also exposed as the ``implied_prices`` view."""
    implied = _implied(spark, tables_dir)
    implied.createOrReplaceTempView(prices.IMPLIED_VIEW)
    return spark.table(prices.IMPLIED_VIEW)


def benchmark_spot_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _benchmarks(spark, tables_dir)


def prices_with_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the price views for SQL users and return the top one."""
    return prices.register_price_views(spark, _implied(spark, tables_dir), _benchmarks(spark, tables_dir))


def stored_sql_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the database for SQL users under a new name and list what it holds."""
    home = new_workspace(spark, "database")
    database = home.rsplit("/", 1)[1].replace("-", "_")
    names = ["settlement_exports", "trade_exports", "nos_calendar", "bid_weeks", "holiday_sheet", "benchmark_quotes"]
    sources = [read_source(spark, tables_dir, name) for name in names]
    largest = max(exports.count() for exports in sources[:2])
    sql_tables.create_database(spark, database, home, sql_tables.buckets_for(largest))
    sql_tables.refresh_database(spark, database, *sources)
    return sql_tables.table_sizes(spark, database)


def discount_to_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.discount_to_benchmarks(_prices_with_benchmarks(spark, tables_dir))


def differential_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_reports.differential_drivers(_prices_with_benchmarks(spark, tables_dir))


def market_month_differentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.market_month_differentials(_implied(spark, tables_dir))


def benchmark_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.benchmark_missing_days(_implied(spark, tables_dir), _benchmarks(spark, tables_dir))


def steep_discount_exposure(spark: SparkSession, tables_dir: str,
                            threshold: float = DEFAULT_STEEP_DISCOUNT) -> DataFrame:
    by_market = volumes.monthly_volumes(_trades(spark, tables_dir), by_market=True)
    differentials = prices.market_month_differentials(_implied(spark, tables_dir))
    return volumes.steep_discount_exposure(by_market, differentials, threshold)


# -- trades ----------------------------------------------------------------------

def load_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every trade export into a new trades table and return it."""
    path = f"{new_workspace(spark, 'trades')}/trades"
    audit, _ = trades.load_trade_exports(_trade_exports(spark, tables_dir), path)
    log.info("trades loaded: %s", audit)
    return read_table(spark, path, TRADES)


def trade_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.trade_load_audit(_trade_exports(spark, tables_dir))


def trade_batch_merge(spark: SparkSession, tables_dir: str,
                      cutoff: dt.datetime = DEFAULT_MERGE_CUTOFF) -> DataFrame:
    """Load the exports downloaded before ``cutoff`` into a new table, merge
    the later ones, and return the trades the merge inserted."""
    path = f"{new_workspace(spark, 'trade-merge')}/trades"
    inserted, audit = trades.merge_trade_batch(_trade_exports(spark, tables_dir), path, cutoff)
    log.info("trade merge: %s", audit)
    return inserted


def trade_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.trade_corrections(_trade_exports(spark, tables_dir))


def trade_export_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.trade_export_status(_trade_exports(spark, tables_dir))


def trade_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trades.trade_arrival_lag(_trade_exports(spark, tables_dir))


def trailing_trades(spark: SparkSession, tables_dir: str,
                    as_of: dt.date = DEFAULT_TRAILING_AS_OF) -> DataFrame:
    return trades.trailing_trades(_trades(spark, tables_dir), as_of)


# -- volumes ---------------------------------------------------------------------

def barrels_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volumes.barrels_per_day_report(_trades(spark, tables_dir))


def volume_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected trades to their own table and return it."""
    path = f"{new_workspace(spark, 'volume-rejects')}/rejects"
    volumes.volume_rejects(_trades(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def contract_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volumes.contract_volumes(_trades(spark, tables_dir), by_market=False)


def contract_volumes_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volumes.contract_volumes(_trades(spark, tables_dir), by_market=True)


def contract_delivery_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volumes.contract_delivery_months(_trades(spark, tables_dir))


def _report(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Store the report as Parquet, write its CSV copy from the stored rows,
    and return the stored rows (computed once)."""
    workspace = new_workspace(spark, name)
    report.write.mode("overwrite").parquet(f"{workspace}/report")
    stored = spark.read.parquet(f"{workspace}/report")
    volumes.write_volume_report(stored, f"{workspace}/report_csv")
    return stored


def monthly_volumes_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = volumes.monthly_volumes(_trades(spark, tables_dir), by_market=True)
    return _report(spark, report, "volumes-by-market")


def monthly_volumes_all_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = volumes.monthly_volumes(_trades(spark, tables_dir), by_market=False)
    return _report(spark, report, "volumes-all-markets")


def monthly_volumes_inclusive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volumes.monthly_volumes(_trades(spark, tables_dir), by_market=True, inclusive=True)


def trailing_monthly_volumes(spark: SparkSession, tables_dir: str,
                             as_of: dt.date = DEFAULT_TRAILING_AS_OF) -> DataFrame:
    recent = trades.trailing_trades(_trades(spark, tables_dir), as_of)
    return volumes.monthly_volumes(recent, by_market=True)


def delivery_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volumes.delivery_schedule(_trades(spark, tables_dir))


def trading_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volumes.trading_sessions(_trades(spark, tables_dir))


def traded_price_quantiles(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_MERGE_CUTOFF) -> DataFrame:
    """Load the exports in two runs, at ``cutoff``, and report from the stored summaries."""
    workspace, exports = new_workspace(spark, "price-quantiles"), _trade_exports(spark, tables_dir)
    before = F.col("downloaded_at") < F.lit(cutoff)
    for part in (exports.filter(before), exports.filter(~before)):
        audit = price_quantiles.load_with_summaries(part, f"{workspace}/trades", f"{workspace}/summaries")
        log.info("trades loaded and summarised: %s", audit)
    return price_quantiles.price_quantiles(spark, f"{workspace}/summaries")


def volume_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volumes.volume_totals_check(_trades(spark, tables_dir))


def liquidity_by_tenor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volumes.liquidity_by_tenor(_trades(spark, tables_dir))


def bid_window_index_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volumes.bid_window_index(_trades(spark, tables_dir), _calendar(spark, tables_dir))


def typed_bid_window_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volumes.typed_bid_window_index(read_source(spark, tables_dir, "bid_window_index"))
