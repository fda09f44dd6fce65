"""Each job that has reference SQL, paired with it."""

from __future__ import annotations

from crudeflow import jobs
from crudeflow.plans import calendars, market_reports, prices, requests, settlements, sql_tables, trades, volumes

WITH_SQL = {
    "bid_weeks_parsed": (jobs.bid_weeks_parsed, calendars.BID_WEEKS_PARSED_SQL),
    "bid_week_calendar": (jobs.bid_week_calendar, calendars.BID_WEEK_CALENDAR_SQL),
    "build_calendar": (jobs.build_calendar, calendars.BUILD_CALENDAR_SQL),
    "calendar_missing_months": (jobs.calendar_missing_months, calendars.CALENDAR_MISSING_MONTHS_SQL),
    "build_holidays": (jobs.build_holidays, calendars.BUILD_HOLIDAYS_SQL),
    "prompt_month_by_date": (jobs.prompt_month_by_date, calendars.PROMPT_MONTH_BY_DATE_SQL),
    "typed_bid_window_index": (jobs.typed_bid_window_index, volumes.TYPED_BID_WINDOW_INDEX_SQL),
    "loaded_settlement_dates": (jobs.loaded_settlement_dates, settlements.LOADED_SETTLEMENT_DATES_SQL),
    "settlement_high_water": (jobs.settlement_high_water, settlements.SETTLEMENT_HIGH_WATER_SQL),
    "missing_settlement_dates": (jobs.missing_settlement_dates, requests.MISSING_SETTLEMENT_DATES_SQL),
    "missing_dates_excluding_holidays": (
        jobs.missing_dates_excluding_holidays, requests.MISSING_DATES_EXCLUDING_HOLIDAYS_SQL),
    "settlement_request_manifest": (
        jobs.settlement_request_manifest, requests.SETTLEMENT_REQUEST_MANIFEST_SQL),
    "spot_incremental": (jobs.spot_incremental, prices.SPOT_INCREMENTAL_SQL),
    "spot_backfill_gaps": (jobs.spot_backfill_gaps, prices.SPOT_BACKFILL_GAPS_SQL),
    "load_settlements": (jobs.load_settlements, settlements.STORED_SETTLEMENTS_SQL),
    "load_trades": (jobs.load_trades, trades.STORED_TRADES_SQL),
    "settlement_load_audit": (jobs.settlement_load_audit, settlements.SETTLEMENT_LOAD_AUDIT_SQL),
    "trade_load_audit": (jobs.trade_load_audit, trades.TRADE_LOAD_AUDIT_SQL),
    "typed_settlement_rows": (
        jobs.typed_settlement_rows, settlements.TYPED_SETTLEMENT_ROWS_NO_LOAD_TIME_SQL),
    "settlement_batch_merge": (jobs.settlement_batch_merge, settlements.SETTLEMENT_BATCH_MERGE_SQL),
    "trade_batch_merge": (jobs.trade_batch_merge, trades.TRADE_BATCH_MERGE_SQL),
    "monthly_instruments": (jobs.monthly_instruments, prices.MONTHLY_INSTRUMENTS_SQL),
    "instrument_types": (jobs.instrument_types, prices.INSTRUMENT_TYPES_SQL),
    "spot_prices": (jobs.spot_prices, prices.SPOT_PRICES_SQL),
    "implied_prices": (jobs.implied_prices, prices.IMPLIED_PRICES_SQL),
    "benchmark_spot_series": (jobs.benchmark_spot_series, prices.BENCHMARK_SPOT_SERIES_SQL),
    "prices_with_benchmarks": (jobs.prices_with_benchmarks, prices.PRICES_WITH_BENCHMARKS_REFERENCE_SQL),
    "discount_to_benchmarks": (jobs.discount_to_benchmarks, prices.DISCOUNT_TO_BENCHMARKS_SQL),
    "market_month_differentials": (
        jobs.market_month_differentials, prices.MARKET_MONTH_DIFFERENTIALS_SQL),
    "benchmark_missing_days": (jobs.benchmark_missing_days, prices.BENCHMARK_MISSING_DAYS_SQL),
    "settlement_file_status": (jobs.settlement_file_status, settlements.SETTLEMENT_FILE_STATUS_SQL),
    "settlement_quarantine": (jobs.settlement_quarantine, settlements.SETTLEMENT_QUARANTINE_SQL),
    "settlement_corrections": (jobs.settlement_corrections, settlements.SETTLEMENT_CORRECTIONS_SQL),
    "late_settlement_files": (jobs.late_settlement_files, settlements.LATE_SETTLEMENT_FILES_SQL),
    "trade_corrections": (jobs.trade_corrections, trades.TRADE_CORRECTIONS_SQL),
    "trade_export_status": (jobs.trade_export_status, trades.TRADE_EXPORT_STATUS_SQL),
    "trade_arrival_lag": (jobs.trade_arrival_lag, trades.TRADE_ARRIVAL_LAG_SQL),
    "volume_rejects": (jobs.volume_rejects, volumes.VOLUME_REJECTS_SQL),
    "volume_totals_check": (jobs.volume_totals_check, volumes.VOLUME_TOTALS_CHECK_SQL),
    "monthly_volumes_inclusive_days": (
        jobs.monthly_volumes_inclusive_days, volumes.MONTHLY_VOLUMES_INCLUSIVE_DAYS_SQL),
    "trailing_trades": (jobs.trailing_trades, trades.TRAILING_TRADES_SQL),
    "trailing_monthly_volumes": (jobs.trailing_monthly_volumes, volumes.TRAILING_MONTHLY_VOLUMES_SQL),
    "liquidity_by_tenor": (jobs.liquidity_by_tenor, volumes.LIQUIDITY_BY_TENOR_SQL),
    "barrels_per_day": (jobs.barrels_per_day, volumes.BARRELS_PER_DAY_SQL),
    "contract_volumes": (jobs.contract_volumes, volumes.CONTRACT_VOLUMES_SQL),
    "contract_volumes_by_market": (jobs.contract_volumes_by_market, volumes.CONTRACT_VOLUMES_BY_MARKET_SQL),
    "contract_delivery_months": (jobs.contract_delivery_months, volumes.CONTRACT_DELIVERY_MONTHS_SQL),
    "monthly_volumes_by_market": (jobs.monthly_volumes_by_market, volumes.MONTHLY_VOLUMES_BY_MARKET_SQL),
    "roll_distance": (jobs.roll_distance, calendars.ROLL_DISTANCE_SQL),
    "bid_window_index_from_trades": (
        jobs.bid_window_index_from_trades, volumes.BID_WINDOW_INDEX_FROM_TRADES_SQL),
    "spot_roll_report": (jobs.spot_roll_report, prices.SPOT_ROLL_REPORT_SQL),
    "settlement_market_gaps": (jobs.settlement_market_gaps, settlements.SETTLEMENT_MARKET_GAPS_SQL),
    "trade_vs_last_settlement": (jobs.trade_vs_last_settlement, market_reports.TRADE_VS_LAST_SETTLEMENT_SQL),
    "delivery_schedule": (jobs.delivery_schedule, volumes.DELIVERY_SCHEDULE_SQL),
    "continuous_prices": (jobs.continuous_prices, prices.CONTINUOUS_PRICES_SQL),
    "stored_sql_tables": (jobs.stored_sql_tables, sql_tables.STORED_SQL_TABLES_SQL),
    "settlement_outliers": (jobs.settlement_outliers, settlements.SETTLEMENT_OUTLIERS_SQL),
    "trading_sessions": (jobs.trading_sessions, volumes.TRADING_SESSIONS_SQL),
    "forward_curve": (jobs.forward_curve, market_reports.FORWARD_CURVE_SQL),
    "discount_dollar_impact": (jobs.discount_dollar_impact, market_reports.DISCOUNT_DOLLAR_IMPACT_SQL),
    "settlement_price_history": (jobs.settlement_price_history, settlements.SETTLEMENT_PRICE_HISTORY_SQL),
    "settlement_vs_traded_price": (
        jobs.settlement_vs_traded_price, market_reports.SETTLEMENT_VS_TRADED_PRICE_SQL),
    "steep_discount_exposure": (jobs.steep_discount_exposure, volumes.STEEP_DISCOUNT_EXPOSURE_SQL),
    "monthly_volumes_all_markets": (
        jobs.monthly_volumes_all_markets, volumes.MONTHLY_VOLUMES_ALL_MARKETS_SQL),
}
