"""The price and trade database for SQL users.

Five tables and two views in one catalog database.  ``settlements`` and ``trades``
are bucketed by their key, so that the key check of a new load moves the load's
rows to the stored buckets and leaves the stored rows where they are.  The views
are saved as SQL and show what the tables hold when they are read.

For users of other sessions the catalog must be a shared one, such as a Hive
metastore.  A single writer per database is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import astuple
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crudeflow.operators import LoadAudit, first_rows
from crudeflow.operators.store import completed
from crudeflow.plans.calendars import build_calendar, build_holidays
from crudeflow.plans.prices import CMA_MARKET, IMPLIED_VIEW, OUTRIGHT_MARKET, PRICES_VIEW, benchmark_spot_series, spot_prices
from crudeflow.plans.settlements import settlement_is_valid, typed_settlement_columns
from crudeflow.plans.trades import trade_is_valid
from crudeflow.schemas import CALENDAR, HOLIDAYS, SETTLEMENT_KEY, SETTLEMENT_LOAD_ORDER, SETTLEMENTS, SPOT, TRADE_KEY, TRADE_LOAD_ORDER, TRADES

TABLES = {"settlements": SETTLEMENTS, "trades": TRADES, "calendar": CALENDAR, "holidays": HOLIDAYS, "spot": SPOT}
KEYS = {"settlements": SETTLEMENT_KEY, "trades": TRADE_KEY}
VIEWS = [IMPLIED_VIEW, PRICES_VIEW]

# Buckets of the two large tables: at least so many, and more for large ones.  A load
# sorts the rows of one bucket in a task.
BUCKETS, ROWS_PER_BUCKET = 16, 1_000_000

IMPLIED_PRICES_VIEW_SQL = f"""
SELECT s.settlement_date, s.market, s.instrument,
       CAST(round(s.settlement_value, 3) AS DECIMAL(18,3)) AS differential,
       CAST(round(c.settlement_value + round(s.settlement_value, 3), 3) AS DECIMAL(18,3)) AS implied_price,
       c.settlement_value AS wti_cma,
       s.instrument_start, s.instrument_end, s.first_trade, s.last_trade, s.nos_date
FROM {{database}}.spot s
JOIN {{database}}.settlements c
  ON c.market = '{CMA_MARKET}' AND c.settlement_date = s.settlement_date AND c.instrument = s.instrument
WHERE s.market NOT IN ('{CMA_MARKET}', '{OUTRIGHT_MARKET}')
"""

PRICES_VIEW_SQL = f"""
SELECT i.*, w.value AS wti_spot, b.value AS brent_spot
FROM {{database}}.{IMPLIED_VIEW} i
JOIN {{database}}.benchmarks w ON w.series = 'WTI' AND w.price_date = i.settlement_date
JOIN {{database}}.benchmarks b ON b.series = 'Brent' AND b.price_date = i.settlement_date
"""


def buckets_for(rows: int) -> int:
    """Buckets for a table that is to hold about so many rows."""
    return max(BUCKETS, -(-rows // ROWS_PER_BUCKET))


def create_database(spark: SparkSession, database: str, location: str, buckets: int = BUCKETS) -> None:
    """Create the database and its typed tables where they are absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, schema in TABLES.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        clustered = f"CLUSTERED BY ({', '.join(KEYS[name])}) INTO {buckets} BUCKETS" if name in KEYS else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet {clustered}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.benchmarks (price_date date, series string, value double) USING parquet")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.load_counts "
        "(loaded_at timestamp, table_name string, inserted bigint, duplicate bigint, invalid bigint) USING parquet"
    )


def _buckets(spark: SparkSession, table: str) -> int:
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return int(described["Num Buckets"])


def absent_rows(spark: SparkSession, table: str, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``batch`` whose key the bucketed table does not hold."""
    placed = batch.repartition(_buckets(spark, table), *keys)
    return placed.join(spark.table(table).select(*keys), list(keys), "left_anti")


def load_new_rows(spark: SparkSession, database: str, name: str, batch: DataFrame, order: Sequence[str], valid: Column) -> LoadAudit:
    """Insert the first valid row of every key that is not stored, and store the counts."""
    counted, columns = Observation(f"{name}_batch"), TABLES[name].fieldNames()
    observed = batch.observe(counted, F.count("*").alias("rows"), F.count_if(valid).alias("valid"))
    first = first_rows(observed.filter(valid), KEYS[name], order, columns, few_copies=name == "trades").select(*columns)
    written = Observation(f"{name}_inserted")
    new = absent_rows(spark, f"{database}.{name}", first, KEYS[name]).select(*columns)
    new.observe(written, F.count("*").alias("rows")).write.insertInto(f"{database}.{name}")
    inserted = written.get["rows"]
    audit = LoadAudit(inserted, counted.get["valid"] - inserted, counted.get["rows"] - counted.get["valid"])
    row = [(dt.datetime.now(), name, *astuple(audit))]
    spark.createDataFrame(row, spark.table(f"{database}.load_counts").schema).coalesce(1).write.insertInto(f"{database}.load_counts")
    return audit


def refresh_database(spark: SparkSession, database: str, settlement_exports: DataFrame, trade_exports: DataFrame,
                     nos_calendar: DataFrame, bid_weeks: DataFrame, holiday_sheet: DataFrame,
                     benchmark_quotes: DataFrame) -> dict[str, LoadAudit]:
    """Load the exports and sheets into the database of :func:`create_database`.

    Settlements and trades gain the keys they lack.  The other tables are replaced
    and the views dropped and made again.  Fails, with spot and views as they were,
    when a stored date has no later notice-of-shipments date.
    """
    typed = settlement_exports.select(*SETTLEMENT_LOAD_ORDER, *typed_settlement_columns())
    audits = {
        "settlements": load_new_rows(spark, database, "settlements", typed, SETTLEMENT_LOAD_ORDER, settlement_is_valid()),
        "trades": load_new_rows(spark, database, "trades", trade_exports, TRADE_LOAD_ORDER, trade_is_valid()),
    }

    def replace(name: str, rows: DataFrame) -> None:
        # Completed first: overwriting starts by removing the old rows.
        completed(rows.select(*spark.table(f"{database}.{name}").columns)).write.insertInto(f"{database}.{name}", overwrite=True)

    replace("calendar", build_calendar(nos_calendar, bid_weeks))
    replace("holidays", build_holidays(holiday_sheet))
    replace("benchmarks", benchmark_spot_series(benchmark_quotes))
    replace("spot", spot_prices(spark.table(f"{database}.settlements"), spark.table(f"{database}.calendar")))
    for view in reversed(VIEWS):
        spark.sql(f"DROP VIEW IF EXISTS {database}.{view}")
    for view, sql in zip(VIEWS, (IMPLIED_PRICES_VIEW_SQL, PRICES_VIEW_SQL)):
        spark.sql(f"CREATE VIEW {database}.{view} AS {sql.format(database=database)}")
    return audits


def table_sizes(spark: SparkSession, database: str) -> DataFrame:
    """``name``, ``kind`` and ``rows`` of the five tables and two views."""
    counts = [
        spark.table(f"{database}.{name}").agg(F.count("*").alias("rows")).select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "rows")
        for kind, names in (("table", TABLES), ("view", VIEWS))
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB) over the received tables: the rows of every table and view.

def _sizes_sql() -> str:
    from crudeflow.plans import calendars, prices, settlements, trades

    found = {
        "settlements": settlements.STORED_SETTLEMENTS_SQL, "trades": trades.STORED_TRADES_SQL,
        "calendar": calendars.BUILD_CALENDAR_SQL, "holidays": calendars.BUILD_HOLIDAYS_SQL, "spot": prices.SPOT_PRICES_SQL,
        IMPLIED_VIEW: prices.IMPLIED_PRICES_SQL, PRICES_VIEW: prices.PRICES_WITH_BENCHMARKS_REFERENCE_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS name, '{'view' if name in VIEWS else 'table'}' AS kind, count(*) AS rows FROM ({sql}) t"
        for name, sql in found.items()
    )


STORED_SQL_TABLES_SQL = _sizes_sql()
