"""The exchange data as received, stored one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crudeflow.schemas import SETTLEMENT_EXPORT, TRADE_EXPORT

# Tables the jobs read, as the loaders receive them.
SOURCE_TABLES = [
    "settlement_exports",
    "trade_exports",
    "bid_weeks",
    "nos_calendar",
    "holiday_sheet",
    "benchmark_quotes",
    "bid_window_index",
]


# The growing tables are read with a fixed schema, whatever their first file holds.
SCHEMAS = {"settlement_exports": SETTLEMENT_EXPORT, "trade_exports": TRADE_EXPORT}


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one received table; Catalyst prunes columns and pushes filters."""
    if name not in SOURCE_TABLES:
        raise ValueError(f"unknown source table {name!r}")
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
