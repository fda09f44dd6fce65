"""Schemas and keys of the exports as received and of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(18, 6)
ROUNDED_PRICE = DecimalType(18, 3)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per data line of a landed settlement export file; all data as text.
SETTLEMENT_EXPORT = _schema(
    ("export_file", StringType()),
    ("landed_at", TimestampNTZType()),
    ("line_no", IntegerType()),
    ("settlement_date", StringType()),
    ("product", StringType()),
    ("location", StringType()),
    ("transportation", StringType()),
    ("basis", StringType()),
    ("product_code", StringType()),
    ("product_id", StringType()),
    ("instrument", StringType()),
    ("settlement_price", StringType()),
    ("instrument_start_date", StringType()),
    ("instrument_end_date", StringType()),
)

# The data columns of a settlement export file, in file order.
SETTLEMENT_FILE_COLUMNS = [f.name for f in SETTLEMENT_EXPORT.fields[3:]]

# Load order of settlement export lines: first landed file, then path, then line.
SETTLEMENT_LOAD_ORDER = ["landed_at", "export_file", "line_no"]

SETTLEMENTS = _schema(
    ("settlement_date", DateType()),
    ("market", StringType()),
    ("instrument", StringType()),
    ("settlement_value", PRICE),
    ("instrument_start", DateType()),
    ("instrument_end", DateType()),
)
SETTLEMENT_KEY = ["settlement_date", "market", "instrument"]
SETTLEMENT_COLUMNS = SETTLEMENTS.fieldNames()

# The trade columns kept in the trades table, in stored order.
TRADES = _schema(
    ("ref_no", LongType()),
    ("market", StringType()),
    ("location", StringType()),
    ("pipeline", StringType()),
    ("price_index", StringType()),
    ("instrument", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("volume", LongType()),
    ("trade_uom", StringType()),
    ("price", DoubleType()),
    ("traded_at", TimestampNTZType()),
    ("trade_type", StringType()),
    ("settlement", StringType()),
    ("invoice_uom", StringType()),
    ("direct_drive", StringType()),
)
TRADE_KEY = ["ref_no"]
TRADE_COLUMNS = TRADES.fieldNames()

# One row per line of a downloaded trade export (footer line included).
TRADE_EXPORT = StructType(
    [
        StructField("export_file", StringType(), True),
        StructField("downloaded_at", TimestampNTZType(), True),
        StructField("row_no", IntegerType(), True),
        *TRADES.fields,
    ]
)
TRADE_LOAD_ORDER = ["downloaded_at", "export_file", "row_no"]

CALENDAR = _schema(
    ("year", IntegerType()),
    ("delivery_month", DateType()),
    ("first_trade", DateType()),
    ("last_trade", DateType()),
    ("nos_date", DateType()),
)
CALENDAR_COLUMNS = CALENDAR.fieldNames()

SPOT = _schema(
    *[(f.name, f.dataType) for f in SETTLEMENTS.fields],
    ("first_trade", DateType()),
    ("last_trade", DateType()),
    ("nos_date", DateType()),
)
SPOT_COLUMNS = SPOT.fieldNames()

HOLIDAYS = _schema(
    ("year", IntegerType()),
    ("holiday", StringType()),
    ("observed_date", DateType()),
    ("holiday_type", StringType()),
)

VOLUME_REPORT = _schema(
    ("contract_period", StringType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("market", StringType()),
    ("units", StringType()),
    ("volume", DoubleType()),
)

LOAD_AUDIT = _schema(("status", StringType()), ("rows", LongType()))

__all__ = [
    "BooleanType",
    "CALENDAR",
    "CALENDAR_COLUMNS",
    "HOLIDAYS",
    "LOAD_AUDIT",
    "PRICE",
    "ROUNDED_PRICE",
    "SETTLEMENTS",
    "SETTLEMENT_COLUMNS",
    "SETTLEMENT_EXPORT",
    "SETTLEMENT_FILE_COLUMNS",
    "SETTLEMENT_KEY",
    "SETTLEMENT_LOAD_ORDER",
    "SPOT",
    "SPOT_COLUMNS",
    "TRADES",
    "TRADE_COLUMNS",
    "TRADE_EXPORT",
    "TRADE_KEY",
    "TRADE_LOAD_ORDER",
    "VOLUME_REPORT",
]
