"""Trade exports: the duplicate-free trades table and the reports that watch
export overlap, amendments and arrival lag.

Lines load in order of download time, then file path, then line number.  The
footer line of each export has no reference number and is never stored.  The
first line of each reference number is stored; later copies, amended or not,
never replace it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crudeflow.operators import first_rows
from crudeflow.operators.store import LoadAudit, insert_new_rows, read_batch
from crudeflow.plans.settlements import _status_counts
from crudeflow.schemas import TRADES, TRADE_COLUMNS, TRADE_KEY, TRADE_LOAD_ORDER

# Stored by three-month windows, as the exchange's export search form offers.
TRAILING_MONTHS = 3


def trade_is_valid():
    return F.col("ref_no").isNotNull()


def trade_winners(exports: DataFrame) -> DataFrame:
    """The first line per reference number, with its load-order columns."""
    return first_rows(exports.filter(trade_is_valid()), TRADE_KEY, TRADE_LOAD_ORDER, TRADE_COLUMNS, few_copies=True)


def stored_trades(exports: DataFrame) -> DataFrame:
    """The trades table after loading every export into an empty table."""
    return trade_winners(exports).select(*TRADE_COLUMNS)


def load_trade_exports(exports: DataFrame, table_path: str,
                       batch_id: int | None = None) -> tuple[LoadAudit, int]:
    """Load export lines into the stored trades table, inserting unseen trades."""
    return insert_new_rows(exports, table_path, TRADE_KEY, TRADE_LOAD_ORDER, trade_is_valid(),
                           TRADE_COLUMNS, TRADES, batch_id, prune_on="ref_no", few_copies=True)


def merge_trade_batch(exports: DataFrame, table_path: str,
                      cutoff: dt.datetime) -> tuple[DataFrame, LoadAudit]:
    """Load the exports downloaded before ``cutoff``, then merge the later ones.

    Returns the rows the merge inserted and the merge's audit.
    """
    before = F.col("downloaded_at") < F.lit(cutoff)
    load_trade_exports(exports.filter(before), table_path)
    audit, batch = load_trade_exports(exports.filter(~before), table_path)
    return read_batch(exports.sparkSession, table_path, batch, TRADES), audit


def trade_batch_inserts(exports: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Trades a merge of the exports downloaded at or after ``cutoff`` inserts
    into a table loaded with the earlier exports (no write)."""
    before = F.col("downloaded_at") < F.lit(cutoff)
    target = exports.filter(before & trade_is_valid()).select(*TRADE_KEY).distinct()
    return stored_trades(exports.filter(~before)).join(target, TRADE_KEY, "left_anti")


def trade_load_audit(exports: DataFrame) -> DataFrame:
    """Lines inserted, refused as duplicates and refused as invalid (footers)
    when all exports load into an empty table; always three rows."""
    per_row = exports.select(
        F.when(trade_is_valid(), F.lit("duplicate")).otherwise(F.lit("invalid")).alias("status"),
        F.lit(1).cast("long").alias("n"),
    )
    return _status_counts(per_row, exports.filter(trade_is_valid()).select(*TRADE_KEY).distinct())


def trade_corrections(exports: DataFrame) -> DataFrame:
    """Trades whose repeated lines disagree in any trade column.

    Lines move once, to their trade; those of trades that came once go no further.
    """
    lines = exports.filter(trade_is_valid()).withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("ref_no")))
    lines = lines.filter(F.col("_copies") > 1)
    order = [F.col(c) for c in TRADE_LOAD_ORDER]
    version = F.struct(*[F.col(c) for c in TRADE_COLUMNS if c != "ref_no"])
    grouped = lines.groupBy("ref_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("variants"),
        F.min(F.struct(*order, F.col("volume"), F.col("price"))).alias("first"),
        F.max(F.struct(*order, F.col("volume"), F.col("price"))).alias("last"),
    )
    return grouped.filter(F.col("variants") >= 2).select(
        "ref_no", "copies", F.col("variants").cast("long").alias("variants"),
        F.col("first.export_file").alias("first_export"),
        F.col("last.export_file").alias("last_export"),
        F.col("first.volume").alias("first_volume"),
        F.col("last.volume").alias("last_volume"),
        F.col("first.price").alias("first_price"),
        F.col("last.price").alias("last_price"),
    )


def trade_export_status(exports: DataFrame) -> DataFrame:
    """Each export with its footer, new and repeated lines."""
    files = exports.groupBy("export_file").agg(
        F.min("downloaded_at").alias("downloaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.sum((~trade_is_valid()).cast("long")).alias("footer_rows"),
    )
    inserted = trade_winners(exports).groupBy("export_file").agg(
        F.count(F.lit(1)).alias("inserted_rows")
    )
    out = files.join(inserted, "export_file", "left").withColumn(
        "inserted_rows", F.coalesce("inserted_rows", F.lit(0)).cast("long")
    )
    return out.select(
        "export_file", "downloaded_at", "rows", "footer_rows", "inserted_rows",
        (F.col("rows") - F.col("footer_rows") - F.col("inserted_rows")).alias("repeated_rows"),
    )


def trade_arrival_lag(exports: DataFrame) -> DataFrame:
    """Trades by whole days between execution and first appearance in an export."""
    first = trade_winners(exports).filter(F.col("traded_at").isNotNull())
    lag = F.datediff(F.to_date("downloaded_at"), F.to_date("traded_at")).alias("lag_days")
    return first.groupBy(lag).agg(F.count(F.lit(1)).alias("trades"))


def trailing_trades(trades: DataFrame, as_of: dt.date, months: int = TRAILING_MONTHS) -> DataFrame:
    """Stored trades executed from ``as_of`` minus ``months`` calendar months to
    ``as_of``, inclusive, as the exchange's export window does."""
    traded = F.to_date("traded_at")
    start = F.add_months(F.lit(as_of), -months)
    return trades.filter(traded.between(start, F.lit(as_of)))


# Reference SQL (DuckDB) over the received tables, stating what the
# functions above return; written with windows rather than grouped structs.

RANKED_TRADES_SQL = """
SELECT *, row_number() OVER (PARTITION BY ref_no ORDER BY downloaded_at, export_file, row_no) AS pos,
       count(*) OVER (PARTITION BY ref_no) AS copies
FROM trade_exports WHERE ref_no IS NOT NULL
"""

STORED_TRADES_SQL = f"""
SELECT ref_no, market, location, pipeline, price_index, instrument, start_date, end_date, volume,
       trade_uom, price, traded_at, trade_type, settlement, invoice_uom, direct_drive
FROM ({RANKED_TRADES_SQL}) r WHERE pos = 1
"""

TRADE_LOAD_AUDIT_SQL = """
SELECT 'inserted' AS status, count(DISTINCT ref_no) AS rows FROM trade_exports
UNION ALL SELECT 'duplicate', count(ref_no) - count(DISTINCT ref_no) FROM trade_exports
UNION ALL SELECT 'invalid', count(*) - count(ref_no) FROM trade_exports
"""

TRADE_EXPORT_STATUS_SQL = f"""
WITH firsts AS (SELECT export_file, count(*) AS inserted_rows FROM ({RANKED_TRADES_SQL}) r
                WHERE pos = 1 GROUP BY export_file)
SELECT e.export_file, min(downloaded_at) AS downloaded_at, count(*) AS rows,
       count(*) - count(ref_no) AS footer_rows,
       coalesce(any_value(f.inserted_rows), 0) AS inserted_rows,
       count(ref_no) - coalesce(any_value(f.inserted_rows), 0) AS repeated_rows
FROM trade_exports e LEFT JOIN firsts f USING (export_file)
GROUP BY e.export_file
"""

TRADE_ARRIVAL_LAG_SQL = f"""
SELECT date_diff('day', CAST(traded_at AS DATE), CAST(downloaded_at AS DATE)) AS lag_days,
       count(*) AS trades
FROM ({RANKED_TRADES_SQL}) r WHERE pos = 1 AND traded_at IS NOT NULL GROUP BY 1
"""

TRADE_CORRECTIONS_SQL = f"""
WITH r AS ({RANKED_TRADES_SQL})
SELECT ref_no, max(copies) AS copies,
       count(DISTINCT (market, location, pipeline, price_index, instrument, start_date, end_date,
                       volume, trade_uom, price, traded_at, trade_type, settlement, invoice_uom,
                       direct_drive)) AS variants,
       max(export_file) FILTER (WHERE pos = 1) AS first_export,
       max(export_file) FILTER (WHERE pos = copies) AS last_export,
       max(volume) FILTER (WHERE pos = 1) AS first_volume,
       max(volume) FILTER (WHERE pos = copies) AS last_volume,
       max(price) FILTER (WHERE pos = 1) AS first_price,
       max(price) FILTER (WHERE pos = copies) AS last_price
FROM r GROUP BY ref_no
HAVING count(DISTINCT (market, location, pipeline, price_index, instrument, start_date, end_date,
                       volume, trade_uom, price, traded_at, trade_type, settlement, invoice_uom,
                       direct_drive)) >= 2
"""

TRADE_BATCH_MERGE_SQL = f"""
SELECT * EXCLUDE (pos, copies, export_file, downloaded_at, row_no)
FROM ({RANKED_TRADES_SQL}) r WHERE pos = 1 AND downloaded_at >= TIMESTAMP '2020-07-01 00:00:00'
"""

TRAILING_TRADES_SQL = f"""
SELECT * FROM ({STORED_TRADES_SQL}) t
WHERE CAST(traded_at AS DATE) BETWEEN DATE '2020-12-31' - INTERVAL 3 MONTH AND DATE '2020-12-31'
"""
