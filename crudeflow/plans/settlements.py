"""Settlement exports: typing, validity, the duplicate-free settlements table,
and the reports that explain a load (audit, file status, quarantine,
corrections, late files).

A line is *valid* when its settlement date is a real ``yyyy-MM-dd`` date and its
market (``product_code``) and instrument are present.  Lines load in order of
landing time, then file path, then line number; the first valid line of each
(settlement_date, market, instrument) is stored and later ones never change it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crudeflow.functions import iso_date, plain_decimal
from crudeflow.operators import first_rows
from crudeflow.operators.store import LoadAudit, insert_new_rows, read_batch
from crudeflow.schemas import (
    SETTLEMENTS,
    SETTLEMENT_COLUMNS,
    SETTLEMENT_KEY,
    SETTLEMENT_LOAD_ORDER,
)

LOAD_STATUSES = ["inserted", "duplicate", "invalid"]


def typed_settlement_columns() -> list[Column]:
    """The six settlement columns typed from export text; bad input is null."""
    return [
        iso_date("settlement_date").alias("settlement_date"),
        F.col("product_code").alias("market"),
        F.col("instrument"),
        plain_decimal("settlement_price").alias("settlement_value"),
        iso_date("instrument_start_date").alias("instrument_start"),
        iso_date("instrument_end_date").alias("instrument_end"),
    ]


def typed_settlement_rows(exports: DataFrame) -> DataFrame:
    """Every export line, identified by file and line, conformed and typed."""
    return exports.select("export_file", "line_no", *typed_settlement_columns())


def with_settlement_types(exports: DataFrame) -> DataFrame:
    """Export lines with load-order columns, typed columns and ``valid``."""
    typed = exports.select(*SETTLEMENT_LOAD_ORDER, *typed_settlement_columns())
    return typed.withColumn("valid", settlement_is_valid())


def settlement_is_valid() -> Column:
    return (
        F.col("settlement_date").isNotNull()
        & F.col("market").isNotNull()
        & F.col("instrument").isNotNull()
    )


def settlement_winners(exports: DataFrame) -> DataFrame:
    """The first valid line per key, with its load-order columns."""
    typed = with_settlement_types(exports).filter("valid")
    return first_rows(typed, SETTLEMENT_KEY, SETTLEMENT_LOAD_ORDER, SETTLEMENT_COLUMNS)


def stored_settlements(exports: DataFrame) -> DataFrame:
    """The settlements table after loading every export into an empty table."""
    return settlement_winners(exports).select(*SETTLEMENT_COLUMNS)


def settlement_price_history(exports: DataFrame) -> DataFrame:
    """Every published version of each settlement price and the time it held.

    A key's valid lines are followed in load order; a line whose value differs
    from the one before (null is a value) opens the next version.  The version
    that holds at a past time is the one with ``valid_from`` at or before it and
    ``valid_to`` after it or null.
    """
    lines = Window.partitionBy(*SETTLEMENT_KEY).orderBy(*SETTLEMENT_LOAD_ORDER)
    value = F.col("settlement_value")
    opens = (F.row_number().over(lines) == 1) | ~value.eqNullSafe(F.lag(value).over(lines))
    changes = with_settlement_types(exports).filter("valid").withColumn("_opens", opens).filter("_opens")
    return changes.select(
        *SETTLEMENT_KEY,
        F.row_number().over(lines).alias("version"),
        "settlement_value",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(lines).alias("valid_to"),
        "export_file",
    )


def _twice_median(ordered: Column, size: int) -> Column:
    """The sum of the middle two (or twice the middle one) of ``size`` sorted values."""
    return F.get(ordered, F.lit((size - 1) // 2)) + F.get(ordered, F.lit(size // 2))


def settlement_outliers(settlements: DataFrame, window: int = 20, factor: int = 8) -> DataFrame:
    """Prices far from the recent level of their market and instrument.

    A value is compared with the median of the ``window`` values before it, outliers
    among them included.  It is reported when it is more than ``factor`` times as far
    away as their median distance.  Values with fewer before them are not judged.
    Medians are kept doubled, so that the comparison is exact in decimals.  A series
    has one value a day, so it stays small however many markets there are.
    """
    series = Window.partitionBy("market", "instrument").orderBy("settlement_date")
    before = F.collect_list("settlement_value").over(series.rowsBetween(-window, -1))
    judged = settlements.filter(F.col("settlement_value").isNotNull()).withColumn("before", before).filter(F.size("before") == window)
    judged = judged.withColumn("median2", _twice_median(F.sort_array("before"), window))
    apart = F.sort_array(F.transform("before", lambda x: F.abs(x * 2 - F.col("median2"))))
    judged = judged.withColumn("deviation4", _twice_median(apart, window))
    far = F.abs(F.col("settlement_value") * 2 - F.col("median2")) * 2 > F.col("deviation4") * factor
    return judged.filter(far).select(
        *SETTLEMENT_KEY, "settlement_value",
        (F.col("median2") / 2).cast("double").alias("recent_median"), (F.col("deviation4") / 4).cast("double").alias("recent_deviation"),
    )


def load_settlement_exports(exports: DataFrame, table_path: str,
                            batch_id: int | None = None) -> tuple[LoadAudit, int]:
    """Load export lines into the stored settlements table at ``table_path``.

    Creates the typed table when absent, bulk-appends into an empty table and
    otherwise inserts only absent keys.  Rerunning after a stop inserts nothing
    twice.  Returns the load audit and the load batch written.
    """
    typed = exports.select(*SETTLEMENT_LOAD_ORDER, *typed_settlement_columns())
    return insert_new_rows(typed, table_path, SETTLEMENT_KEY, SETTLEMENT_LOAD_ORDER,
                           settlement_is_valid(), SETTLEMENT_COLUMNS, SETTLEMENTS, batch_id,
                           prune_on="settlement_date")


def merge_settlement_batch(exports: DataFrame, table_path: str,
                           cutoff: dt.datetime) -> tuple[DataFrame, LoadAudit]:
    """Load the lines landed before ``cutoff``, then merge the later ones.

    Returns the rows the merge inserted and the merge's audit.
    """
    before = F.col("landed_at") < F.lit(cutoff)
    load_settlement_exports(exports.filter(before), table_path)
    audit, batch = load_settlement_exports(exports.filter(~before), table_path)
    return read_batch(exports.sparkSession, table_path, batch, SETTLEMENTS), audit


def settlement_batch_inserts(exports: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Rows a merge of the lines landed at or after ``cutoff`` inserts into a
    table loaded with the earlier lines (no write)."""
    before = F.col("landed_at") < F.lit(cutoff)
    target = stored_settlements(exports.filter(before)).select(*SETTLEMENT_KEY)
    batch = stored_settlements(exports.filter(~before))
    return batch.join(target, SETTLEMENT_KEY, "left_anti")


def _status_counts(per_row: DataFrame, winners: DataFrame) -> DataFrame:
    """Rows per load status from valid/invalid lines and the winning lines.

    Every valid line counts as a duplicate and every winner moves one count
    from duplicate to inserted, so a single aggregation gives all three.
    """
    spark = per_row.sparkSession
    zero = spark.createDataFrame([(s, 0) for s in LOAD_STATUSES], "status string, n long")
    moves = winners.select(
        F.explode(F.array(
            F.struct(F.lit("inserted").alias("status"), F.lit(1).cast("long").alias("n")),
            F.struct(F.lit("duplicate").alias("status"), F.lit(-1).cast("long").alias("n")),
        )).alias("m")
    ).select("m.*")
    return (
        per_row.unionByName(moves).unionByName(zero)
        .groupBy("status").agg(F.sum("n").cast("long").alias("rows"))
    )


def settlement_load_audit(exports: DataFrame) -> DataFrame:
    """Lines inserted, refused as duplicates and refused as invalid when all
    exports load into an empty table; always three rows."""
    typed = with_settlement_types(exports)
    per_row = typed.select(
        F.when(F.col("valid"), F.lit("duplicate")).otherwise(F.lit("invalid")).alias("status"),
        F.lit(1).cast("long").alias("n"),
    )
    return _status_counts(per_row, settlement_winners(exports))


def failed_settlement_files(exports: DataFrame) -> DataFrame:
    """The files without a valid line, as :func:`settlement_file_status` reports
    them, from one grouping and without looking for first lines."""
    files = with_settlement_types(exports).groupBy("export_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("valid").cast("long")).alias("valid_rows"),
    )
    return files.filter(F.col("valid_rows") == 0).withColumns(
        {"inserted_rows": F.lit(0).cast("long"), "status": F.lit("failed")}
    )


def _inserted_per_file(exports: DataFrame) -> DataFrame:
    return settlement_winners(exports).groupBy("export_file").agg(
        F.count(F.lit(1)).alias("inserted_rows")
    )


def settlement_file_status(exports: DataFrame) -> DataFrame:
    """Each export file as ``loaded`` or ``failed`` (no valid line), with its
    line counts, so failed downloads can be retried."""
    typed = exports.select("export_file", "landed_at", *typed_settlement_columns()).withColumn(
        "valid", settlement_is_valid()
    )
    files = typed.groupBy("export_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("valid").cast("long")).alias("valid_rows"),
    )
    return (
        files.join(_inserted_per_file(exports), "export_file", "left")
        .select(
            "export_file", "landed_at", "rows", "valid_rows",
            F.coalesce("inserted_rows", F.lit(0)).cast("long").alias("inserted_rows"),
            F.when(F.col("valid_rows") > 0, F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        )
    )


def settlement_quarantine(exports: DataFrame) -> DataFrame:
    """Lines that cannot load cleanly, with the first failing check and the
    text that failed it."""
    date_ok = iso_date("settlement_date").isNotNull()
    key_ok = F.col("product_code").isNotNull() & F.col("instrument").isNotNull()
    price_ok = plain_decimal("settlement_price").isNotNull()
    start_ok = iso_date("instrument_start_date").isNotNull()
    end_ok = iso_date("instrument_end_date").isNotNull()
    reason = (
        F.when(~date_ok, F.lit("bad_date"))
        .when(~key_ok, F.lit("missing_key"))
        .when(~price_ok, F.lit("bad_price"))
        .when(~(start_ok & end_ok), F.lit("bad_period"))
    )
    raw = (
        F.when(~date_ok, F.col("settlement_date"))
        .when(~key_ok, F.lit(None).cast("string"))
        .when(~price_ok, F.col("settlement_price"))
        .when(~start_ok, F.col("instrument_start_date"))
        .when(~end_ok, F.col("instrument_end_date"))
    )
    return (
        exports.select("export_file", "line_no", reason.alias("reason"), raw.alias("raw_value"))
        .filter(F.col("reason").isNotNull())
    )


def settlement_corrections(exports: DataFrame) -> DataFrame:
    """Keys whose valid lines carry differing values (null is a value of its
    own), with the stored first value and the last one."""
    typed = with_settlement_types(exports).filter("valid")
    order = [F.col(c) for c in SETTLEMENT_LOAD_ORDER]
    grouped = typed.groupBy(*SETTLEMENT_KEY).agg(
        F.min(F.struct(*order, F.col("settlement_value"))).alias("first"),
        F.max(F.struct(*order, F.col("settlement_value"))).alias("last"),
        F.count(F.lit(1)).alias("versions"),
        (F.count_distinct("settlement_value")
         + F.max(F.col("settlement_value").isNull().cast("long"))).alias("distinct_values"),
    )
    return grouped.filter(F.col("distinct_values") >= 2).select(
        *SETTLEMENT_KEY,
        F.col("first.settlement_value").alias("stored_value"),
        F.col("last.settlement_value").alias("last_value"),
        "versions",
        F.col("distinct_values").cast("long").alias("distinct_values"),
    )


def late_settlement_files(exports: DataFrame, max_days: int = 1) -> DataFrame:
    """Export files that landed more than ``max_days`` after their earliest
    settlement date: the source of back-filled days."""
    typed = with_settlement_types(exports).filter("valid")
    files = typed.groupBy("export_file").agg(
        F.min("settlement_date").alias("settlement_date"),
        F.min("landed_at").alias("landed_at"),
    )
    late = files.withColumn(
        "days_late", F.datediff(F.to_date("landed_at"), F.col("settlement_date"))
    ).filter(F.col("days_late") > max_days)
    return late.join(_inserted_per_file(exports), "export_file", "left").select(
        "export_file", "settlement_date", "landed_at", "days_late",
        F.coalesce("inserted_rows", F.lit(0)).cast("long").alias("inserted_rows"),
    )


def loaded_settlement_dates(settlements: DataFrame) -> DataFrame:
    """Distinct stored dates with their row and market counts."""
    return settlements.groupBy("settlement_date").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("market").alias("markets"),
    )


def settlement_high_water(settlements: DataFrame | None) -> DataFrame | None:
    """One row: the latest stored date (null when empty) and the row count."""
    if settlements is None:
        return None
    return settlements.agg(
        F.max("settlement_date").alias("high_water"),
        F.count(F.lit(1)).alias("stored_rows"),
    )


def settlement_market_gaps(settlements: DataFrame) -> DataFrame:
    """Runs of loaded days on which a market that settled before and after has
    no stored row: the market's settlement dates around the run and the number
    of loaded days (days with any stored row) it missed.

    Loaded days are numbered once (one row per day, bounded by the calendar);
    each market's distinct dates, also at most one per day, are then compared
    with the next one, so no market-by-day grid is built.
    """
    days = settlements.select("settlement_date").distinct()
    numbered = days.select(
        "settlement_date",
        F.row_number().over(Window.orderBy("settlement_date")).alias("_day_no"),
    )
    market_days = settlements.select("market", "settlement_date").distinct().join(
        F.broadcast(numbered), "settlement_date"
    )
    by_market = Window.partitionBy("market").orderBy("settlement_date")
    paired = market_days.select(
        "market",
        F.col("settlement_date").alias("last_settled"),
        F.lead("settlement_date").over(by_market).alias("next_settled"),
        (F.lead("_day_no").over(by_market) - F.col("_day_no") - 1).cast("int").alias("missing_days"),
    )
    return paired.filter(F.col("missing_days") > 0)


# Reference SQL (DuckDB) over the received tables, stating what the
# functions above return; written with windows rather than grouped structs.

TYPED_SETTLEMENT_ROWS_SQL = r"""
SELECT export_file, line_no, landed_at,
       CASE WHEN regexp_full_match(settlement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(settlement_date, '%Y-%m-%d') AS DATE) END AS settlement_date,
       product_code AS market,
       instrument,
       CASE WHEN regexp_full_match(settlement_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(settlement_price AS DECIMAL(18,6)) END AS settlement_value,
       CASE WHEN regexp_full_match(instrument_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(instrument_start_date, '%Y-%m-%d') AS DATE) END AS instrument_start,
       CASE WHEN regexp_full_match(instrument_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(instrument_end_date, '%Y-%m-%d') AS DATE) END AS instrument_end
FROM settlement_exports
"""

TYPED_SETTLEMENT_ROWS_NO_LOAD_TIME_SQL = (
    "SELECT * EXCLUDE (landed_at) FROM (" + TYPED_SETTLEMENT_ROWS_SQL + ") t"
)

# Valid typed lines, each flagged when it is the first of its key.
RANKED_SETTLEMENTS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY settlement_date, market, instrument
                             ORDER BY landed_at, export_file, line_no) = 1 AS is_first
FROM ({TYPED_SETTLEMENT_ROWS_SQL}) t
WHERE settlement_date IS NOT NULL AND market IS NOT NULL AND instrument IS NOT NULL
"""

STORED_SETTLEMENTS_SQL = f"""
SELECT settlement_date, market, instrument, settlement_value, instrument_start, instrument_end
FROM ({RANKED_SETTLEMENTS_SQL}) r WHERE is_first
"""

SETTLEMENT_LOAD_AUDIT_SQL = f"""
WITH all_rows AS (SELECT count(*) AS n FROM settlement_exports),
     ranked AS (SELECT count(*) FILTER (WHERE is_first) AS ins, count(*) AS valid
                FROM ({RANKED_SETTLEMENTS_SQL}) r)
SELECT 'inserted' AS status, ins AS rows FROM ranked
UNION ALL SELECT 'duplicate', valid - ins FROM ranked
UNION ALL SELECT 'invalid', (SELECT n FROM all_rows) - valid FROM ranked
"""

SETTLEMENT_FILE_STATUS_SQL = f"""
WITH t AS ({TYPED_SETTLEMENT_ROWS_SQL}),
     firsts AS (SELECT export_file, count(*) AS inserted_rows
                FROM ({RANKED_SETTLEMENTS_SQL}) r WHERE is_first GROUP BY export_file)
SELECT t.export_file, min(t.landed_at) AS landed_at, count(*) AS rows,
       count(*) FILTER (WHERE settlement_date IS NOT NULL AND market IS NOT NULL
                        AND instrument IS NOT NULL) AS valid_rows,
       coalesce(any_value(f.inserted_rows), 0) AS inserted_rows,
       CASE WHEN count(*) FILTER (WHERE settlement_date IS NOT NULL AND market IS NOT NULL
                                  AND instrument IS NOT NULL) > 0
            THEN 'loaded' ELSE 'failed' END AS status
FROM t LEFT JOIN firsts f USING (export_file)
GROUP BY t.export_file
"""

SETTLEMENT_QUARANTINE_SQL = r"""
WITH c AS (
  SELECT export_file, line_no, settlement_date, product_code, instrument, settlement_price,
         instrument_start_date, instrument_end_date,
         regexp_full_match(coalesce(settlement_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(settlement_date, '%Y-%m-%d') IS NOT NULL AS date_ok,
         product_code IS NOT NULL AND instrument IS NOT NULL AS key_ok,
         regexp_full_match(coalesce(settlement_price, ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           AND TRY_CAST(settlement_price AS DECIMAL(18,6)) IS NOT NULL AS price_ok,
         regexp_full_match(coalesce(instrument_start_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(instrument_start_date, '%Y-%m-%d') IS NOT NULL AS start_ok,
         regexp_full_match(coalesce(instrument_end_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(instrument_end_date, '%Y-%m-%d') IS NOT NULL AS end_ok
  FROM settlement_exports)
SELECT export_file, line_no,
       CASE WHEN NOT date_ok THEN 'bad_date' WHEN NOT key_ok THEN 'missing_key'
            WHEN NOT price_ok THEN 'bad_price' ELSE 'bad_period' END AS reason,
       CASE WHEN NOT date_ok THEN settlement_date
            WHEN NOT key_ok THEN NULL
            WHEN NOT price_ok THEN settlement_price
            WHEN NOT start_ok THEN instrument_start_date
            ELSE instrument_end_date END AS raw_value
FROM c
WHERE NOT (date_ok AND key_ok AND price_ok AND start_ok AND end_ok)
"""

SETTLEMENT_CORRECTIONS_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY settlement_date, market, instrument) AS versions
  FROM ({RANKED_SETTLEMENTS_SQL}) r
  WINDOW w AS (PARTITION BY settlement_date, market, instrument ORDER BY landed_at, export_file, line_no))
SELECT settlement_date, market, instrument,
       max(settlement_value) FILTER (WHERE pos = 1) AS stored_value,
       max(settlement_value) FILTER (WHERE pos = versions) AS last_value,
       max(versions) AS versions,
       count(DISTINCT settlement_value) + max(CASE WHEN settlement_value IS NULL THEN 1 ELSE 0 END)
         AS distinct_values
FROM v
GROUP BY settlement_date, market, instrument
HAVING count(DISTINCT settlement_value) + max(CASE WHEN settlement_value IS NULL THEN 1 ELSE 0 END) >= 2
"""

LATE_SETTLEMENT_FILES_SQL = f"""
WITH r AS ({RANKED_SETTLEMENTS_SQL})
SELECT export_file, min(settlement_date) AS settlement_date, min(landed_at) AS landed_at,
       date_diff('day', min(settlement_date), CAST(min(landed_at) AS DATE)) AS days_late,
       count(*) FILTER (WHERE is_first) AS inserted_rows
FROM r GROUP BY export_file
HAVING date_diff('day', min(settlement_date), CAST(min(landed_at) AS DATE)) > 1
"""

LOADED_SETTLEMENT_DATES_SQL = f"""
SELECT settlement_date, count(*) AS stored_rows, count(DISTINCT market) AS markets
FROM ({STORED_SETTLEMENTS_SQL}) s GROUP BY settlement_date
"""

SETTLEMENT_HIGH_WATER_SQL = f"""
SELECT max(settlement_date) AS high_water, count(*) AS stored_rows FROM ({STORED_SETTLEMENTS_SQL}) s
"""

SETTLEMENT_BATCH_MERGE_SQL = f"""
WITH r AS (SELECT * FROM ({RANKED_SETTLEMENTS_SQL}) x WHERE is_first)
SELECT settlement_date, market, instrument, settlement_value, instrument_start, instrument_end
FROM r WHERE landed_at >= TIMESTAMP '2020-07-01 00:00:00'
"""

SETTLEMENT_MARKET_GAPS_SQL = f"""
WITH s AS ({STORED_SETTLEMENTS_SQL}),
     d AS (SELECT settlement_date, row_number() OVER (ORDER BY settlement_date) AS day_no
           FROM (SELECT DISTINCT settlement_date FROM s) x),
     m AS (SELECT DISTINCT market, settlement_date FROM s),
     p AS (SELECT m.market, m.settlement_date AS last_settled,
                  lead(m.settlement_date) OVER w AS next_settled,
                  CAST(lead(d.day_no) OVER w - d.day_no - 1 AS INTEGER) AS missing_days
           FROM m JOIN d USING (settlement_date)
           WINDOW w AS (PARTITION BY m.market ORDER BY m.settlement_date))
SELECT * FROM p WHERE missing_days > 0
"""

SETTLEMENT_PRICE_HISTORY_SQL = f"""
WITH typed AS ({TYPED_SETTLEMENT_ROWS_SQL}),
lines AS (
  SELECT *, row_number() OVER w AS place, lag(settlement_value) OVER w AS before
  FROM typed
  WHERE settlement_date IS NOT NULL AND market IS NOT NULL AND instrument IS NOT NULL
  WINDOW w AS (PARTITION BY settlement_date, market, instrument ORDER BY landed_at, export_file, line_no)
)
SELECT settlement_date, market, instrument, CAST(row_number() OVER k AS INTEGER) AS version,
       settlement_value, landed_at AS valid_from, lead(landed_at) OVER k AS valid_to, export_file
FROM lines
WHERE place = 1 OR settlement_value IS DISTINCT FROM before
WINDOW k AS (PARTITION BY settlement_date, market, instrument ORDER BY landed_at, export_file, line_no)
"""

SETTLEMENT_OUTLIERS_SQL = f"""
WITH s AS (
  SELECT *, list(settlement_value) OVER (PARTITION BY market, instrument ORDER BY settlement_date
                                         ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS before
  FROM ({STORED_SETTLEMENTS_SQL}) x WHERE settlement_value IS NOT NULL),
m AS (SELECT *, list_sort(before)[10] + list_sort(before)[11] AS median2 FROM s WHERE len(before) = 20),
d AS (SELECT *, list_sort([abs(x * 2 - median2) FOR x IN before]) AS apart FROM m)
SELECT settlement_date, market, instrument, settlement_value,
       CAST(median2 AS DOUBLE) / 2 AS recent_median, CAST(apart[10] + apart[11] AS DOUBLE) / 4 AS recent_deviation
FROM d WHERE abs(settlement_value * 2 - median2) * 2 > (apart[10] + apart[11]) * 8
"""
