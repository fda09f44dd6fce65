"""Monthly traded volumes that follow amended trades, kept up to date by a stream.

A trade counts once as first reported and once as last amended, by load order and
not by arrival.  For every trade the store holds the versions that were first or
last when they came.  A batch looks up only the trades that it holds, and turns each
change into two signed entries: the old version's months are taken away and the new
one's added.  The totals are small and are written anew with each batch, from the
totals before it, so no batch reads the earlier ones again.

A replayed batch replaces what it wrote; files delivered again change nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crudeflow.functions import delivery_months
from crudeflow.operators.store import LOAD_BATCH, new_batch, read_table
from crudeflow.plans.volumes import EXACT_RATE, barrels_per_day
from crudeflow.schemas import TRADE_EXPORT, TRADE_LOAD_ORDER
from crudeflow.streaming.inbox import load_id, open_inbox, run_stream

log = logging.getLogger(__name__)

# What a version's months depend on.
RATED = ["market", "instrument", "start_date", "end_date", "volume", "trade_uom"]
TOTALS = ["first_volume", "first_trades", "current_volume", "current_trades"]


def _changes(lines: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The trades whose first or last version ``lines`` changes: ``first`` and
    ``last`` as they are now, ``old_first`` and ``old_last`` as they were."""
    version = F.struct(*TRADE_LOAD_ORDER, *RATED)
    # Lines move to their trade before they are sorted for it, one shuffle partition at a time.
    batch = lines.filter(F.col("ref_no").isNotNull()).repartition("ref_no").groupBy("ref_no").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    if stored is None:
        nothing = F.lit(None).cast(batch.schema["first"].dataType)
        return batch.withColumns({"old_first": nothing, "old_last": nothing})
    # Trade ids grow with time, and stored versions are sorted by them: other ranges are skipped.
    bounds = lines.agg(F.min("ref_no"), F.max("ref_no")).first()
    near = stored.filter(F.col("ref_no").between(*map(F.lit, bounds)))
    known = near.repartition("ref_no").groupBy("ref_no").agg(F.min("first").alias("old_first"), F.max("last").alias("old_last"))
    joined = batch.join(known, "ref_no", "left").withColumns({
        "first": F.least("first", "old_first"), "last": F.greatest("last", "old_last"),
    })
    return joined.filter(~(F.col("first").eqNullSafe(F.col("old_first")) & F.col("last").eqNullSafe(F.col("old_last"))))


def _monthly_entries(changes: DataFrame) -> DataFrame:
    """Signed rates and trade counts by delivery month and market."""
    sides = [("first", 1, "first"), ("first", -1, "old_first"), ("current", 1, "last"), ("current", -1, "old_last")]
    entries = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(sign).alias("sign"), F.col(c).alias("version")) for side, sign, c in sides])
    listed = changes.select(F.inline(entries)).filter("version IS NOT NULL").select("side", "sign", "version.*")
    rated = barrels_per_day(listed).filter("bbl_per_day IS NOT NULL AND instrument IS NOT NULL AND market IS NOT NULL")
    # Partial sums per contract period before the months are listed.
    rate = F.col("bbl_per_day").cast(EXACT_RATE) * F.col("sign")
    periods = rated.groupBy("side", "market", "start_date", "end_date").agg(F.sum(rate.cast(EXACT_RATE)).alias("rate"), F.sum("sign").alias("n"))
    months = periods.select("side", "market", "rate", "n", F.explode(delivery_months("start_date", "end_date")).alias("delivery_month"))

    def of(side: str, value: str) -> Column:
        return F.when(F.col("side") == side, F.col(value))

    return months.select(
        "delivery_month", "market",
        of("first", "rate").alias("first_volume"), of("first", "n").alias("first_trades"),
        of("current", "rate").alias("current_volume"), of("current", "n").alias("current_trades"),
    )


def _latest_totals(spark: SparkSession, path: str, but: int | None = None) -> DataFrame | None:
    """The newest totals, leaving out those that the load ``but`` wrote."""
    totals = read_table(spark, path)
    if totals is None:
        return None
    # One pair of numbers per batch, from the names of the folders.
    written = totals.select("written", LOAD_BATCH).distinct().filter(F.lit(but is None) | (F.col(LOAD_BATCH) != F.lit(but)))
    newest = written.agg(F.max("written")).first()[0]
    return None if newest is None else totals.filter(F.col("written") == newest)


def stream_amended_volumes(spark: SparkSession, inbox: str, store: str, checkpoint: str,
                           max_files: int = 128, available_now: bool = True):
    """Follow the trade export files in ``inbox``; read the result with :func:`amended_volumes`."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        load = load_id(spark, checkpoint, batch_id)
        stored = read_table(spark, f"{store}/versions")
        changes = _changes(batch, None if stored is None else stored.filter(F.col(LOAD_BATCH) != load))
        path = f"{store}/versions/{LOAD_BATCH}={load}"
        changes.sortWithinPartitions("ref_no").write.mode("overwrite").parquet(path)
        entries = _monthly_entries(spark.read.schema(changes.schema).parquet(path))
        before = _latest_totals(spark, f"{store}/totals", but=load)
        if before is not None:
            entries = entries.unionByName(before.select(*entries.columns))
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast(EXACT_RATE if c.endswith("volume") else "long").alias(c) for c in TOTALS]
        totals = entries.groupBy("delivery_month", "market").agg(*sums)
        totals.write.parquet(f"{store}/totals/written={new_batch()}/{LOAD_BATCH}={load}")
        log.info("amended volumes: batch %d stored", batch_id)

    return run_stream(open_inbox(spark, inbox, TRADE_EXPORT, max_files), per_batch, checkpoint, available_now)


def amended_volumes(spark: SparkSession, store: str) -> DataFrame:
    """``first_volume`` and ``current_volume`` in barrels per day, by delivery month
    and market, with a row wherever a first or last version of a trade counts."""
    totals = _latest_totals(spark, f"{store}/totals")
    if totals is None:
        return spark.createDataFrame([], "delivery_month date, market string, first_volume double, current_volume double")
    return totals.filter("first_trades > 0 OR current_trades > 0").select(
        "delivery_month", "market", *[F.round(F.col(c), 6).cast("double").alias(c) for c in ("first_volume", "current_volume")]
    )
