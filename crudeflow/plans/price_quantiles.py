"""Low, middle and high traded prices from summaries that later loads extend.

Each load of trades leaves one quantile sketch for every market, price index and
month it touches.  Sketches merge, so the report reads a few kilobytes for each of
them and no trade.  A quantile is a price that occurs, and its rank is off by far
less than one percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crudeflow.operators.store import LOAD_BATCH, LoadAudit, read_batch
from crudeflow.plans.trades import load_trade_exports
from crudeflow.schemas import TRADES

GROUP = ["market", "price_index", "trade_month"]
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Size of a sketch.  Its error is about a quarter of a percent, and groups below a thousand trades are exact.
SKETCH_SIZE = 1000


def load_with_summaries(exports: DataFrame, trades_path: str, summaries_path: str) -> LoadAudit:
    """Insert the unseen trades of ``exports`` and store the summaries of their prices."""
    spark = exports.sparkSession
    audit, batch = load_trade_exports(exports, trades_path)
    new = read_batch(spark, trades_path, batch, TRADES).filter("market IS NOT NULL AND traded_at IS NOT NULL AND price IS NOT NULL")
    month = F.to_date(F.date_trunc("month", "traded_at")).alias("trade_month")
    summaries = new.groupBy("market", "price_index", month).agg(
        F.count("*").alias("trades"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch")
    )
    summaries.write.mode("overwrite").parquet(f"{summaries_path}/{LOAD_BATCH}={batch}")
    return audit


def price_quantiles(spark: SparkSession, summaries_path: str) -> DataFrame:
    """``trades`` and the quantiles of their prices by market, price index and month."""
    merged = spark.read.parquet(summaries_path).groupBy(*GROUP).agg(
        F.sum("trades").alias("trades"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()]
    return merged.select(*GROUP, "trades", *found)
