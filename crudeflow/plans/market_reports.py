"""Reports that put settlement prices next to delivery months, traded volumes
and traded prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crudeflow.operators import assign_prompt_month, last_known
from crudeflow.plans.calendars import PROMPT_MONTH_BY_DATE_SQL
from crudeflow.plans.prices import (
    CMA_MARKET,
    MARKET_MONTH_DIFFERENTIALS_SQL,
    MONTHLY_INSTRUMENTS_SQL,
    OUTRIGHT_MARKET,
    implied_from_cma,
    monthly_instruments,
)
from crudeflow.plans.settlements import RANKED_SETTLEMENTS_SQL, STORED_SETTLEMENTS_SQL, with_settlement_types
from crudeflow.plans.trades import STORED_TRADES_SQL
from crudeflow.plans.volumes import BARRELS_PER_DAY_SQL, MONTHLY_VOLUMES_BY_MARKET_SQL, barrels_per_day
from crudeflow.schemas import SETTLEMENT_LOAD_ORDER

# How the exchange marks a price quoted as a differential to the CMA.
DIFFERENTIAL_INDEX = "CMA"


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def forward_curve(settlements: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each market's outright price for every quoted delivery month, by day.

    ``months_ahead`` counts from the day's prompt month.  ``month_spread`` is
    the step from the month before, null when that month has no price.
    """
    quoted = monthly_instruments(settlements).filter(
        ~F.col("market").isin(CMA_MARKET, OUTRIGHT_MARKET) & F.col("instrument_start").isNotNull()
    )
    priced = implied_from_cma(quoted, settlements).filter(F.col("implied_price").isNotNull())
    month = F.trunc("instrument_start", "month")
    curve = priced.groupBy("settlement_date", "market", month.alias("quoted_month")).agg(
        F.avg(F.col("implied_price").cast("double")).alias("implied_price")
    )
    placed = assign_prompt_month(curve, calendar, "settlement_date", on_missing="error")
    months = Window.partitionBy("settlement_date", "market").orderBy("quoted_month")
    follows = F.lag("quoted_month").over(months) == F.add_months("quoted_month", -1)
    step = F.round(F.col("implied_price") - F.lag("implied_price").over(months), 6)
    return placed.select(
        "settlement_date", "market", F.col("quoted_month").alias("delivery_month"),
        (_month_number("quoted_month") - _month_number("delivery_month")).alias("months_ahead"),
        "implied_price", F.when(follows, step).alias("month_spread"),
    )


def discount_dollar_impact(monthly_volumes: DataFrame, differentials: DataFrame) -> DataFrame:
    """What each market's traded barrels gain or lose against the US price.

    Takes the per-market monthly volumes and the markets' mean differentials
    per delivery month; months found in only one of them drop out.
    """
    volumes = monthly_volumes.select(F.make_date("year", "month", F.lit(1)).alias("delivery_month"), "market", "volume")
    known = differentials.filter(F.col("mean_differential").isNotNull())
    per_day = F.col("volume") * F.col("mean_differential")
    return volumes.join(known, ["delivery_month", "market"]).select(
        "delivery_month", "market", "volume", "mean_differential",
        per_day.alias("dollars_per_day"),
        (per_day * F.dayofmonth(F.last_day("delivery_month"))).alias("dollars_in_month"),
    )


def trade_vs_last_settlement(trades: DataFrame, settlement_exports: DataFrame) -> DataFrame:
    """Each trade next to the settlement of its contract known when it was made.

    Every valid export line counts from the time it landed.  The newest settlement
    date wins, and for that date the last line loaded by then, so a revised price
    replaces the first one and a late file for an old day replaces nothing.
    ``difference`` is null where the trade is quoted differently from the
    settlement: outright for the US markets, against the CMA for all others.
    """
    lines = with_settlement_types(settlement_exports).filter("valid")
    rank = ["settlement_date", *SETTLEMENT_LOAD_ORDER]
    sides = trades.select("ref_no", "market", "instrument", "traded_at", "price", "price_index")
    found = last_known(sides, lines, ["market", "instrument"], "traded_at", "landed_at", rank, ["settlement_value"])
    outright = F.col("market").isin(CMA_MARKET, OUTRIGHT_MARKET)
    alike = F.when(outright, F.col("price_index").isNull()).otherwise(F.col("price_index") == DIFFERENTIAL_INDEX)
    value = F.col("known.settlement_value")
    return found.select(
        "ref_no", "market", "instrument", "traded_at", "price", "known.settlement_date", "known.landed_at",
        value.alias("settlement_value"), F.when(alike, F.round(F.col("price") - value.cast("double"), 6)).alias("difference"),
    )


def differential_drivers(prices: DataFrame) -> DataFrame:
    """How each market's differential moves with WTI and with Brent's gap over it.

    Least squares on the rows of ``prices_with_benchmarks``, solved from variances
    and covariances, which combine from partial sums.  The fit is null with fewer
    than three observations, or when the benchmarks do not tell both effects apart.
    """
    known = prices.select(
        "market", F.col("differential").cast("double").alias("y"), F.col("wti_spot").alias("x"),
        (F.col("brent_spot") - F.col("wti_spot")).alias("g"),
    ).filter("y IS NOT NULL AND x IS NOT NULL AND g IS NOT NULL")
    pairs = ["xx", "xg", "gg", "xy", "gy", "yy"]
    sums = known.groupBy("market").agg(
        F.count("*").alias("observations"), *[F.avg(c).alias(f"mean_{c}") for c in "xgy"],
        *[F.covar_pop(*pair).alias(pair) for pair in pairs],
    )
    xx, xg, gg, xy, gy, yy = map(F.col, pairs)
    # Rounding leaves a little where the exact variance or determinant is zero.
    least = (xx + F.col("mean_x") * F.col("mean_x")) * 1e-18
    determinant = xx * gg - xg * xg
    single = (F.col("observations") >= 3) & (xx > least) & (gg > least) & (determinant > xx * gg * 1e-10)
    fitted = sums.withColumns({
        "wti_effect": F.when(single, (gg * xy - xg * gy) / determinant),
        "gap_effect": F.when(single, (xx * gy - xg * xy) / determinant),
    })
    wti_effect, gap_effect = F.col("wti_effect"), F.col("gap_effect")
    return fitted.select(
        "market", "observations",
        (F.col("mean_y") - wti_effect * F.col("mean_x") - gap_effect * F.col("mean_g")).alias("intercept"),
        "wti_effect", "gap_effect", F.when(yy > 0, (wti_effect * xy + gap_effect * gy) / yy).alias("r_squared"),
    )


def settlement_vs_traded_price(settlements: DataFrame, trades: DataFrame) -> DataFrame:
    """Each settlement next to the rate-weighted price at which its contract
    traded that day.

    Only trades quoted like the settlement count: outright prices for the two
    US markets, differentials to the CMA for all others.  Trades are summed per
    contract and day before the join, so busy contracts shuffle few rows.
    """
    outright = F.col("market").isin(CMA_MARKET, OUTRIGHT_MARKET)
    like_settlement = F.when(outright, F.col("price_index").isNull()).otherwise(
        F.col("price_index") == DIFFERENTIAL_INDEX
    )
    traded = (
        barrels_per_day(trades)
        .filter(like_settlement & F.col("price").isNotNull() & (F.col("bbl_per_day") > 0))
        .groupBy(F.to_date("traded_at").alias("settlement_date"), "market", "instrument")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("bbl_per_day").alias("bbl_per_day"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            (F.sum(F.col("price") * F.col("bbl_per_day")) / F.sum("bbl_per_day")).alias("traded_price"),
        )
    )
    return settlements.join(traded, ["settlement_date", "market", "instrument"]).select(
        "settlement_date", "market", "instrument", "settlement_value", "trades", "bbl_per_day",
        "low_price", "high_price", "traded_price",
        F.round(F.col("settlement_value").cast("double") - F.col("traded_price"), 6).alias("difference"),
    )


# Reference SQL (DuckDB) over the received tables.

FORWARD_CURVE_SQL = f"""
WITH stored AS ({STORED_SETTLEMENTS_SQL}),
priced AS (
  SELECT m.settlement_date, m.market, CAST(date_trunc('month', m.instrument_start) AS DATE) AS delivery_month,
         round(c.settlement_value + round(m.settlement_value, 3), 3) AS implied
  FROM ({MONTHLY_INSTRUMENTS_SQL}) m
  JOIN stored c ON c.market = 'CS' AND c.settlement_date = m.settlement_date AND c.instrument = m.instrument
  WHERE m.market NOT IN ('CS', 'CL') AND m.instrument_start IS NOT NULL
),
curve AS (
  SELECT settlement_date, market, delivery_month, avg(CAST(implied AS DOUBLE)) AS implied_price
  FROM priced WHERE implied IS NOT NULL GROUP BY ALL
)
SELECT a.settlement_date, a.market, a.delivery_month,
       CAST(datediff('month', p.delivery_month, a.delivery_month) AS INTEGER) AS months_ahead,
       a.implied_price, round(a.implied_price - b.implied_price, 6) AS month_spread
FROM curve a
JOIN ({PROMPT_MONTH_BY_DATE_SQL}) p ON p.settlement_date = a.settlement_date
LEFT JOIN curve b ON b.settlement_date = a.settlement_date AND b.market = a.market
  AND b.delivery_month = a.delivery_month - INTERVAL 1 MONTH
"""

DISCOUNT_DOLLAR_IMPACT_SQL = f"""
SELECT d.delivery_month, d.market, v.volume, d.mean_differential,
       v.volume * d.mean_differential AS dollars_per_day,
       v.volume * d.mean_differential * day(last_day(d.delivery_month)) AS dollars_in_month
FROM ({MONTHLY_VOLUMES_BY_MARKET_SQL}) v
JOIN ({MARKET_MONTH_DIFFERENTIALS_SQL}) d
  ON d.market = v.market AND year(d.delivery_month) = v.year AND month(d.delivery_month) = v.month
WHERE d.mean_differential IS NOT NULL
"""

SETTLEMENT_VS_TRADED_PRICE_SQL = f"""
SELECT s.settlement_date, s.market, s.instrument, any_value(s.settlement_value) AS settlement_value,
       count(*) AS trades, sum(r.bbl_per_day) AS bbl_per_day, min(t.price) AS low_price,
       max(t.price) AS high_price, sum(t.price * r.bbl_per_day) / sum(r.bbl_per_day) AS traded_price,
       round(CAST(any_value(s.settlement_value) AS DOUBLE)
             - sum(t.price * r.bbl_per_day) / sum(r.bbl_per_day), 6) AS difference
FROM ({STORED_SETTLEMENTS_SQL}) s
JOIN ({STORED_TRADES_SQL}) t
  ON t.market = s.market AND t.instrument = s.instrument AND CAST(t.traded_at AS DATE) = s.settlement_date
JOIN ({BARRELS_PER_DAY_SQL}) r ON r.ref_no = t.ref_no
WHERE t.price IS NOT NULL AND r.bbl_per_day > 0
  AND CASE WHEN s.market IN ('CS', 'CL') THEN t.price_index IS NULL ELSE t.price_index = 'CMA' END
GROUP BY s.settlement_date, s.market, s.instrument
"""

TRADE_VS_LAST_SETTLEMENT_SQL = f"""
WITH known AS (
  SELECT ref_no, arg_max(r, (r.settlement_date, r.landed_at, r.export_file, r.line_no)) AS r
  FROM ({STORED_TRADES_SQL}) t
  JOIN ({RANKED_SETTLEMENTS_SQL}) r
    ON r.market = t.market AND r.instrument = t.instrument AND r.landed_at <= t.traded_at
  GROUP BY ref_no
)
SELECT ref_no, market, instrument, traded_at, price, r.settlement_date AS settlement_date, r.landed_at AS landed_at,
       r.settlement_value AS settlement_value,
       CASE WHEN CASE WHEN market IN ('CS', 'CL') THEN price_index IS NULL ELSE price_index = 'CMA' END
            THEN round(price - CAST(r.settlement_value AS DOUBLE), 6) END AS difference
FROM ({STORED_TRADES_SQL}) t LEFT JOIN known USING (ref_no)
"""
