"""Quantiles from merged summaries and least squares per market, against plain
calculations over all rows."""

import bisect
from collections import defaultdict

import numpy as np

from crudeflow import jobs
from crudeflow.plans.market_reports import differential_drivers


def test_quantiles_stay_within_one_percent(spark, data_dir):
    prices = defaultdict(list)
    for r in jobs.load_trades(spark, f"{data_dir}/sf0.01").where("market IS NOT NULL AND traded_at IS NOT NULL AND price IS NOT NULL").collect():
        prices[r.market, r.price_index, r.traded_at.date().replace(day=1)].append(r.price)
    found = jobs.traded_price_quantiles(spark, f"{data_dir}/sf0.01").collect()
    assert {(r.market, r.price_index, r.trade_month): r.trades for r in found} == {k: len(v) for k, v in prices.items()}
    for r in found:
        group = sorted(prices[r.market, r.price_index, r.trade_month])
        for value, rank in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)):
            assert value in group
            assert bisect.bisect_left(group, value) <= (rank + 0.01) * len(group)
            assert bisect.bisect_right(group, value) >= (rank - 0.01) * len(group)


def test_drivers_equal_least_squares(spark):
    # Made-up prices: a free market, one with a constant gap, one with two rows, one that never moves.
    draw = np.random.default_rng(1)
    rows = []
    for market in "abcd":
        for _ in range(2 if market == "c" else 40):
            wti = draw.normal(60, 5)
            gap = 3.0 if market == "b" else draw.normal(4, 1)
            noise = draw.normal(0, 0.5)
            rows.append((market, -5.0 if market == "d" else -10 + 0.2 * wti - 0.7 * gap + noise, wti, wti + gap))
    rows.append(("a", None, 60.0, 64.0))
    got = {r.market: r for r in differential_drivers(
        spark.createDataFrame(rows, "market string, differential double, wti_spot double, brent_spot double").repartition(5)).collect()}
    for market in "bc":
        assert tuple(got[market])[2:] == (None,) * 4
    assert got["d"].r_squared is None and abs(got["d"].intercept + 5) < 1e-9
    table = np.array([r[1:] for r in rows if r[0] == "a" and r[1] is not None])
    x = np.column_stack([np.ones(40), table[:, 1], table[:, 2] - table[:, 1]])
    fit, residual, *_ = np.linalg.lstsq(x, table[:, 0])
    assert np.allclose([got["a"].intercept, got["a"].wti_effect, got["a"].gap_effect], fit)
    assert np.isclose(got["a"].r_squared, 1 - residual[0] / ((table[:, 0] - table[:, 0].mean()) ** 2).sum())
