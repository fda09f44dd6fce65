"""Properties on random small inputs: first row per key against a brute-force
version, and results that do not depend on partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import trade_exports, trade_line
from crudeflow.operators import first_rows
from crudeflow.plans.trades import stored_trades
from crudeflow.plans.volumes import monthly_volumes

FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),      # key
        st.integers(0, 3),                           # order 1
        st.sampled_from(["f1", "f2"]),               # order 2
        st.integers(0, 5),                           # order 3
        st.one_of(st.none(), st.integers(-5, 5)),    # payload
    ),
    max_size=25,
)


@FAST
@given(rows)
def test_first_rows_equals_brute_force(spark, data):
    df = spark.createDataFrame(data, "k string, o1 int, o2 string, o3 int, v int")
    got = {r[0]: tuple(r) for r in first_rows(df, ["k"], ["o1", "o2", "o3"], ["v"]).collect()}
    first = {}
    for k, *order, _ in data:
        first[k] = min(first.get(k, order), order)
    assert {k: list(r[1:4]) for k, r in got.items()} == first
    # Of rows that tie in load order, any one may stand.
    assert set(got.values()) <= set(data)


months = st.lists(
    st.tuples(st.integers(1, 40), st.integers(0, 120), st.integers(0, 90),
              st.sampled_from(["WCX", "LSX", None]), st.sampled_from(["BBLS", "M3", "BBLS_PER_DAY"])),
    min_size=1, max_size=20,
)


@FAST
@given(months)
def test_monthly_volumes_ignore_partitioning(spark, data):
    base = dt.date(2020, 1, 1)
    at = dt.datetime(2020, 1, 1, 8)
    lines = [trade_line("e", at, i + 2, ref, market=m, uom=u, volume=1000 + i,
                        start=base + dt.timedelta(days=s), end=base + dt.timedelta(days=s + n))
             for i, (ref, s, n, m, u) in enumerate(data)]
    trades = stored_trades(trade_exports(spark, lines))
    one = {(r.year, r.month, r.market): r.volume for r in monthly_volumes(trades.coalesce(1)).collect()}
    many = {(r.year, r.month, r.market): r.volume
            for r in monthly_volumes(trades.repartition(7)).collect()}
    assert one.keys() == many.keys()
    assert all(abs(one[k] - many[k]) <= 1e-9 * max(1.0, abs(one[k])) for k in one)
