"""Column expressions on small hand-built rows, odd ones included; all values
are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crudeflow.functions import (
    barrels_per_day,
    classify_instrument,
    contract_period,
    delivery_days,
    delivery_months,
    is_monthly,
    iso_date,
    next_weekday,
    parse_delivery_month,
    parse_observed_holiday,
    plain_decimal,
    plain_whole_number,
    strict,
    us_date,
    volume_reject_reason,
)

D = dt.date


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_iso_date_is_strict(spark):
    # made-up bad dates of the kinds exports carry
    got = one_col(spark, ["2020-02-29", "2020-02-30", "0000-00-00", "#VALUE!", "2020-2-3",
                          " 2020-01-01", None], iso_date)
    assert got == [D(2020, 2, 29), None, None, None, None, None, None]


def test_plain_decimal(spark):
    got = one_col(spark, ["1.25", "-0.5", "+3", "N/A", "", "1,000", "1e3", None, ".5"], plain_decimal)
    assert [None if g is None else float(g) for g in got] == [1.25, -0.5, 3.0, None, None, None,
                                                               None, None, 0.5]


def test_whole_numbers(spark):
    assert one_col(spark, ["21", "-4", "1,200", "-", "7.0"], plain_whole_number) == [21, -4, None, None, 7]


def test_us_dates_with_and_without_leading_zeros(spark):
    assert one_col(spark, ["2/1/2019", "02/01/2019", "13/1/2019"], us_date) == [
        D(2019, 2, 1), D(2019, 2, 1), None]


def test_strict_parse_fails_the_job(spark):
    df = spark.createDataFrame([("2/1/2019",), ("not a date",)], "v string")
    with pytest.raises(Exception, match="unparsable"):
        df.select(strict(us_date("v"), "v", "date")).collect()


def test_delivery_month_labels(spark):
    got = one_col(spark, ["March 2019 Delivery", "April 2014 Delivery ", " June 2020 Delivery"],
                  parse_delivery_month)
    assert got == [D(2019, 3, 1), D(2014, 4, 1), D(2020, 6, 1)]


def test_next_weekday(spark):
    # Thursday, Friday, Saturday, Sunday
    days = [D(2020, 2, 13), D(2020, 2, 14), D(2020, 2, 15), D(2020, 2, 16)]
    assert one_col(spark, days, next_weekday, "date") == [
        D(2020, 2, 14), D(2020, 2, 17), D(2020, 2, 17), D(2020, 2, 17)]


def test_observed_holidays(spark):
    got = one_col(spark, ["Monday February 17, 2020", "Tuesday December 31, 2019 ", "TBD"],
                  parse_observed_holiday)
    assert got == [D(2020, 2, 17), D(2019, 12, 31), None]


def test_instrument_labels(spark):
    labels = ["Mar-20", "Mar-20/Apr-20", "Q2-2020", "H1-2021", "Cal-2021", "MARCH 2020",
              "JUNE 2020", "BalMo", None]
    types = one_col(spark, labels, classify_instrument)
    monthly = one_col(spark, labels, is_monthly)
    assert types == ["Monthly", "Monthly_dual", "Quarter", "Half year", "Calendar year",
                     "Half year", None, None, None]
    assert monthly == [True, False, False, False, False, False, True, True, False]


def test_delivery_months_exclusive_and_inclusive(spark):
    rows = [(D(2020, 1, 1), D(2020, 1, 31)), (D(2020, 1, 31), D(2020, 2, 29)),
            (D(2020, 3, 1), D(2020, 3, 1)), (D(2020, 3, 5), D(2020, 3, 1)),
            (D(2020, 1, 1), D(2020, 3, 31))]
    df = spark.createDataFrame(rows, "s date, e date")
    got = df.select(delivery_months("s", "e"), delivery_months("s", "e", inclusive=True)).collect()
    assert [r[0] for r in got] == [[D(2020, 1, 1)], [D(2020, 2, 1)], [], [],
                                  [D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1)]]
    assert [r[1] for r in got] == [[D(2020, 1, 1)], [D(2020, 1, 1), D(2020, 2, 1)],
                                  [D(2020, 3, 1)], [], [D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1)]]


def test_rates_and_rejections(spark):
    jan = (D(2020, 1, 1), D(2020, 1, 31))
    rows = [
        (160000, "BBLS", *jan), (1000, "M3", *jan), (30, "CONTRACT", *jan),
        (5000, "BBLS_PER_DAY", D(2020, 3, 1), D(2020, 3, 1)), (100, "BBLS", D(2020, 3, 1), D(2020, 3, 1)),
        (100, "TONNES", *jan), (100, " BBLS", *jan), (None, "BBLS", *jan),
        (100, "BBLS", D(2020, 1, 31), D(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "v long, u string, s date, e date")
    days = delivery_days("s", "e")
    reason = volume_reject_reason("v", "u", "s", "e", days)
    out = df.select(barrels_per_day("v", "u", days, reason).alias("r"), reason.alias("why")).collect()
    rates = [r["r"] for r in out]
    assert rates[0] == pytest.approx(160000 / 30)
    assert rates[1] == pytest.approx(1000 * 6.2898 / 30)
    assert rates[2] == pytest.approx(30000 / 30)
    assert rates[3] == 5000
    assert rates[8] == pytest.approx(-100 / 30)
    assert [r["why"] for r in out] == [None, None, None, None, "zero_days", "unknown_unit",
                                       "unknown_unit", "missing_value", None]


def test_contract_period_label(spark):
    assert one_col(spark, [D(2020, 1, 1), D(2019, 11, 1)], contract_period, "date") == [
        "(1, 2020)", "(11, 2019)"]
