"""The forward as-of lookup of the prompt month."""

import datetime as dt

import pytest

from plans import plan_text

from crudeflow.operators import assign_prompt_month
from crudeflow.schemas import CALENDAR

D = dt.date


def calendar(spark, repeat=False):
    rows = [
        (2020, D(2020, 3, 1), D(2020, 2, 3), D(2020, 2, 14), D(2020, 2, 17)),
        (2020, D(2020, 4, 1), D(2020, 3, 2), D(2020, 3, 18), D(2020, 3, 19)),
        (2020, D(2020, 5, 1), D(2020, 4, 1), D(2020, 4, 17), D(2020, 4, 20)),
    ]
    if repeat:
        rows = rows + rows[1:2]
    return spark.createDataFrame(rows, CALENDAR)


def lookup(spark, days, repeat=False, on_missing="error"):
    dates = spark.createDataFrame([(d,) for d in days], "settlement_date date")
    out = assign_prompt_month(dates, calendar(spark, repeat), on_missing=on_missing)
    return sorted((r["settlement_date"], r["delivery_month"]) for r in out.collect())


def test_rolls_on_the_nos_date(spark):
    got = lookup(spark, [D(2020, 2, 14), D(2020, 2, 16), D(2020, 2, 17), D(2020, 3, 19), D(2020, 4, 19)])
    assert got == [(D(2020, 2, 14), D(2020, 3, 1)), (D(2020, 2, 16), D(2020, 3, 1)),
                   (D(2020, 2, 17), D(2020, 4, 1)), (D(2020, 3, 19), D(2020, 5, 1)),
                   (D(2020, 4, 19), D(2020, 5, 1))]


def test_dates_before_the_calendar_take_its_first_row(spark):
    assert lookup(spark, [D(2019, 6, 3)]) == [(D(2019, 6, 3), D(2020, 3, 1))]


def test_repeated_calendar_rows_do_not_multiply(spark):
    assert len(lookup(spark, [D(2020, 3, 2), D(2020, 3, 3)], repeat=True)) == 2


def test_a_date_without_later_nos_fails(spark):
    with pytest.raises(Exception, match="notice-of-shipments"):
        lookup(spark, [D(2020, 4, 20)])
    assert lookup(spark, [D(2020, 4, 20)], on_missing="drop") == []


def test_the_lookup_is_an_equi_join(spark):
    dates = spark.createDataFrame([(D(2020, 3, 2),)], "settlement_date date")
    assert "NestedLoopJoin" not in plan_text(assign_prompt_month(dates, calendar(spark)))
