"""Files named by the manifest load; absent and broken ones are reported and
asked for again."""

import datetime as dt
import os

from crudeflow.operators import date_spine
from crudeflow.operators.store import read_table
from crudeflow.plans.requested_files import load_requested_files


def write(root, day, *lines):
    path = f"{root}/exports/settlements/{day:%Y/%m}/settle_{day:%Y%m%d}.csv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(lines))


def line(day, market, price):
    # A made-up settlement; the product's name holds a line break.
    return f'{day},"Made-up\nCrude",,,,{market},X-1,Mar-20,{price},2020-03-01,2020-03-31'


def test_nothing_to_find(spark, scratch):
    day = dt.date(2020, 2, 3)
    report = load_requested_files(spark, date_spine(spark, start=day, end=day), scratch, f"{scratch}/s")
    assert [tuple(r)[2:] for r in report.collect()] == [("absent", 0)]
    assert load_requested_files(spark, date_spine(spark).limit(0), scratch, f"{scratch}/s").count() == 0
