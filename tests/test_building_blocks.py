"""Table creation, name-driven date casts, batch unions and the daily run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import settlement_exports, settlement_line, ts
from crudeflow.functions import cast_date_columns
from crudeflow.operators import create_tables, read_table
from crudeflow.plans.daily import run_daily_settlements
from crudeflow.schemas import CALENDAR, SETTLEMENTS, SPOT
from crudeflow.session import RECOMMENDED_CONF

D = dt.date


def test_create_tables_is_idempotent(spark, scratch):
    paths = create_tables(spark, scratch)
    create_tables(spark, scratch)
    assert read_table(spark, paths["settlements"], SETTLEMENTS).count() == 0
    assert read_table(spark, paths["spot"], SPOT).columns == SPOT.fieldNames()


def test_cast_date_columns_by_name(spark):
    df = spark.createDataFrame([("2020-01-02", "2020-01-03", "x")], "`Start Date` string, `End Date` string, Year string")
    out = cast_date_columns(df, containing="Date").first()
    assert (out["Start Date"], out["End Date"], out["Year"]) == (D(2020, 1, 2), D(2020, 1, 3), "x")
    bad = spark.createDataFrame([("2020-13-02",)], "`Trade Date` string")
    with pytest.raises(Exception, match="unparsable"):
        cast_date_columns(bad).collect()


def test_daily_run_loads_then_extends_spot(spark, scratch):
    calendar = spark.createDataFrame(
        [(2020, D(2020, 3, 1), D(2020, 2, 3), D(2020, 2, 14), D(2020, 2, 17)),
         (2020, D(2020, 4, 1), D(2020, 3, 2), D(2020, 3, 18), D(2020, 3, 19))], CALENDAR)
    day1 = settlement_exports(spark, [
        settlement_line("a", ts("2020-02-12"), 2, "2020-02-12", "WCX", "Mar-20", "-10")])
    day2 = settlement_exports(spark, [
        settlement_line("b", ts("2020-02-13"), 2, "2020-02-13", "WCX", "Mar-20", "-11"),
        settlement_line("b", ts("2020-02-13"), 3, "2020-02-13", "WCX", "Apr-20", "-9",
                        "2020-04-01", "2020-04-30")])
    s, p = f"{scratch}/settlements", f"{scratch}/spot"
    first = run_daily_settlements(day1, calendar, s, p, D(2020, 2, 13))
    second = run_daily_settlements(day2, calendar, s, p, D(2020, 2, 14))
    again = run_daily_settlements(day2, calendar, s, p, D(2020, 2, 14))
    assert (first.spot_rows_appended, second.spot_rows_appended, again.spot_rows_appended) == (1, 1, 0)
    assert again.audit.inserted == 0
    spot = read_table(spark, p, SPOT).orderBy("settlement_date").collect()
    assert [(r["settlement_date"], r["instrument"]) for r in spot] == [
        (D(2020, 2, 12), "Mar-20"), (D(2020, 2, 13), "Mar-20")]
    assert read_table(spark, s).filter(F.col("instrument") == "Apr-20").count() == 1


def test_recommended_splits_fit_the_memory_of_a_core():
    # In memory, trade lines take about 16 times their size in Parquet; an executor of 10 GB has four cores.
    split_mb = int(RECOMMENDED_CONF["spark.sql.files.maxPartitionBytes"].removesuffix("m"))
    assert 16 * split_mb < 10_000 / 4
