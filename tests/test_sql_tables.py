"""The SQL database: same rows as the jobs, nothing twice, stored rows left in place."""

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crudeflow import jobs
from crudeflow.plans import sql_tables
from crudeflow.sources import read_source
from plans import plan_text

SOURCES = ["settlement_exports", "trade_exports", "nos_calendar", "bid_weeks", "holiday_sheet", "benchmark_quotes"]


def rows(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


def test_database_grows_with_later_exports(spark, data_dir, scratch):
    name, tables_dir = f"oil_{uuid.uuid4().hex}", f"{data_dir}/sf0.001"
    sources = [read_source(spark, tables_dir, s) for s in SOURCES]
    early = [sources[0].where("landed_at < '2020-03-01'"), sources[1].where("downloaded_at < '2020-03-01'"), *sources[2:]]
    sql_tables.create_database(spark, name, scratch, buckets=3)
    first = sql_tables.refresh_database(spark, name, *early)
    sql_tables.create_database(spark, name, scratch, buckets=3)
    later = sql_tables.refresh_database(spark, name, *sources)
    again = sql_tables.refresh_database(spark, name, *sources)
    assert all(a.inserted > 0 for a in (*first.values(), *later.values()))
    assert all(a.inserted == 0 for a in again.values())
    counts = spark.table(f"{name}.load_counts").groupBy("table_name").agg(F.count("*"), F.sum("inserted"))
    assert {r[0]: r[1:] for r in counts.collect()} == {t: (3, first[t].inserted + later[t].inserted) for t in first}

    for table, job in [("settlements", jobs.load_settlements), ("trades", jobs.load_trades), ("calendar", jobs.build_calendar),
                       ("holidays", jobs.build_holidays), ("spot", jobs.spot_prices), ("implied_prices", jobs.implied_prices),
                       ("prices_with_benchmarks", jobs.prices_with_benchmarks)]:
        found, wanted = spark.sql(f"SELECT * FROM {name}.{table}"), job(spark, tables_dir)
        assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in wanted.schema], table
        assert rows(found) == rows(wanted), table

    sizes = {r.name: r.rows for r in sql_tables.table_sizes(spark, name).collect()}
    assert len(sizes) == 7 and sizes["implied_prices"] > 0

    # A date after the calendar stops the run and leaves spot as it was.
    with pytest.raises(PySparkException, match="no later notice-of-shipments date"):
        sql_tables.refresh_database(spark, name, *sources[:2], sources[2].where("nos_date < '2020-06-01'"), *sources[3:])
    assert spark.table(f"{name}.spot").count() == sizes["spot"]

    # Views follow the tables.
    spark.sql(f"TRUNCATE TABLE {name}.spot")
    assert spark.table(f"{name}.prices_with_benchmarks").count() == 0


def test_key_check_leaves_stored_rows_in_place(spark, scratch):
    name = f"oil_{uuid.uuid4().hex}"
    sql_tables.create_database(spark, name, scratch, buckets=3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batch = spark.range(9).select(F.col("id").alias("ref_no"))
        text = plan_text(sql_tables.absent_rows(spark, f"{name}.trades", batch, ["ref_no"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("Exchange") == 1
    assert "Bucketed: true" in text


def test_buckets_grow_with_the_rows():
    assert sql_tables.buckets_for(5) == 16
    assert sql_tables.buckets_for(300_000_001) == 301
