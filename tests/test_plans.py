"""Plan properties: no Python in any job, filters and projections reach the
scan, and first rows per key are cut before the shuffle."""

import pytest

from crudeflow import jobs
from crudeflow.sources import read_source
from crudeflow.streaming import amended_volumes
from plans import plan_text


@pytest.mark.parametrize("job", [
    jobs.prompt_month_by_date, jobs.implied_prices, jobs.discount_to_benchmarks,
    jobs.monthly_volumes_inclusive_days, jobs.trailing_monthly_volumes, jobs.contract_volumes,
    jobs.settlement_corrections, jobs.trade_export_status, jobs.benchmark_missing_days,
    jobs.steep_discount_exposure, jobs.volume_totals_check,
])
def test_no_python_in_plans(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    text = plan_text(jobs.contract_volumes(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "location" not in scan.split("ReadSchema")[1]


def test_first_rows_are_cut_before_the_shuffle(spark, data_dir):
    text = plan_text(jobs.monthly_instruments(spark, f"{data_dir}/sf0.001"))
    assert text.index("WindowGroupLimit") < text.index("Exchange hashpartitioning") < text.rindex("WindowGroupLimit")


def test_trades_are_sorted_after_the_shuffle(spark, data_dir):
    text = plan_text(jobs.trailing_trades(spark, f"{data_dir}/sf0.001"))
    assert text.rindex("Sort ") < text.index("Exchange hashpartitioning")


def test_amended_trades_move_once(spark, data_dir):
    text = plan_text(jobs.trade_corrections(spark, f"{data_dir}/sf0.001"))
    assert text.count("Exchange") == 1


def test_amended_volumes_sort_after_the_shuffle(spark, data_dir):
    lines = read_source(spark, f"{data_dir}/sf0.001", "trade_exports")
    text = plan_text(amended_volumes._changes(lines, None))
    assert text.rindex("Sort ") < text.index("Exchange hashpartitioning")
