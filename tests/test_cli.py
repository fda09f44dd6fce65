"""The command-line entry runs a job and stores its result."""

from crudeflow.__main__ import job_names, main


def test_lists_and_runs_a_job(spark, data_dir, scratch):
    assert "monthly_volumes_by_market" in job_names()
    assert main(["contract_volumes", f"{data_dir}/sf0.001", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
