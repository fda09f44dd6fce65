"""Failed files are reported alike with and without the full file report."""

from pyspark.sql import functions as F

from crudeflow.plans.settlements import failed_settlement_files, settlement_file_status
from crudeflow.sources import read_source


def test_failed_files_equal_the_file_report(spark, data_dir):
    exports = read_source(spark, f"{data_dir}/sf0.001", "settlement_exports")
    report = settlement_file_status(exports).filter(F.col("status") == "failed")
    failed = failed_settlement_files(exports)
    assert failed.columns == report.columns
    rows = sorted(map(tuple, failed.collect()))
    assert rows and rows == sorted(map(tuple, report.collect()))
