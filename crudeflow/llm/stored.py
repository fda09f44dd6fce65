"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crudeflow.session import new_workspace


class StoredTables:
    """Writes tables to one new folder and reads them back.

    What is stored survives lost executors and is not computed again.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._home, self._n = spark, new_workspace(spark, name), 0

    def stored(self, rows: DataFrame) -> DataFrame:
        self._n += 1
        rows.write.parquet(f"{self._home}/{self._n}")
        return self._spark.read.schema(rows.schema).parquet(f"{self._home}/{self._n}")
