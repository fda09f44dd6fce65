"""Stored Parquet tables: replace, key-checked insert, high-water append.

Tables are folders of Parquet files on the shared file system.  Keys are not
enforced by the format, so inserts go through :func:`insert_new_rows`, which
anti-joins the batch's first row per key against the stored keys.  Stored rows
never change.  A single writer per table is assumed.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crudeflow.operators.dedup import first_rows
from crudeflow.session import new_workspace

# Partition column of every stored table: the load that wrote the rows.
LOAD_BATCH = "load_batch"

# Added to a table's path: its loads' counts, one row per load.
LOAD_COUNTS = "_loads"


@dataclass(frozen=True)
class LoadAudit:
    """Rows of one load: inserted, refused as duplicates, refused as invalid."""

    inserted: int
    duplicate: int
    invalid: int

    @property
    def rows(self) -> int:
        return self.inserted + self.duplicate + self.invalid


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The stored table at ``path``, or ``None`` when it does not exist."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def new_batch() -> int:
    """A load number that no earlier load has, without listing the table."""
    return time.time_ns()


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty typed table (batch 0) when none exists at ``path``."""
    if read_table(spark, path) is None:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{LOAD_BATCH}=0")


def create_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Create the five typed tables under ``root`` when absent; returns their paths."""
    from crudeflow.schemas import CALENDAR, HOLIDAYS, SETTLEMENTS, SPOT, TRADES

    tables = {"settlements": SETTLEMENTS, "trades": TRADES, "spot": SPOT,
              "calendar": CALENDAR, "holidays": HOLIDAYS}
    paths = {}
    for name, schema in tables.items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        create_table(spark, paths[name], schema)
    return paths


def completed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, stored in a new folder of the shared one."""
    path = new_workspace(df.sparkSession, "completed")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` in full with ``df`` and return it as stored.

    Overwriting removes the old rows first.  So where a table exists, the new rows
    are completed elsewhere before, and a failure leaves the table as it was.
    """
    if read_table(df.sparkSession, path) is not None:
        df = completed(df)
    df.withColumn(LOAD_BATCH, F.lit(0)).write.partitionBy(LOAD_BATCH).mode("overwrite").parquet(path)
    create_table(df.sparkSession, path, df.schema)  # without rows no file was written
    return df.sparkSession.read.parquet(path).select(*df.columns)


def high_water_mark(spark: SparkSession, path: str, col: str):
    """Greatest ``col`` in the stored table; ``None`` when absent or empty."""
    stored = read_table(spark, path)
    if stored is None:
        return None
    return stored.agg(F.max(col)).first()[0]


def append_after_high_water(df: DataFrame, path: str, col: str) -> int:
    """Append the rows of ``df`` strictly newer than the table's greatest ``col``.

    All rows are newer when the table is absent or empty.  The rows become a
    load of their own, like those of :func:`insert_new_rows`, so both can write
    to one table.  A load without rows leaves a table that can be read.
    Returns the number of rows written.
    """
    stored = read_table(df.sparkSession, path)
    mark = None if stored is None else stored.agg(F.max(col)).first()[0]
    newer = df if mark is None else df.filter(F.col(col) > F.lit(mark))
    written = Observation("appended_rows")
    newer = newer.observe(written, F.count(F.lit(1)).alias("rows"))
    newer.write.parquet(f"{path}/{LOAD_BATCH}={new_batch()}")
    return int(written.get["rows"])


def insert_new_rows(batch: DataFrame, path: str, keys: Sequence[str], order: Sequence[str],
                    valid: Column, columns: Sequence[str], schema: StructType,
                    batch_id: int | None = None,
                    prune_on: str | None = None, few_copies: bool = False) -> tuple[LoadAudit, int]:
    """Insert into the table at ``path`` the batch rows whose key is not stored.

    Only rows where ``valid`` holds are considered; within the batch the first
    row per key in ``order`` wins, and a key already stored is refused, so
    stored rows never change.  When the table is empty the batch is bulk-
    appended without a key check; when it is absent it is first created.

    Each load writes its own partition ``load_batch=<id>`` (default: a new
    number), replacing it, and keys are checked only against other
    batches: replaying a batch id after a failure rewrites the same rows
    instead of duplicating or losing them.  Counts come from observed metrics
    of the single write job, so the batch is scanned once; they are stored beside
    the table (see :func:`load_counts`).  Returns the audit and the batch id written.

    ``prune_on`` names a key column along which loads arrive in narrow ranges
    (a settlement date, an increasing trade id).  Only stored rows inside the
    batch's range of it are compared, and each load is written sorted on it,
    so Parquet min/max statistics skip the files and row groups of other
    ranges: a daily load reads the stored keys of its own days, not the whole
    table.  For ``few_copies`` see :func:`first_rows`.
    """
    spark = batch.sparkSession
    create_table(spark, path, schema)
    stored = read_table(spark, path)
    if batch_id is None:
        batch_id = new_batch()
    others = stored.filter(F.col(LOAD_BATCH) != batch_id)

    counted_in = Observation("batch_rows")
    observed = batch.observe(
        counted_in,
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.when(valid, 1).otherwise(0)), F.lit(0)).alias("valid"),
    )
    candidates = first_rows(observed.filter(valid), keys, order, columns, few_copies).select(*columns)
    if not others.isEmpty():
        if prune_on is not None:
            bounds = batch.filter(valid).agg(
                F.min(prune_on).alias("lo"), F.max(prune_on).alias("hi")
            ).first()
            others = others.filter(F.col(prune_on).between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
        candidates = candidates.join(others.select(*keys), list(keys), "left_anti")
    counted_out = Observation("inserted_rows")
    new_rows = candidates.observe(counted_out, F.count(F.lit(1)).alias("rows"))
    if prune_on is not None:
        new_rows = new_rows.sortWithinPartitions(prune_on)
    new_rows.write.mode("overwrite").parquet(f"{path}/{LOAD_BATCH}={batch_id}")
    rows = int(counted_in.get["rows"])
    valid_rows = int(counted_in.get["valid"])
    inserted = int(counted_out.get["rows"])
    audit = LoadAudit(inserted=inserted, duplicate=valid_rows - inserted, invalid=rows - valid_rows)
    counts = spark.createDataFrame([astuple(audit)], "inserted long, duplicate long, invalid long")
    counts.coalesce(1).write.mode("overwrite").parquet(f"{path}{LOAD_COUNTS}/{LOAD_BATCH}={batch_id}")
    return audit, batch_id


def load_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows inserted, refused as duplicates and refused as invalid by every
    :func:`insert_new_rows` into the table at ``path``; ``load_batch`` names the load."""
    return spark.read.parquet(path + LOAD_COUNTS).select(LOAD_BATCH, "inserted", "duplicate", "invalid")


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """The rows one load inserted."""
    return spark.read.parquet(path).filter(F.col(LOAD_BATCH) == batch_id).select(*schema.fieldNames())
