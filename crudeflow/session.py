"""Where jobs keep what they store.

Stored tables, reports and stream checkpoints live under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; it is never replaced here, so a cluster's shared folder always wins.
Jobs cut lineage by writing what they store there and reading it back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "stored tables and checkpoints"
        )
    return configured.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/crudeflow/{name}-{uuid.uuid4().hex[:12]}"


# Settings the jobs are designed for on a large cluster: adaptive execution
# re-plans joins from runtime sizes, coalesces small shuffle partitions and
# splits skewed ones; the advisory size keeps shuffle partitions near 256 MB.
# Files are read in smaller splits: sent to many partitions, a split is held in
# memory, where trade lines take about 16 times their size in Parquet.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply :data:`RECOMMENDED_CONF` to the session's SQL settings."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
