"""Loads the settlement files that the download manifest names.

Each missing day has one expected file.  Files that are there are read, one task
for each unless they are small, and loaded together.  Absent and refused ones are
reported and asked for again by the next run, because their days stay missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crudeflow.operators import missing_dates
from crudeflow.operators.store import LOAD_BATCH, create_table, new_batch, read_batch, read_table
from crudeflow.plans.requests import DEFAULT_TEMPLATE, request_manifest
from crudeflow.plans.settlements import load_settlement_exports, settlement_winners, with_settlement_types
from crudeflow.schemas import SETTLEMENT_KEY, SETTLEMENTS
from crudeflow.sources import read_settlement_files

# Added to the settlements table's path: the files that each run asked for.
REQUESTS = "_requests"


def _existing(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """The paths that exist, without scheme and host and encoded as in a URL."""
    found = {}
    for path in paths:
        file = spark._jvm.org.apache.hadoop.fs.Path(path)
        store = file.getFileSystem(spark._jsc.hadoopConfiguration())
        if store.exists(file):
            found[path] = store.makeQualified(file).toUri().getRawPath()
    return found


def load_requested_files(spark: SparkSession, dates: DataFrame, root: str, table_path: str,
                         template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Request a file below ``root`` for each of ``dates`` that has no stored row.

    Returns a row per requested date: ``location`` by ``template``, ``status`` and
    ``inserted_rows``.  A file is ``refused`` when it lacks a needed heading or has
    no valid line, ``absent`` when there is none, else ``loaded``.  The report is
    also kept beside the settlements table, one partition per run.
    """
    create_table(spark, table_path, SETTLEMENTS)
    missing = missing_dates(dates, read_table(spark, table_path, SETTLEMENTS))
    # One row per calendar day asked for.
    manifest = {r["location"]: r["settlement_date"] for r in request_manifest(missing, template).collect()}
    files = _existing(spark, [f"{root.rstrip('/')}/{location}" for location in manifest])
    requests = spark.createDataFrame(
        [(day, location, files.get(f"{root.rstrip('/')}/{location}")) for location, day in manifest.items()],
        "settlement_date date, location string, export_file string",
    )

    batch = new_batch()
    report = f"{table_path}{REQUESTS}/{LOAD_BATCH}={batch}"
    none = F.lit(0).cast("long")
    columns = ["settlement_date", "location", "status", "inserted_rows"]
    if files:
        # Parsed once for the load, its counts and the report.
        lines = read_settlement_files(spark, list(files), multi_line=True)
        lines.write.parquet(f"{table_path}{REQUESTS}_lines/{LOAD_BATCH}={batch}")
        lines = spark.read.schema(lines.schema).parquet(f"{table_path}{REQUESTS}_lines/{LOAD_BATCH}={batch}")
        bare_path = F.regexp_replace("export_file", "^[^:/]+:(//[^/]*)?", "")
        lines = lines.filter("header_ok").withColumn("export_file", bare_path)
        load_settlement_exports(lines, table_path, batch)
        inserted = read_batch(spark, table_path, batch, SETTLEMENTS).select(*SETTLEMENT_KEY)
        counts = settlement_winners(lines).join(inserted, SETTLEMENT_KEY).groupBy("export_file").agg(F.count("*").alias("inserted"))
        usable = with_settlement_types(lines).filter("valid").select("export_file", F.lit(True).alias("usable")).distinct()
        requests = requests.join(usable, "export_file", "left").join(counts, "export_file", "left")
    else:
        requests = requests.withColumns({"usable": F.lit(None).cast("boolean"), "inserted": none})
    status = F.when(F.col("export_file").isNull(), "absent").when(F.col("usable"), "loaded").otherwise("refused")
    requests.select(
        "settlement_date", "location", status.alias("status"), F.coalesce("inserted", none).alias("inserted_rows")
    ).write.parquet(report)
    return spark.read.schema("settlement_date date, location string, status string, inserted_rows long").parquet(report).select(*columns)
