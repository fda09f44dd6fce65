"""Prepares ``documents`` for training, from raw texts to packed sequences.

Each stage works on all rows that the stage before kept.  Its result is stored
in the shared folder and read back, so a lost executor costs one stage's tasks
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crudeflow.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from crudeflow.session import new_workspace


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among ``ids``; null counts as an id."""
    wanted = ids.select(F.col("doc_id").alias("_wanted"))
    return docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_wanted")), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    lexicon = queries.trained_lexicon(spark, tables_dir)
    return docs.where(toxicity.toxicity_score(F.col("text"), lexicon) < 0.5)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text; rows that repeat id and text become one."""
    kept = exact_dedup.exact_duplicates(docs).where("kept")
    return _with_ids(docs, kept).dropDuplicates(["doc_id", "text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return _with_ids(docs, near_dedup.near_duplicates(docs).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix plays them: not at all, once or twice.

    The few documents that a block border cuts are played as a whole or not.
    Documents without words are never played.
    """
    plays = (
        mixing.mix_sources(docs, queries.source_weights)
        .where("taken > 0")
        .groupBy("doc_id")
        .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_plays"))
        .where("_plays > 0")
        .withColumnRenamed("doc_id", "_played")
    )
    played = docs.join(plays, F.col("doc_id").eqNullSafe(F.col("_played")))
    return played.withColumn("_play", F.explode(F.sequence(F.lit(1), "_plays"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, none of which holds two documents."""
    return packing.power_of_two_pieces(docs, queries.tokenizer_definition())


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact duplicates", drop_exact_duplicates),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("pack sequences", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    home = new_workspace(spark, "corpus")
    docs = queries.read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{home}/{number}")
        docs = spark.read.parquet(f"{home}/{number}")
    return docs
