"""The operators applied to whole tables, with production parameters.

Each function takes the session and the folder that holds one Parquet table
per name, and returns one row per document, page, piece or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crudeflow.llm import exact_dedup, main_text, mixing, near_dedup, packing, passages, personal_data, quality, repeated_bytes, topk, toxicity
from crudeflow.session import new_workspace


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer's JSON; by default a file in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _held_out(parts: int = 5, part: int = 0) -> Column:
    """One of ``parts`` shares of the documents, whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(True))


def trained_lexicon(spark: SparkSession, tables_dir: str) -> toxicity.Lexicon:
    """The toxicity lexicon, weighed on labels that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~_held_out())
    sample = toxicity.sample_labelled(read_table(spark, tables_dir, "documents"), labels)
    home = new_workspace(spark, "toxicity")
    sample.write.parquet(f"{home}/labelled")
    return toxicity.learn_lexicon(spark.read.parquet(f"{home}/labelled"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    lexicon = trained_lexicon(spark, tables_dir)
    scored = read_table(spark, tables_dir, "documents").select(
        "doc_id", _held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), lexicon).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, learned on labels outside a held-out third."""
    held_out, docs = _held_out(3, 1), read_table(spark, tables_dir, "documents")
    model = quality.learn_quality(quality.sample_labelled(docs, read_table(spark, tables_dir, "labels").where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into sequences of at most 2048 tokens."""
    pieces = packing.power_of_two_pieces(read_table(spark, tables_dir, "documents"), tokenizer_definition())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def source_weights(sources: list[str | None]) -> list[int]:
    """Weights 5, 2, 1 and so on, in the order of the sources' names."""
    return [(5, 2, 1)[k % 3] for k in range(len(sources))]


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes.

    The sources share one and a half times all words.
    """
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), source_weights)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others.

    Components are turned into whole steps of 1/256, so scores are integers.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = read_table(spark, tables_dir, "embeddings").where(topk.finite(F.col("embedding")))
    vectors = usable.select("vec_id", steps.alias("embedding"))
    matches = topk.top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))
    return matches.withColumn("score", F.col("score").cast("long"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, 85 %."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=85)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 13 words that an earlier one has."""
    kept = passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all positions."""
    found = personal_data.personal_data(read_table(spark, tables_dir, "documents"))
    counts = [
        F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    base = personal_data.as_text(F.col("base"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), personal_data.as_text(F.col("spans")).alias("spans"))


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without strings of 100 bytes that occur earlier."""
    kept = repeated_bytes.remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
