"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of equal token count.  Slot ``i`` sits at the
fractional part of ``i`` times the golden ratio on the line of cumulative
source shares, which spreads every source evenly over the whole mix.  A
source's slots are ranked, and slot ``r`` plays the source's block ``r``: its
documents in shuffled order, laid end to end and repeated, cut into blocks of
the same token count.

Positions are found in two levels (a sum for each part of a source, then a
running sum inside the part), so no task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crudeflow.session import new_workspace

GOLDEN = 0.6180339887498949

# Parts of a source; a part is sorted by one task.
PARTS = 4096
# Slots that one task ranks together.
SLOT_RUN = 65_536

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def water_fill(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no source above ``most`` times its size.

    What a full source cannot take is shared among the others by weight.
    """
    targets = [0.0] * len(sizes)
    open_, left = [k for k, size in enumerate(sizes) if size > 0], total
    while open_:
        weight = sum(weights[k] for k in open_)
        full = [k for k in open_ if left * weights[k] / weight > most * sizes[k]]
        if not full:
            for k in open_:
                targets[k] = left * weights[k] / weight
            break
        for k in full:
            targets[k] = float(most * sizes[k])
            left -= targets[k]
        open_ = [k for k in open_ if k not in set(full)]
    return targets


def _running(rows: DataFrame, keys: list[str], part: str, order: list[str], size: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows before, within ``keys``."""
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, part).agg(F.sum(size).alias("_part_sum"))
    parts = parts.select(*keys, part, F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_before"))
    placed = rows.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    return placed.join(parts, [*keys, part]).withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")


def _schedule(spark, targets: Sequence[float], block: int) -> DataFrame:
    """``source_no``, ``play`` (the source's rank of the slot) and ``slot``."""
    needed = [-(-round(target) // block) for target in targets]
    n_slots, total = sum(needed), sum(targets)
    edges, reached = [], 0.0
    for target in targets:
        reached += target
        edges.append(reached / total if total else 1.0)
    point = (F.col("slot") * F.lit(GOLDEN)) % 1.0
    steps = F.array(*[F.lit(float(edge)) for edge in edges[:-1]]) if len(edges) > 1 else F.array().cast("array<double>")
    slots = spark.range(n_slots).select(
        F.col("id").alias("slot"), F.floor(F.col("id") / SLOT_RUN).alias("run"), F.lit(1).cast("long").alias("one")
    ).withColumn("source_no", F.size(F.filter(steps, lambda edge: edge <= point)))
    ranked = _running(slots, ["source_no"], "run", ["slot"], "one", "play")
    quota = spark.createDataFrame(list(enumerate(needed)), "source_no int, needed long")
    ranked = ranked.join(F.broadcast(quota), "source_no").where("play < needed").select("source_no", "play", "slot")
    # A share is met within a few slots; the missing ones close the mix.
    have = ranked.groupBy("source_no").agg(F.count("*").alias("have"))
    missing = (
        quota.join(have, "source_no", "left")
        .withColumn("have", F.coalesce("have", F.lit(0).cast("long")))
        .where("have < needed")
        .select("source_no", F.explode(F.sequence("have", F.col("needed") - 1)).alias("play"))
        .withColumn("slot", F.lit(n_slots) + F.col("play"))
    )
    return ranked.unionByName(missing)


def mix_sources(
    docs: DataFrame,
    weights: Callable[[list[str | None]], Sequence[float]],
    share: float = 1.5,
    most_epochs: int = 2,
    block_words: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """How many words a mix takes of every document.

    ``weights`` gets the sources by code point, null last, and gives one
    weight for each.  The mix holds ``share`` times all words.  A source's
    target is its share by weight, at most ``most_epochs`` times its size; the
    excess goes to the others by weight.

    Returns a row for each row of ``docs``: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (of its source), ``taken`` (words the
    mix takes, repeats counted) and ``first_slot`` (where the mix first plays
    the document; null if never).  Equal inputs give equal mixes.  A null text
    has no words, and a document without words is never played.  Null is a
    source of its own.  Repeated rows are mixed like any other row.  Other
    columns are not read.

    One number for each source reaches the driver: sources are named in the
    mix's configuration, so their list is short.
    """
    spark = docs.sparkSession
    home = new_workspace(spark, "mix")
    docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col).cast("string")).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("shuffled"),
    ).withColumn("part", F.pmod(F.shiftright("shuffled", 20), F.lit(PARTS))).write.parquet(f"{home}/sizes")
    sized = spark.read.parquet(f"{home}/sizes")

    sources = [tuple(row) for row in sized.groupBy("source").agg(F.sum("size")).collect()]
    sources.sort(key=lambda x: (x[0] is None, (x[0] or "").encode()))
    sizes = [size for _, size in sources]
    targets = water_fill(sizes, weights([name for name, _ in sources]), share * sum(sizes), most_epochs)
    about = spark.createDataFrame(
        [(name, k, size, target) for k, ((name, size), target) in enumerate(zip(sources, targets))],
        "named string, source_no int, source_size long, target double",
    )
    rows = sized.join(F.broadcast(about), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    placed = _running(rows, ["source_no"], "part", ["shuffled", "doc_id", "size"], "size", "start")

    # The source's stream repeats; epoch e of a document begins e sizes later.
    epochs = F.explode(F.sequence(F.lit(0), F.lit(most_epochs - 1))).alias("epoch")
    plays = (
        placed.where("size > 0")
        .select("source_no", "part", "shuffled", "doc_id", "start", "size", "source_size", "target", epochs)
        .withColumn("first", F.col("start") + F.col("epoch") * F.col("source_size"))
        .withColumn("last", F.least(F.col("first") + F.col("size"), F.round("target").cast("long")))
        .where("last > first")
        .withColumn(
            "play", F.explode(F.sequence(F.floor(F.col("first") / block_words), F.floor((F.col("last") - 1) / block_words)))
        )
    )
    block_start = F.col("play") * block_words
    overlap = F.least("last", block_start + block_words) - F.greatest("first", block_start)
    taken = (
        plays.join(_schedule(spark, targets, block_words), ["source_no", "play"])
        .groupBy("source_no", "start", "doc_id")
        .agg(F.sum(overlap).alias("taken"), F.min("slot").alias("first_slot"))
        .select(F.col("source_no").alias("_no"), F.col("start").alias("_start"), F.col("doc_id").alias("_id"), "taken", "first_slot")
    )
    same = (
        (F.col("source_no") == F.col("_no"))
        & (F.col("start") == F.col("_start"))
        & F.col("doc_id").eqNullSafe(F.col("_id"))
        & (F.col("size") > 0)
    )
    return placed.join(taken, same, "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0).cast("long")).alias("taken"),
        "first_slot",
    )
