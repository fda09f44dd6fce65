"""Near duplicates by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their word shingles
reaches a threshold.  Candidates come from hash tables whose keys are pairs of
smaller keys: two collections of ``side`` small keys, each made of two
minimum hashes, give ``side * side`` table keys.  A document so needs about
the square root of the hash computations that independent tables would take.
Table keys are only formed from small keys that some other document shares.

Documents with equal shingle sets are one class from the start.  In every
table bucket all members are first compared with one leader, the member whose
keys are most common: of edited copies, that is one close to their original.
This joins most groups, and a bucket that is one group needs no more
comparisons.  In the others a few more leaders follow.  Members of buckets that
still hold several groups are then compared where they share one of their rarest
shingles, as every similar pair does; so no pair that shares a bucket is missed,
and few others are looked at.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crudeflow.llm.words import hash_windows, hash_words, in_parts, mix, split_words
from crudeflow.session import new_workspace

# Leaders of a bucket that still holds several groups after its first leader met all members.
LEADERS = 3


def side_for(percent: int) -> int:
    """Small keys per side, so that 99.9 % of the pairs right at the threshold share a table key.

    A small key of two minimum hashes agrees with the square of the similarity,
    and both sides must agree in at least one place.
    """
    side = 1
    while (1 - (1 - (percent / 100) ** 2) ** side) ** 2 < 0.999:
        side += 1
    return side


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, A-Z lower-cased.

    A text with fewer than ``width`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    for start, end in in_parts(texts):
        words, bounds = split_words(pc.ascii_lower(texts.slice(start, end - start)))
        hashes = hash_words(words)
        shingles = hash_windows(hashes, width)
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= width:
                yield np.unique(shingles[first : last - width + 1])
            elif last > first:
                yield hash_windows(hashes[first:last], int(last - first), seed=int(last - first))
            else:
                yield np.zeros(0, np.uint64)


def small_keys(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Keys of two minimum hashes each, for both sides of the tables."""
    lowest = np.full(len(seeds), np.uint64(0xFFFFFFFFFFFFFFFF))
    for start in range(0, len(shingles), 65_536):
        part = (shingles[None, start : start + 65_536] ^ seeds[:, None]) * np.uint64(0xD6E8FEB86659FD93)
        part ^= part >> np.uint64(29)
        part *= np.uint64(0x9E3779B97F4A7C15)
        lowest = np.minimum(lowest, part.min(axis=1))
    return mix(lowest[0::2] * np.uint64(0x9E3779B97F4A7C15) + lowest[1::2])


def _sketch(width: int, side: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    seeds = mix(np.arange(1, 4 * side + 1, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                # Order-free fingerprint of the set: two independent sums.
                prints.append((mix(shingles).sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64)))
                keys.append(small_keys(shingles, seeds) if len(shingles) else np.zeros(2 * side, np.uint64))
            marks = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            flat = pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(marks[:, 0].copy()),
                    pa.array(marks[:, 1].copy()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * 2 * side, pa.int32()), flat),
                ],
                ["doc_id", "n_shingles", "mark", "mark2", "keys"],
            )

    return sketch


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.view(np.int64) for x in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])

    return sets


class _Tables:
    """Writes intermediate tables to one folder and reads them back."""

    def __init__(self, spark, name: str) -> None:
        self._spark, self._home, self._n = spark, new_workspace(spark, name), 0

    def stored(self, rows: DataFrame) -> DataFrame:
        self._n += 1
        rows.write.parquet(f"{self._home}/{self._n}")
        return self._spark.read.schema(rows.schema).parquet(f"{self._home}/{self._n}")


def connected(links: DataFrame, tables: _Tables) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node.

    ``links`` holds ``a`` and ``b``.  Every node takes the smallest label around
    it and then that label's own label, which halves the distances left.
    """
    both = tables.stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = tables.stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        near = both.join(labels.toDF("b", "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        closer = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("closer"))
        jumped = closer.join(labels.toDF("closer", "further"), "closer", "left").select(
            "node", F.least("closer", F.coalesce("further", "closer")).alias("component"), (F.col("component") != F.least("closer", F.coalesce("further", "closer"))).alias("moved")
        )
        step = tables.stored(jumped)
        labels = step.select("node", "component")
        if step.where("moved").isEmpty():
            return labels


def _buckets(classes: DataFrame, side: int) -> DataFrame:
    """``bucket``, ``node``, ``n_shingles``, ``weight``: table keys made of shared small keys.

    ``weight`` counts how often others have the node's small keys.  Of a group of
    edited copies, the one closest to the common original weighs most.
    """
    small = classes.select("node", "n_shingles", F.posexplode("keys").alias("place", "value"))
    shared = small.groupBy("place", "value").agg(F.count("*").alias("n")).where("n > 1")
    own = small.join(shared, ["place", "value"]).groupBy("node", "n_shingles")
    own = own.agg(F.collect_list(F.struct("place", "value")).alias("own"), F.sum("n").alias("weight"))
    left, right = (F.filter("own", lambda x: x["place"] < side), F.filter("own", lambda x: x["place"] >= side))
    tensor = F.flatten(
        F.transform(left, lambda a: F.transform(right, lambda b: F.xxhash64(a["place"], a["value"], b["place"], b["value"])))
    )
    return own.select("node", "n_shingles", "weight", F.explode(tensor).alias("bucket"))


def _alike(percent: int, n_leader: Column | str = "n_leader") -> Column:
    """Whether the set sizes allow a link between a node and its leader."""
    return F.least("n_shingles", n_leader) * 100 >= F.greatest("n_shingles", n_leader) * percent


def _pairs(met: DataFrame) -> DataFrame:
    return met.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    common = F.size(F.array_intersect("shingles", "others"))
    # Only sets that some pair needs are sent.
    others = sets.toDF("b", "others").join(pairs.select("b"), "b", "left_semi")
    return (
        pairs.join(sets.toDF("a", "shingles"), "a")
        .join(others, "b")
        .where(common * 100 >= (F.size("shingles") + F.size("others") - common) * percent)
        .select("a", "b")
    )


def _met_leaders(members: DataFrame, leaders: int, percent: int) -> DataFrame:
    """``node`` and ``leader``: each member with the first ``leaders`` of its buckets
    that belong to other groups.  It meets a leader once, however many buckets they share."""
    turn = Window.partitionBy("bucket").orderBy(F.desc("weight"), F.xxhash64("node"), "node")
    leader = F.struct(F.col("node").alias("leader"), F.col("n_shingles").alias("n_leader"), F.col("component").alias("led"))
    chosen = members.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= leaders)
    chosen = chosen.groupBy("bucket").agg(F.collect_list(leader).alias("leaders"))
    met = members.join(chosen, "bucket").groupBy("node", "n_shingles", "component")
    met = met.agg(F.array_distinct(F.flatten(F.collect_list("leaders"))).alias("leaders"))
    worth = F.filter("leaders", lambda x: (x["led"] != F.col("component")) & _alike(percent, x["n_leader"]))
    return met.select("node", F.inline(worth))


def _open_buckets(buckets: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Members of the buckets that hold several groups, with their ``component``."""
    placed = buckets.where("members > 2").select("bucket", "node", "n_shingles", "weight")
    if groups is None:
        placed = placed.withColumn("component", F.col("node"))
    else:
        placed = placed.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return _several_groups(placed)


def _several_groups(placed: DataFrame) -> DataFrame:
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(several.select("bucket"), "bucket")


def _sharing_rare_shingles(members: DataFrame, sets: DataFrame, percent: int, tables: _Tables) -> DataFrame:
    """Pairs from different groups, among them all that are similar enough.

    All sets are put in one order: shingles that only one group has, then the
    others from rare to common.  The first shingle that two sets share bounds
    their overlap by what follows it in either (``rest``), so only the beginning
    of each set can hold the first shingle of a similar pair.
    """
    nodes = members.select("node", "component", "n_shingles").distinct()
    held = tables.stored(sets.join(nodes, "node"))
    spread = held.select("node", "component", "n_shingles", F.explode("shingles").alias("shingle"))
    spans = F.min("component") < F.max("component")
    shared = tables.stored(spread.groupBy("shingle").agg(F.count("*").alias("n"), spans.alias("spans")).where("spans").drop("spans"))
    ordered = spread.join(shared, "shingle").groupBy("node", "component", "n_shingles")
    ordered = ordered.agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    first = tables.stored(
        ordered.select("node", "component", "n_shingles", F.size("common").alias("n_common"), F.posexplode("common").alias("place", "at"))
        .select("node", "component", "n_shingles", F.col("at.shingle").alias("shingle"), (F.col("n_common") - F.col("place")).alias("rest"))
        .where(F.col("rest") * 100 >= F.col("n_shingles") * percent)
    )
    # The smaller set of a pair needs more: its rest must reach the overlap of two sets of its size.
    smaller = F.max(F.col("rest") * (100 + percent) >= F.col("n_shingles") * 2 * percent)
    counted = first.groupBy("shingle", "component").agg(F.count("*").alias("n"), smaller.alias("smaller"))
    largest = F.max(F.struct("n", "component"))["component"]
    met = counted.groupBy("shingle").agg(largest.alias("largest"), spans.alias("spans"), F.max("smaller").alias("smaller"))
    met = tables.stored(met.where("spans AND smaller").select("shingle", "largest"))
    # One side without the largest group, whose members need not meet each other.
    outside = tables.stored(first.join(met, "shingle").where("component != largest").drop("largest"))
    others = first.toDF("leader", "led", "n_leader", "shingle", "rest_leader")
    enough = F.least("rest", "rest_leader") * (100 + percent) >= (F.col("n_shingles") + F.col("n_leader")) * percent
    return _pairs(outside.join(others, "shingle").where((F.col("component") != F.col("led")) & enough))


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    side: int | None = None,
    leaders: int = LEADERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents linked by near-equal shingle sets.

    ``width`` is the number of words in a shingle.  Two documents are linked
    when their common shingles are at least ``percent`` of all their shingles.
    ``side`` is the number of small keys per side, by default as ``percent`` needs.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (the
    document is that one).  Documents without words, or with a null text, are
    linked with nothing.  Rows with a null id are groups of their own with a
    null ``component_id``, and are kept.  Rows that repeat an id are one
    document and share its links.  Other columns are not read.
    """
    side = side or side_for(percent)
    tables = _Tables(docs.sparkSession, "near-dedup")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = tables.stored(
        rows.mapInArrow(_sketch(width, side), "doc_id long, n_shingles long, mark long, mark2 long, keys array<long>")
    )
    worded = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["mark", "mark2", "n_shingles"]
    classes = tables.stored(
        worded.groupBy(*same).agg(F.min(F.struct("doc_id", "keys")).alias("one")).select(*same, F.col("one.doc_id").alias("node"), "one.keys")
    )
    keyed = tables.stored(_buckets(classes, side))
    # The same order in every bucket, so that a group of copies has few leaders.
    lead = F.max(F.struct("weight", F.xxhash64("node"), F.col("node").alias("leader"), F.col("n_shingles").alias("n_leader")))
    full = keyed.groupBy("bucket").agg(F.count("*").alias("members"), lead.alias("lead")).where("members > 1")
    buckets = tables.stored(keyed.join(full.select("bucket", "members", "lead.leader", "lead.n_leader"), "bucket"))

    # One text for each id before hashing: sets are larger than texts.
    wanted = buckets.select(F.col("node").alias("doc_id")).distinct()
    texts = rows.join(wanted, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    sets = tables.stored(texts.mapInArrow(_sets(width), "node long, shingles array<long>"))

    pairs = tables.stored(_pairs(buckets.where((F.col("node") != F.col("leader")) & _alike(percent))))
    links, groups = tables.stored(_confirmed(pairs, sets, percent)), None
    if not links.isEmpty():
        groups = connected(links, tables)
    # A few leaders more join most of what one leader left apart.
    pairs = tables.stored(_pairs(_met_leaders(tables.stored(_open_buckets(buckets, groups)), leaders, percent)))
    found = tables.stored(_confirmed(pairs, sets, percent))
    if not found.isEmpty():
        links = links.unionByName(found)
        groups = connected(links, tables)
    # Buckets that are one group by now need no more comparisons; the others make every one that can matter.
    rest = tables.stored(_open_buckets(buckets, groups))
    if not rest.isEmpty():
        pairs = tables.stored(_sharing_rare_shingles(rest, sets, percent, tables))
        found = tables.stored(_confirmed(pairs, sets, percent))
        if not found.isEmpty():
            groups = connected(links.unionByName(found), tables)

    linked = classes.select(*same, "node")
    if groups is not None:
        linked = linked.join(groups, "node", "left")
    else:
        linked = linked.withColumn("component", F.col("node"))
    linked = linked.select(*same, F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketches.join(linked, same, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
