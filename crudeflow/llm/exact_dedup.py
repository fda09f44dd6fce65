"""Exact duplicates by an extendible-hash index.

Every text has a uniformly distributed 63-bit key.  A directory of 2**depth
slots points from a key's first bits to a bucket.  A bucket that holds more
bytes of distinct texts than one task should keep in memory is split, and the
directory doubles when its bits no longer suffice.  Each bucket has one owner
task, which covers the bucket's range of keys: it chains texts with equal keys
and compares their bytes.

Copies found inside one batch travel as a single entry, so a text that fills a
third of the table reaches its owner once per batch and not once per copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crudeflow.session import new_workspace

KEY_BITS = 63

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _normalised(column: pa.Array) -> Iterator[bytes]:
    """Texts as UTF-8 with A-Z lower-cased; null is empty."""
    for text in column.cast(pa.binary()).to_pylist():
        yield (text or b"").translate(_LOWER)


def _key(digest: bytes) -> int:
    return int.from_bytes(digest[:8]) >> 1


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index entry of every document, without its text."""
    for batch in batches:
        texts = list(_normalised(batch.column(1)))
        digests = [hashlib.sha256(text).digest() for text in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(_key, digests), pa.int64()), pa.array(digests, pa.binary()), pa.array(map(len, texts), pa.int64())],
            ["doc_id", "key", "digest", "n_bytes"],
        )


class Directory:
    """Slots of an extendible hash table; ``starts`` are the buckets' first keys."""

    def __init__(self, loads: Callable[[int], tuple[np.ndarray, np.ndarray]], capacity: int, depth: int) -> None:
        """``loads(depth)`` gives the number of keys and their bytes per slot."""
        keys, size = loads(depth)
        buckets, local = np.zeros(1, np.int64), 0  # the prefixes of all buckets of one depth
        starts = []
        while len(buckets):
            if local > depth:  # the directory doubles until its bits suffice
                depth += 4
                keys, size = loads(depth)
            n_keys, n_bytes = (x.reshape(1 << local, -1).sum(axis=1)[buckets] for x in (keys, size))
            overfull = (n_bytes > capacity) & (n_keys > 1)
            starts.append(buckets[~overfull] << (KEY_BITS - local))
            buckets, local = (2 * buckets[overfull, None] + np.arange(2)).ravel(), local + 1
        self.starts = np.sort(np.concatenate(starts))

    def __len__(self) -> int:
        return len(self.starts)

    def owner(self, key: int) -> int:
        return int(np.searchsorted(self.starts, key, side="right")) - 1


def build_directory(entries: DataFrame, bucket_bytes: int) -> Directory:
    """Size the buckets from all entries; equal keys count once.

    What reaches the driver is one number per slot, about sixteen slots for
    each bucket.
    """
    distinct = entries.groupBy("key").agg(F.max("n_bytes").alias("n_bytes"))
    total = distinct.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(1, int(total // bucket_bytes)).bit_length() + 3

    def loads(bits: int) -> tuple[np.ndarray, np.ndarray]:
        keys, size = np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.int64)
        slot = F.shiftright("key", KEY_BITS - bits)
        for row in distinct.groupBy(slot.alias("slot")).agg(F.count("*"), F.sum("n_bytes")).collect():
            keys[row[0]], size[row[0]] = row[1], row[2]
        return keys, size

    return Directory(loads, bucket_bytes, depth)


def _folded_entries(directory: Directory) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies: dict[bytes, list] = {}
            for doc_id, text in zip(batch.column(0).to_pylist(), _normalised(batch.column(1))):
                entry = copies.setdefault(text, [None, 0])
                entry[0] = doc_id if entry[0] is None else entry[0] if doc_id is None else max(entry[0], doc_id)
                entry[1] += 1
            keys = [_key(hashlib.sha256(text).digest()) for text in copies]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(map(directory.owner, keys), pa.int32()),
                    pa.array(keys, pa.int64()),
                    pa.array(copies, pa.binary()),
                    pa.array([x[0] for x in copies.values()], pa.int64()),
                    pa.array([x[1] for x in copies.values()], pa.int64()),
                ],
                ["owner", "key", "text", "keep_id", "group_size"],
            )

    return fold


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An owner's bucket: per key a chain of texts that differ in their bytes."""
    bucket: dict[int, list[list]] = {}
    for batch in batches:
        for _, key, text, keep, size in zip(*(column.to_pylist() for column in batch.columns)):
            chain = bucket.setdefault(key, [])
            for entry in chain:
                if entry[0] == text:
                    entry[1] = keep if entry[1] is None else entry[1] if keep is None else max(entry[1], keep)
                    entry[2] += size
                    break
            else:
                chain.append([text, keep, size])
    groups = [entry for chain in bucket.values() for entry in chain if entry[2] > 1]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([hashlib.sha256(x[0]).digest() for x in groups], pa.binary()),
            pa.array([x[1] for x in groups], pa.int64()),
            pa.array([x[2] for x in groups], pa.int64()),
        ],
        ["digest", "keep_id", "group_size"],
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = 64 << 20
) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns a row for each row of ``docs``: ``doc_id``, ``keep_id`` (the
    largest id among equal texts), ``group_size`` (rows with this text),
    ``kept`` and ``text_sha256`` of the normalised text.

    A null text counts as empty.  A null id ranks below every other; if all
    ids of a group are null, ``keep_id`` is null and the rows are kept.  Rows
    that repeat the id that stays are all marked as kept.  Other columns are
    not read.  ``bucket_bytes`` bounds what an owner task holds; a single text
    may exceed it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    home = new_workspace(spark, "hash-index")
    rows.mapInArrow(_digests, "doc_id long, key long, digest binary, n_bytes long").write.parquet(f"{home}/entries")
    entries = spark.read.parquet(f"{home}/entries")

    directory = build_directory(entries, bucket_bytes)
    rows.mapInArrow(
        _folded_entries(directory), "owner int, key long, text binary, keep_id long, group_size long"
    ).repartitionById(len(directory), "owner").mapInArrow(
        _chains, "digest binary, keep_id long, group_size long"
    ).write.parquet(f"{home}/groups")
    groups = spark.read.parquet(f"{home}/groups")

    found = entries.join(groups, "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
