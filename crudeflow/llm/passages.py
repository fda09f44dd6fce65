"""Repeated passages of words, found by super-k-mers.

A window is a run of consecutive words.  Its minimiser is the word with the
lowest hash in it.  Neighbouring windows mostly share their minimiser; such a
run travels as one packed string to the minimiser's bucket, so equal windows
always meet while each word is sent less than three times.  In the bucket the
windows are sorted, which finds for each the smallest document it starts in.

Copies inside one batch are settled before anything is sent: of equal packed
strings only the one from the smallest document travels, with all places where
that document has it.  A passage that a third of the documents share so reaches
its bucket once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crudeflow.llm.words import hash_windows, hash_words, in_parts, split_words
from crudeflow.session import new_workspace


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each run of ``width``, by doubling."""
    reach, lowest = 1, values
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(lowest[: len(lowest) - rest], lowest[rest:]) if rest else lowest


def _runs(width: int, n_buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Super-k-mers of each batch, packed by bucket, and windows settled here."""

    def cut(ids: np.ndarray, texts: pa.Array) -> Iterator[tuple]:
        words, bounds = split_words(texts)
        if len(words) < width:
            return
        hashes = hash_words(words)
        doc = np.repeat(np.arange(len(ids)), np.diff(bounds))
        lowest = _sliding_minimum(hashes, width)
        n = len(lowest)
        inside = doc[:n] == doc[width - 1 :]
        # A run ends where the minimiser or the document changes.
        new = np.ones(n, bool)
        new[1:] = (lowest[1:] != lowest[:-1]) | (doc[1:n] != doc[: n - 1]) | ~inside[:-1]
        first = np.flatnonzero(new & inside)
        if not len(first):
            return
        starts = np.flatnonzero(new)
        last = np.append(starts, n)[np.searchsorted(starts, first, side="right")] - 1
        ends_doc = bounds[doc[first] + 1] - width
        last = np.minimum(last, ends_doc)
        # Equal strings of words: the smallest document stands for all.
        sums = np.concatenate([[np.uint64(0)], np.cumsum(hash_windows(hashes, 1) * _powers(len(hashes)), dtype=np.uint64)])
        length = last + width - first
        mark = (sums[first + length] - sums[first]) * _inverse_powers(len(hashes))[first]
        order = np.lexsort((ids[doc[first]], length, mark))
        head = np.ones(len(order), bool)
        head[1:] = (mark[order][1:] != mark[order][:-1]) | (length[order][1:] != length[order][:-1])
        owner = ids[doc[first[order[head]]]][np.cumsum(head) - 1]
        later = ids[doc[first[order]]] > owner
        settled, sent, again = order[later], order[~later], ~head[~later]
        for k in np.sort(settled):
            yield None, ids[doc[first[k]]], first[k] - bounds[doc[first[k]]], last[k] - first[k] + 1, None
        # Positions in the batch's text, to cut packed strings from it.
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False) + 1)])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.binary())), b" ")[0].as_py()
        bucket = (lowest[first] >> np.uint64(11)) % np.uint64(n_buckets)
        for k, repeats in zip(sent, again):
            start, end = first[k], first[k] + length[k]
            where = doc[start]
            # No windows of its own: the document has the string before this one here, too.
            windows, text = (0, None) if repeats else (length[k] - width + 1, joined[offsets[start] : offsets[end] - 1])
            yield int(bucket[k]), ids[where], start - bounds[where], windows, text

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.filter(pc.is_valid(batch.column(0)))
            for start, end in in_parts(known.column(1)):
                part = known.slice(start, end - start)
                rows = list(cut(np.asarray(part.column(0)), part.column(1)))
                buckets: dict[int | None, list[tuple]] = {}
                for bucket, *run in rows:
                    buckets.setdefault(bucket, []).append(run)
                out = []
                for bucket, runs in buckets.items():
                    numbers = np.array([run[:3] for run in runs], "<i8")
                    text = b"\n".join(run[3] for run in runs if run[3] is not None) if bucket is not None else b""
                    out.append((-1 if bucket is None else bucket, numbers.tobytes(), len(text), pa.compress(text, "zstd", asbytes=True)))
                columns = list(zip(*out)) or [()] * 4
                kinds = (pa.int32(), pa.binary(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "runs", "n_bytes", "words"])

    return pack


_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def _powers(n: int, base: int = _BASE) -> np.ndarray:
    powers = np.full(n, np.uint64(base), np.uint64)
    if n:
        powers[0] = 1
    return np.multiply.accumulate(powers)


def _inverse_powers(n: int) -> np.ndarray:
    return _powers(n, _INVERSE)


def _repeated(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows of each bucket that start in a smaller document, too."""

    def spans(doc: np.ndarray, start: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(windows, pa.int64())], ["doc_id", "start", "windows"]
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for batch in batches:
            for bucket, runs, n_bytes, packed in zip(*(c.to_pylist() for c in batch.columns)):
                doc, start, windows = np.frombuffer(runs, "<i8").reshape(-1, 3).T
                if bucket < 0:
                    yield spans(doc, start, windows)
                    continue
                lines = pa.array([pa.decompress(packed, n_bytes, "zstd", asbytes=True)], pa.binary()).cast(pa.string())
                words, _ = split_words(lines)
                hashes = hash_words(words)
                # Each string with the number of places where its document has it.
                string = np.flatnonzero(windows)
                times = np.diff(np.append(string, len(windows)))
                doc, windows = doc[string], windows[string]
                length = windows + width - 1
                first = np.concatenate([[0], np.cumsum(length)[:-1]])
                inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                at = np.repeat(first, windows) + inner
                keys = [hash_windows(hashes, width, seed)[at] for seed in (0, 1)]
                held.setdefault(bucket, []).append((*keys, np.repeat(np.arange(len(string)), windows), inner, doc, times, start))
        for bucket in list(held):
            *parts, strings, inner, docs, times, starts = zip(*held.pop(bucket))
            before = np.cumsum([0, *map(len, docs)])
            string = np.concatenate([x + n for x, n in zip(strings, before)])
            key, key2, inner, docs, times, starts = (np.concatenate(x) for x in (*parts, inner, docs, times, starts))
            doc = docs[string]
            order = np.lexsort((doc, key2, key))
            key, key2, doc = key[order], key2[order], doc[order]
            head = np.ones(len(key), bool)
            head[1:] = (key[1:] != key[:-1]) | (key2[1:] != key2[:-1])
            owner = doc[head][np.cumsum(head) - 1]
            later = order[doc > owner]
            # A window is repeated wherever its document has the string.
            n = times[string[later]]
            turn = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            later = np.repeat(later, n)
            doc = docs[string[later]]
            place = starts[(np.cumsum(times) - times)[string[later]] + turn] + inner[later]
            later = np.lexsort((place, doc))
            # Neighbouring windows leave as one span.
            doc, place = doc[later], place[later]
            new = np.ones(len(later), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + 1)
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], len(later)) - 1
            if len(starts):
                yield spans(doc[starts], place[starts], place[ends] - place[starts] + 1)

    return find


def _keep(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document without the words that repeated windows cover."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or "").encode().split()
                covered = np.zeros(len(words) + 1, np.int64)
                for span in spans or ():
                    covered[span["start"]] += 1
                    covered[span["start"] + span["windows"] + width - 1] -= 1
                gone = np.cumsum(covered)[:-1] > 0
                kept = b" ".join(word for word, out in zip(words, gone) if not out) if spans else b" ".join(words)
                rows.append((doc_id, len(words), int(gone.sum()), kept.decode()))
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_words", "n_removed", "text"])

    return keep


def remove_repeated_passages(
    docs: DataFrame, width: int = 13, bucket_words: int = 1_500_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove words covered by a window that a smaller document has, too.

    Windows of ``width`` words are judged on the input, not on what is left.
    Returns a row for each row of ``docs``: ``doc_id``, ``n_words``,
    ``n_removed`` and ``text`` (the kept words, one space between them).  A
    null text has no words.  Rows with a null id lose nothing and take nothing
    away.  Rows that repeat an id count as one document: they never remove each
    other's words.  Other columns are not read.
    """
    spark = docs.sparkSession
    home = new_workspace(spark, "passages")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Every word is sent about 2.7 times, and is six bytes long on average.
    n_buckets = max(1, int(n_bytes * 2.7 / 6 / bucket_words) + 1)

    runs = rows.mapInArrow(_runs(width, n_buckets), "bucket int, runs binary, n_bytes long, words binary")
    runs.repartitionById(n_buckets, F.when(F.col("bucket") < 0, F.spark_partition_id() % n_buckets).otherwise(F.col("bucket"))).mapInArrow(
        _repeated(width), "doc_id long, start long, windows long"
    ).write.parquet(f"{home}/spans")
    spans = (
        spark.read.parquet(f"{home}/spans").groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))
    )
    return rows.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _keep(width), "doc_id long, n_words long, n_removed long, text string"
    )
