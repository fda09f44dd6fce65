"""Removal of byte strings that occur earlier in the corpus.

Every string of ``width`` bytes has an anchor: the run of ``ANCHOR`` bytes with
the lowest hash inside it.  Neighbouring strings mostly share their anchor and
form one piece of text, so equal strings always lie in pieces of one anchor.

1. The pieces' anchors and hashes, without text, are compared.  Of equal pieces
   all but the first are repeated as a whole.  A piece whose anchor no other
   text has can hold nothing that is repeated.
2. The text of the other pieces goes to its anchor's bucket, as the
   Burrows-Wheeler transform of all that one task has for the bucket.
3. A bucket merges the transforms it received: it starts with the shards one
   after another and refines their interleaving by a few characters a pass,
   until the suffixes are in order up to ``width`` bytes.  Suffixes that no pass
   has told apart have a common prefix of ``width`` bytes; of each such
   interval, all but the first string in the corpus are repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crudeflow.llm.stored import StoredTables
from crudeflow.llm.words import in_parts, mix

ANCHOR = 24

# Text of one task that is sorted at once.
SHARD_BYTES = 1 << 19

# Bits of a position in the text handled at once.
_PLACE = np.uint64((1 << 28) - 1)

_BASE = 0x9E3779B97F4A7C15

# What travels of a piece in the comparison of anchors.
_PIECE = np.dtype([("doc", "<i8"), ("start", "<i4"), ("windows", "<i4"), ("anchor", "<u4"), ("mark", "<u8")])


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, np.uint64(base), np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class _Sums:
    """Hashes of any stretch of a byte array in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        values = mix(np.arange(1, 257, dtype=np.uint64))[data]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(data)), dtype=np.uint64)])
        self._back = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._back[starts]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each run of ``width``, by doubling."""
    reach, lowest = 1, values
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(lowest[: len(lowest) - rest], lowest[rest:]) if rest else lowest


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Whether each row of sorted keys differs from the one before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return new


def _batch(schema: str, *columns: object) -> pa.RecordBatch:
    """An Arrow batch by a Spark schema of long, int and binary columns."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], list(names))


ANCHORS = "part int, n_pieces int, pieces binary"
FOUND = "doc_id long, start long, windows long, anchor long"
SHARDS = "bucket int, pieces binary, n_bytes int, transform binary"
SPANS = "doc_id long, start long, windows long"


def _cut(width: int, ids: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of some documents and their full anchors."""
    data = b"".join(texts)
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, _PIECE), np.zeros(0, np.uint64)
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
    whole = np.ones(n, bool)
    for end in bounds[1:]:
        whole[max(0, end - width + 1) : end] = False
    sums = _Sums(np.frombuffer(data, np.uint8))
    hashes = mix(sums(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None)))
    # The low bits hold the position, so that of equal anchors the first counts.
    places = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    places = _lowest(places, width - ANCHOR + 1)
    first = np.flatnonzero(_groups(places, whole))
    windows = np.diff(np.append(first, n))
    first, windows = first[whole[first]], windows[whole[first]]
    doc = np.searchsorted(bounds, first, side="right") - 1
    anchors = hashes[places[first] & _PLACE]
    pieces = np.empty(len(first), _PIECE)
    pieces["doc"], pieces["start"], pieces["windows"] = ids[doc], first - bounds[doc], windows
    pieces["anchor"], pieces["mark"] = anchors & np.uint64(0xFFFFFFFF), sums(first, first + windows + width - 1)
    return pieces, anchors


def _copies(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the first of all equal pieces, by anchor, and of the repeated ones."""
    order = np.lexsort((pieces["start"], pieces["doc"], pieces["windows"], pieces["mark"], pieces["anchor"]))
    own = pieces[order]
    head = _groups(own["anchor"], own["mark"], own["windows"])
    owner = np.flatnonzero(head)[np.cumsum(head) - 1]
    # A repeated row has its pieces at the same place.
    again = (own["doc"] == own["doc"][owner]) & (own["start"] == own["start"][owner])
    return order[head], order[~again]


def _anchors(width: int, n_parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pieces of each batch by part of the anchors; part -1 has those repeated inside the batch."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.filter(pc.is_valid(batch.column(0)))
            for start, end in in_parts(known.column(1), 4 << 20):
                some = known.slice(start, end - start)
                texts = [text or b"" for text in some.column(1).cast(pa.binary()).to_pylist()]
                pieces, anchors = _cut(width, np.asarray(some.column(0)), texts)
                first, repeated = _copies(pieces)
                first.sort()
                part = ((anchors[first] >> np.uint64(32)) % np.uint64(n_parts)).astype(np.int32)
                by_part = np.argsort(part, kind="stable")
                chosen, part = np.concatenate([repeated, first[by_part]]), np.concatenate([np.full(len(repeated), -1), part[by_part]])
                edges = np.append(np.flatnonzero(_groups(part)), len(part)) if len(part) else np.zeros(1, int)
                groups = [pieces[chosen[a:b]] for a, b in zip(edges[:-1], edges[1:])]
                # Column by column, as neighbours differ little.
                packed = [pa.compress(b"".join(x[name].tobytes() for name in _PIECE.names), "zstd", asbytes=True) for x in groups]
                yield _batch(ANCHORS, part[edges[:-1]], [len(x) for x in groups], packed)

    return pack


def _unpacked(n: int, packed: bytes) -> np.ndarray:
    data, pieces, at = pa.decompress(packed, n * _PIECE.itemsize, "zstd", asbytes=True), np.empty(n, _PIECE), 0
    for name in _PIECE.names:
        pieces[name] = np.frombuffer(data, _PIECE[name], n, at)
        at += n * _PIECE[name].itemsize
    return pieces


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated pieces, without anchor, and those that share theirs with another text."""

    def rows(pieces: np.ndarray, anchor: np.ndarray | None) -> pa.RecordBatch:
        anchor = pa.nulls(len(pieces), pa.int64()) if anchor is None else anchor
        return _batch(FOUND, pieces["doc"], pieces["start"].astype(np.int64), pieces["windows"].astype(np.int64), anchor)

    held: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for part, n, packed in zip(*(column.to_pylist() for column in batch.columns)):
            pieces = _unpacked(n, packed)
            if part < 0:
                yield rows(pieces, None)
            else:
                held.setdefault(part, []).append(pieces)
    for part in list(held):
        pieces = np.concatenate(held.pop(part))
        first, repeated = _copies(pieces)
        yield rows(pieces[repeated], None)
        first = pieces[first]
        new = np.append(_groups(first["anchor"]), True)
        shared = first[~(new[:-1] & new[1:])]
        yield rows(shared, (part << 32) + shared["anchor"].astype(np.int64))


def suffix_ranks(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The rank of every suffix of some strings, which end with a 0 at ``ends``.

    Equal suffixes of several strings stand in the order of the strings.
    """
    n, bits = len(text), len(ends).bit_length()
    reach = (63 - bits) // 8
    string = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
    padded = np.concatenate([text, np.zeros(reach, text.dtype)])
    key, over = np.zeros(n, np.int64), np.zeros(n, bool)
    for k in range(reach):
        letter = padded[k : n + k]
        key = key << 8 | np.where(over, 0, letter)
        over |= letter == 0
    key = key << bits | np.where(over, string, 0)
    rank, left, base = np.zeros(n + 1, np.int64), np.arange(n), np.zeros(n, np.int64)
    while True:
        order = np.argsort(key)
        left, key, base = left[order], key[order], base[order]
        new, outer = _groups(key), _groups(base)
        here = np.arange(len(left))
        rank[left] = base + np.maximum.accumulate(np.where(new, here, 0)) - np.maximum.accumulate(np.where(outer, here, 0))
        tied = ~(new & np.append(new[1:], True))
        if not tied.any():
            return rank[:n]
        left = left[tied]
        base = rank[left]
        key = base << 32 | rank[np.minimum(left + reach, n)]
        reach *= 2


def _shards(width: int, n_buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The Burrows-Wheeler transform of the pieces that go to each bucket."""

    def transforms(pieces: list[tuple[int, int, int, int]], texts: list[bytes]) -> pa.RecordBatch:
        numbers = np.array(pieces, "<i8")
        bucket = (mix(numbers[:, 3].view(np.uint64)) % np.uint64(n_buckets)).astype(np.int32)
        # UTF-8 has no byte 255, so all bytes move up by one to make room for the end.
        text = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)
        ends = np.flatnonzero(text == 0)
        rank = suffix_ranks(text, ends)
        before = np.roll(text, 1)
        transform, owner = np.empty_like(text), np.empty(len(text), np.int32)
        transform[rank], owner[rank] = before, np.repeat(bucket, np.diff(ends, prepend=-1))
        transform = transform[np.argsort(owner, kind="stable")]
        by_bucket = np.argsort(bucket, kind="stable")
        numbers, size = numbers[by_bucket, :3], np.diff(ends, prepend=-1)[by_bucket]
        edges = np.append(np.flatnonzero(_groups(bucket[by_bucket])), len(bucket))
        reached = np.concatenate([[0], np.cumsum(size)])[edges]
        return _batch(
            SHARDS,
            bucket[by_bucket][edges[:-1]],
            [numbers[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])],
            np.diff(reached),
            [pa.compress(transform[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(reached[:-1], reached[1:])],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, texts, n_bytes = [], [], 0
        for batch in batches:
            for doc_id, text, found in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2)):
                starts, windows, anchors = (np.asarray(x) for x in found.values.flatten())
                for start, count, anchor in zip(starts.tolist(), windows.tolist(), anchors.tolist()):
                    piece = (text or b"")[start : start + count + width - 1]
                    if len(piece) >= width:  # a row that repeats an id may be shorter
                        pieces.append((doc_id, start, len(piece) - width + 1, anchor))
                        texts.append(piece)
                        n_bytes += len(piece)
                    if n_bytes > SHARD_BYTES:
                        yield transforms(pieces, texts)
                        pieces, texts, n_bytes = [], [], 0
        if pieces:
            yield transforms(pieces, texts)

    return pack


class MergedTransforms:
    """Burrows-Wheeler transforms of several shards, merged up to ``depth`` letters.

    ``whole`` are the suffixes with at least ``depth`` letters, ``string`` and
    ``left`` say which string each belongs to and how many letters it has.
    Those with equal first ``depth`` letters have the same ``interval``.
    """

    def __init__(self, shards: list[np.ndarray], n_strings: list[int], depth: int) -> None:
        sizes = [len(shard) for shard in shards]
        letters = np.concatenate(shards)
        shard = np.repeat(np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), sizes)
        order = np.argsort(letters, kind="stable")
        order = order[np.argsort(shard[order], kind="stable")]
        previous = np.empty(len(letters), np.int32)  # the suffix that is one letter longer
        previous[order] = np.arange(len(letters), dtype=np.int32)
        string, left, more = self._read_strings(letters, previous, np.cumsum([0, *sizes[:-1]]), n_strings)

        interval = low = None
        done = 0
        for step, key in self._keys(letters, previous, depth, 63 - len(letters).bit_length()):
            # Only suffixes inside a string of the full depth, as far as it is in order by now.
            inside = np.flatnonzero((left >= done) & (more >= depth - done))
            if interval is None:
                low = len(inside).bit_length()
                here = np.arange(len(inside))
                slots, interval = here, np.zeros(len(inside), np.int32)
            own = shard[inside]
            # A number ends with its slot, so equal letters stay in order.
            merged = np.empty(len(inside), np.int64)
            merged[slots] = key[inside] << low
            merged |= here
            merged.sort()
            order = merged & ((1 << low) - 1)
            merged >>= low
            interval = np.cumsum(_groups(merged, interval[order]), dtype=np.int32)
            interleaved = np.empty_like(own)
            interleaved[slots] = own
            slots = np.argsort(interleaved[order], kind="stable")  # where each shard's suffixes stand, in their own order
            done += step
        whole = np.flatnonzero(left >= depth)
        self.string, self.left, self.interval = string[whole], left[whole], interval[slots]

    @staticmethod
    def _read_strings(
        letters: np.ndarray, previous: np.ndarray, offsets: np.ndarray, n_strings: list[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every suffix its string, its length, and the letters before it."""
        string, left = np.zeros(len(letters), np.int32), np.zeros(len(letters), np.int32)
        at = np.concatenate([offset + np.arange(n) for offset, n in zip(offsets, n_strings)])
        own, length, n = np.arange(len(at), dtype=np.int32), np.zeros(len(at), np.int32), 0
        while len(at):
            string[at], left[at], length[own] = own, n, n
            more = letters[at] != 0
            at, own, n = previous[at[more]], own[more], n + 1
        return string, left, length[string] - left

    @staticmethod
    def _keys(letters: np.ndarray, previous: np.ndarray, depth: int, bits: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each pass the letters before every suffix, as one number of up to ``bits`` bits."""
        there = np.zeros(256, bool)
        there[letters] = True
        n, last = max(2, int(there.sum())), (np.cumsum(there) - 1)[letters]
        step = 1
        while step < depth and n ** (step + 1) < 1 << bits:
            step += 1
        key, at = last, previous
        for k in range(1, step):
            if k == depth % step:
                yield k, key
            key = key + last[at] * n**k
            at = previous[at]
        for _ in range(depth // step):
            yield step, key


def _later(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Strings of each bucket that are not the first of their kind."""

    def bucket_spans(numbers: list[np.ndarray], shards: list[np.ndarray]) -> pa.RecordBatch:
        merged = MergedTransforms(shards, [len(x) for x in numbers], width)
        docs, starts, windows = np.concatenate(numbers).T
        several = np.bincount(merged.interval)[merged.interval] > 1
        interval, string = merged.interval[several], merged.string[several]
        doc, place = docs[string], starts[string] + windows[string] + width - 1 - merged.left[several]
        order = np.lexsort((place, doc, interval))
        interval, doc, place = interval[order], doc[order], place[order]
        owner = np.flatnonzero(_groups(interval))[np.cumsum(_groups(interval)) - 1] if len(interval) else order
        later = (doc != doc[owner]) | (place != place[owner])
        doc, place = doc[later], place[later]
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        # Neighbouring strings leave as one span.
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(doc))[: len(first)] - 1
        return _batch(SPANS, doc[first], place[first], place[last] - place[first] + 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
        for batch in batches:
            for bucket, pieces, n_bytes, transform in zip(*(c.to_pylist() for c in batch.columns)):
                numbers, shards = held.setdefault(bucket, ([], []))
                numbers.append(np.frombuffer(pieces, "<i8").reshape(-1, 3))
                shards.append(np.frombuffer(pa.decompress(transform, n_bytes, "zstd", asbytes=True), np.uint8))
        for bucket in list(held):
            yield bucket_spans(*held.pop(bucket))

    return find


def _keep(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, windows in zip(
                batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), *(batch.column(k).to_pylist() for k in (2, 3))
            ):
                text, kept, reached, removed, n_spans = text or b"", [], 0, 0, 0
                for start, count in sorted(zip(starts or (), windows or ())):
                    end = start + count + width - 1
                    if start > reached or not n_spans:
                        kept.append(text[reached:start])
                        n_spans += 1
                        reached = start
                    removed += max(0, end - reached)
                    reached = max(reached, end)
                kept.append(text[reached:])
                rows.append((doc_id, len(text), removed, n_spans, b"".join(kept)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    return keep


def remove_repeated_bytes(
    docs: DataFrame, width: int = 100, bucket_bytes: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove bytes covered by a string of ``width`` bytes that starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Strings are judged on the input, not on what is left, and never cross
    documents.  Returns a row for each row of ``docs``: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``
    (the other bytes; they may cut a character).  A null text is empty.  Rows
    with a null id lose nothing and take nothing away.  Rows that repeat an id
    count as one document.  Other columns are not read.
    """
    if width < 2 * ANCHOR:
        raise ValueError(f"width must be at least {2 * ANCHOR}")
    tables = StoredTables(docs.sparkSession, "repeated-bytes")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = n_bytes // (60 * bucket_bytes) + 1  # a piece stands for about 39 bytes
    anchors = rows.mapInArrow(_anchors(width, n_parts), ANCHORS)
    part = F.when(F.col("part") < 0, F.spark_partition_id() % n_parts).otherwise(F.col("part"))
    found = tables.stored(anchors.repartitionById(n_parts, part).mapInArrow(_compared, FOUND))

    shared = found.where("anchor is not null")
    n_bytes = shared.agg(F.sum(F.col("windows") + width)).first()[0] or 0
    n_buckets = n_bytes // bucket_bytes + 1
    pieces = shared.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("pieces"))
    shards = rows.join(pieces, "doc_id").select("doc_id", "text", "pieces").mapInArrow(_shards(width, n_buckets), SHARDS)
    later = tables.stored(shards.repartitionById(n_buckets, "bucket").mapInArrow(_later(width), SPANS))

    spans = found.where("anchor is null").drop("anchor").unionByName(later)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    marked = rows.join(spans, "doc_id", "left").select("doc_id", "text", "spans.start", "spans.windows")
    return marked.mapInArrow(_keep(width), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
