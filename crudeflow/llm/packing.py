"""Packing token sequences without padding and without crossing documents.

A document's token ids are cut into pieces whose lengths are powers of two:
as many pieces of the longest length as fit, then the binary digits of what is
left.  Every piece is a sequence of its own.  Batches are formed inside one
length bucket, so no sequence needs padding and none holds two documents.

The tokenizer must drop white space (its ids for a text are those of the words
in a row).  That lets each distinct word be encoded once per worker.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct words kept per worker, about 15 MB; when full, the cache starts afresh.
CACHED_WORDS = 100_000

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, bucket int"
)


class WordIds:
    """Token ids of single words as little-endian 32-bit bytes, cached."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._known: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        # A word of one to many letters is a single unit for the model.
        if word.isalpha() and word.isascii():
            ids = [token.id for token in self._tokenizer.model.tokenize(word.lower())]
        elif word.isalpha():
            plain = "".join(c.lower() for c in unicodedata.normalize("NFC", word))
            if not plain.isalpha():
                return self._encode_any(word)
            ids = [token.id for token in self._tokenizer.model.tokenize(self._bytes.pre_tokenize_str(plain)[0][0])]
        else:
            return self._encode_any(word)
        return np.array(ids, dtype="<u4").tobytes()

    def _encode_any(self, word: str) -> bytes:
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __call__(self, words: list[str]) -> list[bytes]:
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        known, out = self._known, []
        for word in words:
            ids = known.get(word)
            if ids is None:
                # Some letters turn into a letter and a mark, which goes with the sign after it.
                if word[-1:] in (".", ",") and word[:-1].isalpha() and word[:-1].lower().isalpha():
                    ids = b"".join(self([word[:-1], word[-1]]))
                else:
                    ids = self._encode(word)
                known[word] = ids
            out.append(ids)
        return out

    def forget(self) -> None:
        self._known.clear()


@lru_cache(maxsize=2)
def _word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def binary_lengths(n_tokens: int, longest: int) -> list[int]:
    """Piece lengths of a document: powers of two, longest first."""
    whole, rest = divmod(n_tokens, longest)
    return [longest] * whole + [1 << k for k in range(longest.bit_length() - 1, -1, -1) if rest >> k & 1]


def token_bytes(texts: pa.Array, word_ids: WordIds) -> Iterator[bytes]:
    """Token ids of each text, as little-endian 32-bit bytes."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    distinct = words.flatten().dictionary_encode()
    ids = pa.array(word_ids(distinct.dictionary.to_pylist()), pa.large_binary()).take(distinct.indices)
    ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1, ids.offset * 8) if len(ids) else np.zeros(1, np.int64)
    data = ids.buffers()[2] if len(ids) else None
    bounds = words.offsets.to_numpy()
    for first, last in zip(ends[bounds[:-1] - bounds[0]], ends[bounds[1:] - bounds[0]]):
        yield data[first:last].to_pybytes() if last > first else b""


def power_of_two_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    longest: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two.

    ``tokenizer_json`` is the tokenizer's definition (the text of its JSON
    file), ``longest`` a power of two, ``end_id`` the id closing a document.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (with the closing id), ``sequence_id``, ``offset`` (always
    0) and ``bucket`` (the power of two).  A null or empty text is the closing
    id alone.  Repeated rows are packed like any other row; a null id stays
    null.  Other columns of ``docs`` are not read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    closing = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(shared.value)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), token_bytes(batch.column(1), word_ids)):
                ids += closing
                start, total = 0, len(ids) // 4
                for length in binary_lengths(total, longest):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], total))
                    start += length
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, types)],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )
        # Workers outlive the task: leave their memory to the next one.
        word_ids.forget()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = rows.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.select(
        "*",
        # Each piece is one sequence: numbered by partition and position.
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.log2("length").cast("int").alias("bucket"),
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store pieces so that every length has its own folder to batch from."""
    pieces.write.partitionBy("bucket").parquet(path)
