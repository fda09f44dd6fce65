"""Hashing the words of a whole Arrow batch at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    return values ^ (values >> np.uint64(32))


def in_parts(texts: pa.Array, n_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``n_bytes`` of text, or one long text, each."""
    reached = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = reached[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(reached, before + n_bytes, side="right")))
        yield start, end
        start = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and where each text's words begin.

    Text ``k`` has the words from ``bounds[k]`` to ``bounds[k + 1]``.  Null and
    empty texts have none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, bounds = lists.flatten(), np.asarray(lists.offsets).astype(np.int64)
    bounds = bounds - bounds[0]
    there = np.asarray(pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False), dtype=bool)
    if not there.all():
        words = words.filter(pa.array(there))
        bounds = np.concatenate([[0], np.cumsum(there)])[bounds]
    return words, bounds


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def hash_windows(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``width`` words, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, np.uint64(2 * seed + 1), np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return mix(total)
