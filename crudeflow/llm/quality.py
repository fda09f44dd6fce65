"""Text quality by a linear model over Naive Bayes features.

A text is the set of its n-grams: up to three bytes in a row, and up to eight
words in a row by whether each repeats one of the eight before it.  Every n-gram
that occurs is scaled by the log ratio of its rates in good and in poor texts.
On these features a linear model with hinge loss is fitted by dual coordinate
descent: one text at a time, its weight is moved to the optimum given all others.

The model is fitted on a bounded sample of labelled texts; scoring reads every
text whole, in parts of a few megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Three bytes in a row are hashed to this many numbers; shorter n-grams have their own.
HASHED = 1 << 18
PAIRS_FROM, BYTES_FROM, WORDS_FROM = HASHED, HASHED + (1 << 16), HASHED + (1 << 16) + (1 << 8)
WORDS_IN_ROW = 8
N_FEATURES = WORDS_FROM + (2 << WORDS_IN_ROW)

PART = 4 << 20
FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    found = []
    for factor in (FACTOR, pow(FACTOR, -1, 1 << 64)):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return found[0], found[1]


def _word_hashes(part: np.ndarray) -> np.ndarray:
    """A hash of each word between white space, from differences of one running sum."""
    in_word = np.concatenate([[False], part > 32, [False]])
    borders = np.flatnonzero(in_word[1:] != in_word[:-1])
    powers, inverses = _powers(1 << max(12, len(part).bit_length()))
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers[: len(part)], out=sums[1:])
    return (sums[borders[1::2]] - sums[borders[::2]]) * inverses[borders[::2]]


def features(text: bytes) -> np.ndarray:
    """The numbers of all n-grams that occur, in order."""
    present = np.zeros(N_FEATURES, bool)
    for start in range(0, len(text), PART):
        part = np.frombuffer(text[max(0, start - 2) : start + PART], np.uint8)
        present[BYTES_FROM + part.astype(np.int64)] = True
        pairs = part[:-1].astype(np.uint32) << 8 | part[1:]
        present[PAIRS_FROM + pairs.astype(np.int64)] = True
        triples = (pairs[:-1] << 8 | part[2:]) * np.uint32(0x9E3779B1)
        present[triples >> np.uint32(14)] = True

        words = _word_hashes(part)
        repeats = np.zeros(len(words), np.int64)
        for back in range(1, WORDS_IN_ROW + 1):
            repeats[back:] |= words[back:] == words[:-back]
        # A leading 1 keeps rows of different lengths apart.
        row = np.ones(len(words), np.int64)
        for length in range(1, WORDS_IN_ROW + 1):
            row = row[: len(words) - length + 1] * 2 + repeats[length - 1 :]
            present[WORDS_FROM + row] = True
    return np.flatnonzero(present)


@dataclass
class QualityModel:
    """``ratios`` are the log ratios of the n-grams, ``weights`` those of the linear model."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        """Above 0 for good texts.  Long and short texts count alike."""
        ratios = self.ratios[found]
        return float(ratios @ self.weights[found] / max(np.linalg.norm(ratios), 1e-9) + self.bias)


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """The log ratio of each n-gram's share in good and in poor texts."""
    counts = []
    for label in (True, False):
        chosen = [row for row, is_good in zip(rows, good) if is_good == label]
        count = np.bincount(np.concatenate([*chosen, np.zeros(0, np.int64)]), minlength=N_FEATURES) + 1.0
        counts.append(count / count.sum())
    return np.log(counts[0] / counts[1])


def fit(rows: list[np.ndarray], good: np.ndarray, penalty: float = 1.0, rounds: int = 20) -> QualityModel:
    """Fit on the n-grams of labelled texts.

    Both labels weigh the same in total.  With one label only, every text gets
    that label's score.
    """
    if good.all() or not good.any():
        side = 0.0 if not len(good) else 1.0 if good[0] else -1.0
        return QualityModel(np.zeros(N_FEATURES), np.zeros(N_FEATURES), side)
    ratios = log_count_ratios(rows, good)
    signs = np.where(good, 1.0, -1.0)
    most = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean())) * penalty
    scaled = [ratios[row] / max(np.linalg.norm(ratios[row]), 1e-9) for row in rows]
    weights, bias, duals = np.zeros(N_FEATURES), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for k in order.permutation(len(rows)):
            slope = signs[k] * (scaled[k] @ weights[rows[k]] + bias) - 1
            # Each text has length 1 and a constant feature of 1.
            new = min(max(duals[k] - slope / 2, 0.0), most[k])
            step = (new - duals[k]) * signs[k]
            if step:
                weights[rows[k]] += step * scaled[k]
                bias += step
                duals[k] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return QualityModel(ratios, weights, bias)


def sample_labelled(docs: DataFrame, labels: DataFrame, most_docs: int = 8_000, longest: int = 100_000) -> DataFrame:
    """``text`` and ``good`` of at most ``most_docs`` labelled texts up to ``longest`` characters.

    The documents with the smallest hashed ids are taken, so the sample is the
    same on every run.  Equal texts count once, as good if at least half of their
    labels are.  Null labels are ignored.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_docs)
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = texts.where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id")
    return found.groupBy("text").agg((F.avg("quality") >= 0.5).alias("good"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(text.as_py().encode()).astype(np.int32).tobytes() for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["found", "good"])


def learn_quality(labelled: DataFrame) -> QualityModel:
    """Fit on a bounded sample: see :func:`sample_labelled`."""
    rows = labelled.select("text", "good").mapInArrow(_extract, "found binary, good boolean").toArrow()
    # In one order, however the sample was spread over tasks.
    pairs = sorted(zip(rows["found"].to_pylist(), rows["good"].to_pylist()))
    return fit([np.frombuffer(found, np.int32).astype(np.int64) for found, _ in pairs], np.array([good for _, good in pairs], bool))


def quality_score(text: Column, model: QualityModel) -> Column:
    """From 0 to 1, above 0.5 for good texts; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        margins = np.array([model.margin(features(text.encode())) for text in texts], float)
        return pd.Series(1 / (1 + np.exp(-2 * margins)))

    return score(F.coalesce(text.cast("string"), F.lit("")))
