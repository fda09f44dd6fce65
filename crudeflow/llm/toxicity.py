"""Toxicity scores from a weighted lexicon.

A text is folded first: look-alike letters, accents and digits that stand for
letters all become plain letters.  One Aho-Corasick pass then finds the
lexicon's terms at word starts.  A term inside an exception phrase does not
count.  The matched weight is normalised by the text's length and turned into
a probability.

The lexicon starts from a few common insults.  Labelled documents give every
term its weight and add the word beginnings that mark toxic texts, which
covers inflected forms and other languages.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED_TERMS = (
    "bastard", "clown", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "jerk", "loser",
    "moron", "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
)
SEED_WEIGHT = 3.0

EXCEPTIONS = (
    "clown fish", "clownfish", "foolproof", "garbage can", "garbage collection", "garbage collector",
    "trash bag", "trash bin", "trash can",
)

# Letters of other scripts and digits that pass for plain letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "ѕ": "s", "ј": "j",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}

# Word beginnings of these lengths can become terms.
PREFIXES = range(4, 9)


class _Fold(dict):
    """Code point to folded text, worked out when first met.

    ``l`` and ``i`` fold together, since ``1`` and ``|`` stand for either.
    """

    def __missing__(self, code: int) -> str:
        char = LOOKALIKES.get(chr(code).lower(), chr(code))
        base = unicodedata.normalize("NFKD", char)[:1].lower()
        base = LOOKALIKES.get(base, base)
        if unicodedata.category(chr(code)) in ("Mn", "Cf"):
            base = ""
        elif not base.isalpha():
            base = " "
        self[code] = folded = "i" if base == "l" else base
        return folded


_FOLD = _Fold()


def fold(text: str | None) -> str:
    """Plain lower-case words, each after a space."""
    return f" {(text or '').translate(_FOLD)} "


@dataclass
class Lexicon:
    """Folded word beginnings with weights, and how weight becomes a score."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    # Logistic coefficients: constant, log of the matched weight, weight per 100 words.
    coefficients: tuple[float, float, float] = (-3.0, 2.0, 0.5)
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_automaton": None}

    def automaton(self) -> object:
        if self._automaton is None:
            import ahocorasick

            found = ahocorasick.Automaton()
            for term, weight in self.terms.items():
                found.add_word(f" {term}", (len(term) + 1, weight))
            for phrase in self.exceptions:
                folded = fold(phrase).rstrip()
                found.add_word(folded, (len(folded), 0.0))
            found.make_automaton()
            self._automaton = found
        return self._automaton

    def features(self, text: str | None) -> tuple[float, float]:
        """Log of the matched weight, and weight per 100 words."""
        folded = fold(text)
        hits: dict[int, tuple[int, float]] = {}  # the longest match at each word start
        excused: list[tuple[int, int]] = []
        for last, (length, weight) in self.automaton().iter(folded):
            start = last - length + 1
            if weight:
                hits[start] = (last, max(weight, hits.get(start, (0, 0.0))[1]))
            else:
                excused.append((start, last))
        total = sum(w for start, (_, w) in hits.items() if not any(a <= start <= b for a, b in excused))
        return (math.log1p(total), 100 * total / max(20, len(folded.split()))) if total else (0.0, 0.0)

    def score(self, text: str | None) -> float:
        constant, by_weight, by_share = self.coefficients
        weight, share = self.features(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, constant + by_weight * weight + by_share * share))))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts hold each word beginning."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(fold(text).split())
            seen[toxic].update({word[:n] for word in words for n in PREFIXES if len(word) >= n})
    terms = list(seen[0] | seen[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), *(pa.array([seen[k][x] for x in terms], pa.int64()) for k in (1, 0))],
        ["term", "toxic", "clean"],
    )


def _fit(features: np.ndarray, toxic: np.ndarray, steps: int = 30, ridge: float = 0.05) -> tuple[float, float, float]:
    """Logistic regression by Newton's method."""
    x, b = np.column_stack([np.ones(len(features)), features]), np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (toxic - p) - ridge * b
        b = b + np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(3), slope)
    return tuple(float(value) for value in b)


def learn_lexicon(labelled: DataFrame, most_terms: int = 2000, least_weight: float = 2.5) -> Lexicon:
    """Weigh the lexicon on labelled texts.

    ``labelled`` holds ``text`` and ``toxic`` (0 or 1) and should be a bounded
    sample: see :func:`sample_labelled`.  Word beginnings join the lexicon when
    they are far likelier in toxic texts (``least_weight``, a log ratio), and a
    longer one is left out when it marks no more than a shorter one does.
    Without both labels the seed terms and default coefficients stand.
    """
    counts = {int(toxic): n for toxic, n in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    lexicon = Lexicon({fold(term).strip(): SEED_WEIGHT for term in SEED_TERMS})
    if not n_toxic or not n_clean:
        return lexicon

    rates = (F.col("toxic") + 0.5) / (n_toxic + 1), (F.col("clean") + 0.5) / (n_clean + 1)
    frequencies = (
        labelled.select("text", F.col("toxic").cast("int"))
        .mapInArrow(_document_frequencies, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("weight", F.log(rates[0] / rates[1]))
    )
    found = (
        frequencies.where((F.col("toxic") >= max(5, n_toxic // 100)) & (F.col("weight") >= least_weight))
        .orderBy(F.desc("toxic"), F.length("term"), "term")
        .limit(most_terms)
        .collect()
    )
    for term, toxic, _, weight in found:
        if not any(term[:n] in lexicon.terms for n in range(3, len(term))):
            lexicon.terms[term] = weight

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [lexicon.features(text) for text in batch.column(0).to_pylist()]
            columns = [pa.array([v[k] for v in values], pa.float64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["weight", "share", "toxic"])

    rows = labelled.select("text", F.col("toxic").cast("int"))
    fitted = np.array(
        [tuple(row) for row in rows.mapInArrow(measure, "weight double, share double, toxic int").collect()]
    )
    lexicon.coefficients = _fit(fitted[:, :2], fitted[:, 2])
    return lexicon


def sample_labelled(docs: DataFrame, labels: DataFrame, most_docs: int = 12_000) -> DataFrame:
    """``text`` and ``toxic`` of at most ``most_docs`` labelled documents.

    The documents with the smallest hashed ids are taken, so the sample is the
    same on every run.  Copies count once.  Labels that are null are ignored.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_docs)
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]).select("text", "toxic")


@lru_cache(maxsize=4)
def _shared(blob: bytes) -> Lexicon:
    import pickle

    return pickle.loads(blob)


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Probability that each text is toxic; a null or empty text scores like a
    text without matches."""
    import pickle

    blob = pickle.dumps(lexicon)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        shared = _shared(blob)
        return texts.map(shared.score).astype("float64")

    return score(F.coalesce(text.cast("string"), F.lit("")))
