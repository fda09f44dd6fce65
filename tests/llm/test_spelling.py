"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

import pyarrow as pa

from crudeflow.llm import spelling


def edits(word, letters):
    """All texts one edit away."""
    found = set()
    for k in range(len(word) + 1):
        found.update(word[:k] + c + word[k:] for c in letters)
        if k < len(word):
            found.add(word[:k] + word[k + 1 :])
            found.update(word[:k] + c + word[k + 1 :] for c in letters)
    return found - {word}


def brute_force(texts, least_length=5, least_count=3, ratio=2):
    lowered = ["".join(c.lower() if "A" <= c <= "Z" else c for c in text or "") for text in texts]
    counts = Counter(word for text in lowered for word in re.findall("[a-zÀ-ÿ]+", text))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    letters = {c for w in counts for c in w}
    near = {w: [o for o in edits(w, letters) if o in counts] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_equals_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_PAIRS", 3)  # divides chunks until they cannot be divided
    draw = random.Random(8)
    stems = ["".join(draw.choice("abé") for _ in range(draw.randrange(4, 9))) for _ in range(60)] + ["×÷Àÿx", "Abcdeé"]
    words = stems + [draw.choice(sorted(edits(s, "abé"))) for s in stems for _ in range(6)]
    texts = [" ".join(draw.choices(words, k=70)) for _ in range(60)] + [None, "", "12 - 3", "ABABAB_ababab,Āababab中"]
    df = spark.createDataFrame([(t, 7) for t in texts], "text string, n int").repartition(4)
    got = [tuple(r) for r in spelling.spelling_variants(df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(texts)


def test_forms_lead_to_the_last_one(spark):
    text = " ".join(["planet"] * 48 + ["planets"] * 12 + ["planetsa"] * 6 + ["planetsab"] * 3 + ["planetes"] * 2)
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert {w: r.form for w, r in got.items()} == {"planet": None, "planets": "planet", "planetsa": "planets", "planetsab": "planetsa"}
    assert {r.root for r in got.values()} == {"planet"}
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_long_text_is_counted_in_parts(spark, monkeypatch):
    text = "Ünion ünionü a" * 500 + "letters" * 100
    df = spark.createDataFrame([(text,)], "text string")
    whole = {tuple(r) for r in spelling.word_counts(df).collect()}
    monkeypatch.setattr(spelling, "PART", 7)
    monkeypatch.setattr(spelling, "MOST_WORDS", 1)
    parts = spelling._count_words(iter([pa.RecordBatch.from_arrays([pa.array([text])], ["text"])]))
    total = Counter()
    for batch in parts:
        for row in batch.to_pylist():
            total[row["word"]] += row["n"]
    assert set(total.items()) == whole
