"""The quality model: its features, its optimum and its held-out accuracy."""

import random

import numpy as np
from pyspark.sql import functions as F

from crudeflow.llm import quality


def made_up_text(draw, good):
    """Plain sentences, or one of three kinds of junk, made up for the test."""
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randrange(2, 9))) for _ in range(draw.randrange(5, 80))]
    if good:
        return " ".join(words).capitalize() + "."
    kind = draw.randrange(3)
    if kind == 0:
        return " ".join(w.upper() + "!!" for w in words)
    return " | ".join(words) if kind == 1 else " ".join([words[0]] * 40)


def test_held_out_accuracy(spark):
    draw = random.Random(1)
    rows = [(k, made_up_text(draw, k % 4 > 0), int(k % 4 > 0)) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(6)
    labels = docs.select("doc_id", "quality").where("doc_id < 600")
    model = quality.learn_quality(quality.sample_labelled(docs.drop("quality"), labels))
    scores = docs.where("doc_id >= 600").select("quality", quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score > 0.5) == (r.quality == 1) for r in scores]) > 0.97
    assert all(0 <= r.score <= 1 for r in scores)


def test_features_are_the_ngrams_that_occur(monkeypatch):
    found = set(quality.features("ab ab é".encode()).tolist())
    text = "ab ab é".encode()
    assert {f - quality.BYTES_FROM for f in found if quality.BYTES_FROM <= f < quality.WORDS_FROM} == set(text)
    pairs = {f - quality.PAIRS_FROM for f in found if quality.PAIRS_FROM <= f < quality.BYTES_FROM}
    assert pairs == {a << 8 | b for a, b in zip(text, text[1:])}
    assert sum(f < quality.HASHED for f in found) == len({text[k : k + 3] for k in range(len(text) - 2)})
    # New, repeated, new: one, two and three words in a row.
    rows = {f - quality.WORDS_FROM for f in found if f >= quality.WORDS_FROM}
    assert rows == {0b10, 0b11, 0b101, 0b110, 0b1010}
    assert len(quality.features(b"")) == 0
    long = "words of several kinds again ".encode() * 50
    whole = quality.features(long)
    monkeypatch.setattr(quality, "PART", 290)  # a multiple of the repeated text
    in_parts = quality.features(long)
    assert set(whole[whole < quality.WORDS_FROM]) == set(in_parts[in_parts < quality.WORDS_FROM])


def test_fit_reaches_the_optimum_of_the_hinge_loss():
    draw = np.random.default_rng(2)
    rows = [np.unique(draw.integers(0, 40, 12)) for _ in range(60)]
    good = draw.random(60) < 0.5
    model = quality.fit(rows, good, rounds=2000)
    most = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))

    def loss(weights, bias):
        other = quality.QualityModel(model.ratios, weights, bias)
        margins = np.array([other.margin(row) for row in rows]) * np.where(good, 1, -1)
        return (weights @ weights + bias**2) / 2 + most @ np.maximum(0, 1 - margins)

    least = loss(model.weights, model.bias)
    for _ in range(200):
        step = np.zeros(quality.N_FEATURES)
        step[:40] = draw.normal(0, 0.05, 40)
        assert loss(model.weights + step, model.bias + draw.normal(0, 0.05)) > least - 1e-3


def test_odd_input(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 1), (3, "Some words.", 1), (None, "x", 0)], "doc_id long, text string, quality int")
    one_label = docs.where("quality = 1").select("doc_id", "quality")
    for labels, expected in ((one_label, {True}), (one_label.limit(0), {False})):
        model = quality.learn_quality(quality.sample_labelled(docs, labels))
        scores = [r[0] for r in docs.select(quality.quality_score(F.col("text"), model)).collect()]
        assert {s > 0.5 for s in scores} == expected
    # Equal texts with different labels count once, by the majority.
    equal = spark.createDataFrame([(k, "Same.", int(k > 0)) for k in range(3)], "doc_id long, text string, quality int")
    assert [tuple(r) for r in quality.sample_labelled(equal.drop("quality"), equal.select("doc_id", "quality")).collect()] == [("Same.", True)]
    assert docs.limit(0).select(quality.quality_score(F.col("text"), model)).count() == 0
