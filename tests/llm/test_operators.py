"""Each operator against a brute-force version on small made-up rows.

All texts, addresses and numbers here are invented for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from crudeflow.llm import (
    exact_dedup,
    main_text,
    mixing,
    near_dedup,
    packing,
    passages,
    personal_data,
    repeated_bytes,
    topk,
    toxicity,
)
from crudeflow.llm.words import mix


def made_up_texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Random prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    prose = lambda k: " ".join(rng.choices(words, k=k))
    shared, texts = prose(40), [prose(rng.randint(1, 120)) for _ in range(n)]
    texts += [texts[3], texts[3].upper(), texts[5] + " " + prose(2), prose(20) + "\n" + shared, shared + " " + prose(9)]
    line = prose(8)
    return texts + [None, "", "  \n ", "one", "One", f"{line}\n" * 30, prose(3000)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, f"s{k % 3}" if k % 7 else None, "x", 1) for k, text in enumerate(texts)]
    # "key", "bucket" and "node" are columns that the operators use inside.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, bucket string, node int").repartition(3)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_exact_duplicates(docs, texts):
    groups = {}
    for k, text in enumerate(texts):
        lowered = (text or "").encode().lower()
        groups.setdefault(lowered, []).append(k)
    found = by_id(exact_dedup.exact_duplicates(docs, bucket_bytes=2000))
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for k in ids:
            row = found[k]
            assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), k == max(ids))
            assert row.text_sha256 == hashlib.sha256(text).hexdigest()


def test_directory_splits_overfull_buckets():
    keys = np.sort(np.random.default_rng(0).integers(0, 1 << exact_dedup.KEY_BITS, 500))

    def loads(bits):
        slots = np.bincount(keys >> (exact_dedup.KEY_BITS - bits), minlength=1 << bits)
        return slots, slots * 10

    directory = exact_dedup.Directory(loads, capacity=200, depth=1)
    owners = [directory.owner(int(key)) for key in keys]
    assert max(np.bincount(owners)) <= 20
    assert owners == sorted(owners)


def test_directory_of_many_buckets():
    keys = np.ones(1 << 20, np.int64)
    directory = exact_dedup.Directory(lambda depth: (keys, keys), capacity=4, depth=20)
    assert np.array_equal(directory.starts, np.arange(1 << 18) << (exact_dedup.KEY_BITS - 18))


def test_near_duplicates(docs, texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = [shingles(text) for text in texts]
    parent = list(range(len(texts)))
    for _ in parent:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    found = by_id(near_dedup.near_duplicates(docs, width=3, percent=85))
    assert [found[k].component_id for k in range(len(texts))] == parent
    assert [found[k].n_shingles for k in range(len(texts))] == [len(x) for x in sets]


def test_lower_thresholds_get_more_tables():
    assert [near_dedup.side_for(percent) for percent in (80, 85)] == [8, 6]


def test_near_duplicates_in_a_bucket_of_many_groups(spark):
    # Made-up pages of one template: pairs of near copies, which have little else in common with other pairs.
    template = " ".join(f"t{k}" for k in range(100))
    texts = [f"{template} {' '.join(f'own{k // 2}x{j}' for j in range(20))} last{k}" for k in range(80)]
    keys = [near_dedup.small_keys(x, mix(np.arange(1, 5, dtype=np.uint64))).tolist() for x in near_dedup.shingle_sets(pa.array(texts), 1)]
    meeting = [k for k in range(0, 80, 2) if keys[k] == keys[k + 1]]
    assert max(keys.count(keys[k]) for k in meeting) > 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_dedup.near_duplicates(docs, width=1, percent=85, side=1, leaders=2))
    assert [k for k in range(0, 80, 2) if found[k + 1].component_id == k] == meeting
    assert all(row.component_id // 2 == k // 2 for k, row in found.items())


def test_repeated_passages(docs, texts):
    words = [(text or "").encode().split() for text in texts]
    first = {}
    for k, own in enumerate(words):
        for start in range(len(own) - 12):
            first.setdefault(tuple(own[start : start + 13]), k)
    found = by_id(passages.remove_repeated_passages(docs, bucket_words=500))
    for k, own in enumerate(words):
        gone = set()
        for start in range(len(own) - 12):
            if first[tuple(own[start : start + 13])] < k:
                gone.update(range(start, start + 13))
        assert found[k].text.encode() == b" ".join(word for place, word in enumerate(own) if place not in gone)


def test_passage_repeated_within_a_later_document(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    texts = {1: f"one {passage} two", 2: f"three {passage} four {passage} five"}
    # Each document has a partition of its own, so neither is settled beside the other.
    docs = spark.createDataFrame(spark.sparkContext.parallelize(list(texts.items()), 2), "doc_id long, text string")
    found = by_id(passages.remove_repeated_passages(docs))
    assert (found[1].n_removed, found[1].text) == (0, texts[1])
    assert (found[2].n_removed, found[2].text) == (120, "three four five")


def test_repeated_bytes(docs, texts):
    seen, found = set(), by_id(repeated_bytes.remove_repeated_bytes(docs, bucket_bytes=5000))
    for k, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone.update(range(start, start + 100))
            seen.add(data[start : start + 100])
        assert bytes(found[k].kept) == bytes(byte for place, byte in enumerate(data) if place not in gone)
        assert found[k].n_removed == len(gone)


def test_packing_keeps_every_id_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        pieces = packing.power_of_two_pieces(docs, file.read(), longest=64).collect()
    ids = {}
    for piece in sorted(pieces, key=lambda x: (x.doc_id, x.start)):
        assert piece.length & (piece.length - 1) == 0 and piece.length <= 64
        assert piece.start == len(ids.setdefault(piece.doc_id, []))
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert len({piece.sequence_id for piece in pieces}) == len(pieces)
    for k, text in enumerate(texts):
        assert ids[k] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_mixing_meets_targets(docs):
    rows = mixing.mix_sources(docs, lambda sources: [5, 2, 1, 5][: len(sources)], block_words=16).collect()
    assert sum(row["size"] for row in rows) * 1.5 == pytest.approx(sum({row.source: row.target for row in rows}.values()))
    for source in {row.source for row in rows}:
        own = [row for row in rows if row.source == source]
        assert sum(row.taken for row in own) == pytest.approx(own[0].target, abs=1)
    assert all(row.taken <= 2 * row["size"] for row in rows)


def test_water_fill_shares_the_excess():
    assert mixing.water_fill([10, 100, 0], [5, 1, 1], 60, 2) == [20.0, 40.0, 0.0]


def test_top_matches_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in rng.integers(-2, 3, 4)]) for k in range(90)]
    bad = [(90, None), (91, [None, 1.0, 1.0, 1.0]), (92, [float("nan")] * 4), (None, [1.0] * 4)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    matches = topk.top_matches(vectors, vectors.where("vec_id % 10 = 0"), k=4, query_block=5, candidate_block=16)
    found = {(row.query_id, row["rank"]): (row.vec_id, row.score) for row in matches.collect()}
    for query_id, query in rows[::10]:
        scores = sorted((-float(np.dot(query, x)), k) for k, x in rows if k != query_id)[:4]
        assert [found[query_id, r + 1] for r in range(4)] == [(k, -score) for score, k in scores]


def test_lexicon_sees_through_disguises():
    lexicon = toxicity.Lexicon({toxicity.fold(term).strip(): 3.0 for term in toxicity.SEED_TERMS})
    plain, disguised = lexicon.score("you idiot and loser"), lexicon.score("you 1di0t and l0sеr")
    assert plain == disguised > 0.5
    assert lexicon.score("take it to the trash can") == lexicon.score("") == lexicon.score(None) < 0.5


def test_personal_data_spans(spark):
    text = "é write a.b@mail.example.com or +1 (555) 010-9999, from 10.0.0.256 or 10.0.0.25. Card 4111 1111 1111 1111 not 4111 1111 1111 1112"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {row.doc_id: row.spans for row in personal_data.personal_data(docs).collect()}
    assert [text[span.start : span.end] for span in found[1]] == [
        "a.b@mail.example.com", "+1 (555) 010-9999", "10.0.0.25", "4111 1111 1111 1111",
    ]
    assert found[2] == found[3] == []


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=1>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><div><h1>Head &amp; line</h1><p>First  part with <a href=2>one link</a>
    and more words to read.<p>Second part, which is long enough, too.</div><div id="comments"><p>Nice post!</p></div>
    <script>var a = "<p>";</script><footer>Imprint</footer></body></html>"""
    assert main_text.main_text(page) == (
        "Head & line\nFirst part with one link and more words to read.\nSecond part, which is long enough, too."
    )
    assert main_text.main_text(None) == main_text.main_text("") == ""


@pytest.mark.parametrize("wrapper", ['div class="page has-sidebar"', 'section id="search-history"', 'form action="/"'])
@pytest.mark.parametrize("heading", ["<h1>Head line</h1>", "<h2>Head line</h2>"])
def test_main_text_inside_a_form_or_named_wrapper(wrapper, heading):
    page = f"""<body><nav><a href=1>Home</a></nav><{wrapper}>{heading}<p>First part with enough words to read.</p>
    <p>Second part, which is long enough, too.</p><div class="share">Share this</div></{wrapper.split()[0]}>
    <div id="comments"><article class="comment"><p>{"A long comment. " * 20}</p></article></div></body>"""
    page = page if "h1" in heading else page.replace("A long comment. " * 20, "Nice!")
    assert main_text.main_text(page) == "Head line\nFirst part with enough words to read.\nSecond part, which is long enough, too."


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert mixing.mix_sources(none, lambda sources: []).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert topk.top_matches(vectors, vectors).count() == 0
