"""Texts that are hard to read: long runs, rare letters and misleading names."""

import os
import random
import re
import time

import pyarrow as pa
import pytest

from crudeflow.llm import main_text, packing, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(c) for c in value if c.isdigit() and c.isascii()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_strict_spans_equal_plain_patterns_on_random_texts(spark):
    # Made-up fragments; none is anyone's data.
    draw = random.Random(4)
    parts = ["a", "b_", "@", ".", "x.yz", "12", "255", "256", "0", "-", " ", "+", "(", ")", "4111 1111 1111 1111", "é", "\n", "1.2.3.4", "m@n.o"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in personal_data.personal_data(df).select("doc_id", personal_data.as_text("base").alias("base")).collect():
        text = texts[row.doc_id]
        found = [(m.start(), list(PATTERNS).index(kind), kind, m.end()) for kind, pattern in PATTERNS.items()
                 for m in re.finditer(pattern, text) if is_valid(kind, m[0])]
        assert row.base == ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)), text


@pytest.mark.parametrize("text", ["12 " * 100_000, "12, " * 100_000, "x" * 1_000_000 + "@", "7" * 1_000_000, "a@b" + ".c" * 100_000])
def test_long_runs_finish_in_seconds(spark, text):
    start = time.monotonic()
    df = spark.createDataFrame([(1, text)], "doc_id int, text string")
    assert len(personal_data.personal_data(df).first().base) == text.startswith("a@b")
    assert time.monotonic() - start < 30


def test_token_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    draw = random.Random(6)
    letters = "abcXYZ.,!'0189 \n-éÉİıßŉǅΣςﬁñ你́­‍"
    texts = ["İ. İ, aİ.", "<|ENDOFTEXT|>", "a<|endoftext|>b", "", None, "ΑΣ. ΑΣ"]
    texts += ["".join(draw.choices(letters, k=draw.randrange(30))) for _ in range(3000)]
    got = packing.token_bytes(pa.array(texts), packing.WordIds(definition))
    for text, ids in zip(texts, got, strict=True):
        assert list(memoryview(ids).cast("I")) == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("part", [
    '<section id="social-history">{}</section>', '<p class="share-price">{}</p>', '<div class="related-work">{}</div>',
    '<div class="banner-years"><p>{}</p></div>', '<p class="search_party">{}</p>', '<section class="menu-recipes">{}</section>',
])
def test_names_that_only_sound_like_page_furniture(part):
    lead, text = "The article begins with a few words.", "This part belongs to the article and is kept whole."
    page = f'<body><nav>Home</nav><article><p>{lead}</p>{part.format(text)}<div class="share-buttons">Share this</div></article></body>'
    assert main_text.main_text(page) == f"{lead}\n{text}"
