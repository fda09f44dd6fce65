"""Groups spelling variants: words one edit apart, led by the most common one.

Words are near when one inserted, deleted or replaced character makes them equal.
Pairs are found by asymmetric chunks.  One word is cut into two chunks that do not
overlap, and one edit leaves at least one of them whole.  The other word, as long
or one longer, gives its grams of a chunk's length.  An edit before a chunk moves
it by one place at most, so only the grams there can match and only they are sent.

Where too many words share a chunk, what is left of them is cut in two again.
Near words differ in one place, so they share a chunk each time, and in the end
only words that are equal but for one place are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crudeflow.llm.stored import StoredTables

# Letters from À to ÿ take two bytes, of which the first is always C3.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
NOT_IN_WORD = re.compile(rb"[^a-z\xc3\x80-\xbf]")
# Bytes of text taken at once, and different words counted before they are sent.
PART, MOST_WORDS = 8 << 20, 500_000

# Comparisons of a chunk's words above which the chunk is divided.
MOST_PAIRS = 2_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def sent() -> pa.RecordBatch:
        words = pa.array([word.decode() for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            lowered, start = text.as_py().encode().lower(), 0  # bytes: only A-Z change
            while start < len(lowered):
                border = NOT_IN_WORD.search(lowered, start + PART)
                end = border.start() if border else len(lowered)
                counts.update(WORD.findall(lowered, start, end))
                start = end
                if len(counts) > MOST_WORDS:
                    yield sent()
                    counts.clear()
    yield sent()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for every run of the letters A-Z, a-z and À-ÿ.

    Only A-Z are lower-cased.  Null texts have no words.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text IS NOT NULL")
    return texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _divided(rows: DataFrame) -> DataFrame:
    """Each row twice: with the first and with the second half of ``rest`` in its key.

    ``size`` is the length of the rest of the word that is cut into chunks; the
    rest of the other word may be one longer.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    length = F.length("rest")

    def fixed(mark: str, chunk: Column, rest: Column, size: Column) -> Column:
        return F.struct(F.concat("key", F.lit(mark), chunk).alias("key"), rest.alias("rest"), size.cast("int").alias("size"))

    first = fixed("<", F.substring("rest", F.lit(1), half), F.substring("rest", half + 1, length), F.col("size") - half)
    second_size = F.col("size") - half
    second = fixed(">", F.right("rest", second_size), F.substring("rest", F.lit(1), length - second_size), half)
    return rows.select("word", "chunked", F.explode(F.array(first, second)).alias("part")).select("word", "chunked", "part.*")


def near_words(words: DataFrame, tables: StoredTables) -> DataFrame:
    """``word`` and ``other``, both ways, of all words one edit apart."""
    size = F.length("word")
    roles = [(True, 0), (False, 0), (False, 1)]
    whole = F.array(*[F.struct(F.lit(chunked).alias("chunked"), (size - longer).alias("size")) for chunked, longer in roles])
    rows = words.select("word", F.explode(whole).alias("role")).select(
        "word", "role.chunked", F.concat(F.col("role.size").cast("string"), F.lit(":")).alias("key"), F.col("word").alias("rest"), "role.size"
    )
    found = []
    while True:
        rows = tables.stored(_divided(rows))
        pairs = F.count_if("chunked") * F.count_if(~F.col("chunked"))
        keys = rows.groupBy("key").agg(pairs.alias("pairs")).where("pairs > 0")
        crowded = (F.col("pairs") > MOST_PAIRS) & (F.col("size") > 1)
        rows = tables.stored(rows.join(keys, "key").withColumn("crowded", crowded).drop("pairs"))
        ready = rows.where("NOT crowded")
        others = ready.where("NOT chunked").select("key", F.col("word").alias("other"), F.col("rest").alias("other_rest"))
        # Equally long words meet twice: either one is cut once.
        once = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
        near = F.levenshtein("rest", "other_rest", 1) == 1
        found.append(tables.stored(ready.where("chunked").join(others, "key").where(once & near).select("word", "other")))
        rows = rows.where("crowded").drop("crowded")
        if rows.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    pairs = pairs.distinct()
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other")))


def _roots(forms: DataFrame, tables: StoredTables) -> DataFrame:
    """``word`` and ``root``, the last form reached.  Each round doubles the steps taken."""
    roots = tables.stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = tables.stored(
            roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        )
    return roots.select("word", "root")


def spelling_variants(
    docs: DataFrame, least_length: int = 5, least_count: int = 3, least_ratio: int = 2, text_col: str = "text"
) -> DataFrame:
    """Every word with the more common spelling it may stand for.

    Words have at least ``least_length`` characters and ``least_count`` occurrences
    (``n``).  ``form`` is the near word with the most occurrences, the first in
    code-point order among equals, if it has at least ``least_ratio`` times as many
    as the word; else null.  ``root`` is where the forms of forms lead, or the word
    itself.  ``n_near`` counts near words, and ``form_n`` the occurrences of the form.

    Null and empty texts have no words; other columns are not read.
    """
    tables = StoredTables(docs.sparkSession, "spelling")
    counted = word_counts(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = tables.stored(counted)
    near = near_words(words, tables).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    led = (-F.col("best.less")) >= F.col("n") * least_ratio
    judged = tables.stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(led, F.col("best.other")).alias("form"), F.when(led, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(judged.where("form IS NOT NULL"), tables)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
