"""Personal data in texts, found by weak supervision.

Strict patterns give the spans that are certain.  Looser patterns give further
candidates, on which three labelers vote: the form (a regular expression for
well-formed values), a gazetteer of words that announce such values, and the
context's marks around the value.  Expectation-maximisation over the counts of
vote patterns estimates how reliable each labeler is, and the posterior of each
vote pattern is the classifier that accepts or refuses a span.

Everything is SQL expressions: texts are split at the matches, and running
lengths of the parts give the positions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crudeflow.session import new_workspace

# Repetitions that never give back what they took, and that start only where a run
# of their characters does, so that long runs neither fill the stack nor are read again.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

NO_SPANS = "cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)"

KINDS = ("email", "ip", "card", "phone")

# Candidates beyond the strict patterns: written-out addresses and local numbers.
LOOSE_EMAIL = r"[A-Za-z0-9._%+-]+ ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(] ?dot ?[\])] ?)[A-Za-z0-9-]+)+"
LOOSE_PHONE = r"(?<![0-9+.(-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9-])"

# Words that announce a value, for the gazetteer labeler.
ANNOUNCED = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|address|kontakt|correo|courriel)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|fax|cell|telefon|móvil|téléphone)\b",
}
FORMED = {
    "email": r"^[A-Za-z][A-Za-z0-9._%+-]* ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]+(?:.*[^A-Za-z])?(?:com|org|net|edu|gov|io|de|fr|es)$",
    "phone": r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}([-. ]))[0-9]{3}[-. ][0-9]{4}$",
}
MARKED = r"[:;,<(\[]\s*$"

# Code points before a candidate that the context labelers read.
CONTEXT = 40


def luhn(digits: Column) -> Column:
    """Whether a number's check digit is right."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda total, k: total
        + F.when(k % 2 == 1, F.substring(F.reverse(digits), k, F.lit(1)).cast("int")).otherwise(
            F.get(
                F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]),
                F.substring(F.reverse(digits), k, F.lit(1)).cast("int"),
            )
        ),
    )
    return total % 10 == 0


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _spans(text: Column, pattern: str, kind: str, valid: Callable[[Column], Column] = lambda found: F.lit(True)) -> Column:
    """All leftmost matches of a pattern that are ``valid``, with their code point positions."""
    # Each match with the text between it and the match before.
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    nothing = F.struct(F.lit(0).alias("at"), F.expr(NO_SPANS).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.coalesce(F.length(pair["found"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["found"].alias("value"))
        # Refused matches can be many, and adding a span copies those before it.
        kept = pair["found"].isNotNull() & valid(pair["found"])
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pairs, nothing, step)["spans"]


def strict_spans(text: Column) -> Column:
    """Spans that are certain: well-formed and with valid digits.

    A match that fails its check is dropped; no shorter one is tried.
    """
    none = F.expr(NO_SPANS)
    has_digits = text.rlike("[0-9]")
    low = lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255)
    octets = lambda found: F.forall(F.split(found, r"\."), low)
    card = lambda found: F.when(F.length(_digits(found)).between(12, 19), luhn(_digits(found))).otherwise(F.lit(False))
    phone = lambda found: F.length(_digits(found)).between(9, 15)
    return F.concat(
        F.when(F.contains(text, F.lit("@")), _spans(text, EMAIL, "email")).otherwise(none),
        F.when(text.rlike(r"[0-9]\.[0-9]"), _spans(text, ADDRESS, "ip", octets)).otherwise(none),
        F.when(has_digits, _spans(text, CARD, "card", card)).otherwise(none),
        F.when(F.contains(text, F.lit("+")), _spans(text, PHONE, "phone", phone)).otherwise(none),
    )


def estimate(counts: dict[tuple[int, ...], int], steps: int = 50) -> dict[tuple[int, ...], float]:
    """The chance that a span is personal data, for each pattern of votes.

    Labelers are taken as independent given the truth.  ``counts`` has at most
    two to the number of labelers entries.  The start favours the majority.
    """
    if not counts:
        return {}
    n = len(next(iter(counts)))
    chance = {votes: (sum(votes) + 0.5) / (n + 1) for votes in counts}
    for _ in range(steps):
        real = sum(chance[v] * c for v, c in counts.items()) + 1
        unreal = sum((1 - chance[v]) * c for v, c in counts.items()) + 1
        hit = [(sum(chance[v] * c for v, c in counts.items() if v[k]) + 0.8) / (real + 0.2) for k in range(n)]
        false = [(sum((1 - chance[v]) * c for v, c in counts.items() if v[k]) + 0.2) / (unreal + 0.2) for k in range(n)]
        hit, false = ([min(0.99, max(0.01, x)) for x in rates] for rates in (hit, false))
        for votes in counts:
            a, b = real / (real + unreal), unreal / (real + unreal)
            for k, vote in enumerate(votes):
                a *= hit[k] if vote else 1 - hit[k]
                b *= false[k] if vote else 1 - false[k]
            chance[votes] = a / (a + b)
    return chance


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every text.

    Returns a row for each row of ``docs``: ``doc_id``, ``base`` (certain spans)
    and ``spans`` (with those the classifier adds), both arrays of ``start``,
    ``rank`` (of the kind), ``kind`` and ``end`` in code points, in order.  A
    null or empty text has none.  Added spans never overlap certain ones.
    Repeated rows are treated like any other row, and other columns are not
    read.
    """
    spark, home = docs.sparkSession, new_workspace(docs.sparkSession, "personal-data")
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.expr(NO_SPANS)

    def votes(span: Column) -> Column:
        before = F.substring(text, F.greatest(F.lit(1), span["start"] - CONTEXT + 1), F.least(F.lit(CONTEXT), span["start"]))
        pick = lambda tests: F.when(span["kind"] == "email", span["value"].rlike(tests["email"])).otherwise(span["value"].rlike(tests["phone"]))
        announced = F.when(span["kind"] == "email", before.rlike(ANNOUNCED["email"])).otherwise(before.rlike(ANNOUNCED["phone"]))
        return F.struct(
            span["kind"].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            pick(FORMED).cast("int").alias("formed"),
            announced.cast("int").alias("announced"),
            before.rlike(MARKED).cast("int").alias("marked"),
        )

    loose = F.concat(
        F.when(text.rlike(r"[\[(] ?at ?[\])]"), _spans(text, LOOSE_EMAIL, "email")).otherwise(none),
        F.when(text.rlike(LOOSE_PHONE), _spans(text, LOOSE_PHONE, "phone")).otherwise(none),
    )
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    slim = lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    rows.select(
        "doc_id", F.transform(strict_spans(text), slim).alias("base"), F.transform(loose, votes).alias("candidates")
    ).write.parquet(f"{home}/spans")
    found = spark.read.parquet(f"{home}/spans")

    apart = lambda span: ~F.exists("base", lambda sure: (sure["start"] < span["end"]) & (span["start"] < sure["end"]))
    found = found.withColumn("candidates", F.filter("candidates", apart))
    labelers = ["formed", "announced", "marked"]
    patterns = found.select(F.explode("candidates").alias("c")).groupBy(*[f"c.{x}" for x in labelers]).count().collect()
    chance = estimate({tuple(row[:3]): row[3] for row in patterns})
    accepted = [v for v in product((0, 1), repeat=3) if chance.get(v, 0.0) >= 0.5 and sum(v) >= 2]

    def accept(span: Column) -> Column:
        code = span["formed"] * 4 + span["announced"] * 2 + span["marked"]
        return code.isin([a * 4 + b * 2 + c for a, b, c in accepted]) if accepted else F.lit(False)

    def ordered(spans: Column) -> Column:
        rank = lambda x: F.array_position(F.array(*[F.lit(kind) for kind in KINDS]), x["kind"])
        return F.array_sort(
            F.transform(spans, lambda x: F.struct(x["start"].alias("start"), rank(x).alias("rank"), x["kind"].alias("kind"), x["end"].alias("end")))
        )

    added = F.transform(F.filter("candidates", accept), slim)
    return found.select("doc_id", ordered(F.col("base")).alias("base"), ordered(F.concat("base", added)).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
