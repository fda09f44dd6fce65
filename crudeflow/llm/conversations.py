"""Repair of chat turns so that every conversation has a sound structure.

A sound conversation is empty, or alternates user and assistant turns from a
user to an assistant, with at most one system turn before them.  Turns may be
kept, given another role or deleted, and empty turns inserted.  Dynamic
programming over the turns finds the cheapest edits.

The costs of all that follows are one small vector for each place between two
turns.  Only the vectors at checkpoints are stored, about as many as the square
root of the length; the others are computed again, one stretch at a time, while
the edits are read off from the front.

Turns are put in order by a range sort and their faults counted in groups.  The
search sees one letter for each turn.  So a conversation with a large share of
all turns is spread over many tasks, until its repaired turns are written out in
a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, count, groupby, islice
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crudeflow.llm.stored import StoredTables

# Costs of the edits; a cut-off turn that stays costs CUT_OFF more.
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# What a conversation may hold so far: nothing, a system turn, or turns that end
# with the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# Where a turn of each initial leads, and where an inserted or relabelled one does.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, " ": {}}
FILLED = (USER, USER, ASSISTANT, USER)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
AT_END = (0, 2 * INSERT, INSERT, 0)

INITIALS = "sua "
SOUND, TRUNCATED, UNUSABLE = range(3)
SOUND_PAIRS = {"su", "ua", "au"}

# ASCII white space.
SPACE = "\t\n\x0b\x0c\r "
# Turns of a conversation whose letters are put together at once.
STRETCH_BITS = 12


def _letter(code: str) -> tuple[str, int]:
    """The initial and the fault that a turn's letter stands for."""
    return INITIALS[(ord(code) - 65) // 3], (ord(code) - 65) % 3


def _options(code: str, after: tuple[int, ...], state: int) -> list[tuple[int, str, int]]:
    """Cost, letter and next state of every edit that uses up the turn."""
    initial, fault = _letter(code)
    found = [(DELETE + after[state], "D", state)]
    if fault != UNUSABLE:
        extra = CUT_OFF if fault == TRUNCATED else 0
        if state in FOLLOWS[initial]:
            found.append((extra + after[FOLLOWS[initial][state]], "K", FOLLOWS[initial][state]))
        found.append((RELABEL + extra + after[FILLED[state]], "R", FILLED[state]))
    return found


def _before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost vector before a turn, from the one after it."""
    costs = [min(_options(code, after, state))[0] for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[FILLED[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost and its edits: K(eep), R(elabel), D(elete), I(nsert).

    Among equally cheap edits the first in ASCII order is returned.
    """
    width = isqrt(len(codes)) + 1
    vector, checkpoints = AT_END, {}
    for place in range(len(codes), -1, -1):
        if place < len(codes):
            vector = _before(codes[place], vector)
        if place % width == 0:
            checkpoints[place] = vector
    state, edits = START, []
    for start in range(0, len(codes), width):
        end = min(start + width, len(codes))
        vectors = [checkpoints.get(end, AT_END)]
        for code in reversed(codes[start:end]):
            vectors.append(_before(code, vectors[-1]))
        vectors.reverse()
        for place in range(start, end):
            now, after = vectors[place - start], vectors[place - start + 1]
            while True:
                options = [*_options(codes[place], after, state), (INSERT + now[FILLED[state]], "I", FILLED[state])]
                edit, state = min((letter, to) for cost, letter, to in options if cost == now[state])
                edits.append(edit)
                if edit != "I":
                    break
    edits.append("I" * (AT_END[state] // INSERT))
    return checkpoints[0][START], "".join(edits)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for codes in batch.column(1).to_pylist():
            initials = [_letter(code)[0] for code in codes]
            illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:]))
            rows.append((illegal, *cheapest_edits(codes)))
        illegal, cost, audit = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
            ["conv_id", "illegal", "cost", "audit"],
        )


def ordered_turns(conversations: DataFrame, tables: StoredTables) -> DataFrame:
    """The turns with their ``place`` in one order over all conversations, stored.

    Turns go by ``turn``, nulls first, then role and text.  A null role or text
    counts as one space.
    """
    filled = conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    order = ["conv_id", "turn", "role", "text"]
    placed = filled.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return tables.stored(placed)


def _code(fault: Column) -> Column:
    """One letter for a turn's initial and its fault."""
    known = F.position(F.substring("role", 1, 1), F.lit(INITIALS[:3]))
    kind = F.when((F.col("role") != "") & (known > 0), known - 1).otherwise(3)
    number = F.when(fault.isin("blank", "duplicate"), UNUSABLE).when(fault == "truncated", TRUNCATED).otherwise(SOUND)
    return F.char(65 + 3 * kind + number)


def _in_order(rows: Column) -> Column:
    """The ``codes`` of a group's rows as one text, in the order of their first field."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(rows)), lambda x: x["codes"]), "")


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in :func:`ordered_turns`.

    The first fault of a turn counts: ``blank`` (white space only), ``duplicate``
    (an earlier turn has its role and text), ``truncated`` (no end mark).  Blank
    and duplicate turns are always deleted.  ``gaps`` counts the numbers missing
    between the first and last turn, ``illegal`` the neighbours that no sound
    conversation has, and ``audit`` lists the edits of least ``cost`` in order.
    """
    visible = F.rtrim(F.col("text"), F.lit(SPACE))
    first = turns.groupBy("conv_id", "role", F.md5("text").alias("mark")).agg(F.min("place").alias("place"))
    judged = turns.select("conv_id", "turn", "role", "place", (visible == "").alias("blank"), F.right(visible, F.lit(1)).alias("last"))
    judged = judged.join(first.select("place", F.lit(True).alias("first")), "place", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    judged = judged.withColumn("fault", fault)

    # Letters are put in order within stretches first: a few thousand turns each.
    stretch = F.shiftright("place", STRETCH_BITS)
    parts = judged.groupBy("conv_id", stretch.alias("stretch")).agg(
        _in_order(F.struct("place", _code(F.col("fault")).alias("codes"))).alias("codes"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    counts = parts.groupBy("conv_id").agg(
        _in_order(F.struct("stretch", "codes")).alias("codes"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    )
    span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    gaps = turns.select("conv_id", "turn").distinct().groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    solved = counts.select("conv_id", "codes").mapInArrow(_solve, f"conv_id {id_type}, illegal long, cost long, audit string")
    return _with(_with(gaps, counts.drop("codes")), solved)


def _with(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``conv_id``, where null is an id like any other."""
    renamed = right.withColumnRenamed("conv_id", "_conv_id")
    return left.join(renamed, F.col("conv_id").eqNullSafe(F.col("_conv_id")), how).drop("_conv_id")


def _in_stream(work: Callable[[Iterator[tuple]], Iterator[tuple]], columns: list[str]) -> Callable:
    """``work`` on the rows of a partition, whose first column keeps its type."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        rows = (row for batch in chain([first], batches) for row in zip(*[c.to_pylist() for c in batch.columns]))
        done = work(rows)
        while part := list(islice(done, 1000)):
            ids, *others = zip(*part)
            yield pa.RecordBatch.from_arrays([pa.array(ids, first.schema.field(0).type), *map(pa.array, others)], columns)

    return stream


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply the edits, which stand before a conversation's turns."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        state, position = START, count()
        for edit in next(turns)[3]:
            role, text = ("", "") if edit == "I" else next(turns)[2:]
            if edit != "D":
                state = FOLLOWS[role[0]][state] if edit == "K" else FILLED[state]
                yield conv_id, next(position), role if edit == "K" else ROLE_OF[state], text


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id``, ``position``, ``role`` and ``text`` of the repaired conversations.

    The turns of a conversation come one after another in one partition, so that
    it can be read, written or hashed in a stream.
    """
    edits = repairs.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = edits.unionByName(turns.select("conv_id", "place", "role", "text"))
    in_order = both.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "position", "role", "text"]
    return in_order.mapInArrow(_in_stream(_repaired, columns), f"conv_id {id_type}, position long, role string, text string")


def _hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, itemgetter(0)):
        digest = sha256()
        for _, position, role, text in turns:
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield conv_id, digest.hexdigest()


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the ``role:text`` lines of each conversation in :func:`repaired_turns`."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_in_stream(_hashed, ["conv_id", "repaired_sha256"]), f"conv_id {id_type}, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of each conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are not read.  A null ``conv_id`` is an id like any other, a null role
    or text counts as one space, and turns without a number come first.
    ``repaired_sha256`` of a conversation without turns left is that of an empty
    text.  See :func:`find_repairs` for the other columns.
    """
    tables = StoredTables(conversations.sparkSession, "conversations")
    turns = ordered_turns(conversations, tables)
    repairs = tables.stored(find_repairs(turns))
    joined = _with(repairs, digests(repaired_turns(turns, repairs)), "left")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
