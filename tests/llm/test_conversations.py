"""Repair of conversations against a search over all edits."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from crudeflow.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(turns):
    """Cheapest edits of ``(role, text)`` turns, found by trying edits in order of cost."""
    faults, seen = [], set()
    for role, text in turns:
        end = text.rstrip(" \t\n\r\x0b\x0c")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    queue = [(0, "", 0, ())]
    while True:
        cost, edits, place, kept = heapq.heappop(queue)
        initials = "".join(role[:1] or " " for role, _ in kept)
        if place == len(turns) and SOUND.fullmatch(initials):
            text = "\n".join(f"{role}:{text}" for role, text in kept)
            counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            return *counts, cost, edits, hashlib.sha256(text.encode()).hexdigest()
        if not re.fullmatch(r"s?(ua)*u?", initials):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, edits + "I", place, (*kept, (role, ""))))
        if place < len(turns):
            heapq.heappush(queue, (cost + 4, edits + "D", place + 1, kept))
            if faults[place] not in ("blank", "duplicate"):
                extra = 3 if faults[place] else 0
                heapq.heappush(queue, (cost + extra, edits + "K", place + 1, (*kept, turns[place])))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + extra, edits + "R", place + 1, (*kept, (role, turns[place][1]))))


def test_report_equals_search_over_all_edits(spark):
    # Made-up turns with every fault, roles that do not exist, and ties.
    draw = random.Random(5)
    texts = ["Yes.", "No!", "cut off", " ", "", "Why?", "Ünï. ", "a.\x0b"]
    turns = {
        conv: [(draw.choice(["user", "assistant", "system", "tool", ""]), draw.choice(texts)) for _ in range(draw.randrange(1, 7))]
        for conv in range(150)
    }
    rows = [(conv, turn * 2, role, text, 1.5) for conv, found in turns.items() for turn, (role, text) in enumerate(found)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, cost double").repartition(5)
    got = {r.conv_id: r for r in conversations.repair_report(df).collect()}
    assert len(got) == len(turns)
    for conv, found in turns.items():
        r = got[conv]
        want = brute_force(found)
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256) == want, found
        assert r.gaps == max(0, len(found) - 1)
        pairs = [a[:1] + b[:1] for (a, _), (b, _) in itertools.pairwise(found)]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


@pytest.mark.parametrize("length", [0, 1, 2, 3, 15, 16, 17, 1000])
def test_checkpoints_do_not_change_the_edits(length):
    draw = random.Random(length)
    codes = "".join(draw.choice("ABCDEFGHIJKL") for _ in range(length))
    vectors = [conversations.AT_END]
    for code in reversed(codes):
        vectors.append(conversations._before(code, vectors[-1]))
    cost, edits = conversations.cheapest_edits(codes)
    assert cost == vectors[-1][conversations.START]
    assert len(edits) - edits.count("I") == length


def test_odd_turns(spark):
    # Nulls everywhere, one id for many equal turns, and a conversation over several tasks.
    rows = [(None, None, None, None), ("a", None, "user", "Hi."), ("a", 3, "assistant", "Ho."), ("b", 1, None, "x.")]
    rows += [("long", k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(9000)] + [("same", 1, "user", "Again.")] * 500
    df = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.repair_report(df).collect()}
    assert (got[None].blank, got[None].audit, got[None].gaps) == (1, "D", 0)
    assert (got["a"].audit, got["a"].gaps, got["a"].cost) == ("KK", 0, 0)
    assert got["b"].audit == "D"
    assert (got["long"].audit, got["long"].cost, got["long"].illegal) == ("K" * 9000, 0, 0)
    text = "\n".join(f"{('user', 'assistant')[k % 2]}:Turn {k}." for k in range(9000))
    assert got["long"].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (got["same"].duplicate, got["same"].illegal, got["same"].cost) == (499, 499, 499 * 4 + 3)
    assert conversations.repair_report(df.limit(0)).count() == 0
