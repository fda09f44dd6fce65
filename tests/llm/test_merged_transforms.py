"""Merged Burrows-Wheeler transforms against plain comparison of all strings."""

import random

import numpy as np
import pytest

from crudeflow.llm.repeated_bytes import MergedTransforms, suffix_ranks


def transform(strings):
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
    rank = suffix_ranks(text, np.flatnonzero(text == 0))
    assert sorted(rank) == list(range(len(text)))
    letters = np.empty_like(text)
    letters[rank] = np.roll(text, 1)
    return letters


@pytest.mark.parametrize("alphabet", [b"a", b"ab", bytes(range(1, 240))])
@pytest.mark.parametrize("depth", [1, 5, 8])
def test_intervals_are_the_strings_with_a_common_prefix(alphabet, depth):
    draw = random.Random(depth)
    for _ in range(20):
        shards = [
            [bytes(draw.choices(alphabet, k=draw.randint(1, 30))) for _ in range(draw.randint(1, 6))] for _ in range(draw.randint(1, 4))
        ]
        strings = [string for shard in shards for string in shard]
        merged = MergedTransforms([transform(shard) for shard in shards], [len(shard) for shard in shards], depth)
        intervals, places = {}, set()
        for string, left, interval in zip(merged.string, merged.left, merged.interval):
            start = len(strings[string]) - left
            places.add((int(string), int(start)))
            intervals.setdefault(strings[string][start : start + depth], set()).add(int(interval))
        assert len(places) == len(merged.string) == sum(max(0, len(string) - depth + 1) for string in strings)
        assert all(len(own) == 1 for own in intervals.values())
        assert len(set().union(*intervals.values())) == len(intervals)
