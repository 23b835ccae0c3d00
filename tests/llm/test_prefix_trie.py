"""The tree of shared openings against one built in Python."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from feedtally.llm import prefix_trie
from tests.helpers import assert_same_bag, spark_rows

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def nodes_of(turns: list[tuple], named: set[int]) -> list[tuple]:
    """Every node, from the members of each sequence of first turns."""
    talks = collections.defaultdict(list, {c: [] for c in named})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = collections.defaultdict(list)
    for conv_id, talk in talks.items():
        said = tuple(turn[2:] for turn in sorted(talk))
        for depth in range(len(said) + 1):
            members[said[:depth]].append((conv_id, depth == len(said)))
    children, leaves, saved = collections.Counter(), collections.Counter(), collections.Counter()
    for said in members:
        children[said[:-1]] += said != ()
    for said, who in members.items():
        for depth in range(len(said) + 1):
            leaves[said[:depth]] += not children[said]
            saved[said[:depth]] += (len(who) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", said[-1][1] if said else ""))
    found = []
    for said, who in members.items():
        parent = min(members[said[:-1]])[0] if said else None
        ends = ",".join(str(c) for c, ended in sorted(who) if ended)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((min(who)[0], len(said), parent, len(who), children[said], leaves[said], saved[said], digest))
    return found


@pytest.mark.parametrize("block_rows", [1, 2, 7, 1024])
def test_nodes_equal_those_of_a_tree(spark, monkeypatch, block_rows):
    """Talk made up of few different turns, so that openings cross block borders in every way."""
    monkeypatch.setattr(prefix_trie, "BLOCK_ROWS", block_rows)
    draw = random.Random(block_rows)
    turns = [
        (conv_id, turn if turn else None, draw.choice(["user", None]), draw.choice(["yes", "no no", "", None]))
        for conv_id in range(-20, 60)
        for turn in range(draw.choice([0, 1, 2, 3, 3, 9]))
    ]
    turns += [(c, t, "user", "the same talk, again and again") for c in range(100, 130) for t in range(4)]
    turns += [(200 + c, 0, "user", "word " * 50_000) for c in range(2)] + [(None, 0, "user", "nobody")]
    named = {*range(-20, 60), 500}
    rows = spark.createDataFrame([(*turn, 0) for turn in turns], SCHEMA).repartition(3)
    names = spark.createDataFrame([(c,) for c in named], "conv_id long")
    assert_same_bag(spark_rows(prefix_trie.prefix_trie(rows, names)), nodes_of(turns, named))


def test_without_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none).count() == 0
    one = prefix_trie.prefix_trie(none, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(row)[:7] for row in one] == [(7, 0, None, 1, 0, 1, 0)]


def test_range_minima():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 6, 50)
    minima = prefix_trie.RangeMinima(values)
    first, last = (np.array(side) for side in zip(*[(i, j) for i in range(50) for j in range(i, 50)]))
    assert minima.minimum(first, last).tolist() == [values[i : j + 1].min() for i, j in zip(first, last)]
    for start in range(50):
        for least in range(7):
            left = start
            while left >= 0 and values[left] >= least:
                left -= 1
            right = start
            while right < 50 and values[right] >= least:
                right += 1
            assert minima.leftmost(np.array([start]), np.array([least]))[0] == left + 1
            assert minima.rightmost(np.array([start]), np.array([least]))[0] == right - 1
