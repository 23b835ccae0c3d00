"""Conversation repair against a search over all edits of short conversations."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from feedtally.llm.conversation_repair import EditSearch, conversation_edits, repair_summary

FAULTS = [None, None, None, "truncated", "blank", "duplicate"]


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Least cost and letters, found by trying edits in order of cost and letters."""
    heap = [(0, "", 0, "")]
    done = set()
    while heap:
        cost, letters, used, roles = heapq.heappop(heap)
        if used == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        # Two ways to one place in the pattern go on alike, and the first one is the better.
        key = (used, roles == "", roles[-1:])
        if key in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(key)
        for role in "ua":
            heapq.heappush(heap, (cost + 3, letters + "I", used, roles + role))
        if used < len(turns):
            initial, fault = turns[used]
            heapq.heappush(heap, (cost + 4, letters + "D", used + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + extra, letters + "K", used + 1, roles + (initial or "-")))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 3, letters + "R", used + 1, roles + role))


def found(turns: list[tuple[str, str | None]]) -> tuple[int, str, int]:
    search, edits, most = EditSearch(), [], 0
    for i, (initial, fault) in enumerate(turns):
        search.add(initial, fault, (i,))
        edits += search.settled()
        most = max(most, i + 1 - sum(e.letter != "I" for e in edits))
    edits += search.finish()
    return sum(e.cost for e in edits), "".join(e.letter for e in edits), most


def test_edits_are_the_cheapest_and_first_in_letter_order():
    draw = random.Random(3)
    for _ in range(3000):
        turns = [(draw.choice("suuaaax"), draw.choice(FAULTS)) for _ in range(draw.randrange(9))]
        assert found(turns)[:2] == cheapest(turns), turns


@pytest.mark.parametrize("pattern", ["ua", "aau", "uaauuas"])
@pytest.mark.parametrize("fault", [None, "truncated", "blank"])
def test_long_conversations_keep_few_turns_in_memory(pattern, fault):
    turns = [(pattern[i % len(pattern)], fault) for i in range(3000)]
    assert found(turns)[2] < 20


def test_ways_that_cost_the_same_throughout():
    """Questions alone: every other one becomes an answer, and the end decides which."""
    assert found([("u", None)] * 9)[:2] == cheapest([("u", None)] * 9)
    cost, letters, _ = found([("u", None)] * 50_001)
    assert cost == 25_000 * 3 + 3 and letters.replace("I", "").strip("KR") == ""


def test_random_long_conversation_keeps_few_turns_in_memory():
    draw = random.Random(4)
    turns = [(draw.choice("sua"), draw.choice(FAULTS)) for _ in range(20_000)]
    assert found(turns)[2] < 100


# Turns made up for the test: lost, repeated, cut and emptied ones, odd roles and nulls.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 5, "user", "Why"),
    (2, None, "assistant", "Yes. \n"), (2, 3, "user", "Is it?"), (2, 3, "user", "Is it?"), (2, 4, "assistant", " \t"),
    (3, 0, None, None), (None, 0, "user", "Who?"), (None, 0, "assistant", "Me."), (4, 0, "user", "word " * 50_000),
]


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*row, 0) for row in TURNS], "conv_id long, turn long, role string, text string, step int")
    rows = {r.conv_id: r for r in repair_summary(conversation_edits(turns.repartition(3))).collect()}
    first = rows[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 0, 0, 1, 0)
    assert (first.cost, first.audit) == (4, "KKKD")
    assert first.repaired == "system:Be kind.\nuser:Hi.\nassistant:Hello!"
    second = rows[2]
    assert (second.gaps, second.blank, second.duplicate, second.truncated, second.illegal) == (0, 1, 1, 0, 1)
    assert (second.cost, second.audit) == (14, "IKKDDI")
    assert second.repaired == "user:\nassistant:Yes. \n\nuser:Is it?\nassistant:"
    assert (rows[3].blank, rows[3].cost, rows[3].audit, rows[3].repaired) == (1, 4, "D", "")
    assert rows[4].audit == "D" and rows[4].truncated == 1
    assert (rows[None].audit, rows[None].repaired) == ("IKKI", "user:\nassistant:Me.\nuser:Who?\nassistant:")
    assert conversation_edits(turns.limit(0)).count() == 0
