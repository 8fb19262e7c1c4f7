"""Conversation repair against a cheapest-path search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from encore.llm import conversation_repair
from encore.llm.conversation_repair import TURNS, Search, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, findings int"


def options(turn: str, written: str):
    """Every edit at a turn ('' after the last): initial, cost, whether it consumes the turn, roles written after it."""
    for role in "ua":
        yield "I", 2, False, written + role
    if turn:
        yield "D", 3, True, written
    if turn and turn != "d":
        extra = int(turn.isupper())
        yield "K", extra, True, written + turn.lower()
        for role in "ua":
            yield "R", 2 + extra, True, written + role


def sound(written: str, whole: bool) -> bool:
    """Whether roles follow s?(ua)+, or may still do so; no roles at all are sound too."""
    pairs = written.removeprefix("s")
    if pairs != ("ua" * len(pairs))[: len(pairs)]:
        return False
    return not whole or not written or (bool(pairs) and len(pairs) % 2 == 0)


def best_repair(turns: str) -> tuple[int, str]:
    """The first audit in ASCII order among the cheapest, found by trying all edits in order of their cost."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, written = heapq.heappop(heap)
        if at == len(turns) and sound(written, True):
            return cost, audit
        if (at, written) in seen:
            continue
        seen.add((at, written))
        for initial, extra, consumes, after in options(turns[at : at + 1], written):
            if sound(after, False):
                heapq.heappush(heap, (cost + extra, audit + initial, at + consumes, after))


@pytest.mark.parametrize("stretch", [2, 32])
def test_search_finds_the_first_of_the_cheapest_repairs(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    chance = random.Random(stretch)
    for _ in range(150):
        turns = "".join(chance.choices(TURNS, k=chance.randrange(8)))
        assert Search(turns).repair() == best_repair(turns), turns


def test_long_conversations_take_work_in_proportion():
    cost, edits = Search("".join(random.Random(5).choices(TURNS, k=5000))).repair()
    assert cost > 0 and len(edits.replace("I", "")) == 5000


# Made-up turns: sound, blank, repeated, cut off, out of order, with missing numbers, and with missing values.
TALKS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Good day."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "Two"), (2, 4, "assistant", " \t\n"),
    (3, None, None, None), (3, None, "user", "Last."), (3, 7, "tool", "x" * 30000 + "."),
    (None, 5, "assistant", "Alone! "), (4, 2, "", "No role."), (4, 1, "assistant", "First."),
]


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_findings_and_repaired_texts(spark):
    turns = spark.createDataFrame([(*t, "a", 1) for t in TALKS], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, ids).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Good day.")),
        2: (2, 1, 1, 1, 2, 7, "KDKD", digest("user:One.", "assistant:Two")),
        3: (0, 1, 0, 0, 2, 5, "DKR", digest("user:Last.", "assistant:" + "x" * 30000 + ".")),
        4: (0, 0, 0, 0, 1, 4, "RR", digest("user:First.", "assistant:No role.")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Alone! ")),
    }


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
