"""Cheapest repairs of turn order, against a search over all edits. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import product

import numpy as np

from tidemark.llm.conversation_repair import SYMBOLS, audit_conversations, cheapest_edits, digest_repairs, pair_grammar, repair_conversations


def searched(sequence: str) -> tuple[int, str]:
    """The cheapest edits by trying them in order of cost and letters."""
    todo = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(todo)
        if at == len(sequence) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        heapq.heappush(todo, (cost + 3, edits + "I", at, roles + ("a" if roles.endswith("u") else "u")))
        if at < len(sequence):
            symbol = sequence[at]
            extra = 3 if symbol.isupper() else 0
            heapq.heappush(todo, (cost + 4, edits + "D", at + 1, roles))
            if symbol != "d":
                heapq.heappush(todo, (cost + extra, edits + "K", at + 1, roles + symbol.lower()))
                heapq.heappush(todo, (cost + 3 + extra, edits + "R", at + 1, roles + ("a" if roles.endswith("u") else "u")))


def test_edits_are_the_cheapest():
    short = ["".join(s) for n in range(4) for s in product(SYMBOLS, repeat=n)]
    random.seed(5)
    longer = ["".join(random.choices(SYMBOLS, k=7)) for _ in range(150)]
    found = cheapest_edits(short + longer)
    assert found == {s: searched(s) for s in {*short, *longer}}


def test_long_conversations_are_solved_in_parts():
    cost, edits = cheapest_edits(["ua" * 50_000 + "ud" + "a"])["ua" * 50_000 + "ud" + "a"]
    assert (cost, edits) == (4, "K" * 100_001 + "DK")


def test_grammar_expands_to_its_input():
    random.seed(6)
    line = np.array([random.choice([-1, 0, 0, 0, 1, 2]) for _ in range(3000)] + [-1])
    short, rules = pair_grammar(line.copy())
    expand = lambda s: [s] if s < len(SYMBOLS) else [x for part in rules[s - len(SYMBOLS)] for x in expand(part)]
    assert [x for s in short for x in expand(s)] == line.tolist()
    assert len(short) < len(line) / 2


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 1, "user", "Hi."), (2, 1, "user", "Hi."), (2, 5, "user", "Hi."), (2, 6, "assistant", "cut of"),
        (3, 0, "assistant", "Yes! \n"), (3, None, "user", None), (3, 1, None, "Who?"),
        (None, 0, "user", "Alone."), (4, 0, "", "No role."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(4,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in audit_conversations(turns, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 2, 1, 2, 11, "KDDK"),
        3: (0, 1, 0, 0, 1, 10, "DRR"),
        4: (0, 0, 0, 0, 0, 4, "D"),
        9: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    repaired = {}
    for r in repair_conversations(turns, ids).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired[2] == [("user", "Hi."), ("assistant", "cut of")] and repaired[None] == [("user", "Alone."), ("assistant", "")]
    assert 4 not in repaired and 9 not in repaired
    for r in digest_repairs(turns, ids).collect():
        text = "\n".join(f"{role}:{text}" for role, text in repaired.get(r.conv_id, []))
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest() and tuple(r)[1:-1] == got[r.conv_id]
    assert digest_repairs(turns.limit(0)).count() == 0
