"""Repairs of conversations equal those of a search through all edits. The conversations are made up for the tests."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

from panelrank.llm.chat_repair import BLOCK, cheapest_edits, repair, repair_conversations, repair_summary
from panelrank.llm.queries import conversation_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place string, edit string, cost string"


def all_edits(turns):
    """Cheapest edits by trying everything in the order of cost and letters; 0 to 3: nothing, system, user, pair."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, letters, i, state = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, letters
        if (i, state) in done:
            continue
        done.add((i, state))
        role, after = ("a", 3) if state == 2 else ("u", 2)
        steps = [(5, "I", i, after)]
        if i < len(turns):
            initial, fault = turns[i]
            steps.append((2, "D", i + 1, state))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                steps.append((extra + 1, "R", i + 1, after))
                steps += [(extra, "K", i + 1, after)] if initial == role else []
                steps += [(extra, "K", i + 1, 1)] if initial == "s" and state == 0 else []
        for more, letter, j, then in steps:
            heapq.heappush(heap, (cost + more, letters + letter, j, then))


def test_edits_are_the_cheapest_and_first():
    r = random.Random(3)
    for _ in range(1500):
        turns = [(r.choice("uaaus x"), r.choice([None] * 5 + ["blank", "duplicate", "truncated"])) for _ in range(r.randint(0, 9))]
        assert cheapest_edits(turns) == all_edits(turns), turns


def test_long_conversations_are_put_together_from_blocks():
    r = random.Random(4)
    for _ in range(25):
        n = r.randint(BLOCK, 12 * BLOCK)
        turns = [
            {"turn": i, "text": "x", "role": ("user", "assistant")[i % 2] if r.random() > 0.1 else r.choice(["system", "user", ""]),
             "fault": r.choice([None] * 9 + ["blank", "duplicate", "truncated"])}
            for i in range(n)
        ]
        found = list(repair(iter([turns[i : i + BLOCK] for i in range(0, n, BLOCK)])))
        expected = all_edits([((t["role"] or " ")[:1], t["fault"]) for t in turns])
        assert (sum(cost for _, cost in found), "".join(t["edit"] for t, _ in found)) == expected


def digest(*lines):
    return sha256("\n".join(lines).encode()).hexdigest()


def test_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.\n\t"),
        (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 9, "assistant", "\x0b "), (2, None, "assistant", "Two."),
        (3, 0, None, "No role."), (3, 1, "assistant", None), (3, 2, "", "Short"),
        (None, 0, "user", "Whose?"), (None, None, "user", ""),
    ]
    turns = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)
    everyone = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,), (7,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repairs(turns, everyone).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.\n\t")),
        2: (3, 1, 1, 0, 1, 6, "RRDD", digest("user:Two.", "assistant:One.")),
        3: (0, 1, 0, 1, 2, 6, "DDD", digest()),
        None: (0, 1, 0, 0, 1, 4, "DD", digest()),
        7: (0, 0, 0, 0, 0, 0, "", digest()),
    }


def test_repaired_turns_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Why?", "x", "x", "x"), (1, 1, "user", "Because.", "x", "x", "x")], SCHEMA)
    found = repair_conversations(turns).orderBy("place").select("place", "turn", "edit", "new_role", "cost").collect()
    assert [tuple(r) for r in found] == [(0, 0, "K", "user", 0), (1, 1, "R", "assistant", 1)]
    assert repair_summary(repair_conversations(turns.limit(0))).count() == 0
