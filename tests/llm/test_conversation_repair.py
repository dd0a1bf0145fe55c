"""Conversation repair against a search over all edits. All turns are made up."""

from __future__ import annotations

import heapq
import random

import pytest
from pyspark.sql import functions as F

from lengthwise.llm.conversation_repair import check_turns, plan_repairs, repair

ROLES = {"u": "user", "a": "assistant"}


def fault_of(turns: list[tuple], at: int) -> str:
    _, role, text = turns[at]
    bare = (text or "").strip()
    if not bare:
        return "b"
    if any((r, t) == (role, text) for _, r, t in turns[:at]):
        return "d"
    return "-" if bare[-1] in ".!?" else "t"


def cheapest(turns: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Cost, edits and repaired turns, by a search in order of cost, then edits."""
    faults = [fault_of(turns, k) for k in range(len(turns))]
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, list(out)
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        new = allowed[-1]
        heapq.heappush(heap, (cost + 2, edits + "I", at, new, (*out, (ROLES[new], ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last, out))
            if faults[at] in "-t":
                more = faults[at] == "t"
                heapq.heappush(heap, (cost + 2 + more, edits + "R", at + 1, new, (*out, (ROLES[new], text))))
                if role and role[0] in allowed:
                    heapq.heappush(heap, (cost + more, edits + "K", at + 1, role[0], (*out, (role, text))))
    raise AssertionError("every conversation can be repaired")


@pytest.fixture(scope="module")
def conversations() -> dict:
    rng = random.Random(8)
    made = {k: [(t if rng.random() < 0.97 else None, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                 rng.choice([f"Line {t}.", f"Line {t}", "Again!", " \n", None, "Why?"])) for t in range(rng.randrange(1, 40))] for k in range(300)}
    made[None] = [(0, "user", "Hello."), (1, "user", "Hello?")]
    made[1000] = [(t, "user", f"Line {t}.") for t in range(1500)]
    return {k: sorted(v, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1], r[2] or "")) for k, v in made.items()}


def test_the_cheapest_edits_in_order(spark, conversations):
    rows = spark.createDataFrame([(k, *t, "x") for k, turns in conversations.items() for t in turns], "conv_id long, turn long, role string, text string, at string")
    checked = check_turns(rows.repartition(5)).persist()
    plan = plan_repairs(checked)
    got: dict = {}
    for r in plan.orderBy("of", "block").collect():
        cost, edits = got.get(r.of.conv_id, (0, ""))
        got[r.of.conv_id] = (r.cost, edits + "".join(e.edit for e in r.edits))
    repaired: dict = {k: [] for k in conversations}
    for r in repair(checked, plan).orderBy("of", "block", "step").collect():
        repaired[r.of.conv_id].append((r.role, r.text))
    for k, turns in conversations.items():
        cost, edits, out = cheapest(turns)
        assert (*got[k], repaired[k]) == (cost, edits, out), k


def test_no_turn_is_gathered_with_all_others(spark, conversations):
    """A conversation of 1,500 turns is planned in blocks of at most 2 * sqrt(1,500) turns."""
    turns = spark.createDataFrame([(1, *t) for t in conversations[1000]], "conv_id long, turn long, role string, text string")
    sizes = plan_repairs(check_turns(turns)).select(F.size(F.filter("edits", lambda e: e["at"].isNotNull())).alias("n")).collect()
    assert sum(r.n for r in sizes) == 1500 and len(sizes) == 39 and max(r.n for r in sizes) <= 77


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    checked = check_turns(turns)
    assert repair(checked, plan_repairs(checked)).count() == 0
