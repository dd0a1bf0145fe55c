"""Repair of broken conversations by the cheapest edits that give a proper order of roles.

A proper conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Blank and repeated turns must go; others may be kept, given another role or
deleted, and empty turns may be put in. The cheapest way is found by dynamic programming over
turns, from the last one back: a vector of costs tells, for each role that the repaired part
may end in, what the rest costs.

These vectors are stored at checkpoints only. A conversation's turns are cut into blocks that
grow by two turns each, so n turns have about sqrt(n) checkpoints, sqrt(n) turns apart or so.
Going forward, each block is computed again from the checkpoint behind it, and of the cheapest
edits the first in alphabetical order is taken. All blocks are separate rows: only checkpoints
of a conversation come together in a task, never its turns.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lengthwise.llm.tables import stored
from lengthwise.operators.ordering import dense_rank_within

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1   # costs; keeping a sound turn is free
SPACES = " \t\n\x0b\f\r"
_STATES = "-sua"                                 # the last role so far; "-" before the first
_ALLOWED = ("su", "u", "a", "u")                 # roles that may follow each state
_NEXT = (2, 2, 3, 2)                             # the state after a new user or assistant turn
_END = (0, 2 * INSERT, INSERT, 0)                # cost of completing a conversation from each state
_NEVER = 1 << 60


@lru_cache(maxsize=100_000)
def _before(role: str, fault: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state on before a turn, given those after it; new turns may stand before it."""
    costs = [a + DELETE for a in after]
    if fault not in "bd":
        extra = TRUNCATED * (fault == "t")
        for state in range(4):
            costs[state] = min(costs[state], after[_NEXT[state]] + REROLE + extra)
            if role in _ALLOWED[state]:
                costs[state] = min(costs[state], after[_STATES.index(role)] + extra)
    for _ in range(2):
        costs = [min(c, costs[_NEXT[state]] + INSERT) for state, c in enumerate(costs)]
    return tuple(min(c, _NEVER) for c in costs)


@lru_cache(maxsize=100_000)
def block_costs(roles: str, faults: str) -> list[int]:
    """The cheapest cost through a block from each state to each state, 16 numbers by end state."""
    out = []
    for end in range(4):
        costs = tuple(0 if state == end else _NEVER for state in range(4))
        for role, fault in zip(reversed(roles), reversed(faults)):
            costs = _before(role, fault, costs)
        out += costs
    return out


def checkpoints(blocks: list[list[int]]) -> list[list[int]]:
    """The costs of the rest after each block of a conversation, preceded by those of the whole."""
    costs, out = list(_END), [list(_END)]
    for block in reversed(blocks):
        costs = [min(block[4 * end + state] + costs[end] for end in range(4)) for state in range(4)]
        out.append(costs)
    return out[::-1]


@lru_cache(maxsize=100_000)
def walk(roles: str, faults: str, after: tuple[int, ...], state: int, last: bool) -> tuple[int, list[tuple[int | None, str, str | None]]]:
    """The state after a block and its edits (turn in the block, edit, role), the alphabetically first of the cheapest.

    Edits are D(elete), I(nsert), K(eep) and R(erole). A kept turn's role is not given.
    """
    costs = [after]
    for role, fault in zip(reversed(roles), reversed(faults)):
        costs.append(_before(role, fault, costs[-1]))
    costs.reverse()
    edits, at = [], 0
    while at < len(roles) or (last and after[state]):
        rest, new = costs[at][state], _NEXT[state]
        if at < len(roles) and rest == DELETE + costs[at + 1][state]:
            edits.append((at, "D", None))
            at += 1
        elif rest == INSERT + costs[at][new]:
            edits.append((None, "I", _STATES[new]))
            state = new
        else:
            extra = TRUNCATED * (faults[at] == "t")
            keep = roles[at] in _ALLOWED[state] and rest == extra + costs[at + 1][_STATES.index(roles[at])]
            edits.append((at, "K", None) if keep else (at, "R", _STATES[new]))
            state = _STATES.index(roles[at]) if keep else new
            at += 1
    return state, edits


def check_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its place and its fault: of, at, turn, role, text, initial, fault.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. ``of`` holds conv_id,
    which may be null like any other. Turns are numbered from 0 by turn (nulls first), role and
    text. ``initial`` is s, u, a, or - for another or no role. ``fault`` is the first of b(lank),
    d(uplicate: an earlier turn has the same role and text), t(runcated: no full stop, question
    or exclamation mark at the end), or - for none. Null texts are blank.
    """
    rows = turns.select(F.struct("conv_id").alias("of"), F.col("turn").cast("long").alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text"))
    rows = dense_rank_within(rows, ["of"], [F.asc_nulls_first("turn"), F.asc_nulls_first("role"), F.col("text")], "at")
    # The first of equal turns is found by counting, so that no task gets all copies of one.
    first = rows.groupBy("of", F.xxhash64(F.coalesce("role", F.lit("\0")), F.lit("\0"), "text").alias("content")).agg(F.min("at").alias("at")).select("of", "at", F.lit(True).alias("is_first"))
    bare = F.btrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    return rows.join(first, ["of", "at"], "left").select(
        "of", "at", "turn", "role", "text", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(bare == "", "b").when(F.col("is_first").isNull(), "d").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-").alias("fault"))


def plan_repairs(checked: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation, by blocks: of, block, cost, edits.

    ``cost`` is that of the whole conversation. ``edits`` lists (at, edit, role) in order: the
    turn's place (null for a new one), the edit's initial, and the initial of a new role.
    """
    @F.arrow_udf("array<bigint>")
    def through(roles: pa.Array, faults: pa.Array) -> pa.Array:
        return pa.array([block_costs(r, f) for r, f in zip(roles.to_pylist(), faults.to_pylist())], pa.list_(pa.int64()))

    @F.arrow_udf("array<array<bigint>>")
    def rest(blocks: pa.Array) -> pa.Array:
        return pa.array([checkpoints(b) for b in blocks.to_pylist()], pa.list_(pa.list_(pa.int64())))

    def walks(roles, faults, after, states, last):
        return [[walk(r, f, tuple(a), s, e) for s in (range(4) if state is None else [state])]
                for r, f, a, state, e in zip(*(x.to_pylist() for x in (roles, faults, after, states, last)))]

    @F.arrow_udf("array<int>")
    def exits(roles: pa.Array, faults: pa.Array, after: pa.Array, states: pa.Array, last: pa.Array) -> pa.Array:
        return pa.array([[state for state, _ in w] for w in walks(roles, faults, after, states, last)], pa.list_(pa.int32()))

    edit = pa.struct([("at", pa.int64()), ("edit", pa.string()), ("role", pa.string())])

    @F.arrow_udf("array<struct<at:bigint,edit:string,role:string>>")
    def edits(roles: pa.Array, faults: pa.Array, after: pa.Array, states: pa.Array, last: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("at", "edit", "role"), e)) for e in w[0][1]] for w in walks(roles, faults, after, states, last)], pa.list_(edit))

    def in_order(value: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct("block", value))), lambda b: b[value])

    turns = F.array_sort(F.collect_list(F.struct("at", "initial", "fault")))
    blocks = checked.groupBy("of", F.floor(F.sqrt("at")).alias("block")).agg(turns.alias("turns")).select(
        "of", "block", *[F.array_join(F.transform("turns", lambda t: t[c]), "").alias(c) for c in ("initial", "fault")])
    blocks = stored(blocks.withColumn("through", through("initial", "fault")), "conversation_repair")
    ends = blocks.groupBy("of").agg(in_order("through").alias("blocks")).withColumn("rest", rest("blocks"))
    ends = ends.select("of", F.size("blocks").alias("n"), F.get(F.get("rest", F.lit(0)), F.lit(0)).alias("cost"),
                       F.posexplode(F.slice("rest", F.lit(2), F.size("blocks"))).alias("block", "after"))
    placed = blocks.join(ends, ["of", "block"]).withColumn("last", F.col("block") == F.col("n") - 1)
    known = ["initial", "fault", "after", "state", "last"]
    placed = stored(placed.withColumn("state", F.lit(None).cast("int")).withColumn("exits", exits(*known)).drop("through", "state"), "conversation_repair")
    # The states at which blocks begin follow from one another.
    states = placed.groupBy("of").agg(in_order("exits").alias("exits")).select("of", F.posexplode(F.aggregate(
        "exits", F.array(F.lit(0)), lambda states, e: F.concat(states, F.array(F.get(e, F.element_at(states, -1)))))).alias("block", "state"))
    start = F.col("block") * F.col("block")
    return placed.join(states, ["of", "block"]).withColumn("edits", edits(*known)).select(
        "of", "block", "cost", F.transform("edits", lambda e: F.struct((e["at"] + start).alias("at"), e["edit"].alias("edit"), e["role"].alias("role"))).alias("edits"))


def repair(checked: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: of, block, step, edit, role, text.

    A conversation's turns are in order of block and step. New turns have an empty text.
    """
    steps = plan.select("of", "block", F.posexplode("edits").alias("step", "e")).where("e.edit <> 'D'")
    steps = steps.select("of", "block", "step", F.col("e.at").alias("at"), "e.edit", F.when(F.col("e.role") == "u", "user").when(F.col("e.role") == "a", "assistant").alias("new"))
    return steps.join(checked.select("of", "at", "role", "text"), ["of", "at"], "left").select(
        "of", "block", "step", "edit", F.coalesce("new", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
