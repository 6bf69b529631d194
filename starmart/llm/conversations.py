"""Repair of damaged conversations with as few edits as possible.

A conversation should be an optional system turn followed by exchanges of a user
and an assistant turn.  Turns are kept, given another role, deleted or inserted,
each at a cost, so that the whole becomes such a sequence as cheaply as possible.

What may follow depends on four states only: nothing yet, and after a system, a
user or an assistant turn.  By Hirschberg's division, the costs of reaching each
state in the middle are worked out from the front, the costs of ending from there
are worked out from the back, and the state where both meet most cheaply divides
the conversation in two smaller ones.  Of equally cheap ways, the front also knows
which has the edits that come first in the alphabet.  Only four costs are held at
a time, however long a conversation is.

A conversation may be spread over many tasks.  Turns are sorted and cut into
blocks; the few conversations that a cut divides are first crossed block by
block, where each block counts as a single step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

RETYPE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # costs; the last is for a truncated turn that stays
#: Turns in a block are at most two to this power.
BLOCK_BITS = 20

_SPACE = " \t\n\x0b\x0c\r"
_STATES = range(4)  # nothing yet, after a system, a user, an assistant turn
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ROLES = {"u": "user", "a": "assistant"}
_INITIALS = ("s", "u", "a", "")
_FATES = ("", "truncated", "deleted")

Step = tuple[tuple[tuple[float, object], ...], ...]


def _wanted(state: int) -> str:
    """The initial of the user or assistant turn that may follow."""
    return "a" if state == 2 else "u"


def _inserted(state: int, count: int) -> int:
    for _ in range(count):
        state = _NEXT[state][_wanted(state)]
    return state


def _turn_step(initial: str, fate: str) -> Step:
    """For each state before a turn and each one after it, the lowest cost and
    the first edits in the alphabet that have it: ``I`` for turns inserted
    before, then ``D``, ``K`` or ``R`` for the turn itself."""
    best = [[(inf, "")] * 4 for _ in _STATES]
    for before in _STATES:
        for count in range(4):
            state = _inserted(before, count)
            ways = [(DELETE, "D", state)]
            if fate != "deleted":
                stays = UNFINISHED if fate else 0
                ways.append((stays + RETYPE, "R", _NEXT[state][_wanted(state)]))
                if initial in _NEXT[state]:
                    ways.append((stays, "K", _NEXT[state][initial]))
            for cost, edit, after in ways:
                best[before][after] = min(best[before][after], (cost + INSERT * count, "I" * count + edit))
    return tuple(map(tuple, best))


_STEPS = [_turn_step(initial, fate) for initial in _INITIALS for fate in _FATES]
# The end of a conversation: an open exchange is completed, and state 0 stands for a right ending.
_STEPS.append(tuple(((INSERT * n, "I" * n), *[(inf, "")] * 3) for n in (0, 2, 1, 0)))
_END = len(_STEPS) - 1


@lru_cache(maxsize=1 << 16)
def _forward(costs: tuple[tuple[float, int], ...], step: Step) -> tuple[tuple[tuple[float, int], ...], float]:
    """Costs of the four states after a step, with the alphabetical rank of the
    edits that lead there, less their minimum, which is given too."""
    best = [min((costs[i][0] + step[i][j][0], costs[i][1], step[i][j][1]) for i in _STATES if step[i][j][0] < inf or i == 0) for j in _STATES]
    order = sorted({b[1:] for b in best}, key=lambda way: (way[0], str(way[1])))
    least = min(b[0] for b in best)
    return tuple((b[0] - least, order.index(b[1:])) for b in best), least


@lru_cache(maxsize=1 << 16)
def _backward(costs: tuple[float, ...], step: Step) -> tuple[float, ...]:
    """Costs of ending from each of the four states before a step, less their minimum."""
    found = [min(step[i][j][0] + costs[j] for j in _STATES) for i in _STATES]
    return tuple(cost - min(found) for cost in found)


def _from(state: int) -> tuple[tuple[float, int], ...]:
    return tuple((0 if s == state else inf, 0) for s in _STATES)


def crossings(steps: list[Step], enter: int, leave: int) -> list[int]:
    """The states before, between and after ``steps`` on the cheapest way, of
    several on the one with the first edits in the alphabet."""
    states = [enter, *[0] * (len(steps) - 1), leave]
    parts = [(0, len(steps))]
    while parts:
        begin, end = parts.pop()
        if end - begin < 2:
            continue
        middle = (begin + end) // 2
        front = _from(states[begin])
        for step in steps[begin:middle]:
            front, _ = _forward(front, step)
        back = tuple(0 if s == states[end] else inf for s in _STATES)
        for step in reversed(steps[middle:end]):
            back = _backward(back, step)
        states[middle] = min(_STATES, key=lambda s: (front[s][0] + back[s], front[s][1]))
        parts += [(begin, middle), (middle, end)]
    return states


def _as_step(steps: list[Step]) -> list[float]:
    """Many steps as one: costs and ranks by the states before and after."""
    found = []
    for state in _STATES:
        costs, total = _from(state), 0
        for step in steps:
            costs, least = _forward(costs, step)
            total += least
        found += [(cost + total, rank) for cost, rank in costs]
    return [float(x) for pair in found for x in pair]


def _faults(turns: DataFrame, conversation: str) -> DataFrame:
    """The turns with their place ``at`` in the order of all, and their first fault."""
    text = F.coalesce(F.col("text"), F.lit(""))
    own = turns.select(F.col(conversation).alias("conversation"), "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    order = ["conversation", "turn", "role", F.xxhash64("text")]
    placed = own.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = materialize(placed)
    first = placed.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
    body = F.rtrim("text", F.lit(_SPACE))
    fault = (
        F.when(body == "", "blank")
        .when(F.col("new").isNull(), "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return placed.join(first.select("at", F.lit(True).alias("new")), "at", "left").withColumn("fault", fault).drop("new")


def _kind(initial: Column, fault: Column) -> Column:
    """A turn's place in the table of steps."""
    place = F.array_position(F.array(*map(F.lit, _INITIALS[:3])), initial)
    fate = F.when(fault.isin("blank", "duplicate"), 2).when(fault == "truncated", 1).otherwise(0)
    return (F.when(place > 0, place - 1).otherwise(3) * 3 + fate).cast("int")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's turns in a block, with costs from state to state if
    the block may hold only part of it."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("block", "conversation", "at", "kind"))))
    out: list[dict] = []
    for _, block in groupby(rows, key=lambda row: row[0]):
        waiting, n = None, 0
        for conversation, turns in groupby(block, key=lambda row: row[1]):
            turns = list(turns)
            part = {"conversation": conversation, "at": turns[0][2], "kinds": bytes(row[3] for row in turns), "costs": None}
            if n == 0:
                part["costs"] = _as_step([_STEPS[k] for k in part["kinds"]])
            if waiting:
                out.append(waiting)
            waiting, n = part, n + 1
            if len(out) > 10_000:
                yield pa.RecordBatch.from_pylist(out, _PARTS)
                out.clear()
        if not waiting["costs"]:
            waiting["costs"] = _as_step([_STEPS[k] for k in waiting["kinds"]])
        out.append(waiting)
    yield pa.RecordBatch.from_pylist(out, _PARTS)


_PARTS = pa.schema({"conversation": pa.string(), "at": pa.int64(), "kinds": pa.binary(), "costs": pa.list_(pa.float64())})


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states in which the cheapest way enters and leaves each part of a divided conversation."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conversation", "at", "costs"))))
    for _, parts in groupby(rows, key=lambda row: row[0]):
        parts = list(parts)
        pairs = [np.reshape(costs, (4, 4, 2)).tolist() for *_, costs in parts]
        steps = [tuple(tuple((cost, rank) for cost, rank in row) for row in pair) for pair in pairs]
        states = crossings([*steps, _STEPS[_END]], 0, 0)
        last = [False] * (len(parts) - 1) + [True]
        yield pa.record_batch([[p[1] for p in parts], states[:-2], states[1:-1], last], ["at", "enter", "leave", "last"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each turn its edits, and the initials of the roles that they leave."""
    for batch in batches:
        ats, edits, initials = [], [], []
        for row in batch.to_pylist():
            kinds = [*row["kinds"], _END] if row["last"] else [*row["kinds"]]
            states = crossings([_STEPS[k] for k in kinds], row["enter"], 0 if row["last"] else row["leave"])
            own = [_STEPS[k][a][b][1] for k, a, b in zip(kinds, states, states[1:])]
            if row["last"]:
                own[-2:] = [own[-2] + own[-1]]
            for i, (edit, state) in enumerate(zip(own, states)):
                roles = ""
                for e in edit:
                    role = _INITIALS[kinds[i] // 3] if e == "K" else "" if e == "D" else _wanted(state)
                    state = _NEXT[state].get(role, state)
                    roles += role or "-"
                ats.append(row["at"] + i)
                edits.append(edit)
                initials.append(roles)
        yield pa.record_batch([pa.array(ats, pa.int64()), pa.array(edits, pa.string()), pa.array(initials, pa.string())], ["at", "edits", "initials"])


def repair_turns(turns: DataFrame, conversation: str = "conv_id", block_bits: int = BLOCK_BITS) -> DataFrame:
    """The turns of every conversation, repaired.

    ``turns`` has a conversation's key, ``turn``, ``role`` and ``text``.  Gives
    ``conversation`` (the key as text), ``at`` and ``step`` (which put a
    conversation's rows in order), ``turn``, ``fault``, ``edit``, ``given_role``,
    ``role`` and ``text``.  ``edit`` is ``K`` for a turn kept, ``R`` for one with
    another role, ``D`` for one deleted, which stays in the result, and ``I`` for
    an empty one inserted, which has no ``turn`` and no ``given_role``.

    A turn's ``fault`` is ``blank``, ``duplicate`` (its role and text came before)
    or ``truncated`` (no full stop, exclamation or question mark at its end).
    Blank and duplicate turns are deleted.  Turns without a number come first,
    and turns of one number are ordered by role, then in a repeatable way.  NULL
    roles and texts count as empty, and rows without a key are one conversation.
    """
    found = _faults(turns.withColumn(conversation, F.col(conversation).cast("string")), conversation)
    kinds = found.select(
        F.shiftright("at", block_bits).alias("block"), "conversation", "at", _kind(F.left("role", F.lit(1)), F.col("fault")).alias("kind")
    )
    kinds = kinds.repartition("block").sortWithinPartitions("at")
    parts = materialize(kinds.mapInArrow(_parts, "conversation string, at long, kinds binary, costs array<double>"))
    divided = parts.where("costs IS NOT NULL").select("conversation", "at", "costs")
    divided = divided.repartition("conversation").sortWithinPartitions("conversation", "at")
    joined = divided.mapInArrow(_joined, "at long, enter long, leave long, last boolean")
    states = [F.coalesce(c, F.lit(default)).alias(c) for c, default in (("enter", 0), ("leave", 0), ("last", True))]
    edits = parts.join(joined, "at", "left").select("at", "kinds", *states).mapInArrow(_edited, "at long, edits string, initials string")
    rows = found.join(edits, "at").select("*", F.posexplode(F.split("edits", "")).alias("step", "edit"))
    initial = F.substring("initials", F.col("step") + 1, F.lit(1))
    new = F.col("edit") == "I"
    return rows.select(
        "conversation",
        "at",
        "step",
        F.when(~new, F.col("turn")).alias("turn"),
        F.when(~new, F.col("fault")).alias("fault"),
        "edit",
        F.when(~new, F.col("role")).alias("given_role"),
        F.when(F.col("edit").isin("K", "D"), F.col("role")).otherwise(F.when(initial == "u", _ROLES["u"]).otherwise(_ROLES["a"])).alias("role"),
        F.when(new, "").otherwise(F.col("text")).alias("text"),
    )


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_DESCRIBED = ["conversation", *_COUNTS, "audit", "repaired_sha256"]
_COSTS = {"K": 0, "R": RETYPE, "D": DELETE, "I": INSERT}


def _described_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(column, pa.int64() if name in _COUNTS else pa.string()) for name, column in zip(_DESCRIBED, zip(*rows))]
    return pa.record_batch(columns, _DESCRIBED)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = ("conversation", "turn", "fault", "edit", "given_role", "role", "text")
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    out: list[tuple] = []
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        count = dict.fromkeys(_COUNTS, 0)
        digest, audit, kept = sha256(), [], 0
        highest = before = None
        for _, turn, fault, edit, given, role, text in turns:
            audit.append(edit)
            count["cost"] += _COSTS[edit] + (UNFINISHED if fault == "truncated" and edit != "D" else 0)
            if fault:
                count[fault] += 1
            if turn is not None and turn != highest:
                count["gaps"] += turn - highest - 1 if highest is not None else 0
                highest = turn
            if given is not None:
                count["illegal"] += before is not None and before + given[:1] not in ("su", "ua", "au")
                before = given[:1]
            if edit != "D":
                digest.update(f"{'\n' if kept else ''}{role}:{text}".encode())
                kept += 1
        out.append((conversation, *count.values(), "".join(audit), digest.hexdigest()))
        if len(out) >= 1000:
            yield _described_batch(out)
            out.clear()
    if out:
        yield _described_batch(out)


def describe_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_turns`: ``conversation``,
    ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours, as given, whose roles can't follow each other),
    ``cost``, ``audit`` (the edits in order) and ``repaired_sha256`` of the
    repaired ``role:text`` lines.  A digest has to read a conversation from end to
    end, so each is streamed through one task."""
    ordered = repaired.repartition("conversation").sortWithinPartitions("conversation", "at", "step")
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return ordered.mapInArrow(_described, f"conversation string, {counts}, audit string, repaired_sha256 string")
