"""Repaired conversations against trying every way to edit them."""

from __future__ import annotations

import random
from functools import cache
from hashlib import sha256

import pytest

from starmart.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, at string, step string"
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def plain(rows: list[tuple]) -> tuple:
    """One conversation's row, from the cheapest of all edits."""
    rows = [(turn, role or "", text or "") for _, turn, role, text, *_ in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        body = text.rstrip(" \t\n\x0b\x0c\r")
        again = (role, text) in {r[1:] for r in rows[:i]}
        faults.append("blank" if not body else "duplicate" if again else "truncated" if body[-1] not in ".!?" else "")

    @cache
    def best(i: int, last: str, inserted: int) -> tuple:
        """Cost and edits of what is left, and the repaired lines."""
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserted < 3:
            ways += [step(5, "I", role[0], role, "", best(i, role[0], inserted + 1)) for role in ("user", "assistant") if (last, role[0]) in FOLLOWS]
        if i < len(rows):
            _, role, text = rows[i]
            cost, edits, lines = best(i + 1, last, 0)
            ways.append((cost + 2, "D" + edits, lines))
            if faults[i] not in ("blank", "duplicate"):
                stays = 5 if faults[i] else 0
                if (last, role[:1]) in FOLLOWS:
                    ways.append(step(stays, "K", role[:1], role, text, best(i + 1, role[:1], 0)))
                ways += [step(stays + 1, "R", r[0], r, text, best(i + 1, r[0], 0)) for r in ("user", "assistant") if (last, r[0]) in FOLLOWS]
        return min(ways, default=(10**9, "", ()))

    def step(cost, edit, _, role, text, rest):
        return cost + rest[0], edit + rest[1], (f"{role}:{text}", *rest[2])

    cost, audit, lines = best(0, "", 0)
    turns = {r[0] for r in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    count = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *count, illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made-up chats with all kinds of damage; one is longer than a block, some lack keys or turn numbers."""
    rng = random.Random(2)
    out = []
    for conv in [*range(150), None]:
        turn = 0
        for _ in range(90 if conv == 7 else rng.choice([1, 2, 3, 5, 9])):
            turn += rng.choice([1, 1, 1, 2])
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice([f"Well {rng.random()}.", f"Is it {rng.random()}?\n", f"It {rng.random()}", "Yes.", "", " \n", None])
            out.append((conv, turn, role, text, "x", "y"))
            if rng.random() < 0.1:
                out.append(out[-1])
    return out + [(200, None, "user", "One.", "x", "y"), (200, 3, "assistant", "Two.", "x", "y")]


@pytest.mark.parametrize("block_bits", [20, 3])
def test_repairs_equal_the_cheapest_of_all_edits(spark, rows, block_bits):
    repaired = conversations.repair_turns(spark.createDataFrame(rows, SCHEMA), block_bits=block_bits)
    found = {r[0]: tuple(r)[1:] for r in conversations.describe_repairs(repaired).collect()}
    keys = {r[0] for r in rows}
    assert len(found) == len(keys)
    for key in keys:
        assert found[None if key is None else str(key)] == plain([r for r in rows if r[0] == key]), key


def test_repaired_turns_alternate(spark, rows):
    repaired = conversations.repair_turns(spark.createDataFrame(rows, SCHEMA)).where("edit != 'D'").orderBy("conversation", "at", "step")
    roles: dict[str | None, str] = {}
    for row in repaired.collect():
        roles[row.conversation] = roles.get(row.conversation, "") + row.role[0]
    assert all(set(r.removeprefix("s").split("ua")) == {""} for r in roles.values())


def test_no_turns(spark):
    repaired = conversations.repair_turns(spark.createDataFrame([], SCHEMA))
    assert conversations.describe_repairs(repaired).collect() == []
