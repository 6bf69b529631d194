"""Change feed, state suggestions, SKU pairs and column profiles, each against
a plain version over small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.operators import profile_columns
from starmart.plans import baskets, changes, mappings
from tests.compare import diff
from tests.rows import GOLDEN_ROWS, lookup_frame, raw_frame, updates_frame, with_changes


def exported(day: int, *rows):
    return [(f"f{day}", dt.datetime(2022, 10, day), *row) for row in rows]


def test_change_feed_by_hand(spark):
    raw = GOLDEN_ROWS[2:6]
    moved = with_changes(raw[1], order_id="A-1", index=3)  # takes nothing: index 2 has that order and SKU
    feed = exported(1, with_changes(raw[3], qty=4, amount=11.0), moved) + exported(2, with_changes(raw[2], index=1), raw[0])
    found = changes.sales_change_feed(raw_frame(spark, raw), updates_frame(spark, feed), lookup_frame(spark)).collect()
    assert {r.row_id: (r.change, r.changed_columns) for r in found} == {
        1: ("insert", []),  # has the order and SKU of line 4, which makes way
        3: ("delete", []),
        4: ("delete", []),
        5: ("update", ["quantity", "amount", "order_value"]),
    }
    assert next(r for r in found if r.row_id == 5).quantity == 4


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("block_texts", [1000, 3])
def test_nearest_texts_by_brute_force(spark, monkeypatch, block_texts):
    monkeypatch.setattr(mappings, "BLOCK_TEXTS", block_texts)
    rng = random.Random(1)
    texts = {"".join(rng.choices("abō ", k=rng.randrange(9))) for _ in range(60)} | {"x" * 60, ""}
    known = {"".join(rng.choices("abō ", k=rng.randrange(1, 9))) for _ in range(10)} | {"x" * 50}
    frames = [spark.createDataFrame([(t,) for t in each], "t string") for each in (texts, known)]
    found = {r.text: (r.distance, r.nearest) for r in mappings.nearest_texts(*frames).collect()}
    assert found == {t: min((edit_distance(t, k), k) for k in known) for t in texts}
    nothing = mappings.nearest_texts(frames[0], frames[1].limit(0)).collect()
    assert len(nothing) == len(texts) and {(r.distance, r.nearest) for r in nothing} == {(None, None)}


def test_suggested_states(spark):
    lines = spark.createDataFrame([("Tarnshaa ",), ("tarnshaa",), ("Velkora",), ("unknown",), ("qq",)], "ship_state string")
    found = {tuple(r) for r in mappings.suggest_state_mappings(lines, lookup_frame(spark)).collect()}
    assert found == {("tarnshaa", 2, "tarnisha", 2), ("qq", 1, "elrisa", 6)}


def test_pairs_of_large_and_small_orders(spark):
    rng = random.Random(5)
    orders = {f"o{i}": {f"s{rng.randrange(30)}" for _ in range(rng.choice([1, 2, 3, 25]))} for i in range(40)}
    rows = [(o, s) for o, skus in orders.items() for s in skus for _ in range(rng.choice([1, 2]))] + [(None, "s1"), ("o1", None)]
    both, single = Counter(), Counter()
    for skus in orders.values():
        single.update(skus)
        both.update(itertools.combinations(sorted(skus), 2))
    lines = spark.createDataFrame(rows, "order_id string, sku string")
    for group_skus in (500, 4):
        found = {(r.sku_a, r.sku_b): tuple(r)[2:] for r in baskets.skus_bought_together(lines, group_skus).collect()}
        assert found.keys() == both.keys()
        for (a, b), n in both.items():
            assert found[a, b] == (n, single[a], single[b], pytest.approx(n * len(orders) / (single[a] * single[b])))


def test_a_large_order_is_paired_in_many_groups(spark):
    members = spark.createDataFrame([("one", str(i)) for i in range(3000)], "order_id string, sku string")
    pairs = baskets.pairs_within(members, "order_id", "sku", 500)
    assert pairs.count() == 3000 * 2999 // 2
    tasks = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1


def test_profile_by_counting(spark):
    rows = [("a", 1, 0.0, True), ("A ", 1, -0.0, None), ("", None, 2.5, None), (None, 3, None, None), ("a", 3, 2.5, None), (" ", 3, 1.0, None)]
    df = spark.createDataFrame(rows, "t string, n int, x double, b boolean")
    found = {r.column_name: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert found["t"] == (1, 4, 2, 2, "a")
    assert found["n"] == (1, 2, None, 3, "3")
    assert found["x"][:4] == (1, 3, None, 2)
    assert found["b"] == (5, 1, None, 1, "true")
    assert [tuple(r)[1:] for r in profile_columns(df.limit(0).select("t", "n")).orderBy("column_name").collect()] == [(0, 0, None, 0, None), (0, 0, 0, 0, None)]
