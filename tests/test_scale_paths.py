"""The paths large inputs take: shuffle joins when a dimension is too large
to broadcast, and a line key holding a third of all rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from starmart.operators import joins, keep_lowest_id, one_per_key, versions
from starmart.plans.updates import newest_rows, newest_versions, update_versions
from starmart.sources import store
from tests.compare import diff
from tests.rows import GOLDEN_ROWS, raw_frame, updates_frame, with_changes


def test_ids_near_and_far_apart_are_left_out(spark, monkeypatch):
    ids = [-40_000, -7, 0, 1, 8, 32_768, 32_769, 100_000]
    df = spark.createDataFrame([(i, str(i)) for i in ids], "id long, text string")
    gone = spark.createDataFrame([(i,) for i in (-7, 0, 8, 8, 9, 32_768, 10**12)], "id long")
    for most in (joins.BITMAPS_MAX, 1):
        monkeypatch.setattr(joins, "BITMAPS_MAX", most)
        got = joins.without_ids(df, gone, "id")
        assert got.columns == df.columns
        assert sorted(r.id for r in got.collect()) == [-40_000, 1, 32_769, 100_000]


def test_lines_never_restated_are_not_moved(spark):
    """However many lines are restated, the others of the export are not sorted or sent."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed = updates_frame(spark, [("f1", dt.datetime(2022, 6, 1), *with_changes(GOLDEN_ROWS[0], qty=9))])
        rows = newest_rows(raw_frame(spark), feed)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        got = {r["index"]: r.qty for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" not in plan
    assert len(got) == len(GOLDEN_ROWS)
    assert got[GOLDEN_ROWS[0][0]] == 9


def test_versions_are_sorted_after_they_are_divided(spark):
    """No task sorts all rows that it reads of a file."""
    feed = updates_frame(spark, [("f1", dt.datetime(2022, 6, day), *with_changes(GOLDEN_ROWS[0], qty=day)) for day in (1, 3, 2)])
    newest = newest_versions(update_versions(feed))
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Sort ")
    assert [r.qty for r in newest.collect()] == [3]


def test_duplicates_are_found_without_sorting_all_ids(spark):
    """However many lines there are, no task puts all their ids in order to compare them."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = keep_lowest_id(raw_frame(spark), ["order_id", "sku"], "index")
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" not in plan


def test_lines_of_many_members_are_not_moved(spark, monkeypatch):
    """Attributes of more members than can be broadcast are read where the lines are."""
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 2)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        members = one_per_key(spark.range(8).selectExpr("id", "id % 4 AS k", "id * 10 AS a"), ["k"], ["a"], "id")
        plan = members._jdf.queryExecution().executedPlan().toString()
        got = sorted(tuple(r) for r in members.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" not in plan
    assert got == [(0, 0), (1, 10), (2, 20), (3, 30)]


def test_only_rows_with_rare_keys_are_sent_to_a_large_history(spark, monkeypatch):
    """Frequent keys, with and without versions, rare ones and NULL give the same rows as a small history does."""
    keys = ["a"] * 6 + ["gone"] * 6 + ["b", "c", "d", None, None]
    df = spark.createDataFrame([(i, k, dt.datetime(2024, 1, 1 + i % 4)) for i, k in enumerate(keys)], "id long, k string, at timestamp")
    bounds = [(None, dt.datetime(2024, 1, 3)), (dt.datetime(2024, 1, 3), None)]
    history = spark.createDataFrame(
        [(k, f"{k}{i}", *bound) for k in ("a", "b", "c", "e") for i, bound in enumerate(bounds)],
        "k string, name string, valid_from timestamp, valid_to timestamp",
    )
    kept = []

    def attached():
        result = versions.attach_valid_version(df, history, ["k"], F.col("at"), "version", ["name"], lambda rows: kept.append(rows) or rows)
        return result.columns, sorted(result.collect(), key=lambda r: r.id)

    small = attached()
    assert not kept
    monkeypatch.setattr(versions, "BROADCAST_MAX_ROWS", 4)
    assert attached() == small
    assert len(kept) == 1
    assert [r.name for r in small[1]][:4] == ["a0", "a0", "a1", "a1"]
