"""Streaming and upserts of the re-export feed: the final lines equal the
batch merge whatever the batch split, arrival order, replays or restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from starmart.plans import updates
from starmart.sources import TableStore, read_table
from tests.compare import diff, spark_rows


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    raw = read_table(spark, small_dir, "sale_report")
    feed = read_table(spark, small_dir, "sale_report_updates")
    states = read_table(spark, small_dir, "state_lookup")
    return raw, feed, states


@pytest.fixture(scope="module")
def expected(inputs):
    raw, feed, states = inputs
    return spark_rows(updates.merge_sales_updates(raw, feed, states))


@pytest.fixture(scope="module")
def feed_dir(spark, inputs):
    """The feed split into six files by a hash of the row, so rows of one line
    and repeated deliveries land in different files."""
    _, feed, _ = inputs
    target = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    path = os.path.join(target, "files")
    feed.repartition(6, F.xxhash64(*feed.columns)).write.parquet(path)
    return path


def _store(spark, name):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    return TableStore(spark, root)


def test_batch_upsert_is_idempotent_and_order_free(spark, inputs, expected):
    raw, feed, states = inputs
    line_store = updates.SalesLineStore(_store(spark, "a"), states)
    line_store.initialize(raw)
    late_first = feed.where(F.col("exported_at") >= "2025-01-01")
    early = feed.where(F.col("exported_at") < "2025-01-01")
    line_store.apply(late_first, "late")
    line_store.apply(early, "early")
    line_store.apply(feed, "all")
    line_store.apply(feed, "all")
    assert not diff(spark_rows(line_store.lines()), expected)


def test_unfinished_delivery_is_not_read_and_can_be_repeated(spark, inputs, expected):
    raw, feed, states = inputs
    line_store = updates.SalesLineStore(_store(spark, "f"), states)
    assert not line_store.is_initialized()
    line_store.initialize(raw)
    before = line_store.lines().count()
    line_store.apply(feed, "batch-0")
    os.remove(os.path.join(line_store.store.path(line_store.name), "batch-0", "_SUCCESS"))  # as a stop would leave it
    assert line_store.lines().count() == before
    line_store.apply(feed, "batch-0")
    assert not diff(spark_rows(line_store.lines()), expected)
