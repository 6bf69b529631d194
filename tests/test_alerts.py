"""Stuck lines by following every line's versions, in any split of the stream."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb
from starmart.streaming import stuck_lines

DAY = dt.timedelta(days=1)


def test_stuck_lines_by_hand(spark):
    start = dt.datetime(2022, 1, 1)

    def line(index, *steps):
        return [(index, start + day * DAY, f"f{day}", status, f"o{day}") for day, status in steps]

    rows = [
        *line(1, (0, "pending"), (20, "pending"), (31, "shipped"), (40, "delivered")),  # the second version doesn't restart the clock
        *line(2, (0, "pending"), (30, "shipped"), (50, "delivered")),  # thirty days are not too long
        *line(3, (5, "delivered"), (10, "shipped")),  # still under way when the newest row came
        *line(4, (60, "pending")),
        *line(5, (0, "shipped"), (40, "pending"), (45, "shipped")),
    ]
    schema = "index long, exported_at timestamp, export_file string, order_status string, order_id string"
    found = stuck_lines(spark.createDataFrame(rows * 2, schema)).collect()
    assert {(r["index"], (r.entered_at - start).days, r.order_status, r.order_id, (r.alert_at - r.entered_at).days) for r in found} == {
        (1, 0, "pending", "o0", 30),
        (3, 10, "shipped", "o10", 30),
        (5, 0, "shipped", "o0", 30),
    }
    assert len(found) == 3
