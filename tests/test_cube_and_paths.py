"""The sales cube and the status paths against counting them one by one."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from starmart.plans import cube, updates
from tests.rows import GOLDEN_ROWS, raw_frame, updates_frame, with_changes


def levels(date, state, category):
    starts = {"day": date, "month": date and date.replace(day=1), "year": date and date.replace(month=1, day=1), "all": None}
    for (period, start), all_states, all_categories in itertools.product(starts.items(), (False, True), (False, True)):
        yield period, start, all_states, None if all_states else state, all_categories, None if all_categories else category


def test_goods_that_went_out_again(spark):
    """Line 0 is delivered, returned, shipped and stays so; the returned line 3 is damaged later."""
    steps = [(0, 1, "Shipped - Returned to Seller"), (0, 3, "Shipped"), (0, 5, "Shipped - Picked Up"), (3, 2, "Shipped - Damaged")]
    rows = [(f"f{day}", dt.datetime(2022, 5, day), *with_changes(GOLDEN_ROWS[index], status=status)) for index, day, status in steps]
    found = updates.line_status_paths(raw_frame(spark, [GOLDEN_ROWS[0], GOLDEN_ROWS[3]]), updates_frame(spark, rows)).collect()
    assert {(*r.path, r.lines, r.average_days, r.shipped_again) for r in found} == {
        ("delivered", "returned", "shipped", 1, 3.0, True),
        ("returned", "exception", 1, 121.0, False),
    }
