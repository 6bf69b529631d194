"""Steps of order lines through the status classes, on hand-derived rows."""

from __future__ import annotations

import datetime as dt

from starmart.plans import updates
from tests.rows import GOLDEN_ROWS, raw_frame, updates_frame, with_changes


def test_steps_and_delivery_days(spark):
    shipped = with_changes(GOLDEN_ROWS[6], index=1, date="05-01-22", status="Shipped", fulfilment="Merchant")
    delivered = with_changes(shipped, status="Shipped - Delivered to Buyer")
    at = [dt.datetime(2022, 5, day, 12) for day in (3, 5, 6, 9)]
    rows = [("f1", at[0], *shipped), ("f2", at[1], *delivered), ("f2", at[1], *delivered), ("f3", at[2], *shipped)]
    rows += [("f4", at[3], *delivered), ("f4", at[3], *with_changes(delivered, index=2, date=None))]
    initial = [shipped, with_changes(delivered, index=3)]
    raw, feed = raw_frame(spark, initial), updates_frame(spark, rows)
    steps = updates.line_version_timeline(raw, feed).orderBy("index", "step").collect()
    assert [(r["index"], r.step, r.order_status, r.entered_at, r.left_at, r.days_from_order) for r in steps] == [
        (1, 1, "shipped", None, at[1], None),
        (1, 2, "delivered", at[1], at[2], 4),
        (1, 3, "shipped", at[2], at[3], 5),
        (1, 4, "delivered", at[3], None, 8),
        (2, 1, "delivered", at[3], None, None),
        (3, 1, "delivered", None, None, None),
    ]
    days = updates.delivery_days_by_service_level(raw, feed).collect()
    assert [tuple(r) for r in days] == [("expedited", "merchant", 1, 4.0, 4.0, 4)]
