"""Publishing checked marts together, versions valid on a date, and forecasts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starmart.operators import attach_valid_version
from starmart.plans.forecasts import forecast_category_demand
from tests.rows import GOLDEN_ROWS, with_changes

GOOD = with_changes(GOLDEN_ROWS[3], b2b=False)
BROKEN = with_changes(GOLDEN_ROWS[5], date=None, currency="EUR", ship_country="in", size=None, ship_service_level="Slow")


def test_valid_version_like_brute_force(spark):
    draw = random.Random(5)
    history = []
    for key in ("a", "b", "c", None):
        instants = sorted(draw.choices(range(1, 20), k=6))  # some equal, with gaps between versions
        history += [(key, "x", f"{key}{i}", start, end) for i, (start, end) in enumerate(zip(instants[::2], instants[1::2]))]
    history += [("a", "x", "last", 20, None), ("d", "x", "always", None, None), ("d", None, "never", None, None)]
    rows = [(i, draw.choice(["a", "b", "c", "d", "e", None]), draw.choice(["x", None]), draw.choice([None, *range(25)])) for i in range(300)]
    expected = {}
    for i, key, part, at in rows:
        mine = [h for h in history if None not in (key, part, at) and h[:2] == (key, part)]
        mine.sort(key=lambda h: (h[3] is not None, h[3] or 0, h[4] is None, h[4] or 0))
        found = [(n, h[2]) for n, h in enumerate(mine, 1) if (h[3] is None or h[3] <= at) and (h[4] is None or at < h[4])]
        expected[i] = found[0] if found else (None, None)
    frame = spark.createDataFrame(history, "k string, part string, name string, f long, t long")
    frame = frame.select("k", "part", "name", F.timestamp_seconds("f").alias("valid_from"), F.timestamp_seconds("t").alias("valid_to"))
    df = spark.createDataFrame(rows, "id long, k string, part string, at long")
    result = attach_valid_version(df, frame, ["k", "part"], F.timestamp_seconds("at"), "version", ["name"]).collect()
    assert len(result) == len(rows) and {r.id: (r.version, r.name) for r in result} == expected
    assert {v for v in expected.values()} >= {(None, None), (1, "always"), (4, "last")}


def test_forecast_follows_trend_and_weekdays(spark):
    start = dt.date(2025, 3, 3)

    def sold(day: dt.date) -> int:
        return (100 + (day - start).days // 2) * (2 if day.weekday() == 5 else 1)

    days = [start + dt.timedelta(n) for n in range(-140, 28)]
    rows = [("kurta", day, sold(day)) for day in days] + [(None, days[3], 1), ("late", start, 9), ("kurta", None, 10**6)]
    lines = spark.createDataFrame(rows, "category string, order_date date, quantity long")
    found = forecast_category_demand(lines, start).collect()
    assert len({(r.category, r.order_date) for r in found}) == len(found) == 56
    assert all(0 <= r.units < 1 for r in found if r.category is None)
    for r in found:
        if r.category:
            assert r.units == pytest.approx(sold(r.order_date), rel=0.12)
    same = forecast_category_demand(lines.where(F.col("order_date") < start), start)
    assert same.exceptAll(forecast_category_demand(lines, start)).count() == 0
    assert forecast_category_demand(lines, days[0]).count() == 0
