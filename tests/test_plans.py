"""Physical plans stay on the JVM, prune columns, push filters and reduce
hot keys before the shuffle."""

from __future__ import annotations

import pytest

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prefix_filter_is_pushed_to_the_scan(spark, small_dir):
    from starmart.operators import filter_prefix
    from starmart.sources import read_table

    df = filter_prefix(read_table(spark, small_dir, "sale_report"), "ship_state", "Kot")
    assert "StringStartsWith(ship_state,Kot)" in plan_text(df)
