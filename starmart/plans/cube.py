"""Totals of the sales lines at every level of time, destination and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = ("day", "month", "year", "all")
LEVEL_COLUMNS = ["period", "period_start", "all_states", "ship_state", "all_categories", "category"]


def _levels(date: Column, state: Column, category: Column) -> Column:
    """The sixteen groups that a line belongs to."""
    nothing = F.lit(None).cast("string")
    starts = {"day": date, "month": F.trunc(date, "month"), "year": F.trunc(date, "year"), "all": F.lit(None).cast("date")}
    return F.array(
        *[
            F.struct(
                F.lit(period).alias("period"),
                starts[period].alias("period_start"),
                F.lit(all_states).alias("all_states"),
                (nothing if all_states else state).alias("ship_state"),
                F.lit(all_categories).alias("all_categories"),
                (nothing if all_categories else category).alias("category"),
            )
            for period in PERIODS
            for all_states in (False, True)
            for all_categories in (False, True)
        ]
    )


def sales_cube(lines: DataFrame) -> DataFrame:
    """Orders, lines, units and revenue by day, month, year and over all time, each
    by destination state or over all, and by category or over all.

    Orders are counted exactly without comparing ids at every level.  The lines of
    an order are brought together once, reduced to the different groups that they
    belong to, and each of these gets one order more.  The other figures add up
    from day, state and category.  A NULL date, state or category is a group of its
    own, and lines without an order id count in no order.
    """
    place = ["order_date", "ship_state", "category"]
    cells = lines.groupBy("order_id", *place).agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("order_value").alias("revenue")
    )
    by_order = cells.where("order_id IS NOT NULL").groupBy("order_id").agg(F.collect_list(F.struct(*place)).alias("places"))
    groups = F.array_distinct(F.flatten(F.transform("places", lambda p: _levels(p["order_date"], p["ship_state"], p["category"]))))
    none = F.lit(None)
    orders = by_order.select(F.explode(groups).alias("level")).select(
        "level.*", F.lit(1).alias("orders"), F.lit(0).alias("lines"), none.cast("long").alias("units"), none.cast("double").alias("revenue")
    )
    summed = cells.groupBy(*place).agg(*[F.sum(c).alias(c) for c in ("lines", "units", "revenue")])
    totals = summed.select(F.explode(_levels(*map(F.col, place))).alias("level"), "lines", "units", "revenue").select(
        "level.*", F.lit(0).alias("orders"), "lines", "units", "revenue"
    )
    return totals.unionByName(orders).groupBy(*LEVEL_COLUMNS).agg(*[F.sum(c).alias(c) for c in ("orders", "lines", "units", "revenue")])
