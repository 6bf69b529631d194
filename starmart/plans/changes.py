"""The difference that re-exports make to the cleaned sales lines, row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.sales import CLEAN_COLUMNS, LINE_KEY, clean_sales, stage_sales
from starmart.plans.updates import newest_versions, update_versions
from starmart.sources import RAW_SALES_COLUMNS


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """How to turn ``before`` into ``after``: ``key``, ``change`` (``insert``,
    ``update`` or ``delete``), ``changed_columns`` (of updates), then the other
    columns as they are after the change, or were before a delete.

    Both sides have the same columns, and ``key`` is unique and never NULL in
    each.  Rows that are equal, NULL to NULL, are left out.
    """
    values = [c for c in before.columns if c != key]
    old = before.select(F.col(key), F.struct(*values).alias("old"))
    new = after.select(F.col(key), F.struct(*values).alias("new"))
    both = old.join(new, key, "full_outer")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in values]), lambda name: name.isNotNull()
    )
    one_sided = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
    named = both.select(
        key,
        F.coalesce(one_sided, F.lit("update")).alias("change"),
        F.when(one_sided.isNull(), changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.coalesce("new", "old").alias("row"),
    )
    return named.where("change != 'update' OR size(changed_columns) > 0").select(key, "change", "changed_columns", "row.*")


def _same_line(left: str, right: str) -> Column:
    """Equal line keys, NULL to NULL."""
    first, *others = (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in LINE_KEY)
    for other in others:
        first &= other
    return first


def sales_change_feed(raw: DataFrame, updates: DataFrame, states: DataFrame) -> DataFrame:
    """The cleaned lines that ``updates`` inserted, changed or deleted.

    A re-export can change only the lines of the orders and SKUs that it names,
    now or before; it may also displace a line of the same order and SKU, or
    bring one back.  Only these lines are cleaned and compared.
    """
    raw = raw.select(*RAW_SALES_COLUMNS)
    restated = newest_versions(update_versions(updates)).select(*RAW_SALES_COLUMNS)
    replaced = raw.join(restated.select("index"), "index", "left_semi")
    touched = replaced.select(*LINE_KEY).union(restated.select(*LINE_KEY)).distinct()
    before = raw.alias("line").join(touched.alias("touched"), _same_line("line", "touched"), "left_semi")
    after = before.join(restated.select("index"), "index", "left_anti").unionByName(restated)
    cleaned = [clean_sales(stage_sales(rows), states).select(*CLEAN_COLUMNS) for rows in (before, after)]
    return row_changes(*cleaned, "row_id")
