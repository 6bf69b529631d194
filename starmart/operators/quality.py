"""Data-quality checks.

Each ``check_*`` function returns the violations of one assertion as a
DataFrame; an empty result is a pass.  :func:`run_checks` evaluates a whole
suite and reports one row per check with its failure count.  Row-level checks
of one relation (required columns, bounds, accepted values) are fused into a
single aggregation, so the relation is scanned once however many of them are
declared; uniqueness and referential checks add one aggregation or anti join
each.  A failing check never stops the others and nothing raises.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import epoch_seconds
from starmart.operators.joins import broadcast_if_small

# ---------------------------------------------------------------- violations


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value occurring more than once, with its count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_relationship(df: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL key that has no parent row.  An anti join
    only tests existence, so repeated parent keys need no de-duplication."""
    keys = broadcast_if_small(parent.select(F.col(field).alias("__parent_key")))
    child = df.where(F.col(col).isNotNull())
    return child.join(keys, child[col] == keys["__parent_key"], "left_anti")


def check_freshness(
    df: DataFrame,
    date_col: str | Column,
    as_of: datetime | str,
    warn_after_days: float = 7,
    error_after_days: float = 30,
) -> DataFrame:
    """How stale a table is from its newest date, judged at ``as_of``.

    The age is ``as_of`` minus midnight UTC of the newest non-NULL date.
    Status is ``'error'`` beyond ``error_after_days`` or when no row has a date,
    ``'warn'`` beyond ``warn_after_days``, else ``'pass'``; exactly reaching a
    threshold does not exceed it.
    """
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    newest = df.agg(F.max(c).alias("newest_order_date"))
    age_seconds = F.lit(epoch_seconds(as_of)) - F.unix_date("newest_order_date").cast("double") * 86_400.0
    age_days = age_seconds / 86_400.0
    status = (
        F.when(F.col("newest_order_date").isNull(), "error")
        .when(age_days > error_after_days, "error")
        .when(age_days > warn_after_days, "warn")
        .otherwise("pass")
    )
    return newest.select("newest_order_date", age_days.alias("age_days"), status.alias("status"))


# -------------------------------------------------------------- check suites


@dataclass(frozen=True)
class Check:
    """One declared check on ``relation.column``.

    ``kind`` is one of ``not_null``, ``unique``, ``accepted_values``, ``min``,
    ``max`` and ``relationships``; ``label`` names it in the check id
    (defaults to ``kind``, e.g. ``min_0``).  ``where`` scopes the check to the
    rows matching a SQL predicate.
    """

    relation: str
    column: str
    kind: str
    values: tuple = ()
    bound: float | None = None
    parent: str | None = None
    parent_column: str | None = None
    where: str | None = None
    label: str | None = None

    @property
    def check_id(self) -> str:
        return f"{self.relation}.{self.column}.{self.label or self.kind}"


def not_null(relation: str, *cols: str) -> list[Check]:
    return [Check(relation, c, "not_null") for c in cols]


def unique(relation: str, *cols: str) -> list[Check]:
    return [Check(relation, c, "unique") for c in cols]


def accepted_values(relation: str, col: str, values: Sequence[object], where: str | None = None) -> Check:
    return Check(relation, col, "accepted_values", values=tuple(values), where=where)


def at_least(relation: str, col: str, bound: float, label: str) -> Check:
    return Check(relation, col, "min", bound=bound, label=label)


def at_most(relation: str, col: str, bound: float, label: str) -> Check:
    return Check(relation, col, "max", bound=bound, label=label)


def relationship(relation: str, col: str, parent: str, parent_column: str | None = None) -> Check:
    return Check(relation, col, "relationships", parent=parent, parent_column=parent_column or col)


ROW_LEVEL_KINDS = ("not_null", "min", "max", "accepted_values")


def _violated(check: Check) -> Column:
    """Whether a row fails a row-level check."""
    c = F.col(check.column)
    scope = F.expr(check.where) if check.where else F.lit(True)
    if check.kind == "not_null":
        return scope & c.isNull()
    if check.kind == "min":
        return scope & (c < F.lit(check.bound))
    if check.kind == "max":
        return scope & (c > F.lit(check.bound))
    if check.kind == "accepted_values":
        return scope & c.isNotNull() & ~c.isin(*check.values)
    raise ValueError(f"not a row-level check: {check.kind}")


def _row_level_failures(check: Check) -> Column:
    """Failure count of a row-level check, as an aggregate expression."""
    if check.kind == "accepted_values":
        return F.count_distinct(F.when(_violated(check), F.col(check.column)))
    return F.count_if(_violated(check))


def failed_checks(checks: Sequence[Check]) -> Column:
    """The ids of the row-level checks among ``checks`` that a row fails, in order."""
    ids = [F.when(_violated(c), F.lit(c.check_id)) for c in checks if c.kind in ROW_LEVEL_KINDS]
    return F.filter(F.array(*ids), lambda check_id: check_id.isNotNull())


def _as_rows(one_row: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``c0..cN`` into (check_id, failures) rows."""
    pairs = [
        F.struct(F.lit(cid).alias("check_id"), F.col(f"c{i}").cast("bigint").alias("failures"))
        for i, cid in enumerate(ids)
    ]
    return one_row.select(F.explode(F.array(*pairs)).alias("r")).select("r.check_id", "r.failures")


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``tables`` (relation name -> rows).

    Returns one row per check: ``check_id``, ``relation``, ``failures`` and
    ``status`` (``'pass'`` when failures is 0, else ``'fail'``).  For
    ``unique`` and ``accepted_values`` the failures are distinct offending
    values; for the other kinds, offending rows.
    """
    parts: list[DataFrame] = []
    relations = list(dict.fromkeys(c.relation for c in checks))
    for relation in relations:
        df = tables[relation]
        mine = [c for c in checks if c.relation == relation]
        row_level = [c for c in mine if c.kind in ROW_LEVEL_KINDS]
        if row_level:
            agg = df.agg(*[_row_level_failures(c).alias(f"c{i}") for i, c in enumerate(row_level)])
            parts.append(_as_rows(agg, [c.check_id for c in row_level]).withColumn("relation", F.lit(relation)))
        for c in mine:
            scoped = df.where(c.where) if c.where else df
            if c.kind == "unique":
                failures = check_unique(scoped, c.column).agg(F.count(F.lit(1)).alias("failures"))
            elif c.kind == "relationships":
                parent = tables[c.parent]
                failures = check_relationship(scoped, c.column, parent, c.parent_column).agg(
                    F.count(F.lit(1)).alias("failures")
                )
            else:
                continue
            parts.append(failures.select(F.lit(c.check_id).alias("check_id"), "failures").withColumn("relation", F.lit(relation)))
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "check_id",
        "relation",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )
