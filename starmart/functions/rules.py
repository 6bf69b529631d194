"""Ordered classification rules compiled to one ``CASE WHEN`` expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One rule: ``kind`` is ``'equals'``, ``'in'`` or ``'prefix'``."""

    kind: str
    values: tuple[str, ...]
    result: str

    def condition(self, col: Column) -> Column:
        if self.kind == "equals":
            return col == F.lit(self.values[0])
        if self.kind == "in":
            return col.isin(*self.values)
        if self.kind == "prefix":
            # Case-sensitive LIKE 'x%'; pushed to Parquet as StringStartsWith.
            return col.startswith(self.values[0])
        raise ValueError(f"unknown rule kind {self.kind!r}")


def equals(value: str, result: str) -> Rule:
    return Rule("equals", (value,), result)


def one_of(values: Sequence[str], result: str) -> Rule:
    return Rule("in", tuple(values), result)


def prefix(value: str, result: str) -> Rule:
    return Rule("prefix", (value,), result)


def classify(col: str | Column, rules: Sequence[Rule], default: str) -> Column:
    """First matching rule wins; NULL and anything unmatched get ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for rule in rules:
        cond = rule.condition(c)
        expr = F.when(cond, F.lit(rule.result)) if expr is None else expr.when(cond, F.lit(rule.result))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
