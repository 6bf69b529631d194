"""Column cleansing helpers.  Each returns a ``Column`` (or takes a ``DataFrame``
when it rewrites several columns), so Catalyst folds them into one projection
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(col: str | Column, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when ``sep`` is absent.

    ``'name/other'`` -> ``'name'``, ``'name / sub'`` -> ``'name '`` (not trimmed),
    ``'/x'`` -> ``''``.  NULL stays NULL.
    """
    return F.split_part(_col(col), F.lit(sep), F.lit(1))


def impute_when(col: str | Column, cond: Column, value: object) -> Column:
    """Fill a NULL with ``value`` only where ``cond`` holds."""
    c = _col(col)
    return F.when(cond & c.isNull(), F.lit(value)).otherwise(c)


def clamp_non_negative(col: str | Column) -> Column:
    """The value when it is >= 0; otherwise 0.  NULL also becomes 0."""
    c = _col(col)
    return F.when(c >= 0, c).otherwise(F.lit(0).cast("bigint"))


def abs_or_zero(col: str | Column) -> Column:
    """Absolute value; NULL becomes 0."""
    return F.coalesce(F.abs(_col(col)), F.lit(0.0))


def line_value(qty: str | Column, amount: str | Column) -> Column:
    """Quantity times unit amount, unrounded."""
    return _col(qty) * _col(amount)


def flag_equals(col: str | Column, value: object) -> Column:
    """True where the column equals ``value``; never NULL (NULL gives false)."""
    return _col(col).eqNullSafe(F.lit(value))


def split_codes(col: str | Column, sep: str = ",") -> Column:
    """Distinct codes of a separated list, each trimmed of surrounding spaces,
    empty codes removed.  NULL gives an empty array."""
    parts = F.transform(F.split(_col(col), F.lit(sep), -1), lambda x: F.trim(x))
    return F.array_distinct(F.filter(F.coalesce(parts, F.array()), lambda x: x != F.lit("")))
