"""Aggregation helpers: shares of a total, ranks and top-k.

Grand totals are uncorrelated scalar subqueries over the already aggregated
rows: one extra value, no cross join and nothing collected to the driver.
Totals within a group use a window partitioned by that group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grand_total(df: DataFrame, col: str) -> Column:
    """The sum of ``col`` over all rows of ``df``, as a scalar subquery."""
    return df.agg(F.sum(F.col(col))).scalar()


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL when the denominator is 0 or NULL.  The
    denominator is referenced once, so a scalar subquery runs once."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def share_of_total(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out`` = ``col`` / sum of ``col`` over all rows (NULL if that is 0)."""
    return df.withColumn(out, ratio(F.col(col), grand_total(df, col)))


def share_within(df: DataFrame, col: str, group: Sequence[str], out: str) -> DataFrame:
    """Add ``out`` = ``col`` / sum of ``col`` over rows of the same ``group``."""
    w = Window.partitionBy(*group)
    return df.withColumn(out, ratio(F.col(col), F.sum(F.col(col)).over(w)))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order_by`` with consecutive ranks 1..k.

    ``orderBy().limit(k)`` runs as a per-partition top-k merged on one task,
    so only ``k`` rows per partition move; the rank is numbered over those
    ``k`` rows only.
    """
    best = df.orderBy(*order_by).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group with ranks 1..k (row_number)."""
    w = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dense_revenue_rank(df: DataFrame, group: Sequence[str], value: str, rank_col: str = "rank") -> DataFrame:
    """Rank within each group by ``value`` descending: 1 plus the number of
    strictly greater values (ties share a rank, the next rank skips)."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.withColumn(rank_col, F.rank().over(w))
