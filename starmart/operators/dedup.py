"""Deterministic de-duplication operators.

Every operator here reduces groups before the shuffle, so a hot key (one key
holding a large share of all rows) is cut down inside each map task instead of
being funnelled whole into one reducer:

* :func:`keep_first` uses ``row_number() = 1``, which Spark plans with a
  partial ``WindowGroupLimit`` below the exchange and a final one above it;
* :func:`one_per_key` and :func:`first_of_group` are hash/sort aggregates with
  map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators import joins

_RN = "__rn"


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep one row per key: the first by ``order_by``.

    NULL keys form one group.  ``order_by`` must make the choice unique (for
    instance end with a unique row id), or the survivor is arbitrary.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_lowest_id(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Keep one row per key: the one with the lowest ``id_col``.

    ``id_col`` must be a whole number, unique and never NULL.  A narrow hash
    aggregate (partial in every map task, so a hot key is reduced before it moves)
    finds the id that each key keeps, and :func:`~starmart.operators.joins.with_ids`
    picks the rows, so only keys and ids are sent, never whole rows, however many
    keys repeat.  NULL keys form one group.
    Same result as :func:`keep_first` ordered by ``id_col``.
    """
    kept = df.groupBy(*keys).agg(F.min(id_col).alias(id_col))
    return joins.with_ids(df, kept, id_col)


def one_per_key(
    df: DataFrame, keys: Sequence[str], attrs: Sequence[str], order_by: str
) -> DataFrame:
    """One row per key, carrying ``attrs`` from the row with the lowest
    ``order_by`` (a unique, never NULL row id).  With no attributes this is a
    ``distinct`` of the keys.  Output columns are ``keys`` then ``attrs``.

    The first row id per key is a hash aggregate of fixed-width values with
    map-side partial aggregation; the attributes are then fetched from the rows
    with those ids, which stay where they are.
    """
    if not attrs:
        return df.select(*keys).distinct()
    firsts = df.groupBy(*keys).agg(F.min(F.col(order_by)).alias(order_by)).select(order_by)
    return _rows_by_id(df, firsts, order_by).select(*keys, *attrs)


def _rows_by_id(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows with one of the ``ids``, which are broadcast: as they are while they are few, else as bitmaps."""
    if joins.fits_in(ids, joins.BROADCAST_MAX_ROWS):
        return df.join(F.broadcast(ids), id_col, "left_semi")
    return joins.with_ids(df, ids, id_col)


def members_of_key_sets(
    df: DataFrame,
    specs: Mapping[str, tuple[Sequence[str], Sequence[str]]],
    order_by: str,
    keep=None,
) -> DataFrame:
    """:func:`one_per_key` for several key sets, from one pass over ``df``.

    ``specs`` maps a name to ``(keys, attrs)``.  One grouping-sets hash
    aggregate (rows expanded once per set before the map-side partial
    aggregation, one shuffle) finds every set's members and their first row
    id (``order_by`` must be unique and never NULL); a second join fetches
    the attributes of those rows.  Returns the combined members, with a
    ``__set`` column naming each row's set; split it with
    :func:`split_key_sets`.  ``keep`` (for instance writing to the checkpoint
    folder) is applied to the aggregate before its size is checked and to the
    result, so the aggregation over ``df`` runs once.
    """
    names = list(specs)
    columns = list(dict.fromkeys(k for keys, _ in specs.values() for k in keys))
    grouping = df.groupingSets([[F.col(k) for k in specs[n][0]] for n in names], *columns)
    agg = grouping.agg(F.grouping_id().alias("__gid"), F.min(F.col(order_by)).alias("__first"))
    width = len(columns)
    set_name = None
    for name in names:
        keys = set(specs[name][0])
        gid = sum(1 << (width - 1 - i) for i, c in enumerate(columns) if c not in keys)
        set_name = (F.when(F.col("__gid") == gid, F.lit(name)) if set_name is None
                    else set_name.when(F.col("__gid") == gid, F.lit(name)))
    members = agg.withColumn("__set", set_name).drop("__gid")
    if keep is not None:
        members = keep(members)
    attrs = list(dict.fromkeys(a for _, spec_attrs in specs.values() for a in spec_attrs))
    if not attrs:
        return members
    with_attrs = [n for n in names if specs[n][1]]
    wanted = members.where(F.col("__set").isin(*with_attrs)).select(F.col("__first").alias(order_by)).distinct()
    firsts = _rows_by_id(df, wanted, order_by).select(
        F.col(order_by).alias("__first"), *[F.col(a).alias(f"__attr_{a}") for a in attrs]
    )
    result = members.join(firsts, "__first", "left")
    return keep(result) if keep is not None else result


def split_key_sets(
    members: DataFrame, specs: Mapping[str, tuple[Sequence[str], Sequence[str]]]
) -> dict[str, DataFrame]:
    """The members of each key set of :func:`members_of_key_sets`, as
    ``keys`` then ``attrs`` columns."""
    out = {}
    for name, (keys, attrs) in specs.items():
        rows = members.where(F.col("__set") == name)
        out[name] = rows.select(*keys, *[F.col(f"__attr_{a}").alias(a) for a in attrs])
    return out


def first_of_group(df: DataFrame, keys: Sequence[str], order_col: str, carry: Sequence[str]) -> DataFrame:
    """Per key: the lowest ``order_col`` and ``carry`` columns of that row,
    as ``kept_<order_col>`` and ``kept_<name>``."""
    picked = F.min_by(F.struct(F.col(order_col), *[F.col(c) for c in carry]), order_col).alias("__first")
    return df.groupBy(*keys).agg(picked).select(
        *keys,
        F.col(f"__first.{order_col}").alias(f"kept_{order_col}"),
        *[F.col(f"__first.{c}").alias(f"kept_{c}") for c in carry],
    )


def null_safe_join_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Equality on each column pair with NULL equal to NULL.

    Spark still plans a hash or sort-merge join on such keys.
    """
    cond = None
    for lcol, rcol in pairs:
        term = left[lcol].eqNullSafe(right[rcol])
        cond = term if cond is None else cond & term
    return cond


def dropped_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Rows that :func:`keep_first` would discard, each with the kept row's
    ``order_col`` (``kept_<order_col>``) and ``carry`` columns.

    The kept rows are found by a partially aggregated ``min_by``; joining them
    back is an equi-join with at most one match per row, and adaptive
    execution splits a skewed key's partition.
    """
    kept = first_of_group(df, keys, order_col, carry)
    renamed = kept.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        *[c for c in kept.columns if c.startswith("kept_")],
    )
    cond = null_safe_join_condition(df, renamed, [(k, f"__k_{k}") for k in keys])
    joined = df.join(renamed, cond, "inner")
    return joined.where(F.col(order_col) != F.col(f"kept_{order_col}")).drop(
        *[f"__k_{k}" for k in keys]
    )
