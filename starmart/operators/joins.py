"""Lookup and dimension-key joins.

All joins here are left outer equi-joins, so no input row is lost.  A side is
broadcast only after its row count has been checked against a bound
(:func:`broadcast_if_small`); beyond the bound Spark's shuffle join is used,
and adaptive execution may still switch to a broadcast from measured sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast without a shuffle.  Dimension rows
# are narrow (a few short strings, about 100 bytes), so a broadcast stays near
# 50 MB per executor; larger sides take a shuffle join.
BROADCAST_MAX_ROWS = 500_000

# Ids in one of Spark's bitmaps, which takes 4 kB, and most bitmaps that are broadcast.
BITMAP_IDS = 32_768
BITMAPS_MAX = 25_000


def fits_in(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.  Reads no more than
    ``max_rows + 1`` rows to find out."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its checked size is within the bound
    (:data:`BROADCAST_MAX_ROWS` unless given)."""
    bound = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return F.broadcast(df) if fits_in(df, bound) else df


def without_ids(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``df`` whose whole number ``id_col`` is not in the column of that
    name in ``ids``, where it may repeat.

    Ids that lie close together, such as row numbers, go to every task as bitmaps,
    one bit for each, so the rows of ``df`` stay where they are.  They may lie in
    several ranges far apart.  If those of ``df`` take more than :data:`BITMAPS_MAX`
    bitmaps, it is an anti join.
    """
    return _join_ids(df, ids, id_col, "left_anti")


def with_ids(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``df`` whose whole number ``id_col`` is in ``ids``: the opposite of
    :func:`without_ids`, by the same bitmaps."""
    return _join_ids(df, ids, id_col, "left_semi")


def _join_ids(df: DataFrame, ids: DataFrame, id_col: str, how: str) -> DataFrame:
    number, place = F.bitmap_bucket_number(id_col), F.bitmap_bit_position(id_col)
    lowest, highest = df.agg(F.min(id_col), F.max(id_col)).first()
    if lowest is None:
        return df.join(ids.select(id_col), id_col, how)
    known = ids.select(id_col).where(F.col(id_col).between(lowest, highest))
    most = min(BITMAPS_MAX, BROADCAST_MAX_ROWS)
    if highest - lowest >= most * BITMAP_IDS:
        used = df.select(number.alias("__used")).distinct()
        if not fits_in(used, most):
            return df.join(ids.select(id_col), id_col, how)
        known = known.join(F.broadcast(used), number == F.col("__used"), "left_semi")
    placed = known.select(number.alias("__bitmap"), place.alias("__place"))
    if how == "left_semi":  # ids of an aggregate lie anywhere: sent as they are, they take less than bitmaps of every task
        placed = placed.repartition("__bitmap")
    bitmaps = placed.groupBy("__bitmap").agg(F.bitmap_construct_agg("__place").alias("__ids"))
    byte = F.conv(F.hex(F.substring("__ids", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    present = F.getbit(byte, (place % 8).cast("int")) == 1
    return df.join(F.broadcast(bitmaps), (number == F.col("__bitmap")) & present, how)


def reduce_lookup(lookup: DataFrame, key: str, value: str, priority: str) -> DataFrame:
    """One row per lookup key: the value with the lowest priority."""
    return lookup.groupBy(key).agg(F.min_by(F.col(value), F.col(priority)).alias(value))


def resolve_lookup(
    df: DataFrame,
    col: str | Column,
    lookup: DataFrame,
    key: str,
    value: str,
    priority: str,
    out_col: str,
    matched_col: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Map ``upper(col)`` through a code lookup, keeping the value when no code
    matches.

    The lookup is first reduced to one row per code (lowest ``priority``), so
    repeated codes never multiply rows, then joined (broadcast when its checked
    size allows).  ``out_col`` holds the mapped name exactly as the lookup
    gives it, else ``col`` unchanged; ``matched_col`` (optional) says whether a
    code matched.
    """
    c = F.col(col) if isinstance(col, str) else col
    small = reduce_lookup(lookup, key, value, priority).select(
        F.col(key).alias("__lk_key"), F.col(value).alias("__lk_value")
    )
    # Reducing only removes rows, so checking the lookup as given bounds the
    # reduced one, without running the reduction twice.
    if fits_in(lookup, BROADCAST_MAX_ROWS if max_rows is None else max_rows):
        small = F.broadcast(small)
    joined = df.withColumn("__lk_probe", F.upper(c)).join(
        small, F.col("__lk_probe") == F.col("__lk_key"), "left"
    )
    out = joined.withColumn(out_col, F.coalesce(F.col("__lk_value"), c))
    if matched_col:
        out = out.withColumn(matched_col, F.col("__lk_key").isNotNull())
    return out.drop("__lk_probe", "__lk_key", "__lk_value")


def attach_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    sk: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Fetch a dimension's key by equality on ``on`` (one or several columns).

    Equality never holds for NULL, so a NULL part gives a NULL key.  The row is
    kept either way.
    """
    right = dim.select(*[F.col(c).alias(f"__d_{c}") for c in on], F.col(sk))
    right = broadcast_if_small(right, max_rows)
    cond = None
    for c in on:
        term = df[c] == right[f"__d_{c}"]
        cond = term if cond is None else cond & term
    return df.join(right, cond, "left").drop(*[f"__d_{c}" for c in on])


def attach_composite_key(
    df: DataFrame, dim: DataFrame, on: Sequence[str], sk: str, max_rows: int | None = None
) -> DataFrame:
    """:func:`attach_key` by several columns; any NULL part gives a NULL key."""
    return attach_key(df, dim, on, sk, max_rows)


def attach_nullable_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    sentinels: Mapping[str, str | None],
    sk: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Like :func:`attach_key`, but the columns of ``sentinels`` compare after
    replacing NULL by the sentinel on both sides, so NULLs match.

    A NULL and a literal sentinel value then both match, which repeats the row
    once per matching dimension row.  A sentinel of ``None`` compares NULL-safely
    instead, which never repeats rows.
    """
    cols = list(on) + [c for c in sentinels if c not in on]
    right = dim.select(*[F.col(c).alias(f"__d_{c}") for c in cols], F.col(sk))
    right = broadcast_if_small(right, max_rows)
    cond = None
    for c in cols:
        if c in sentinels and sentinels[c] is not None:
            s = F.lit(sentinels[c])
            term = F.coalesce(df[c], s) == F.coalesce(right[f"__d_{c}"], s)
        elif c in sentinels:
            term = df[c].eqNullSafe(right[f"__d_{c}"])
        else:
            term = df[c] == right[f"__d_{c}"]
        cond = term if cond is None else cond & term
    return df.join(right, cond, "left").drop(*[f"__d_{c}" for c in cols])
