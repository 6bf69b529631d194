"""Versioned rows: the latest version per key, and validity intervals.

A version is a row of some entity key with an ordering (for example the
export instant, then the export file).  These operators express upserts and
slowly changing history with windows and aggregates, so they run on any
file-based table without a transactional table format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.dedup import keep_first
from starmart.operators.joins import BROADCAST_MAX_ROWS, fits_in


def latest_version(df: DataFrame, key: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """One row per key: the newest by ``newest_first`` (descending orders).

    A key has few versions, so rows go to their key's partition before they are
    put in order.  A task then sorts its share of a shuffle, never all that it has
    read of a file.
    """
    return keep_first(df.repartition(*key), key, newest_first)


def version_history(
    df: DataFrame,
    key: Sequence[str],
    oldest_first: Sequence[Column],
    valid_from: str,
) -> DataFrame:
    """Number the versions of each key and close each one at the next.

    Adds ``version`` (1 for the oldest, consecutive), ``valid_to`` (the next
    version's ``valid_from``, NULL for the newest) and ``is_current``.
    """
    w = Window.partitionBy(*key).orderBy(*oldest_first)
    nxt = F.lead(F.col(valid_from)).over(w)
    return (
        df.withColumn("version", F.row_number().over(w))
        .withColumn("valid_to", nxt)
        .withColumn("is_current", F.lead(F.lit(1)).over(w).isNull())
    )


def attach_valid_version(
    df: DataFrame, history: DataFrame, key: Sequence[str], at: Column, version: str, columns: Sequence[str], keep=None
) -> DataFrame:
    """Fetch, for each row, the version of its ``key`` that was valid at the
    instant ``at``: its number (1 for the oldest) as ``version``, and ``columns``.

    ``history`` has ``key``, ``columns``, ``valid_from`` and ``valid_to``; a version is
    valid from the first instant on and before the second, and a NULL bound is open.
    Rows without such a version keep NULLs, and so do those with a NULL in the key
    or the instant.  No row is dropped or repeated.

    The versions of a key become one array before the join, so a row meets one
    partner instead of every version.  An array grows with the changes of its key,
    never with ``df``.  If the history is too large to broadcast, the arrays of frequent
    keys still are, so only rows with a rare key are sent to theirs.  ``df`` is then read
    several times, after ``keep`` (for instance writing to the checkpoint folder).
    """
    ordered = F.struct("valid_from", F.col("valid_to").isNull().alias("open"), "valid_to", *columns)
    versions = history.groupBy(*[F.col(k).alias(f"__{k}") for k in key]).agg(
        F.sort_array(F.collect_list(ordered)).alias("__versions")
    )
    same_key, no_key = F.lit(True), F.lit(False)
    for k in key:
        same_key &= F.col(k) == F.col(f"__{k}")
        no_key |= F.col(k).isNull()
    numbered = F.transform("__versions", lambda v, number: F.struct((number + 1).alias("number"), v.alias("row")))
    valid = F.filter(
        numbered,
        lambda v: F.coalesce(v["row"]["valid_from"] <= at, at.isNotNull()) & F.coalesce(at < v["row"]["valid_to"], at.isNotNull()),
    )
    fetched = [F.col("__valid.number").alias(version), *[F.col(f"__valid.row.{c}").alias(c) for c in columns]]

    def fetch(joined: DataFrame) -> DataFrame:
        return joined.withColumn("__valid", F.get(valid, F.lit(0))).select(*df.columns, *fetched)

    if fits_in(history, BROADCAST_MAX_ROWS):
        return fetch(df.join(F.broadcast(versions), same_key, "left"))
    df = keep(df) if keep is not None else df
    rows_per_key = df.groupBy(*[F.col(k).alias(f"__{k}") for k in key]).agg(F.count("*").alias("__rows"))
    frequent = rows_per_key.where(F.col("__rows") * BROADCAST_MAX_ROWS > df.count())  # so they are fewer than the bound
    near = F.broadcast(frequent.join(versions, [f"__{k}" for k in key], "left"))
    here = df.join(near, same_key, "left").where(F.col("__rows").isNotNull() | no_key)
    rare = df.where(~no_key).join(F.broadcast(frequent), same_key, "left_anti")
    return fetch(here).unionByName(fetch(rare.join(versions, same_key, "left")))
