"""Projection and filter operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str], keep_others: bool = True) -> DataFrame:
    """Rename by an explicit map (names may contain spaces or hyphens).

    Column order is kept; with ``keep_others=False`` only mapped columns stay.
    """
    cols = []
    for name in df.columns:
        if name in mapping:
            cols.append(F.col(f"`{name}`").alias(mapping[name]))
        elif keep_others:
            cols.append(F.col(f"`{name}`"))
    return df.select(*cols)


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose text starts with ``prefix``, case-sensitively and untrimmed.

    Spark pushes the predicate to the Parquet scan as ``StringStartsWith``.
    NULL never matches.
    """
    return df.where(F.col(col).startswith(prefix))
