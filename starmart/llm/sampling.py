"""Bounded, repeatable samples of labelled rows, and the split that keeps
held-out rows away from training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPREAD = 1_000_003


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from: those
    whose CRC-32 of the id's decimal text is a multiple of 5."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % 5 == 0


def bounded_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value, or all where there are
    fewer.  Rows are chosen by the hash of ``key``, so that a run repeats.

    ``label`` must have few distinct values: their counts go to the driver.
    """
    counts = rows.groupBy(label).count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(label) == row[label], min(1.0, per_label / row["count"])).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(_SPREAD)) < share * _SPREAD)
