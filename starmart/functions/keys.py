"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing in for a NULL key part.  It is the placeholder of the common
# MD5 surrogate-key convention for warehouses, so keys stay equal to those of
# warehouses already built that way.
NULL_PART = "_dbt_utils_surrogate_key_null_"

KEY_SEPARATOR = "-"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(*cols: str | Column, sep: str = KEY_SEPARATOR, null_part: str = NULL_PART) -> Column:
    """The text a surrogate key hashes: each part as text (dates
    ``YYYY-MM-DD``, integers in decimal digits, booleans ``true``/``false``),
    NULL parts replaced by ``null_part``, joined by ``sep``.

    Parts are coalesced *before* joining because ``concat_ws`` skips NULLs.
    The format can collide: ``('a-b', 'c')`` and ``('a', 'b-c')`` give equal
    text, which the collision report detects.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_part)) for c in cols]
    return F.concat_ws(sep, *parts)


def surrogate_key(*cols: str | Column, sep: str = KEY_SEPARATOR, null_part: str = NULL_PART) -> Column:
    """Lower-case hex MD5 of :func:`key_text`.

    Never hash doubles: their text form differs between engines.
    """
    return F.md5(key_text(*cols, sep=sep, null_part=null_part))
