"""Suggestions for destination states that the lookup doesn't know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators import reduce_lookup
from starmart.plans.sales import UNKNOWN

#: Distance up to which matches are found by shortened spellings.
INDEXED_EDITS = 2
#: Longer texts have too many shortened spellings and are compared directly.
INDEXED_LENGTH = 40
#: Known texts that one row is compared with at a time.
BLOCK_TEXTS = 1000


def _shortened(text: Column, edits: int) -> Column:
    """The text with up to ``edits`` characters left out, in all ways."""
    found = F.array(text)
    for _ in range(edits):
        shorter = F.transform(
            found,
            lambda t: F.transform(F.sequence(F.lit(0), F.length(t)), lambda i: F.concat(F.left(t, i), F.substring(t, i + 2, F.length(t)))),
        )
        found = F.array_distinct(F.flatten(shorter))
    return found


def nearest_texts(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``text, distance, nearest`` for every row of ``texts`` (one column of
    distinct texts): the known text (one column, distinct) with the smallest edit
    distance, of several the first in code-point order.

    Two texts within :data:`INDEXED_EDITS` edits have a spelling in common once
    as many characters are left out of each, so an equi-join finds them.  The
    texts without such a match are compared with the known ones in blocks.
    Without known texts, distance and nearest are NULL.
    """
    texts, known = texts.toDF("text"), known.toDF("nearest")
    ranked = Window.partitionBy("text").orderBy("distance", "nearest")

    def indexed(rows: DataFrame, column: str) -> DataFrame:
        short = rows.where(F.length(column) <= INDEXED_LENGTH)
        return short.select(column, F.explode(_shortened(F.col(column), INDEXED_EDITS)).alias("spelling"))

    close = indexed(texts, "text").join(indexed(known, "nearest"), "spelling").select("text", "nearest").distinct()
    close = close.withColumn("distance", F.levenshtein("text", "nearest")).where(F.col("distance") <= INDEXED_EDITS)
    close = close.withColumn("place", F.row_number().over(ranked)).where("place = 1").select("text", "distance", "nearest")

    block = F.floor((F.row_number().over(Window.orderBy("nearest")) - 1) / BLOCK_TEXTS)
    blocks = known.withColumn("block", block).groupBy("block").agg(F.collect_list("nearest").alias("candidates"))
    n_blocks = F.coalesce(blocks.agg(F.max("block")).scalar(), F.lit(-1)) + 1
    far = texts.join(close, "text", "left_anti")
    dealt = far.select("text", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(n_blocks - 1, F.lit(0).cast("long")))).alias("block"))
    measured = dealt.join(blocks, "block", "left").select(
        "text",
        F.array_min(F.transform("candidates", lambda c: F.struct(F.levenshtein("text", c).alias("distance"), c.alias("nearest")))).alias("best"),
    )
    far = measured.groupBy("text").agg(F.min("best").alias("best")).select("text", "best.distance", "best.nearest")
    return close.unionByName(far)


def suggest_state_mappings(lines: DataFrame, states: DataFrame) -> DataFrame:
    """For each destination state of the cleaned lines that is no name of the
    lookup: its lines, and the nearest name with its edit distance.  Case and
    surrounding spaces don't matter."""
    name = F.trim(F.lower("state_name"))
    known = reduce_lookup(states, "state_code", "state_name", "priority").select(name.alias("state")).where("state IS NOT NULL").distinct()
    used = lines.groupBy(F.trim(F.lower("ship_state")).alias("ship_state")).agg(F.count("*").alias("lines")).where(F.col("ship_state") != UNKNOWN)
    unknown = used.join(known, F.col("ship_state") == F.col("state"), "left_anti")
    nearest = nearest_texts(unknown.select("ship_state"), known)
    return unknown.join(nearest, F.col("ship_state") == F.col("text"), "left").select(
        "ship_state", "lines", F.col("nearest").alias("suggestion"), "distance"
    )
