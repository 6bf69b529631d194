"""Connected components of a graph held as an edge table.

Alternates two contractions until every component is a star around its
smallest node: "large star" hangs the larger neighbours of each node on its
smallest one, "small star" does so with the smaller neighbours.  Both reduce a
node's neighbours to their minimum before anything is joined, so a node with
very many links never has them gathered in one task, and the number of rounds
grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def _least(pairs: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its partners."""
    return pairs.groupBy(F.col("u").alias("centre")).agg(F.least("u", F.min("v")).alias("least"))


def _hang(pairs: DataFrame, least: DataFrame) -> DataFrame:
    """``(v, least of u)`` for every pair ``(u, v)``."""
    return pairs.join(least, F.col("u") == F.col("centre")).select(F.col("v").alias("u"), F.col("least").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link to another, where the
    component is its smallest node.

    ``edges`` has two columns of comparable ids; direction, repeats, loops and
    rows with a NULL don't matter.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links, before = materialize(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            smallest = links.select(F.col("v").alias("u"), "v").distinct()
            return links.union(smallest).toDF("node", "component")
        before = state
        both = links.union(links.select("v", "u"))
        large = _hang(both.where("v > u"), _least(both)).distinct()
        least = _least(large)
        small = _hang(large, least).union(least).where("u != v")
        links = materialize(small.distinct())
