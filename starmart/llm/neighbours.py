"""Approximate nearest neighbours by cosine, over a neighbour graph.

The graph is built by NN-descent: neighbours of one point are likely to be
neighbours of each other, so every round joins each point with the points
around it, compares these among themselves, and keeps what is closer than the
neighbours known so far.  A query then walks the graph greedily: it keeps a beam
of the closest points found and follows their edges until nothing in the beam
is left to follow.

Equal vectors are one point.  Points are compared by vectors rounded to 8 bits
a component; the final order and scores come from the original ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.session import materialize

#: Neighbours of a point in the graph.
DEGREE = 20
#: Rounds of the descent at most; it ends before if hardly anything changes.
ROUNDS = 12
#: Closest points that a query remembers, and how many of them it follows in a step.
BEAM = 300
STRIDE = 60

_GROUP = 96  # points compared with each other at a time
_SHARD_ROWS = 40_000  # rows handled by one call of a grouped function


def _shards(rows: int) -> int:
    return 1 + rows // _SHARD_ROWS


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of 8-bit components as a matrix of nearly unit rows."""
    raw = column.to_pylist()
    return np.frombuffer(b"".join(raw), np.int8).reshape(len(raw), -1 if raw else 0).astype(np.float32) / 127


def _scaled(column: str) -> Column:
    """The vector times a power of two that brings its largest component near 1,
    so that no product of two components overflows or vanishes.  Angles and all
    digits stay."""
    largest = F.array_max(F.transform(column, F.abs))
    exponent = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(F.log2(largest))))
    return F.transform(column, lambda x: x * F.pow(F.lit(2.0), -exponent))


def distinct_points(vectors: DataFrame, copies: int) -> DataFrame:
    """``node, embedding, scaled, code, ids``: each different usable vector with the
    smallest of its ids and the first ``copies`` of them."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.where("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    found = found.where(usable & F.exists("embedding", lambda x: x != 0))
    width = found.agg(F.max(F.size("embedding"))).first()[0] or 0
    same = Window.partitionBy("embedding").orderBy("vec_id")
    first = found.withColumn("place", F.row_number().over(same)).where(F.col("place") <= copies)
    points = first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = points.select(F.col("ids")[0].alias("node"), "embedding", _scaled("embedding").alias("scaled"), "ids")

    def with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [v.values.to_numpy() for v in batch.column("scaled")]
            code = [np.round(v / np.linalg.norm(v) * 127).astype(np.int8).tobytes().ljust(width, b"\0") for v in rows]
            columns = [batch.column("node"), batch.column("embedding"), batch.column("scaled"), pa.array(code, pa.binary()), batch.column("ids")]
            yield pa.record_batch(columns, ["node", "embedding", "scaled", "code", "ids"])

    return points.mapInArrow(with_codes, "node long, embedding array<double>, scaled array<double>, code binary, ids array<long>")


def _closest(of: np.ndarray, other: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` nearest different ``other`` of each ``of``."""
    order = np.lexsort((other, -near, of))
    pair = np.lexsort((-near[order], other[order], of[order]))
    a, b = of[order][pair], other[order][pair]
    once = np.zeros(len(order), bool)
    once[pair[np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(pair)]]] = True
    order = order[once]
    a = of[order]
    start = np.flatnonzero(np.r_[True, a[1:] != a[:-1]][: len(a)])
    return order[np.arange(len(a)) - np.repeat(start, np.diff(start, append=len(a))) < keep]


def _compare(group: pa.Table) -> pa.Table:
    """Within each circle of points: the pairs that are closer than the bar of
    their first point."""
    circle, node = group["circle"].to_numpy(), group["node"].to_numpy()
    code, bar = _codes(group["code"]), group["bar"].to_numpy()
    order = np.argsort(circle, kind="stable")
    cuts = np.flatnonzero(np.diff(circle[order])) + 1
    out = []
    for members in np.split(order, cuts):
        near = code[members] @ code[members].T
        np.fill_diagonal(near, -9)
        a, b = np.nonzero(near > bar[members][:, None])
        best = _closest(a, node[members][b], near[a, b], DEGREE) if len(a) else a
        out.append((node[members[a[best]]], node[members[b[best]]], near[a[best], b[best]]))
    a, b, near = (np.concatenate(x) for x in zip(*out))
    different = a != b
    return pa.table({"node": a[different], "other": b[different], "near": near[different].astype(np.float32)})


def _keep_closest(keep: int):
    def closest(group: pa.Table) -> pa.Table:
        a, b, near = (group[c].to_numpy() for c in ("node", "other", "near"))
        return group.select(["node", "other", "near", "new"]).take(pa.array(_closest(a, b, near - 1e-7 * group["new"].to_numpy(), keep)))

    return closest


_EDGE = "node long, other long, near float, new int"


def build_graph(points: DataFrame, degree: int = DEGREE, rounds: int = ROUNDS) -> DataFrame:
    """``node, other, near``: about the ``degree`` nearest others of each point."""
    n = points.count()
    shards = _shards(n * degree)

    def compared(members: DataFrame) -> DataFrame:
        shard = F.pmod(F.xxhash64("circle"), F.lit(2 * shards))
        return members.groupBy(shard).applyInArrow(_compare, "node long, other long, near float").withColumn("new", F.lit(1))

    def merged(edges: DataFrame) -> DataFrame:
        shard = F.pmod(F.xxhash64("node"), F.lit(shards))
        return materialize(edges.groupBy(shard).applyInArrow(_keep_closest(degree), _EDGE))

    # The first neighbours are the closest within random circles.
    start = [
        compared(
            points.select(F.pmod(F.xxhash64("node", F.lit(i)), F.lit(1 + n // _GROUP)).alias("circle"), "node", "code", F.lit(-2.0).cast("float").alias("bar"))
        )
        for i in range(2)
    ]
    graph = merged(reduce(DataFrame.union, start))
    for _ in range(rounds):
        fresh = graph.agg(F.sum("new")).first()[0] or 0
        if fresh < 0.01 * n * degree:
            break
        both = graph.select(F.col("node").alias("centre"), F.col("other").alias("member"), "new").union(
            graph.select("other", "node", "new")
        )
        both = both.groupBy("centre", "member").agg(F.max("new").alias("new"))
        # Points with very many neighbours have them divided at random among several circles.
        sizes = both.groupBy(F.col("centre").alias("hub")).agg(F.count("*").alias("size"), F.sum("new").alias("fresh"))
        salt = F.pmod(F.xxhash64("member", "centre"), F.ceil(F.col("size") / _GROUP))
        circles = both.join(sizes.where("fresh > 0"), F.col("centre") == F.col("hub")).select(
            F.xxhash64("centre", salt).alias("circle"), "member"
        )
        bars = graph.groupBy("node").agg(F.min("near").alias("bar"), F.count("*").alias("known"))
        known = points.select("node", "code").join(bars, "node", "left").select(
            "node", "code", F.when(F.col("known") >= degree, F.col("bar")).otherwise(F.lit(-2.0)).cast("float").alias("bar")
        )
        found = compared(circles.join(known, F.col("member") == F.col("node")).select("circle", "node", "code", "bar"))
        graph = merged(graph.withColumn("new", F.lit(0)).union(found))
    return graph.select("node", "other", "near")


def _step(beam_size: int, stride: int):
    """Merge newly reached points into the queries' beams and choose the next to follow."""

    def step(beams: pa.Table, reached: pa.Table) -> pa.Table:
        queries = dict(zip(beams["query"].to_pylist(), range(len(beams))))
        row = np.array([queries[q] for q in reached["asked"].to_pylist()], np.int64)
        near = np.einsum("ij,ij->i", _codes(reached["place_code"]), _codes(beams["code"])[row]) if len(row) else np.zeros(0)
        old = beams["beam"].combine_chunks()
        items = old.flatten()
        sizes = old.value_lengths().to_numpy(zero_copy_only=False)
        of = np.r_[np.repeat(np.arange(len(beams)), sizes), row]
        node = np.r_[items.field("node").to_numpy(), reached["node"].to_numpy()]
        near = np.r_[items.field("near").to_numpy(), near.astype(np.float32)]
        state = np.r_[items.field("state").to_numpy(), np.zeros(len(row), np.int32)]  # 0 new, 1 to follow now, 2 followed
        state[state == 1] = 2
        best = _closest(of, node, near + 1e-6 * (state > 0), beam_size)
        of, node, near, state = of[best], node[best], near[best], state[best]
        waiting = np.flatnonzero(state == 0)
        start = np.searchsorted(of[waiting], of[waiting])
        state[waiting[np.arange(len(waiting)) - start < stride]] = 1
        edges = np.searchsorted(of, np.arange(len(beams) + 1)).astype(np.int32)
        beam = pa.StructArray.from_arrays([pa.array(node), pa.array(near.astype(np.float32)), pa.array(state.astype(np.int32))], ["node", "near", "state"])
        return pa.table({"query": beams["query"], "code": beams["code"], "beam": pa.ListArray.from_arrays(pa.array(edges), beam)})

    return step


_BEAM = "query long, code binary, beam array<struct<node: long, near: float, state: int>>"


def walk_graph(graph: DataFrame, points: DataFrame, queries: DataFrame, beam: int = BEAM, stride: int = STRIDE) -> DataFrame:
    """``query, node``: the points found closest to each of ``queries``, which
    are nodes of the graph themselves and start from their own edges."""
    edges = materialize(graph.select("node", "other").union(graph.select("other", "node")).distinct())
    places = points.select(F.col("node").alias("place"), F.col("code").alias("place_code"))
    none = F.array().cast("array<struct<node: long, near: float, state: int>>")
    beams = points.join(queries, "node").select(F.col("node").alias("query"), "code", none.alias("beam"))
    follow = queries.select(F.col("node").alias("query"), F.col("node").alias("at"))
    shards = _shards(queries.count() * beam * 8)
    while True:
        reached = follow.join(edges, F.col("at") == F.col("node")).select("query", F.col("other").alias("node")).distinct()
        reached = reached.where("query != node").join(places, F.col("node") == F.col("place")).select(
            F.col("query").alias("asked"), "node", "place_code"
        )
        by_query, by_asked = (F.pmod(F.xxhash64(c), F.lit(shards)) for c in ("query", "asked"))
        beams = materialize(beams.groupBy(by_query).cogroup(reached.groupBy(by_asked)).applyInArrow(_step(beam, stride), _BEAM))
        items = beams.select("query", F.inline("beam"))
        follow = items.where("state = 1").select("query", F.col("node").alias("at"))
        if follow.isEmpty():
            return items.select("query", "node")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each
    query, by cosine in double precision; ties go to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` has the ``vec_id``
    of the rows to search for, which never find themselves.  Vectors that are
    NULL, zero, or hold a NULL or non-finite component take no part, and
    neither do rows without an id.  What a shorter vector lacks counts as 0.
    """
    points = materialize(distinct_points(vectors, k + 1))
    graph = build_graph(points)
    asked = vectors.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").select(
        F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    asked = materialize(asked.join(points.select("embedding", "scaled", F.col("node").alias("query")), "embedding").drop("embedding"))
    nodes = asked.select(F.col("query").alias("node")).distinct()
    found = walk_graph(graph, points, nodes).union(nodes.select("node", "node"))

    def dot(a: str, b: str):
        return F.aggregate(F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0.0))), F.lit(0.0), lambda total, x: total + x)

    others = points.select("node", F.col("scaled").alias("other"), "ids")
    pairs = asked.join(found, "query").join(others, "node")
    score = dot("scaled", "other") / F.sqrt(dot("scaled", "scaled")) / F.sqrt(dot("other", "other"))
    scored = pairs.select("query_id", score.alias("score"), F.explode("ids").alias("vec_id")).where("query_id != vec_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
