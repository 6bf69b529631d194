"""Near-duplicate detection by SimHash fingerprints and covering
locality-sensitive hashing.

A fingerprint summarises a text's word shingles in 64 bits, and texts are
linked where their fingerprints differ in few bits.  Candidate pairs come from
tables that compare fingerprints under structured bit masks.  Every bit gets a
non-zero vector of ``radius + 1`` bits, and the mask of a table ``t`` keeps the
bits whose vector has an odd product with ``t``.  The vectors of any ``radius``
bits leave some ``t`` that is orthogonal to them all, so every pair within the
radius agrees in at least one table: no link is missed.

Equal fingerprints are one row from the start.  A bucket that holds more
different fingerprints than one task should compare is divided by the same
construction over the bits that it leaves open.  These at least halve each
time, so the division ends with buckets that are small by necessity, and
nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.text import slices
from starmart.session import materialize

SEED = 42
BITS = 64
#: Different fingerprints of a bucket that are compared with each other in one task.
BUCKET_ROWS = 1024


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text: bit b is 1 if it is set in over half of the hashes
    of all word shingles.  A text without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # lowers and splits at ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: len(words) - min(shingle, len(words))].tolist()]
    stops = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), "<u8", len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed 64-bit integer) of each row."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(prints, "doc_id long, fingerprint long")


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Masks, as signed 64-bit integers, such that two values that agree in the
    bits of ``fixed``, and differ in at most ``radius`` others, agree under at
    least one."""
    fixed %= 2**BITS
    tables = 2 ** (radius + 1)
    # Powers of two come first, so that every mask keeps some more of the free bits while over ``radius`` are left.
    vectors = sorted(range(1, tables), key=lambda v: (v.bit_count() > 1, v))
    free = [b for b in range(BITS) if not fixed >> b & 1]
    masks = {
        fixed | sum(1 << b for i, b in enumerate(free) if (vectors[i % len(vectors)] & t).bit_count() % 2)
        for t in range(1, tables)
    }
    return sorted(m - 2**BITS if m >> BITS - 1 else m for m in masks)


def _spanning_links(radius: int):
    """For buckets of different fingerprints: links that connect what lies
    within the radius, one for each node but the smallest of its group."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            flat = pc.list_flatten(members)
            nodes, prints = flat.field("node").to_numpy(), flat.field("fingerprint").to_numpy().view(np.uint64)
            edges = np.r_[0, np.cumsum(pc.list_value_length(members).to_numpy())]
            out: list[tuple[np.ndarray, np.ndarray]] = []
            for a, b in zip(edges, edges[1:]):
                order = np.argsort(nodes[a:b])
                node, value = nodes[a:b][order], prints[a:b][order]
                near = np.bitwise_count(value[:, None] ^ value[None, :]) <= radius
                group, last = near.argmax(1), None
                while last is None or (group != last).any():
                    last, group = group, np.where(near, group[None, :], b - a).min(1)
                tied = group != np.arange(b - a)
                out.append((node[tied], node[group[tied]]))
            a, b = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 2
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return links


def near_links(prints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a, b`` that join all nodes whose fingerprints are chained by
    differences of at most ``radius`` bits.  ``prints`` has ``node`` and
    ``fingerprint``, each fingerprint once."""
    bucket_rows = max(bucket_rows, 2**radius)  # what no mask can divide
    found: list[DataFrame] = []
    masks = {0: covering_masks(radius)}
    rows = prints.select("node", "fingerprint", F.lit(0).cast("long").alias("mask"))
    while True:
        next_masks = F.create_map(*[F.lit(x) for k, v in masks.items() for x in (k, F.array(*map(F.lit, v)))])
        rows = rows.select("node", "fingerprint", F.explode(next_masks[F.col("mask")]).alias("mask"))
        rows = rows.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
        shared = materialize(rows.join(sizes, ["mask", "key"]))
        member = F.collect_list(F.struct("node", "fingerprint")).alias("members")
        buckets = shared.where(F.col("size") <= bucket_rows).groupBy("mask", "key").agg(member).select("members")
        found.append(buckets.mapInArrow(_spanning_links(radius), "a long, b long"))
        large = shared.where(F.col("size") > bucket_rows)
        left = [row["mask"] for row in large.select("mask").distinct().collect()]  # at most all masks of a level
        if not left:
            return reduce(DataFrame.union, found)
        masks = {m: covering_masks(radius, m) for m in left}
        rows = large.select("node", "fingerprint", "mask")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits and ``component_id`` is
    the smallest id reachable over links of at most ``radius`` differing bits,
    the document's own included.  Texts that are NULL, empty or blank share
    fingerprint 0 and are linked like any others.  A row without an id gets a
    fingerprint and the component of its likes, if any has an id.  Only
    ``doc_id`` and ``text`` are read.
    """
    prints = materialize(fingerprints(docs, shingle))
    nodes = materialize(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = connected_components(near_links(nodes, radius, bucket_rows)).withColumnRenamed("node", "member")
    classes = nodes.join(groups, F.col("node") == F.col("member"), "left").select(
        F.col("fingerprint").alias("class_print"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(classes, F.col("fingerprint") == F.col("class_print"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
