"""Removal of benchmark passages from training text by spaced-seed hashing.

A seed is the hash of a few words under a fixed mask that may ignore a position,
so a changed word inside it does no harm.  The masks below are chosen so that
any 5 words or more, of which a fifth were replaced, still share a seed; shorter
items are looked up whole.  In scripts without spaces, such as Chinese or Thai,
each character is a word.

All documents are read once.  A bitmap of fixed size, made from the benchmark's
seeds, drops nearly all seeds of clean text on the spot; it may let strangers
through but never loses a match.  The rest is joined with the benchmark's seeds
on their hash, and each pair is verified word by word around the hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import mix, separated, slices, word_hashes
from starmart.session import materialize

#: 1 marks a word that counts, 0 one that is ignored.
MASKS = ("11111", "110111")
#: The same for items of 5 to 11 words, which can be too short for those.
SHORT_MASKS = ("1111", "11011", "10111", "11101")
#: Words compared around a hit, or the whole item if it is shorter.
WINDOW = 20
SIMILARITY = 0.8
#: The bitmap has so many bits at most (32 MB), whatever the benchmark's size.
FILTER_BITS = 1 << 28
_PART_BITS = 1 << 15  # of one row of Spark's bitmap aggregates

_FACTORS = np.random.default_rng(11).integers(1, 2**62, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The seed that starts at each word, for as many as have room."""
    n = len(words) - len(mask) + 1
    total = np.full(max(n, 0), len(mask), np.uint64)
    for at, kept in enumerate(mask):
        if kept == "1" and n > 0:
            total += words[at : at + n] * _FACTORS[at]
    return mix(total)


def masks_for(n_words: int) -> tuple[str, ...]:
    """The masks by which an item of so many words is looked up."""
    if n_words < 5:
        return ("1" * n_words,) if n_words else ()
    return SHORT_MASKS if n_words < 12 else MASKS


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, rows = word_hashes(separated(batch.column("text")))
        for item, a, b in zip(batch.column("item_id").to_pylist(), rows, rows[1:]):
            masks = masks_for(b - a)
            if not masks:
                continue
            found = [seeds(words[a:b], m) for m in masks]
            at = np.concatenate([np.arange(len(f)) for f in found])
            yield pa.record_batch(
                [
                    pa.array([item] * len(at), pa.int64()),
                    pa.array(np.concatenate(found).view(np.int64)),
                    pa.array(at.astype(np.int32)),
                    pa.array([m for m, f in zip(masks, found) for _ in f], pa.string()),
                ],
                ["item_id", "seed", "item_at", "mask"],
            )


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, rows = word_hashes(separated(batch.column("text")))
        lists = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(words.view(np.int64)))
        yield pa.record_batch([batch.column("item_id"), lists], ["item_id", "item_words"])


def seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """One bit for each value of a seed's low bits that the benchmark has."""
    bit = F.col("seed").bitwiseAND(FILTER_BITS - 1) + 1  # Spark's bitmap positions start from 1
    parts = item_seeds.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        start = (row["part"] - 1) * _PART_BITS // 8
        out[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return out


def _hit_regions(known: Broadcast, masks: list[str]):
    """Stretches of documents around seeds that may be the benchmark's."""

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        for batch in slices(batches):
            words, rows = word_hashes(separated(batch.column("text")))
            at, value = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for mask in masks:
                seed = seeds(words, mask)
                low = seed & np.uint64(FILTER_BITS - 1)
                hit = np.flatnonzero(bits[(low >> np.uint64(3)).view(np.int64)] >> (low & np.uint64(7)).astype(np.uint8) & 1)
                row = np.searchsorted(rows, hit, "right")
                inside = hit + len(mask) <= rows[row]  # within one document
                hit, row = hit[inside], row[inside]
                if len(mask) < 4:  # a whole item: its first place in a document says all
                    _, first = np.unique(mix(seed[hit] + row.astype(np.uint64) * _FACTORS[-1]), return_index=True)
                    hit = hit[first]
                at.append(hit)
                value.append(seed[hit])
            at, value = np.concatenate(at), np.concatenate(value)
            order = np.argsort(at, kind="stable")
            at, value = at[order], value[order]
            row = np.searchsorted(rows, at, "right") - 1
            cuts = np.flatnonzero((np.diff(at) > WINDOW) | (np.diff(row) > 0)) + 1
            ids, out = batch.column("doc_id"), []
            for a, b in zip([0, *cuts], [*cuts, len(at)]):
                if b > a:
                    start = max(at[a] - WINDOW, rows[row[a]])
                    stop = min(at[b - 1] + 2 * WINDOW, rows[row[a] + 1])
                    out.append(
                        {
                            "doc_id": ids[row[a]].as_py(),
                            "start": int(start - rows[row[a]]),
                            "words": words[start:stop].view(np.int64),
                            "hits": [{"seed": s, "at": p} for s, p in zip(value[a:b].view(np.int64).tolist(), (at[a:b] - start).tolist())],
                        }
                    )
            yield pa.RecordBatch.from_pylist(out, schema=_REGION)

    return regions


_REGION = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("words", pa.list_(pa.int64())),
        ("hits", pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())]))),
    ]
)
_REGION_DDL = "doc_id long, start long, words array<long>, hits array<struct<seed: long, at: int>>"


def best_overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, float]:
    """Start in ``words``, length and share of equal words of the best window
    when the item's first word lies at ``shift``."""
    size = min(WINDOW, len(item))
    same = np.zeros(len(item) + 1, np.int64)
    a, b = max(0, -shift), min(len(item), len(words) - shift)
    if b - a < size:
        return shift + a, max(b - a, 0), 0.0
    same[a + 1 : b + 1] = words[a + shift : b + shift] == item[a:b]
    total = np.cumsum(same)
    sums = total[a + size : b + 1] - total[a : b + 1 - size]
    best = int(sums.argmax())
    return shift + a + best, size, float(sums[best]) / size


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "item_id", "start", "length", "similarity"]
    for batch in batches:
        found = [
            best_overlap(w.values.to_numpy(), i.values.to_numpy(), s.as_py())
            for w, i, s in zip(batch.column("words"), batch.column("item_words"), batch.column("shift"))
        ]
        at, length, share = (np.array(x) for x in zip(*found)) if found else (np.zeros(0),) * 3
        start = batch.column("start").to_numpy() + at.astype(np.int64)
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(start), pa.array(length.astype(np.int32)), pa.array(share.astype(float))],
            names,
        )


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each document with each benchmark item that it repeats: ``doc_id,
    item_id, start, length, similarity`` of the closest stretch, in words.

    An overlap has at least ``similarity`` equal words in place, among 20 in a
    row or the whole of a shorter item.  Items of under five words must be there
    word by word; any document that happens to use them has a row.  Clean
    documents have no row, and NULL and empty texts overlap with nothing.  Rows without an id are left out; of repeated ids,
    the closest stretch of any row counts.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    item_seeds = materialize(items.mapInArrow(_item_seeds, "item_id long, seed long, item_at int, mask string"))
    masks = sorted(row["mask"] for row in item_seeds.select("mask").distinct().collect())
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    known = spark.sparkContext.broadcast(seed_filter(item_seeds))
    regions = materialize(texts.mapInArrow(_hit_regions(known, masks), _REGION_DDL))

    hits = regions.select("doc_id", "start", F.inline("hits"))
    pairs = hits.join(item_seeds, "seed").select("doc_id", "start", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
    item_words = items.mapInArrow(_item_words, "item_id long, item_words array<long>")
    beside = pairs.distinct().join(regions.select("doc_id", "start", "words"), ["doc_id", "start"]).join(item_words, "item_id")
    checked = beside.select("doc_id", "item_id", "start", "words", "item_words", "shift").mapInArrow(
        _verified, "doc_id long, item_id long, start long, length int, similarity double"
    )
    best = F.max_by(F.struct("start", "length", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return checked.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
