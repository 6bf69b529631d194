"""Removal of passages that the corpus has said before, by a difference cover.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier
in the corpus.  A suffix array finds such strings by sorting all suffixes.  A
difference-cover construction sorts only sampled ones first and derives the
rest from them, and since nothing beyond ``length`` bytes matters here, it ends
after one step:

1. Positions are sampled by a difference cover modulo ``PERIOD``: any two
   places have a common distance below ``PERIOD`` at which both are sampled.
   The strings that start there are named by their hashes and compared over
   the whole corpus.
2. Where a sampled string is repeated, one longer by ``PERIOD`` is named.  If
   it starts earlier too, all shorter ones inside it do, which settles the
   inner part of long passages.
3. Only a place less than ``PERIOD`` before a repeated sample can start a
   repeated string.  Those still open are named and compared in turn, each with
   its equals, and all but the first are removed.

Documents are put in order of their ids and handled in blocks.  Names are sorted
in tables that each hold a range of hashes; a block sends a name once, however
often it occurs in it, so a passage that a third of all documents share is one
entry for each block.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import distinct, mix, slices, utf8
from starmart.session import materialize, release_shuffles

LENGTH = 100
PERIOD = 73
#: Every number below 73 is a difference of two of these, modulo 73.
COVER = (0, 1, 3, 7, 15, 31, 36, 54, 63)
#: Names in one table, on average.
TABLE_NAMES = 3_000_000
#: For each step: bytes of a name, and whether only earlier places count.  A false
#: hit of the first costs time, one of the others a passage.
STEPS = ((5, False), (8, True), (8, True))
_NO_ID = -(2**63)

_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 1 << 15
_BASE = 0xD1342543DE82EF95


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_INVERSE = _powers(pow(_BASE, -1, 2**64), _STEP)


def names(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position of ``at``, which ascends."""
    out = np.zeros(len(at), np.uint64)
    powers = _powers(_BASE, _STEP + length)
    edges = np.searchsorted(at, np.arange(0, len(data) + _STEP, _STEP))
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        if b > a:
            begin = i * _STEP
            part = _CODES[data[begin : begin + _STEP + length]]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * powers[: len(part)], out=total[1:])
            place = at[a:b] - begin
            out[a:b] = (total[place + length] - total[place]) * _INVERSE[place]
    return mix(out)


def _samples(rows: np.ndarray, short: int) -> np.ndarray:
    """Sampled positions of a block that have room for ``short`` bytes in their document."""
    longest = int(np.diff(rows).max(initial=0))
    every = (np.arange(0, longest + 1, PERIOD)[:, None] + np.array(COVER)).ravel()
    room = np.searchsorted(every, np.diff(rows) - short, "right")
    return np.concatenate([np.zeros(0, np.int64), *(every[:n] + a for n, a in zip(room, rows))])


def _spread(at: np.ndarray, before: np.ndarray | int, after: int, size: int) -> np.ndarray:
    """True from ``before`` bytes ahead of each position to ``after`` behind its start."""
    edge = np.bincount(at - before, minlength=size + 1) - np.bincount(at + after, minlength=size + 1)
    return np.cumsum(edge[:size]) > 0


def search(data: np.ndarray, rows: np.ndarray, length: int) -> Generator[np.ndarray, np.ndarray, np.ndarray]:
    """Find the bytes of a block to remove.

    Yields the names to compare in each of :data:`STEPS`, takes for each whether
    it is known from elsewhere, and returns a mask of the block's bytes.
    """
    short = length - PERIOD + 1
    at = _samples(rows, short)
    repeated = at[(yield names(data, at, short))]
    document = np.searchsorted(rows, repeated, "right") - 1
    start, end = rows[document], rows[np.minimum(document + 1, len(rows) - 1)]
    roomy = repeated[repeated + length + PERIOD <= end]
    inner = roomy[(yield names(data, roomy, length + PERIOD))]
    settled = _spread(inner, 0, PERIOD + 1, len(data))
    near = _spread(repeated, np.minimum(repeated - start, PERIOD - 1), 1, len(data))
    at = np.flatnonzero(near & ~settled)
    at = at[at + length <= rows[np.searchsorted(rows, at, "right")]]
    again = at[(yield names(data, at, length))]
    return _spread(inner, 0, length + PERIOD, len(data)) | _spread(again, 0, length, len(data))


def advance(found: Generator, answers: list[np.ndarray]) -> np.ndarray:
    """Run a search over the steps that have ``answers``, one for each distinct
    name, ascending; gives what it yields next or returns at the end."""
    asked = next(found)
    for (_, earlier), known in zip(STEPS, answers):
        _, first, place, count = np.unique(asked, return_index=True, return_inverse=True, return_counts=True)
        here = first[place] != np.arange(len(place)) if earlier else count[place] > 1
        try:
            asked = found.send(known[place] | here)
        except StopIteration as end:
            return end.value
    return asked


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in slices(batches):
        data, rows = utf8(batch.column("text"))
        text = pa.compress(data.tobytes(), codec="zstd", asbytes=True) if len(data) else b""
        ids = batch.column("doc_id").to_numpy().astype(np.int64)
        yield pa.RecordBatch.from_pylist([{"block": block, "size": len(data), "docs": ids.tobytes(), "rows": rows.tobytes(), "text": text}])
        block += 1


def _read(row: dict) -> tuple[np.ndarray, np.ndarray]:
    data = pa.decompress(row["text"], row["size"], codec="zstd", asbytes=True) if row["size"] else b""
    return np.frombuffer(data, np.uint8), np.frombuffer(row["rows"], np.int64)


_ASK = "table long, block long, names binary"


def _asked(block: int, found: np.ndarray, n_tables: int, width: int) -> pa.Table:
    """A block's distinct names, ascending, dealt to the tables."""
    edges = np.searchsorted((found >> np.uint64(32)) * np.uint64(n_tables) >> np.uint64(32), np.arange(n_tables + 1))
    short = found.view(np.uint8).reshape(-1, 8)[:, :width]
    out = [{"table": t, "block": block, "names": short[a:b].tobytes()} for t, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pa.Table.from_pylist(out, pa.schema({"table": pa.int64(), "block": pa.int64(), "names": pa.binary()}))


def _compared(asked: DataFrame, width: int, earlier: bool) -> DataFrame:
    """For each block's names, whether another block has them too, or one
    ``earlier`` in the order; stored, as bits in the order of the names."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        parts = group["names"].to_pylist()
        wide = np.zeros((sum(map(len, parts)) // width, 8), np.uint8)
        wide[:, :width] = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)
        _, first, place, count = np.unique(wide.view(np.uint64).ravel(), return_index=True, return_inverse=True, return_counts=True)
        known = first[place] != np.arange(len(place)) if earlier else count[place] > 1
        edges = np.cumsum([0, *(len(p) // width for p in parts)])
        bits = [np.packbits(known[a:b]).tobytes() for a, b in zip(edges, edges[1:])]
        return pa.table({"block": group["block"], "table": group["table"], "n": np.diff(edges), "bits": pa.array(bits, pa.binary())})

    return materialize(asked.groupBy("table").applyInArrow(compare, "block long, table long, n long, bits binary"))


def _answers(answers: pa.Table, n_steps: int) -> list[np.ndarray]:
    """Each step's answers to a block, in the order of its names."""
    parts = sorted(answers.to_pylist(), key=lambda p: (p["step"], p["table"]))
    bits = [(p["step"], np.unpackbits(np.frombuffer(p["bits"], np.uint8), count=p["n"]).astype(bool)) for p in parts]
    return [np.concatenate([np.zeros(0, bool), *(b for at, b in bits if at == step)]) for step in range(n_steps)]


def remove_repeats(docs: DataFrame, length: int = LENGTH, table_names: int = TABLE_NAMES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row.

    A byte of a text is removed if it lies in a string of ``length`` bytes that
    also starts earlier: in a document with a smaller id, or before in the same
    one.  Strings are judged on the texts as given and never cross documents.
    ``n_spans`` counts the removed stretches, and ``kept`` is what remains, as
    bytes, since a cut may divide a character.  NULL texts count as empty.  Of
    rows that share an id, or have none, some order is chosen.
    """
    if length <= PERIOD + 7:
        raise ValueError(f"length must be over {PERIOD + 7} bytes")
    spark = docs.sparkSession
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    ordered = own.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = materialize(ordered.mapInArrow(_blocks, "block long, size long, docs binary, rows binary, text binary"))
    total = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    n_tables = 1 + total * len(COVER) // PERIOD // table_names
    release_shuffles(spark)

    def asking(step: int):
        def ask(left: pa.Table, right: pa.Table) -> pa.Table:
            row = left.to_pylist()[0]
            asked = advance(search(*_read(row), length), _answers(right, step))
            return _asked(row["block"], distinct(asked), n_tables, STEPS[step][0])

        return ask

    answers = spark.createDataFrame([], "block long, table long, n long, bits binary, step int")
    for step, (width, earlier) in enumerate(STEPS):
        asked = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(asking(step), _ASK)
        answers = answers.union(_compared(asked, width, earlier).withColumn("step", F.lit(step)))
        del asked
        release_shuffles(spark)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        data, rows = _read(row)
        removed = advance(search(data, rows, length), _answers(right, len(STEPS)))
        starts = removed & ~np.r_[False, removed[:-1]][: len(removed)]
        first = rows[:-1][rows[:-1] < len(data)]
        starts[first] = removed[first]
        out = []
        for doc_id, a, b in zip(np.frombuffer(row["docs"], np.int64).tolist(), rows.tolist(), rows[1:].tolist()):
            kept = data[a:b][~removed[a:b]].tobytes()
            out.append((doc_id, b - a, b - a - len(kept), int(starts[a:b].sum()), sha256(kept).hexdigest(), kept))
        return pa.table(dict(zip(["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"], map(list, zip(*out)))))

    result = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
