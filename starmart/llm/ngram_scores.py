"""Language-model scores of documents by stupid backoff, from n-gram counts of
the whole corpus.

A word's score is the share of its context's occurrences that it follows; if
the corpus has never seen the two together, it is a fixed fraction of the
score with a shorter context.  A document's own n-grams are taken out of the
counts, so that it can't vouch for itself.

Documents are handled in blocks.  Each block sends its distinct n-grams to the
count tables, which are partitioned by hash, and gets their counts back; the
scores are then summed per document.  An n-gram that every document has is one
entry for each block, so frequent ones don't pile up in a table.

Words and pairs are counted first.  A longer n-gram can occur in another block
only if both shorter ones in it do, so only those are sent at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import mix, slices, word_hashes
from starmart.session import materialize, release_shuffles

ORDER = 2
BACKOFF = 0.4
#: Entries of one count table, on average.
TABLE_ENTRIES = 3_000_000
_HASH_BYTES = 6  # of an n-gram in a table; the table itself stands for the upper bits


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), kind) if size else np.zeros(0, kind)


def ngram_tables(words: np.ndarray, starts: np.ndarray, vocabulary: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each order from 1: the hashes of a block's distinct n-grams, and for
    each word the place of the n-gram that ends there, or -1 if its document
    has too few words before.

    ``words`` are places in ``vocabulary``; ``starts`` are the documents' first words.
    """
    tables = [(vocabulary, words.astype(np.int64))]
    age = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))  # words before this one in its document
    for n in range(2, order + 1):
        hashes, shorter = tables[-1]
        at = np.flatnonzero(age >= n - 1)
        pairs, place = np.unique(shorter[at - 1] * len(vocabulary) + words[at], return_inverse=True)
        first, last = np.divmod(pairs, max(len(vocabulary), 1))
        longer = np.full(len(words), -1)
        longer[at] = place
        tables.append((mix(hashes[first] * np.uint64(0x9E3779B97F4A7C15) + vocabulary[last] + np.uint64(n)), longer))
    return tables


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in slices(batches):
        hashes, starts = word_hashes(batch.column("text"))
        vocabulary, words = np.unique(hashes, return_inverse=True)
        row = {
            "block": block, "n_docs": len(starts) - 1, "n_words": len(words), "n_known": len(vocabulary),
            "docs": batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64).tobytes(),
            "starts": starts.astype(np.int64).tobytes(), "words": _pack(words.astype(np.int32)), "vocabulary": vocabulary.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([row])
        block += 1


_BLOCK = "block long, n_docs long, n_words long, n_known long, docs binary, starts binary, words binary, vocabulary binary"


def _read_block(row: dict, order: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    starts = np.frombuffer(row["starts"], np.int64)
    words = _unpack(row["words"], row["n_words"], "i4")
    return starts, ngram_tables(words, starts, np.frombuffer(row["vocabulary"], np.uint64), order)


def _dealt(hashes: np.ndarray, n_tables: int) -> tuple[np.ndarray, np.ndarray]:
    """The order in which n-grams go to the tables, and where each table's begin."""
    table = (hashes >> np.uint64(32)) * np.uint64(n_tables) >> np.uint64(32)
    order = np.argsort(table, kind="stable")
    return order, np.searchsorted(table[order], np.arange(n_tables + 1))


def _asked(tables: list[tuple[np.ndarray, np.ndarray]], totals: list[np.ndarray]) -> list[np.ndarray]:
    """Which n-grams to look up next, given how often the corpus has the shorter
    ones: those of orders 1 and 2 at first, then of one order at a time."""
    if not totals:
        return [np.arange(len(hashes)) for hashes, _ in tables[:2]]
    (_, shorter), (hashes, longer) = tables[len(totals) - 1 : len(totals) + 1]
    ends = np.flatnonzero(longer >= 0)
    last = np.zeros(len(hashes), np.int64)
    last[longer[ends]] = ends
    elsewhere = totals[-1] > _own_counts(tables[len(totals) - 1])
    return [np.flatnonzero(elsewhere[shorter[last - 1]] & elsewhere[shorter[last]])]


def _own_counts(table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    hashes, at = table
    return np.bincount(at[at >= 0], minlength=len(hashes))


def _hashes(tables: list[tuple[np.ndarray, np.ndarray]], first: int, asked: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([hashes[at] for (hashes, _), at in zip(tables[first:], asked)])


def _totals(tables: list[tuple[np.ndarray, np.ndarray]], answers: pa.Table, n_steps: int, n_tables: int) -> list[np.ndarray]:
    """For each order that the answers cover, how often the corpus has the block's n-grams."""
    totals: list[np.ndarray] = []
    parts = sorted(answers.to_pylist(), key=lambda r: (r["step"], r["table"]))
    for step in range(n_steps):
        asked = _asked(tables, totals)
        sent, _ = _dealt(_hashes(tables, len(totals), asked), n_tables)
        found = np.zeros(len(sent), np.int64)
        found[sent] = np.concatenate([np.zeros(0, np.int64), *(_unpack(p["totals"], p["n"], "i8") for p in parts if p["step"] == step)])
        for at, values in zip(asked, np.split(found, np.cumsum([len(at) for at in asked])[:-1])):
            total = _own_counts(tables[len(totals)])
            total[at] = values
            totals.append(total)
    return totals


def score_documents(
    docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, table_entries: int = TABLE_ENTRIES
) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` for every row of ``docs``.

    ``log_score`` is the sum of the natural logarithms of the words' scores.  A
    word found nowhere else counts as if seen once.  NULL, empty and wordless
    texts have no words, a sum of 0 and a NULL mean.  Repeated rows are scored
    each, and count as other documents.  Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), "text")
    blocks = materialize(own.mapInArrow(_blocks, _BLOCK))
    n_words = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    n_tables = 1 + order * n_words // table_entries
    n_steps = max(order - 1, 1)

    def asking(step: int):
        def ask(left: pa.Table, right: pa.Table) -> pa.Table:
            row = left.to_pylist()[0]
            _, tables = _read_block(row, order)
            totals = _totals(tables, right, step, n_tables)
            asked = _asked(tables, totals)
            hashes = _hashes(tables, len(totals), asked)
            counts = np.concatenate([_own_counts(table)[at] for table, at in zip(tables[len(totals) :], asked)]).astype(np.int32)
            sent, edges = _dealt(hashes, n_tables)
            short = hashes[sent].view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES]
            counts = counts[sent]
            out = [
                {"table": t, "block": row["block"], "hashes": short[a:b].tobytes(), "counts": _pack(counts[a:b])}
                for t, (a, b) in enumerate(zip(edges, edges[1:]))
                if b > a
            ]
            return pa.Table.from_pylist(out, pa.schema({"table": pa.int64(), "block": pa.int64(), "hashes": pa.binary(), "counts": pa.binary()}))

        return ask

    def count(group: pa.Table) -> pa.Table:
        sizes = [len(h) // _HASH_BYTES for h in group["hashes"].to_pylist()]
        short = np.frombuffer(b"".join(group["hashes"].to_pylist()), np.uint8).reshape(-1, _HASH_BYTES)
        hashes = np.zeros((len(short), 8), np.uint8)
        hashes[:, :_HASH_BYTES] = short
        _, place = np.unique(hashes.view(np.uint64).ravel(), return_inverse=True)
        counts = np.concatenate([_unpack(c, n, "i4") for c, n in zip(group["counts"].to_pylist(), sizes)])
        total = np.bincount(place, counts)[place].astype(np.int64)
        edges = np.cumsum([0, *sizes])
        answers = [_pack(total[a:b]) for a, b in zip(edges, edges[1:])]
        return pa.table({"block": group["block"], "table": group["table"], "n": sizes, "totals": pa.array(answers, pa.binary())})

    answers = spark.createDataFrame([], "block long, table long, n long, totals binary, step int")
    for step in range(n_steps):
        asked = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            asking(step), "table long, block long, hashes binary, counts binary"
        )
        found = asked.groupBy("table").applyInArrow(count, "block long, table long, n long, totals binary")
        answers = answers.union(materialize(found).withColumn("step", F.lit(step)))
        del asked, found
        release_shuffles(spark)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        starts, tables = _read_block(row, order)
        totals = _totals(tables, right, n_steps, n_tables)
        doc = np.repeat(np.arange(row["n_docs"]), np.diff(starts))
        elsewhere = []  # for each order and word: occurrences of its n-gram in other documents
        for total, (hashes, at) in zip(totals, tables):
            _, place, own = np.unique(doc * (len(hashes) + 1) + at, return_inverse=True, return_counts=True)
            elsewhere.append(np.where(at >= 0, np.append(total, 0)[at] - own[place], 0))
        others = np.maximum(n_words - np.diff(starts), 1)[doc]
        log_score = np.log(np.maximum(elsewhere[0], 1) / others)
        for shorter, longer, (_, at) in zip(elsewhere, elsewhere[1:], tables[1:]):
            context = np.maximum(np.r_[0, shorter[:-1]], np.maximum(longer, 1))
            backed_off = log_score + np.where(at >= 0, np.log(backoff), 0)  # a document's first words have no context
            log_score = np.where(longer > 0, np.log(np.maximum(longer, 1) / context), backed_off)
        size = np.diff(starts)
        total = np.bincount(doc, log_score, row["n_docs"])
        return pa.table({"doc_id": np.frombuffer(row["docs"], np.int64), "n_words": size, "log_score": total})

    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, log_score double")
    return scored.select(
        F.nullif("doc_id", F.lit(-(2**63))).alias("doc_id"),
        "n_words",
        "log_score",
        F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"),
    )
