"""Removal of word sequences that an earlier document has, by recompression.

Recompression shortens all texts at once: runs of one symbol, and then pairs of
neighbours, get names that depend on nothing but what they stand for.  After
some rounds a symbol stands for many words, and equal passages have equal
symbols but for a few at their edges.  That answers, for all windows of some
words, whether an earlier document has the same, in three comparisons over the
whole corpus:

1. Symbols of a few words, with the words around them that decided on them.  A
   window that holds all of these can't be shared with another document unless
   the symbol is, which rules most windows out.
2. Symbols of higher rounds that lie where all windows are still open.  Where
   an earlier document has one, it has every window inside it.
3. The windows left, mostly those across the edges of repeated symbols.

Each comparison is a shuffle of names with their documents; texts stay in
blocks, which send a name once however often they have it.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import NOT_SPACE, mix, slices, word_hashes
from starmart.session import materialize, release_shuffles

WINDOW = 13
#: Rounds before the first comparison; its symbols stand for two or three words on average.
SHORT_ROUNDS = 3
#: Rounds whose symbols are compared in the second one; those of the last stand for some 200 words.
LONG_ROUNDS = (8, 10, 12, 14, 16, 18)
_COMPARISONS = 3
_NO_ID = -(2**63)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Symbols(NamedTuple):
    """A text's symbols: each stands for the words from ``start`` to ``end``,
    and those from ``left`` to ``right`` decided that it does."""

    name: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def at(self, which: np.ndarray) -> Symbols:
        return Symbols(*(column[which] for column in self))


def _beside(s: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """The first word that decided on the symbol before each, and the end of
    those that decided on the one behind.  At a document's edge, a word beyond it."""
    joined = s.doc[1:] == s.doc[:-1]
    before, behind = s.start - 1, s.end + 1
    before[1:][joined] = s.left[:-1][joined]
    behind[:-1][joined] = s.right[1:][joined]
    return before, behind


def merge_runs(s: Symbols) -> Symbols:
    """Give each longest run of one symbol a name of its own."""
    if not len(s.name):
        return s
    opens = np.flatnonzero(np.r_[True, (s.name[1:] != s.name[:-1]) | (s.doc[1:] != s.doc[:-1])])
    closes = np.r_[opens[1:], len(s.name)] - 1
    before, behind = _beside(s)
    count = (closes - opens + 1).astype(np.uint64)
    name = np.where(count > 1, mix(s.name[opens] + count * _BASE), s.name[opens])
    left, right = np.minimum(before, s.left)[opens], np.maximum(behind, s.right)[closes]
    return Symbols(name, s.doc[opens], s.start[opens], s.end[closes], left, right)


def merge_pairs(s: Symbols, round_: int) -> Symbols:
    """Name the pairs of a symbol that this round takes as a left one and a
    right one behind it.  Pairs never overlap, whatever stands around them."""
    if not len(s.name):
        return s
    is_right = mix(s.name + np.uint64(round_ + 1)) >> np.uint64(63) == 1
    opens = np.zeros(len(s.name), bool)
    opens[:-1] = ~is_right[:-1] & is_right[1:] & (s.doc[1:] == s.doc[:-1])
    closes = np.r_[False, opens[:-1]]
    before, behind = _beside(s)
    left = np.where(is_right & ~closes, np.minimum(before, s.left), s.left)
    right = np.where(~is_right & ~opens, np.maximum(behind, s.right), s.right)
    name, end = s.name.copy(), s.end.copy()
    name[opens] = mix(s.name[opens] * _BASE + s.name[closes])
    end[opens] = s.end[closes]
    left[opens] = np.minimum(left[opens], left[closes])
    right[opens] = np.maximum(right[opens], right[closes])
    return Symbols(name, s.doc, s.start, end, left, right).at(~closes)


def _covered(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """True from each of ``begins`` to before its end."""
    return np.cumsum(np.bincount(begins, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0


class Asked(NamedTuple):
    """What to look for in other documents: names, a second hash of the words
    they stand for, and the documents that ask."""

    name: np.ndarray
    check: np.ndarray
    doc: np.ndarray


def search(words: np.ndarray, rows: np.ndarray, window: int) -> Generator[Asked, np.ndarray, np.ndarray]:
    """Find the words of a block to remove.

    Yields what to compare, three times, and takes for each whether another
    document has it, the second and third time whether an earlier one has.
    Returns a mask of the words.
    """
    n = len(words)
    place = np.arange(n, dtype=np.int32)
    doc = np.repeat(np.arange(len(rows) - 1, dtype=np.int32), np.diff(rows))
    powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE)], dtype=np.uint64)
    inverse = np.cumprod(np.r_[np.uint64(1), np.full(n, pow(int(_BASE), -1, 2**64), np.uint64)], dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(mix(words + _BASE) * powers[:n], dtype=np.uint64)]

    def spelled(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * inverse[start])

    symbols = merge_runs(Symbols(words, doc, place, place + 1, place, place + 1))
    for round_ in range(SHORT_ROUNDS):
        symbols = merge_pairs(symbols, round_)
    short = symbols.at(symbols.right - symbols.left <= window)
    short = short.at((short.left >= rows[short.doc]) & (short.right <= rows[short.doc + 1]))
    new = short.at(~(yield Asked(short.name, np.zeros(len(short.name), np.uint64), short.doc)))
    open_ = place + window <= rows[1:][doc]
    open_ &= ~_covered(np.maximum(new.right - window, 0), new.left + 1, n)

    before = np.r_[0, np.cumsum(open_)]
    symbols = symbols.at((before[rows[1:]] > before[rows[:-1]])[symbols.doc])
    found = [symbols.at(np.zeros(0, int))]
    for round_ in range(SHORT_ROUNDS, max(LONG_ROUNDS)):
        symbols = merge_pairs(merge_runs(symbols), round_)
        if round_ + 1 in LONG_ROUNDS:
            long = symbols.at(symbols.end - symbols.start > window)
            last = long.end - window + 1
            found.append(long.at(before[last] - before[long.start] == last - long.start))
    long = Symbols(*map(np.concatenate, zip(*found)))
    long = long.at((yield Asked(long.name, spelled(long.start, long.end), long.doc)))
    repeated = _covered(long.start, long.end - window + 1, n)

    left = np.flatnonzero(open_ & ~repeated)
    name = np.zeros(len(left), np.uint64)
    for i in range(window):
        name = mix(name + words[left + i])
    repeated[left[(yield Asked(name, spelled(left, left + window), doc[left]))]] = True
    starts = np.flatnonzero(repeated)
    return _covered(starts, starts + window, n)


def advance(found: Generator, ids: np.ndarray, answers: list[tuple[np.ndarray, np.ndarray]]) -> Asked | np.ndarray:
    """Run a search over the comparisons that have ``answers``: names that other
    blocks have too, ascending, and the smallest id of their documents.  Gives
    what the search yields next or returns at the end.  ``ids`` ascend."""
    asked = next(found)
    for step, (name, first) in enumerate(answers):
        own, at, which = np.unique(asked.name, return_index=True, return_inverse=True)
        least = ids[asked.doc[at]]
        elsewhere = np.zeros(len(own), bool)
        if len(name):
            place = np.minimum(np.searchsorted(name, own), len(name) - 1)
            elsewhere = name[place] == own
            least = np.where(elsewhere, np.minimum(first[place], least), least)
        known = ids[asked.doc] > least[which]
        if step == 0:
            known = (elsewhere | (np.bincount(which, known, len(own)) > 0))[which]
        try:
            asked = found.send(known)
        except StopIteration as end:
            return end.value
    return asked


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in blocks, in the order of their ids."""
    block = TaskContext.get().partitionId() << 32
    for batch in slices(batches):
        texts = pa.Table.from_batches([batch]).sort_by("doc_id").combine_chunks()
        with pa.BufferOutputStream() as sink:
            with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(texts)
            yield pa.RecordBatch.from_pylist([{"block": block, "texts": sink.getvalue().to_pybytes()}])
        block += 1


def _searched(left: pa.Table, right: pa.Table, window: int, n_answers: int) -> tuple[pa.Table, np.ndarray, Asked | np.ndarray]:
    """A block's texts, the offsets of their words, and what its search gives next."""
    texts = pa.ipc.open_stream(left["texts"][0].as_py()).read_all().combine_chunks()
    column = texts["text"].chunk(0) if texts["text"].num_chunks else pa.array([], pa.string())
    words, rows = word_hashes(column, NOT_SPACE, lower=False)
    step, name, first = (right[c].to_numpy() for c in ("step", "name", "first"))
    name = name.view(np.uint64)
    order = np.argsort(name)
    answers = [(name[order][step[order] == i], first[order][step[order] == i]) for i in range(n_answers)]
    return texts, rows, advance(search(words, rows, window), texts["doc_id"].to_numpy(), answers)


def remove_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row.

    Words are what white space divides.  A word is removed if ``window`` words
    in a row, it among them, are also found in a document with a smaller id.
    They are judged on the texts as given and never cross documents; what a
    document says twice itself doesn't count.  ``kept`` holds the other words,
    with one space between.  NULL texts have no words.  A NULL id comes before
    all others, and rows with one id don't count as earlier than each other.
    """
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = materialize(own.mapInArrow(_blocks, "block long, texts binary"))
    answers = docs.sparkSession.createDataFrame([], "block long, step int, name long, first long")

    def asking(n_answers: int):
        def ask(left: pa.Table, right: pa.Table) -> pa.Table:
            texts, _, asked = _searched(left, right, window, n_answers)
            name, at = np.unique(asked.name, return_index=True)
            block = np.full(len(at), left["block"][0].as_py())
            ids = texts["doc_id"].to_numpy()[asked.doc[at]]
            return pa.table({"block": block, "name": name.view(np.int64), "check": asked.check[at].view(np.int64), "doc_id": ids})

        return ask

    for step in range(_COMPARISONS):
        asked = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            asking(step), "block long, name long, check long, doc_id long"
        )
        same = Window.partitionBy("name", "check")
        known = asked.select("*", F.min("doc_id").over(same).alias("first"), F.count("*").over(same).alias("blocks"))
        known = known.where("first < doc_id" if step else "blocks > 1")
        answers = answers.union(materialize(known.select("block", F.lit(step).alias("step"), "name", "first")))
        del asked, known
        release_shuffles(docs.sparkSession)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        texts, rows, removed = _searched(left, right, window, _COMPARISONS)
        n_removed = np.diff(np.r_[0, np.cumsum(removed)][rows])
        kept = []
        for text, a, b, n in zip(texts["text"].to_pylist(), rows, rows[1:], n_removed):
            words = text.encode().split()  # bytes are divided at ASCII white space only
            kept.append(b" ".join(w for w, gone in zip(words, removed[a:b]) if not gone) if n else b" ".join(words))
        return pa.table({"doc_id": texts["doc_id"], "n_words": np.diff(rows), "n_removed": n_removed, "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    result = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string"
    )
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
