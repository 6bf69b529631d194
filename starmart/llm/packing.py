"""Packing of documents into token sequences of equal capacity.

A document longer than a sequence fills whole sequences first.  What is left of
it, and shorter documents, are divided among as many windows as their tokens
need by Karmarkar-Karp differencing: every piece starts as a partition of its
own, and the two partitions with the widest gaps between their windows are
merged again and again, the fullest window of one with the emptiest of the
other.  The windows come out nearly equal.  The few tokens above capacity are
cut off and move to windows with room, of which there is always enough, since
the number of windows rises whenever the tokens exceed their capacity.

Documents are packed in groups as they are read, without a shuffle.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import slices
from starmart.llm.tokens import KNOWN_PIECES, word_encoder

CAPACITY = 1024
END_ID = 0
#: Pieces below the capacity that are divided together.
GROUP_PIECES = 256
_TASK_BITS = 40

_COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def balanced_windows(sizes: list[int], n_windows: int) -> list[list[int]]:
    """Divide ``sizes`` among ``n_windows`` with nearly equal sums; returns the
    positions in each window."""
    empty = [(0, ())] * (n_windows - 1)
    # A partition: the gap between its fullest and emptiest window (negated, for the heap), and its windows, fullest first.
    heap = [(-size, i, [(size, (i,)), *empty]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        merged = sorted(((a + b, (x, y) if x and y else x or y) for (a, x), (b, y) in zip(one, reversed(other))), key=_size, reverse=True)
        least = merged[-1][0]  # only differences matter from here on
        heapq.heappush(heap, (least - merged[0][0], i, [(size - least, at) for size, at in merged]))
    return [_positions(at) for _, at in heap[0][2]] if heap else []


def _size(window: tuple) -> int:
    return window[0]


def _positions(tree: tuple) -> list[int]:
    """Leaves of the pairs that merging has nested."""
    found, stack = [], [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node)
        else:
            found.append(node)
    return found


def pack(sizes: list[int], capacity: int = CAPACITY) -> list[list[tuple[int, int, int]]]:
    """Pack pieces of at most ``capacity`` tokens into as few windows as can
    hold them; each window lists ``(piece, start, length)`` in order."""
    windows = []
    spare: list[tuple[int, int, int]] = []
    for members in balanced_windows(sizes, -(-sum(sizes) // capacity)):
        window, room = [], capacity
        for i in sorted(members, key=lambda i: -sizes[i]):
            taken = min(sizes[i], room)
            if taken:
                window.append((i, 0, taken))
            if taken < sizes[i]:
                spare.append((i, taken, sizes[i] - taken))
            room -= taken
        windows.append((window, room))
    for window, room in windows:
        while room and spare:
            i, start, length = spare.pop()
            taken = min(length, room)
            window.append((i, start, taken))
            if taken < length:
                spare.append((i, start + taken, length - taken))
            room -= taken
    return [window for window, _ in windows]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    group_pieces: int = GROUP_PIECES,
    known_pieces: int = KNOWN_PIECES,
) -> DataFrame:
    """One row for each piece of a document in a sequence: ``doc_id``, ``start``
    (the document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``doc_tokens`` (of the whole document, with
    the end mark), ``sequence_id`` and ``offset`` (in the sequence).

    Every document ends with token id 0.  A NULL or empty text is that mark
    alone.  Repeated rows are packed each.  ``tokenizer_file`` is a byte-level
    tokenizer's JSON file, read by the driver; by default ``byte_bpe_50k.json``
    in the folder that ``TOKENIZER_DIR`` names.  Each Python worker remembers
    the ids of ``known_pieces`` words, at some 200 bytes each; more save time.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value, known_pieces)
        sequence = TaskContext.get().partitionId() << _TASK_BITS
        rows: list[tuple] = []
        pieces: list[tuple] = []  # doc_id, start, ids, doc_tokens

        def piece_row(doc_id, start, ids, total, offset):
            rows.append((doc_id, start, len(ids), crc32(ids.tobytes()), total, sequence, offset))

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            for window in pack([len(ids) for _, _, ids, _ in pieces], capacity):
                offset = 0
                for i, begin, length in window:
                    doc_id, start, ids, total = pieces[i]
                    piece_row(doc_id, start + begin, ids[begin : begin + length], total, offset)
                    offset += length
                sequence += 1
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 7
            rows.clear()
            pieces.clear()
            return pa.record_batch(columns, [c.split()[0] for c in _COLUMNS.split(", ")])

        for batch in slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    piece_row(doc_id, start, ids[start : start + capacity], len(ids), 0)
                    sequence += 1
                if whole < len(ids):
                    pieces.append((doc_id, whole, ids[whole:].copy(), len(ids)))
                if len(pieces) >= group_pieces:
                    yield flush()
        yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, _COLUMNS)
