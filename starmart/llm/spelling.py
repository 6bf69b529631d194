"""Spelling variants: frequent words with the rarer ones that differ from them
by one letter.

Words are never compared pair by pair.  Every edit of a word is looked up in
Bloom filters of the vocabulary, which say "no" to nearly all that are no words.
Only the rest is joined to the vocabulary, which removes what the filters let
through by mistake.  Filters are made for each length, in parts of a bounded
size, and sent out in groups of a bounded size, so a large vocabulary takes
more passes, not more memory.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import mix, slices
from starmart.session import materialize

MIN_LENGTH = 6
MIN_COUNT = 5
#: A word is a variant of a near one that is this many times as frequent.
DOMINANCE = 5
LETTERS = "".join(map(chr, (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))))
#: Words of one length in one filter, on average, and the bits for each.
FILTER_WORDS = 1 << 22
WORD_BITS = 24
#: Bytes of filters that are sent out together.
SENT_BYTES = 64 << 20
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 400_000
#: Edits looked up in one step.
STEP_EDITS = 1 << 21

_CODES = np.array([ord(c) for c in LETTERS], np.uint32)


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word, n`` for the words of at least ``min_length`` letters, with A to Z
    in lower case.  A word is a longest run of :data:`LETTERS` and A to Z."""
    pattern = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                words.update(pattern.findall((text or "").encode().lower().decode()))  # bytes are lowered in ASCII only
            if len(words) > COUNTED_WORDS:
                yield pa.record_batch([pa.array(words), pa.array(words.values(), pa.int64())], ["word", "n"])
                words.clear()
        yield pa.record_batch([pa.array(words, pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _place_codes(length: int) -> np.ndarray:
    """A 64-bit code for each letter at each place; a word's hash is their sum,
    so that an edit changes one term of it."""
    return mix(np.arange(1, length * len(_CODES) + 1, dtype=np.uint64) << np.uint64(7)).reshape(length, -1)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the positions of its words, and their letters as places in :data:`LETTERS`."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        text = "".join(words[i] for i in at).encode("utf-32-le")
        yield at, np.searchsorted(_CODES, np.frombuffer(text, np.uint32)).reshape(-1, length)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The five bits of a filter's 64-bit block that a word sets."""
    one = np.uint64(1)
    found = one << (hashes & np.uint64(63))
    for shift in (6, 12, 18, 24):
        found |= one << (hashes >> np.uint64(shift) & np.uint64(63))
    return found


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of its length's filter that a word belongs to."""
    return (mix(hashes) % np.uint64(parts)).astype(np.int64)


def _filters(vocabulary: DataFrame, parts: dict[int, int]) -> DataFrame:
    """``length, part, bits``: blocked Bloom filters of the vocabulary."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column("word").to_pylist()):
                n, length = letters.shape
                hashes = mix(_place_codes(length)[np.arange(length), letters].sum(1, dtype=np.uint64))
                columns = [np.full(n, length), _part(hashes, parts[length]), hashes.view(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], ["length", "part", "hash"])

    def build(group: pa.Table) -> pa.Table:
        hashes = group["hash"].to_numpy().view(np.uint64)
        bits = np.zeros(1 + len(hashes) * WORD_BITS // 64, np.uint64)
        np.bitwise_or.at(bits, _block(hashes, len(bits)), _bits(hashes))
        return pa.table({"length": group["length"][:1], "part": group["part"][:1], "bits": [bits.tobytes()]})

    rows = vocabulary.select("word").mapInArrow(hashed, "length long, part long, hash long")
    return rows.groupBy("length", "part").applyInArrow(build, "length long, part long, bits binary")


class _Known:
    """Looks edits up in the filters that were sent out together."""

    def __init__(self, filters: dict[tuple[int, int], bytes], parts: dict[int, int]):
        self.filters = {key: np.frombuffer(bits, np.uint64) for key, bits in filters.items()}
        self.parts = parts
        self.lengths = {length for length, _ in filters}

    def find(self, length: int, sums: np.ndarray) -> np.ndarray:
        """Where an array of edits, given by the sums of their codes, may hold words."""
        hashes = mix(sums)
        parts = self.parts[length]
        found = np.zeros(sums.shape, bool)
        for part in range(parts):
            bits = self.filters.get((length, part))
            if bits is not None:
                wanted = _bits(hashes)
                hit = bits[_block(hashes, len(bits))] & wanted == wanted
                found |= hit if parts == 1 else hit & (_part(hashes, parts) == part)
        return found


def _edits(words: list[str], known: _Known) -> Iterator[tuple[int, str]]:
    """Likely words one edit away from each, with its position.  A letter is
    taken out or replaced by a later one; all other edits are these, seen from
    the other word."""
    for at, letters in _by_length(words):
        length = letters.shape[1]
        if not known.lengths & {length, length - 1}:
            continue
        codes = _place_codes(length)
        later = np.arange(len(_CODES))
        for begin in range(0, len(at), rows := max(1, STEP_EDITS // (len(_CODES) + length))):
            part, own = letters[begin : begin + rows], at[begin : begin + rows]
            terms = codes[np.arange(length), part]
            whole = terms.sum(1, dtype=np.uint64)
            if length in known.lengths:
                for i in range(length):
                    sums = (whole - terms[:, i])[:, None] + codes[i]
                    for row, letter in np.argwhere(known.find(length, sums) & (later > part[:, i, None])).tolist():
                        word = words[own[row]]
                        yield own[row], word[:i] + LETTERS[letter] + word[i + 1 :]
            if length - 1 in known.lengths:
                moved = np.zeros_like(terms)
                moved[:, 1:] = codes[np.arange(length - 1), part[:, 1:]]
                behind = moved.sum(1, dtype=np.uint64)[:, None] - np.cumsum(moved, 1, dtype=np.uint64)
                sums = np.cumsum(terms, 1, dtype=np.uint64) - terms + behind
                hit = known.find(length - 1, sums)
                hit[:, 1:] &= part[:, 1:] != part[:, :-1]  # either of two equal letters gives the same word
                for row, i in np.argwhere(hit).tolist():
                    word = words[own[row]]
                    yield own[row], word[:i] + word[i + 1 :]


def near_words(vocabulary: DataFrame, filter_words: int = FILTER_WORDS, sent_bytes: int = SENT_BYTES) -> DataFrame:
    """``word, n, near, near_n`` for every two words of ``vocabulary`` (``word,
    n``, each word once) that differ by one inserted, deleted or replaced letter,
    both ways round."""
    context = vocabulary.sparkSession.sparkContext
    sizes = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    parts = {length: -(-count // filter_words) for length, count in sizes.items()}
    filters = materialize(_filters(vocabulary, parts))
    groups, room = [[]], sent_bytes
    for length, count in sorted(sizes.items()):
        for part in range(parts[length]):
            size = count * WORD_BITS // 8 // parts[length]
            if groups[-1] and size > room:
                groups, room = [*groups, []], sent_bytes
            groups[-1].append((length, part))
            room -= size

    def looked_up(sent):
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = _Known(*sent.value)
            for batch in batches:
                found = list(_edits(batch.column("word").to_pylist(), known))
                at = pa.array([i for i, _ in found], pa.int64())
                yield pa.record_batch([*batch.take(at).columns, pa.array([edit for _, edit in found], pa.string())], ["word", "n", "near"])

        return look_up

    likely = vocabulary.select("word", "n", F.col("word").alias("near")).limit(0)
    for group in groups:
        rows = filters.where(F.concat_ws("/", "length", "part").isin([f"{length}/{part}" for length, part in group]))
        sent = context.broadcast(({(r["length"], r["part"]): bytes(r["bits"]) for r in rows.collect()}, parts))
        likely = likely.union(vocabulary.select("word", "n").mapInArrow(looked_up(sent), "word string, n long, near string"))
    likely = materialize(likely)
    pairs = likely.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return pairs.select("word", "n", "near", "near_n").union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: where following forms ends.  Each step
    doubles the distance that is followed."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: int = DOMINANCE,
    filter_words: int = FILTER_WORDS,
    sent_bytes: int = SENT_BYTES,
) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of at least
    ``min_length`` letters that the texts have ``min_count`` times or more.

    ``n_near`` counts the words one letter away.  ``form`` is the most frequent
    of them, of several the first in code-point order, if it is ``dominance``
    times as frequent as the word, else NULL.  ``root`` is where following forms
    ends; a word without one is its own.  NULL texts have no words.
    """
    vocabulary = materialize(count_words(docs, min_length).where(F.col("n") >= min_count))
    near = near_words(vocabulary, filter_words, sent_bytes)
    best = near.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    best = materialize(best.select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n")))
    formed = best.where(F.col("form_n") >= dominance * F.col("n"))
    chosen = formed.select("word", "form", "form_n").join(_roots(formed), "word")
    found = vocabulary.join(best.select("word", "n_near"), "word", "left").join(chosen, "word", "left")
    return found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
