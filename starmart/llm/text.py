"""Word hashing over whole Arrow columns of text.

Operators that look at every word of a corpus work on 64-bit word hashes made
by NumPy from the UTF-8 bytes of a column, so no Python object exists per word.

A word is a run of ASCII letters and digits and of characters beyond ASCII,
lower-cased.  NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled by one vectorized step; the temporary arrays take about 40 times as much.
BLOCK_BYTES = 1 << 20
# Characters of text after which a batch is handed on, to bound memory.
SLICE_BYTES = 4 << 20

_IS_WORD = np.zeros(256, np.uint8)
_IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = 1
_IS_WORD[128:] = 1
#: Bytes of words that only white space divides.
NOT_SPACE = np.ones(256, np.uint8)
NOT_SPACE[[ord(" "), *range(9, 14)]] = 0
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(1 << 16)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a bucket."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


def utf8(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column in one array, and the offsets of its rows."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.utf8_lower(texts)
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_hashes(texts: pa.Array, is_word: np.ndarray = _IS_WORD, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and per row the offset of its
    first word (with the total at the end).  ``is_word`` says for each byte
    whether words can have it."""
    data, rows = utf8(texts, lower)
    byte_code = _BYTE_CODE * is_word
    hashes, starts = [], []
    begin = 0
    while begin < len(data):
        end = min(begin + BLOCK_BYTES, len(data))
        while end < len(data) and is_word[data[end]] and is_word[data[end - 1]] and end not in rows:
            end += 1  # a word is never cut
        part = data[begin:end]
        inside = is_word[part]
        opening = inside.copy()
        opening[1:] &= ~inside[:-1] & 1
        own = rows[np.searchsorted(rows, begin) : np.searchsorted(rows, end)] - begin
        opening[own] = inside[own]
        opens = np.flatnonzero(opening)
        if len(opens):
            tail = part[opens[0] :]
            place = np.arange(len(tail), dtype=np.int32)
            place -= np.repeat((opens - opens[0]).astype(np.int32), np.diff(opens, append=len(part)))
            code = byte_code[tail]  # bytes outside words count as 0
            code *= _POWERS[place & (len(_POWERS) - 1)]
            hashes.append(mix(np.add.reduceat(code, opens - opens[0])))
            starts.append(opens + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), rows)


# Scripts that are written without spaces between words.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def separated(texts: pa.Array) -> pa.Array:
    """The texts with spaces for punctuation and symbols beyond ASCII, and
    around each character of scripts that don't space their words."""
    texts = pc.replace_substring_regex(texts, r"\p{Cf}+", "")  # invisible, such as soft hyphens
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]+", " ")
    return pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about :data:`SLICE_BYTES` of text,
    or a single longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)
