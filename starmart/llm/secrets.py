"""Search for passwords, keys and tokens in text.

Three patterns find what gives itself away by its form.  Values in other
credential contexts, such as after ``pwd:`` or ``passphrase is``, are judged by
how many guesses an attacker would need: dynamic programming splits the value
into dictionary words, dates, repeats, keyboard walks and brute-force spans so
that the product of their guesses is least.  ``pwd: required`` is thus passed
over, while ``pwd: 7hG$k2Lq!x`` is a secret.

The dictionary is the corpus's own, in any language, so that ``the token is
invalid`` stays as it is.  Only words that stand somewhere inside a value are
taken from it, which are few however large the corpus is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from hashlib import sha256
from math import log10
from string import punctuation
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import slices
from starmart.session import materialize

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Kinds of findings, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "guess")

# A word that announces a credential, a colon, an equals sign or "is", and the value.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret)[_-]?key)["']?"""
    r"""(?:\x20*[:=]\x20*|\x20+is\x20+)["']?([^\s"',;<>]{6,})""",
    re.ASCII | re.IGNORECASE,
)
# Every match of CONTEXT has one of these, in some case.
_HINTS = ("pass", "pwd", "secret", "token", "credential", "key")
#: log10 of the guesses from which a value in such a context counts as a secret.
MIN_GUESSES = 9.0

#: Documents that must use a word, other than as a credential, before it counts as one.
MIN_DOCUMENTS = 2

#: Words that people put into passwords or write where one would stand, most frequent first.
#: They are known in any corpus, however small.
WORDS = tuple(
    """password admin welcome login user test root default guest master secret changeme letmein hello dragon monkey
    sunshine princess football baseball shadow superman batman summer winter spring autumn love money freedom example
    sample dummy placeholder required optional unknown none null true false string value token key account email name
    your here with from this that have what when there which other system server database service production
    invalid incorrect missing expired wrong correct empty stored hashed encrypted generated provided accepted rejected
    revoked needed necessary mandatory different identical similar visible hidden protected forgotten changed updated
    created deleted disabled enabled supported available unavailable important sensitive private public temporary
    permanent practice patience simplicity""".split()
)
_RANK = {word: rank for rank, word in enumerate(WORDS, 1)}
_LONGEST = 24
_EDGES = punctuation + "“”„‘’«»…–—¿¡"
_PLAIN = str.maketrans("@4301!$5", "aaeoiiss")
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_WALKS = tuple(x for row in _KEY_ROWS for x in (row, row[::-1]))
_DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0?[1-9]|1[0-2])(?:[-./]?(?:0?[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)?\d\d")
_REPEAT = re.compile(r"(.{1,4}?)\1{2,}")


class Finding(NamedTuple):
    start: int
    kind: int  # index in KINDS
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def _has_hint(lowered: str) -> bool:
    return any(hint in lowered for hint in _HINTS)


def _char_cost(char: str) -> float:
    return log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _values(text: str) -> Iterator[tuple[int, int]]:
    """Where the values of credentials begin and end."""
    for m in CONTEXT.finditer(text):
        yield m.start(1), m.start(1) + len(m[1].rstrip(".!?)"))
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 8:
            yield m.span(2)


def _parts(value: str) -> Iterator[str]:
    """Everything in a value that could be a word."""
    for low in {value.lower(), value.lower().translate(_PLAIN)}:
        for i in range(len(low) - 2):
            for j in range(i + 3, min(i + _LONGEST, len(low)) + 1):
                if not (low[j - 1].isalpha() or low[j - 1] == "-"):
                    break
                yield low[i:j]


def dictionary(docs: DataFrame) -> dict[str, int]:
    """Words with their ranks: :data:`WORDS`, then the words of ``docs`` that
    occur inside a credential's value, by how many documents use them or a more
    frequent one.

    What stands as the value of a credential doesn't count as use, so a leaked
    password can't vouch for itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seen: Counter[str] = Counter()
            parts: set[str] = set()
            for text in batch.column("text").to_pylist():
                text = text or ""
                lowered = text.lower()
                if _has_hint(lowered):
                    parts.update(part for start, end in _values(text) for part in _parts(text[start:end]))
                    lowered = CONTEXT.sub(" ", lowered)
                seen.update({w.strip(_EDGES) for w in set(lowered.split())})
            words = [w for w in seen if 3 <= len(w) <= _LONGEST and w.replace("-", "").isalpha()]
            inside = [w in parts for w in words] + [True] * len(parts := parts.difference(words))
            counts = [seen[w] for w in words] + [0] * len(parts)
            yield pa.record_batch([pa.array([*words, *parts], pa.string()), pa.array(counts, pa.int64()), pa.array(inside, pa.bool_())], ["word", "n", "inside"])

    counted = docs.select("text").mapInArrow(count, "word string, n long, inside boolean").groupBy("word")
    counted = materialize(counted.agg(F.sum("n").alias("n"), F.max("inside").alias("inside")).where(F.col("n") >= MIN_DOCUMENTS))
    ranks, rank = {}, len(WORDS)
    for n, same in sorted(counted.groupBy("n").count().collect(), reverse=True):
        rank += same
        ranks[n] = rank
    found = {row["word"]: ranks[row["n"]] for row in counted.where("inside").collect()}
    return found | _RANK


def guess_cost(value: str, ranks: Mapping[str, int] = _RANK) -> float:
    """log10 of the fewest guesses that reach ``value`` piece by piece, with a
    dictionary that gives words their ranks."""
    low = value.lower()
    plain = low.translate(_PLAIN)
    best = [0.0] + [float("inf")] * len(value)
    for i in range(len(value)):
        pieces = [(i + 1, _char_cost(value[i]) + (0.3 if value[i].isupper() else 0.0))]
        for j in range(i + 3, min(i + _LONGEST, len(value)) + 1):
            if rank := ranks.get(low[i:j]) or ranks.get(plain[i:j]):
                changed = low[i:j] not in ranks or value[i:j] != low[i:j]
                pieces.append((j, log10(rank + 1) + 0.3 * changed))
        if found := _DATE.match(value, i):
            pieces.append((found.end(), log10(365 * 120)))
        if found := _REPEAT.match(value, i):
            unit = found[1]
            pieces.append((found.end(), sum(map(_char_cost, unit)) + log10((found.end() - i) // len(unit))))
        for walk in _WALKS:
            at = walk.find(low[i])
            n = 0
            while at >= 0 and at + n < len(walk) and i + n < len(low) and walk[at + n] == low[i + n]:
                n += 1
            if n >= 3:
                pieces.append((i + n, log10(len(_WALKS) * len(walk) * n)))
        for j, cost in pieces:
            best[j] = min(best[j], best[i] + cost)
    return best[-1]


def _covered(start: int, end: int, findings: list[Finding]) -> bool:
    """Whether sorted findings leave no character from ``start`` to ``end`` out."""
    for found in findings:
        if found.start <= start:
            start = max(start, found.end)
    return start >= end


def find_secrets(text: str | None, min_guesses: float = MIN_GUESSES, ranks: Mapping[str, int] = _RANK) -> list[Finding]:
    """All findings of a text, by start and kind, in characters.

    A ``guess`` finding covers the value alone.  Values that the patterns have
    found whole are not judged again; where a pattern stops at a special
    character within a value, all of it is.
    """
    text = text or ""
    found = [Finding(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [Finding(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += [Finding(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if _has_hint(text.lower()):
        known = sorted(found)
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(".!?)")
            start, end = m.start(1), m.start(1) + len(value)
            if not _covered(start, end, known) and guess_cost(value, ranks) >= min_guesses:
                found.append(Finding(start, 3, end))
    return sorted(found)


def redact(text: str | None, findings: list[Finding], mark: str = "[secret]") -> str | None:
    """The text with each stretch of findings replaced by ``mark``."""
    if text is None or not findings:
        return text
    out, done = [], 0
    for start, _, end in findings:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def secret_values(text: str | None, min_guesses: float = MIN_GUESSES, ranks: Mapping[str, int] = _RANK) -> list[Finding]:
    """What to hide of a text: access keys, long hexadecimal strings and the
    values of credentials that are hard to guess.  ``password: required`` and the
    names of credentials stay."""
    text = text or ""
    found = [Finding(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [Finding(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if _has_hint(text.lower()):
        for start, end in set(_values(text)):
            if guess_cost(text[start:end], ranks) >= min_guesses:
                found.append(Finding(start, 3, end))
    return sorted(found)


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_guess`` for
    every row of ``docs``.

    ``spans`` lists all findings as ``kind:start:end`` in characters, joined by
    commas; ``base_sha256`` is the digest of the same list without guesses.
    NULL and empty texts have no findings.  Only ``doc_id`` and ``text`` are read.
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_guess"]
    known = docs.sparkSession.sparkContext.broadcast(dictionary(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [find_secrets(t.as_py(), ranks=known.value) for t in batch.column("text")]
            count = [pa.array([sum(f.kind == k for f in each) for each in found], pa.int64()) for k in range(4)]
            base = [sha256(",".join(str(f) for f in each if f.kind < 3).encode()).hexdigest() for each in found]
            spans = [",".join(map(str, each)) for each in found]
            yield pa.record_batch(
                [batch.column("doc_id"), *count[:3], pa.array(base, pa.string()), pa.array(spans, pa.string()), count[3]], names
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_guess long"
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with :func:`secret_values` in ``text`` replaced by a mark.  All rows and
    columns stay; where a text changes, ``n_chars``, if there is such a column,
    follows."""
    known = docs.sparkSession.sparkContext.broadcast(dictionary(docs))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = dict(zip(batch.schema.names, batch.columns))
            old = batch.column("text").to_pylist()
            new = [redact(text, secret_values(text, ranks=known.value)) for text in old]
            columns["text"] = pa.array(new, columns["text"].type)
            if "n_chars" in columns:
                sizes = [n if a == b else len(b) for a, b, n in zip(old, new, columns["n_chars"].to_pylist())]
                columns["n_chars"] = pa.array(sizes, columns["n_chars"].type)
            yield pa.record_batch(list(columns.values()), list(columns))

    return docs.mapInArrow(clean, docs.schema)
