"""Repeated word sequences against a plain search of all windows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.llm import phrases

SCHEMA = "doc_id long, text string, n_words string, name string"


def plain(rows: list[tuple], window: int) -> list[tuple]:
    """``doc_id, n_words, n_removed, kept`` by comparing every window with all earlier documents."""
    split = [(-(2**63) if r[0] is None else r[0], (r[1] or "").encode().split()) for r in rows]
    first: dict[tuple, int] = {}
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for (i, words), row in zip(split, rows):
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
        out.append((row[0], len(words), len(gone), kept))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with shared passages of many lengths, runs of one word, copies and odd ids."""
    rng = random.Random(4)

    def prose(n):
        return rng.choices(["the", "of", "a", *(f"w{i}" for i in range(300))], k=n)

    passages = [prose(n) for n in (5, 12, 13, 14, 30, 90, 400)]
    texts = []
    for _ in range(120):
        parts = [w for _ in range(3) for w in (*prose(rng.randrange(30)), *rng.choice(passages)[rng.randrange(4) :])]
        texts.append(rng.choice([" ", "\n\t"]).join(parts))
    texts += ["buy " * 11 + "now", "so buy " + "buy " * 40, "buy " * 300, "a b " * 40, "b a " * 30]
    texts += [texts[3], texts[3], None, "", " \n", "é\u00a0è " * 20, "é\u00a0è " * 15, "x" * 300 + "y", " ".join(prose(20_000) + passages[5])]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    same_id = [(ids[5], texts[9], "a", "b")] * 2
    return [(i, t, "a", "b") for i, t in zip(ids, texts)] + same_id + [(None, texts[7], None, None), (None, texts[7], None, None)]


@pytest.mark.parametrize("window", [13, 6])
def test_repeated_words_equal_a_plain_search(spark, rows, window):
    found = phrases.remove_repeated_words(spark.createDataFrame(rows, SCHEMA).repartition(5), window).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain(rows, window)))


def test_no_documents(spark):
    assert phrases.remove_repeated_words(spark.createDataFrame([], SCHEMA)).collect() == []


def test_symbols_depend_on_nothing_outside_their_words():
    """A symbol found somewhere is found wherever the words that decided on it are."""
    rng = np.random.default_rng(1)
    middle = rng.integers(0, 40, 60).astype(np.uint64)
    seen = []
    for seed in range(5):
        around = np.random.default_rng(seed).integers(0, 40, (2, 30)).astype(np.uint64)
        words = np.r_[around[0], middle, around[1]]
        place = np.arange(len(words))
        s = phrases.merge_runs(phrases.Symbols(words, place * 0, place, place + 1, place, place + 1))
        for round_ in range(5):
            s = phrases.merge_pairs(s, round_)
        s = s.at((s.left >= 30) & (s.right <= 90))
        seen.append(list(zip(s.name.tolist(), s.start.tolist(), s.end.tolist())))
    assert seen[0] and all(s == seen[0] for s in seen)
