"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starmart.llm import spelling

SCHEMA = "doc_id long, text string, n string, word string"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts: list[str | None], min_length: int, min_count: int, dominance: int) -> list[tuple]:
    words = Counter(
        "".join(c.lower() if c.isascii() else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    kept = {w: n for w, n in words.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best and kept[best] >= dominance * kept[w] else None
    out = []
    for w, n in kept.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, n, len(near[w]), form[w], kept.get(form[w]), root))
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up words in chains of slips, each rarer than the one before."""
    rng = random.Random(8)
    letters = "abcdeéÀ÷"
    words = []
    for _ in range(60):
        word, n = "".join(rng.choices(letters, k=rng.choice([5, 6, 7, 12]))), rng.choice([6, 30, 160, 700])
        while n:
            words += [word] * n
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice([rng.choice(letters), "", word[i] * 2]) + word[i + 1 :]
            n //= rng.choice([1, 2, 5, 5, 6])
            if rng.random() < 0.2:
                break
    words += ["aaaaaa"] * 5 + ["aaaaaaa"] * 5 + ["x" * 5_000] * 5 + ["x" * 5_001] * 25 + ["Straße"] * 9 + ["STRAßE"] * 9 + ["Überš"] * 9
    rng.shuffle(words)
    return [rng.choice([" ", ", ", "\n1"]).join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "12 你好"]


@pytest.mark.parametrize("settings", [{}, {"filter_words": 20, "sent_bytes": 100}, {"min_length": 2, "min_count": 1, "dominance": 2}])
def test_variants_equal_comparing_all_pairs(spark, texts, settings):
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = [tuple(r) for r in spelling.group_variants(docs, **settings).collect()]
    kept = {k: settings.get(k, v) for k, v in {"min_length": 6, "min_count": 5, "dominance": 5}.items()}
    assert sorted(map(str, found)) == sorted(map(str, plain(texts, **kept)))


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([(1, None, "", "")], SCHEMA)).collect() == []
    assert spelling.group_variants(spark.createDataFrame([], SCHEMA)).collect() == []
