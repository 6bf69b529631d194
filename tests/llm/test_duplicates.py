"""Near duplicates, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest

from starmart.llm import decontamination, repeats, simhash
from starmart.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string, node string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, NULL, empty and blank ones."""
    rng = random.Random(3)
    base = [" ".join(words(rng, rng.choice([2, 40, 200]))) for _ in range(30)]
    near = []
    for i in range(30):
        changed = base[2].split() if i % 2 else base[5].split()
        changed[rng.randrange(len(changed))] = "x"
        near.append(" ".join(changed))
    shared = [f"{a} {base[7][:150]} {b}" for a, b in zip(base[10:15], base[15:20])]
    return [*base, *base[:4], *near, *shared, None, "", "  \n", "é" * 120, "é" * 130, "Wort " * 60]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("bucket_rows", [1024, 8])
def test_near_duplicates_link_all_within_the_radius(docs, texts, bucket_rows):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, bucket_rows=bucket_rows).collect()}
    prints = [simhash.fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [int(found[i].fingerprint, 16) for i in range(len(texts))] == prints


def test_fingerprint_by_definition():
    import xxhash

    text = "The  cat\tSAT on THE mat É"
    lowered = ["the", "cat", "sat", "on", "the", "mat", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(lowered[i : i + 3]).encode(), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert simhash.fingerprint(text, 3) == expected
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_every_difference(radius):
    rng = random.Random(radius)
    masks = simhash.covering_masks(radius)
    for _ in range(2000):
        difference = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(mask & difference == 0 for mask in masks)


def test_components_of_chain_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert decontamination.benchmark_overlaps(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_cover_has_every_difference():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_repeats_by_brute_force(docs, texts):
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, table_names=50).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            piece = data[at : at + 100]
            removed[at : at + 100] |= piece in seen
            seen.add(piece)
        kept = bytes(b for b, gone in zip(data, removed) if not gone)
        spans = sum(1 for at, gone in enumerate(removed) if gone and not (at and removed[at - 1]))
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), removed.sum(), spans)
        assert bytes(row.kept) == kept and row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_benchmark_overlaps_tolerate_replaced_words(spark):
    rng = random.Random(5)
    items = [words(rng, n) for n in (15, 30, 50, 4)]
    changed = list(items[1])
    for at in (3, 8, 13, 18, 23):
        changed[at] = "other"
    filler = [" ".join(words(rng, 80)) for _ in range(6)]
    texts = [
        filler[0],
        f"{filler[1]} {' '.join(items[0]).upper()}! {filler[2]}",
        f"{filler[3]}, {', '.join(changed)}",
        " ".join(items[2][:10]) + " " + filler[4],  # too little of the item
        " ".join(items[3]),
        None,
        "",
    ]
    docs = spark.createDataFrame([*enumerate(texts), (1, texts[1]), (None, texts[1])], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (7, None), (8, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (4, 3)}
    assert (found[1, 0].start, found[1, 0].length, found[1, 0].similarity) == (80, 15, 1.0)
    assert found[2, 1].length == 20 and found[2, 1].similarity >= 0.8


@pytest.mark.parametrize("n", range(5, 21))
def test_items_with_a_fifth_replaced_share_a_seed(n):
    item = np.arange(1, n + 1, dtype=np.uint64)
    for places in itertools.combinations(range(n), n // 5):
        changed = item.copy()
        changed[list(places)] = 99
        assert any((decontamination.seeds(item, m) == decontamination.seeds(changed, m)).any() for m in decontamination.masks_for(n))


def test_benchmark_overlaps_in_any_script_and_length(spark):
    items = ["水在多少摄氏度时会沸腾？", "น้ำเดือดที่อุณหภูมิเท่าใด", "who wrote hamlet", "zebra", "one two three four five", "“to be”—or not to be…"]
    texts = [
        "问题：水在多少摄氏度时会沸腾？答案是一百。",
        "คำถาม น้ำเดือดที่อุณหภูมิเท่าใด ครับ",
        "Quiz: Who wrote Hamlet? A zebra, a zebra.",
        "then one two 3 four five",
        'he said "to be" - or not to be',
        "今天天气很好，我们去公园散步吧。",
    ]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (2, 3), (3, 4), (4, 5)}
    assert (found[2, 3].start, found[2, 3].length, found[2, 3].similarity) == (5, 1, 1.0)
    assert found[3, 4].similarity == pytest.approx(0.8)
