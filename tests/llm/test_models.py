"""Trained models on held-out rows, and odd inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import language, quality, toxicity
from starmart.llm.sampling import held_out

LETTERS = {"one": "abcde", "two": "fghij"}


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents in two alphabets; every third is a table of symbols, every fourth has an insult."""
    rng = random.Random(8)
    rows = []
    for i in range(400):
        lang = rng.choice(list(LETTERS))
        text = ["".join(rng.choices(LETTERS[lang], k=4)) for _ in range(60)]
        if i % 4 == 0:
            text[rng.randrange(60)] = rng.choice(["dolt", "oaf"])
        rows.append((i, " | ".join(text) if i % 3 == 0 else " ".join(text), lang, f"s{i % 5}", None))
    rows += [(1000, None, "one", None, 1.0), (1001, "", None, "s1", 1.0), (1002, "12 34!", "two", "s1", 1.0), (None, "abcd", "one", "s1", 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double")


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(400)] + [(None, 1, 1), (5, None, None), (3, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_toxicity(docs, labels):
    model = toxicity.train(docs, labels)
    rows = toxicity.score_documents(docs, model).collect()
    assert len(rows) == 404 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in unseen) >= 0.95 * len(unseen) > 0
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 404 - sum(r.predicted for r in rows)


def made_up_terms(rng: np.random.Generator, n: int) -> list[np.ndarray]:
    return [np.unique(rng.integers(100, 1000, 30)) for _ in range(n)]


def test_words_that_are_toxic_only_together():
    """Either of two words alone is harmless, and so is neither."""
    rng = np.random.default_rng(3)
    texts = [np.r_[[1] * (i & 1), [2] * (i >> 1 & 1), t].astype(int) for i, t in enumerate(made_up_terms(rng, 1200))]
    model = toxicity.fit(texts[:800], [i % 4 == 3 for i in range(800)])
    rows = np.repeat(np.arange(400), [len(t) for t in texts[800:]])
    slots = model.slot[np.concatenate(texts[800:])]
    score = model.raw(rows[slots >= 0], slots[slots >= 0], 400)
    assert ((score > 0) == (np.arange(400) % 4 == 3)).mean() >= 0.98
    one, two = model.slot[[1, 2]]
    assert model.factors[one] @ model.factors[two] > 0


def test_rare_insults_count():
    """A word in ten toxic texts and no other is learned, beside a frequent one."""
    rng = np.random.default_rng(4)
    insults = [[1] if i < 390 else [2] if i < 400 else [] for i in range(800)]
    model = toxicity.fit([np.r_[w, t].astype(int) for w, t in zip(insults, made_up_terms(rng, 800))], [i < 400 for i in range(800)])
    assert model.slot[2] >= 0 and model.bias + model.weights[model.slot[2]] > 0


def test_language(docs):
    model = language.train(docs)
    rows = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    truth = {r.doc_id: r.lang for r in docs.collect()}
    unseen = [r for i, r in rows.items() if r.held_out and i < 400]
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) >= 0.95 * len(unseen) > 0
    assert [rows[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3


def test_quality(docs, labels):
    model = quality.train(docs, labels)
    rows = quality.rate_documents(docs, model, F.col("source"), F.col("lang")).withColumn("held_out", held_out()).collect()
    assert len(rows) == 404
    unseen = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.keep == (r.doc_id % 3 > 0) for r in unseen) >= 0.95 * len(unseen) > 0


def test_sites_share_their_reputation(spark, docs, labels):
    """With texts that say nothing, documents of a bad host rate below those of a good one."""
    model = quality.train(docs, labels)
    good, bad = ("abcd efgh ijab cdef " * 12, "abcd | efgh | ijab | cdef | " * 12)
    rows = [(i, good, "good") for i in range(50)] + [(100 + i, bad, "bad") for i in range(50)]
    rows += [(500, "", "good"), (501, "", "bad"), (502, "", "new")]
    rated = quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), model, F.col("source"), F.lit("/"))
    score = {r.doc_id: r.score for r in rated.where("doc_id >= 500").collect()}
    assert score[500] > score[502] > score[501]


def test_nothing_to_learn_from(docs, labels):
    none, no_labels = docs.where("false"), labels.where("false")
    assert toxicity.score_documents(docs, toxicity.train(docs, no_labels)).count() == 404
    assert {r.lang_pred for r in language.identify_languages(docs, language.train(none)).collect()} == {"und"}
    model = quality.train(docs, no_labels)
    assert quality.rate_documents(docs, model, F.col("source"), F.col("lang")).count() == 404
    assert quality.rate_documents(none, model, F.col("source"), F.col("lang")).count() == 0
