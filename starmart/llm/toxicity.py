"""Toxicity scores from a factorization machine over hashed words.

A linear model adds up the weights of single words.  A factorization machine
also gives every word a small vector, and the product of two words' vectors
weighs their meeting in one text: an insult beside the name of a group scores
higher than the two apart.

The model is fitted on a bounded sample of labelled documents, whose size is a
parameter.  Every document is then scored over its whole text, in one pass
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.sampling import bounded_sample, held_out
from starmart.llm.text import distinct, slices, word_hashes

TERM_BITS = 20
#: Labelled documents of each class that the model is fitted on, at most about so many.
SAMPLE_PER_CLASS = 15_000
#: Sampled texts that must have a term for it to enter the model.
MIN_TEXTS = 5


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + half the sum of all pairs' factor products``
    over the distinct known terms of a text.

    ``slot`` maps a hashed term to its row in ``weights`` and ``factors``, and
    terms that carry no evidence to -1.
    """

    bias: float
    slot: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, rows: np.ndarray, slots: np.ndarray, n_rows: int) -> np.ndarray:
        """Log-odds of each of ``n_rows`` texts, given its (row, slot) pairs."""
        score = self.bias + np.bincount(rows, self.weights[slots], n_rows)
        for f in self.factors.T:
            one = np.bincount(rows, f[slots], n_rows)
            score += 0.5 * (one * one - np.bincount(rows, f[slots] ** 2, n_rows))
        return score

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; an empty one gets the base rate."""
        terms, offsets = distinct_terms(texts)
        rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
        slots = self.slot[terms]
        known = slots >= 0
        return sigmoid(self.raw(rows[known], slots[known], len(texts)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed words, ascending, and the rows' offsets."""
    hashes, offsets = word_hashes(texts)
    rows = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(offsets))
    pairs = distinct(rows << TERM_BITS | (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64))
    return pairs & (1 << TERM_BITS) - 1, np.searchsorted(pairs >> TERM_BITS, np.arange(len(texts) + 1))


def fit(
    terms: list[np.ndarray], labels: np.ndarray, rank: int = 4, steps: int = 1500, doubt: float = 2.0, seed: int = 1
) -> FactorizationMachine:
    """Fit on texts given as arrays of distinct hashed terms.

    Every term of at least :data:`MIN_TEXTS` texts has a weight and factors.  So
    that thousands of chance words don't add up in a long text, AdaGrad on the
    logistic loss takes a penalty off each step: a term whose pull on what the
    others leave unexplained is under ``doubt`` standard errors goes to zero.
    """
    labels = np.asarray(labels, float)
    n, n_toxic = len(labels), labels.sum()
    slot = np.full(1 << TERM_BITS, -1, np.int32)
    if not 0 < n_toxic < n:  # nothing to tell apart
        rate = (n_toxic + 0.5) / (n + 1)
        return FactorizationMachine(float(np.log(rate / (1 - rate))), slot, np.zeros(0), np.zeros((0, rank)))
    rows = np.repeat(np.arange(n), [len(t) for t in terms])
    flat = np.concatenate(terms).astype(np.int64)
    seen = np.bincount(flat, minlength=len(slot))
    used = np.flatnonzero(seen >= MIN_TEXTS)
    slot[used] = np.arange(len(used))
    keep = slot[flat] >= 0
    rows, slots = rows[keep], slot[flat[keep]]

    rng = np.random.default_rng(seed)
    model = FactorizationMachine(
        float(np.log(n_toxic / (n - n_toxic))), slot, np.zeros(len(used)), rng.normal(0, 0.05, (len(used), rank))
    )
    past = [1e-8, np.full(len(used), 1e-8), np.full((len(used), rank), 1e-8)]
    starts = np.searchsorted(rows, np.arange(n + 1))
    penalty = doubt * np.sqrt(seen[used] * (n_toxic / n) * (1 - n_toxic / n)) / n
    per_epoch = max(1, n // 512)
    epochs = max(3, -(-steps // per_epoch))
    settled = epochs * 2 // 3
    for epoch in range(epochs):
        if epoch == settled:  # what is left has proved itself, and now gets its full weight
            penalty *= 0.1
            past = [1e-8, np.full(len(used), 1e-8), np.full((len(used), rank), 1e-8)]
            weighed, meeting = model.weights != 0, model.factors != 0
            left = (weighed | meeting.any(1))[slots]
            rows, slots = rows[left], slots[left]
            starts = np.searchsorted(rows, np.arange(n + 1))
        for batch in np.array_split(rng.permutation(n), per_epoch):
            sizes = starts[batch + 1] - starts[batch]
            at = np.repeat(starts[batch] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            r, s = np.repeat(np.arange(len(batch)), sizes), slots[at]
            v = model.factors[s]
            sums = np.stack([np.bincount(r, c, len(batch)) for c in v.T], 1)
            pairs = 0.5 * ((sums**2).sum(1) - np.bincount(r, (v * v).sum(1), len(batch)))
            raw = model.bias + np.bincount(r, model.weights[s], len(batch)) + pairs
            error = (sigmoid(raw) - labels[batch]) / len(batch)
            pull = error[r]
            g = np.bincount(s, pull, len(used))
            pull = pull[:, None] * (sums[r] - v)
            gv = np.stack([np.bincount(s, c, len(used)) for c in pull.T], 1)
            past[0] += error.sum() ** 2
            past[1] += g * g
            past[2] += gv * gv
            model.bias -= 0.1 * error.sum() / np.sqrt(past[0])
            step = 0.2 / np.sqrt(past[1])
            weights = model.weights - step * g
            model.weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
            step = 0.05 / np.sqrt(past[2])
            factors = model.factors - step * gv
            spread = np.sqrt((sums**2).mean(0))  # a factor's pull is in proportion to those that it meets
            model.factors = np.sign(factors) * np.maximum(np.abs(factors) - step * penalty[:, None] * spread, 0)
            if epoch >= settled:
                model.weights *= weighed
                model.factors *= meeting
    return model


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> FactorizationMachine:
    """Fit on at most about ``per_class`` documents of each class.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a NULL in either, and
    the held-out fifth of the documents, are never learned from.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = bounded_sample(known.where(~held_out()), "doc_id", "toxic", per_class)
    chosen = chosen.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int"))

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, offsets = distinct_terms(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(terms, pa.int32()))
            yield pa.record_batch([batch.column("toxic"), lists], ["toxic", "terms"])

    # The sample is bounded by per_class, so it may be broadcast and its terms collected.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    found = texts.select("toxic", "text").mapInArrow(terms_of, "toxic int, terms array<int>").toArrow()
    found = found.combine_chunks()
    terms = found["terms"].combine_chunks() if found.num_rows else pa.array([], pa.list_(pa.int32()))
    flat, edges = terms.flatten().to_numpy(), np.r_[0, np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))]
    return fit([flat[a:b] for a, b in zip(edges, edges[1:])], found["toxic"].to_numpy())


def score_documents(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    NULL and empty texts get the model's base rate.  Other columns of ``docs``
    are not read.  Repeated rows are scored each.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = model.score(batch.column("text"))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(score), pa.array(score >= 0.5).cast(pa.int32())],
                ["doc_id", "score", "predicted"],
            )

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        scores, "doc_id long, score double, predicted int"
    )
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` without the rows that :func:`score_documents` predicts as toxic."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(model.score(batch.column("text")) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
