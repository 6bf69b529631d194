"""Language identification by sparse multinomial logistic regression over
TF-IDF character n-grams.

Texts are reduced to lower-case letters with single spaces between words, and
their one- to three-letter strings are hashed.  Inverse document frequencies
come from all training documents.  The weights are fitted on a bounded sample
with the follow-the-regularised-leader method, whose elastic-net penalty keeps
most of them at zero.  A temperature, fitted on a part of the sample that the
weights have not seen, turns the scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.sampling import bounded_sample, held_out
from starmart.llm.text import slices

BUCKET_BITS = 15
ORDERS = (1, 2, 3)
#: Training documents of each language that the weights are fitted on, at most about so many.
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"

_BUCKETS = 1 << BUCKET_BITS
_BLOCK_CHARS = 1 << 19
_SCALE = 20.0  # of term frequencies, so that weights are of the order of 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """True for the code points of letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def hashed_ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text, in blocks of bounded size; nothing for
    a text without letters."""
    text = (text or "").lower()
    for at in range(0, len(text), _BLOCK_CHARS):
        block = text[max(at - max(ORDERS) + 1, 0) : at + _BLOCK_CHARS]
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, 32)[letter | np.r_[at == 0, letter[:-1]]]
        part = np.zeros(len(codes), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            part = part[: len(codes) - order + 1] * np.uint32(0x01000193) + (codes[order - 1 :] + np.uint32(order))
            if order in ORDERS and len(part):
                yield (part * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    """``weights`` has a row for each bucket and a column for each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        total, count = np.zeros(len(self.languages)), 0
        for buckets in hashed_ngrams(text):
            total += self.weights[buckets].sum(0, dtype=np.float64)
            count += len(buckets)
        if not count or not self.languages:
            return UNKNOWN, 0.0
        chance = softmax((total * _SCALE / count + self.bias) / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of ``texts`` each bucket occurs, and how many texts there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(_BUCKETS + 1, np.int64), 0
        for batch in slices(batches):
            for text in batch.column("text"):
                own = np.zeros(_BUCKETS, bool)
                for buckets in hashed_ngrams(text.as_py()):
                    own[buckets] = True
                seen[:-1] += own
                n += 1
        seen[-1] = n  # the last place counts the texts
        yield pa.record_batch([pa.array(np.arange(_BUCKETS + 1, dtype=np.int32)), pa.array(seen)], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(_BUCKETS + 1, np.int64)
    for row in sums.collect():  # one for each bucket
        out[row["bucket"]] = row["n"]
    return out[:-1], int(out[-1])


def fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_classes: int,
    epochs: int = 4,
    rate: float = 0.3,
    l1: float = 0.02,
    l2: float = 0.02,
    seed: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases from sparse rows of (buckets, values), by
    follow-the-regularised-leader with an elastic-net penalty."""
    z = np.zeros((_BUCKETS + 1, n_classes))  # the last bucket is the bias, which has no L1 penalty
    n = np.zeros_like(z)
    penalty = np.r_[np.full(_BUCKETS, l1), 0.0][:, None]

    def weights(at):
        free = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -free / ((1 + np.sqrt(n[at])) / rate + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, x = np.append(rows[i][0], _BUCKETS), np.append(rows[i][1], 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    w = weights(slice(None))
    return w[:-1], w[-1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes ``labels`` likeliest."""
    choices = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).sum() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on the documents with a language that are not held out.

    The document frequencies cover them all; the weights are fitted on at most
    about ``per_language`` documents of each language.
    """
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null and doc_id is not null")
    known = known.where(~held_out())
    seen, n_docs = document_frequencies(known)
    idf = np.log((1 + n_docs) / (1 + seen)) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                total = np.zeros(_BUCKETS)
                for buckets in hashed_ngrams(text.as_py()):
                    total += np.bincount(buckets, minlength=_BUCKETS)
                at = np.flatnonzero(total)
                if len(at):
                    out.append({"lang": lang, "buckets": at, "tf": total[at] / total.sum()})
            yield pa.RecordBatch.from_pylist(out, pa.schema({"lang": pa.string(), "buckets": pa.list_(pa.int32()), "tf": pa.list_(pa.float32())}))

    # Bounded by per_language and the number of languages.
    sample = bounded_sample(known, "doc_id", "lang", per_language).select("lang", "text")
    found = sample.mapInArrow(counted, "lang string, buckets array<int>, tf array<float>").toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((_BUCKETS, 0), np.float32), np.zeros(0))
    labels = np.array([languages.index(lang) for lang in found["lang"].to_pylist()])
    rows = [
        (b.values.to_numpy(), t.values.to_numpy() * idf[b.values.to_numpy()] * _SCALE)
        for b, t in zip(found["buckets"], found["tf"])
    ]
    order = np.random.default_rng(0).permutation(len(rows))
    unseen, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    weights, bias = fit_weights([rows[i] for i in used], labels[used], len(languages))
    scores = np.array([rows[i][1] @ weights[rows[i][0]] + bias for i in unseen])
    temperature = fit_temperature(scores, labels[unseen]) if len(unseen) else 1.0
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    ``score`` is the probability of the prediction.  Texts that are NULL or have
    no letter, and all texts if no language was learned, get ``und`` with score
    0.  Only ``doc_id`` and ``text`` are read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lang, score = zip(*(model.predict(text.as_py()) for text in batch.column("text")))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
