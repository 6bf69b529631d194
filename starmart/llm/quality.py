"""Document quality from the text and from the company it keeps.

A classifier rates each text by its make-up: shouting, symbols, tables,
repetition.  What the ratings of a site's other documents say is added by
hierarchical empirical Bayes: the share of good documents of a path is shrunk
towards its host's, and the host's towards that of the whole corpus, the more
so the fewer documents there are and the less hosts or paths really differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.sampling import bounded_sample, held_out
from starmart.llm.text import slices, utf8, word_hashes
from starmart.session import materialize

#: Labelled documents of each class that the classifier is fitted on, at most about so many.
SAMPLE_PER_CLASS = 10_000

_CLASSES = ("upper", "lower", "digit", "space", "line", "pipe", "mark", "stop", "beyond")
_CLASS_OF = np.full(256, _CLASSES.index("mark"), np.uint8)
for _name, _bytes in {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": b" \t\r", "line": b"\n",
    "pipe": b"|", "stop": b".,;:'\"?-()", "beyond": range(128, 256),
}.items():
    _CLASS_OF[list(_bytes)] = _CLASSES.index(_name)
N_FEATURES = len(_CLASSES) + 4


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text: shares of kinds of characters, word
    length, share of distinct words, of words that repeat the one before, and
    the logarithm of the number of words."""
    data, rows = utf8(texts)
    out = np.zeros((len(texts), N_FEATURES))
    size = np.maximum(np.diff(rows), 1)
    kinds = _CLASS_OF[data]
    for i in range(len(_CLASSES)):
        total = np.r_[0, np.cumsum(kinds == i, dtype=np.int64)]
        out[:, i] = np.sqrt(np.diff(total[rows]) / size)
    words, at = word_hashes(texts)
    count = np.diff(at)
    row = np.repeat(np.arange(len(texts)), count)
    order = np.lexsort((words, row))
    first = np.r_[True, (np.diff(words[order]) != 0) | (np.diff(row[order]) != 0)][: len(words)]
    again = np.r_[False, (words[1:] == words[:-1]) & (row[1:] == row[:-1])][: len(words)]
    some = np.maximum(count, 1)
    out[:, -4] = np.log1p(size / some)
    out[:, -3] = np.bincount(row[order][first], minlength=len(texts)) / some
    out[:, -2] = np.sqrt(np.bincount(row, again, len(texts)) / some)
    out[:, -1] = np.log1p(count)
    return out


@dataclass
class QualityModel:
    """Logistic regression over standardised features and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def inputs(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return np.hstack([np.ones((len(z), 1)), z, z * z])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each text is good, from its features."""
        return 1 / (1 + np.exp(-np.clip(self.inputs(x) @ self.weights, -12, 12)))


def fit(x: np.ndarray, good: np.ndarray, penalty: float = 1.0, steps: int = 25) -> QualityModel:
    """Fit by Newton's method.  With no labels at all, every text gets 0.5."""
    if not len(x):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(2 * N_FEATURES + 1))
    model = QualityModel(x.mean(0), x.std(0) + 1e-6, np.zeros(2 * N_FEATURES + 1))
    inputs = model.inputs(x)
    ridge = penalty * np.eye(inputs.shape[1])
    for _ in range(steps):
        p = model.score(x)
        slope = inputs.T @ (good - p) - ridge @ model.weights
        model.weights = model.weights + np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + ridge, slope)
    return model


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on at most about ``per_class`` labelled documents of each class,
    none of them held out.  ``labels`` has ``doc_id`` and ``quality`` (0 or 1)."""
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good"))
    chosen = bounded_sample(known.where(~held_out()), "doc_id", "good", per_class)
    chosen = chosen.select(F.col("doc_id").alias("labelled_id"), F.col("good").cast("double"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column("good"), pa.array(list(features(batch.column("text"))))], ["good", "x"])

    # The sample is bounded by per_class, so it may be broadcast and its features collected.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    found = texts.select("good", "text").mapInArrow(measure, "good double, x array<double>").toPandas()
    return fit(np.array(found["x"].tolist()).reshape(-1, N_FEATURES), found["good"].to_numpy())


def _concentration(groups: DataFrame, mean: str | Column) -> float:
    """How many documents the parent's share is worth when it is combined with
    a group's own: large if groups hardly differ beyond chance.

    By the method of moments, from groups with columns ``n``, ``good`` (sum of
    ratings) and ``square`` (sum of squared ratings)."""
    share = F.col("good") / F.col("n")
    spread = F.sum(F.col("n") * (share - mean) ** 2)
    within = F.sum(F.col("square") - F.col("n") * share * share)
    row = groups.agg(F.count("*").alias("k"), F.sum("n").alias("n"), spread.alias("s"), within.alias("w"), (F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("m")).first()
    if row["k"] < 2 or row["n"] <= row["k"]:
        return 1e6
    noise = row["w"] / (row["n"] - row["k"])
    between = (row["s"] - (row["k"] - 1) * noise) / (row["n"] - row["m"]) if row["n"] > row["m"] else 0.0
    return float(min(max(noise / between, 0.1), 1e6)) if between > 0 else 1e6


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def rate_documents(docs: DataFrame, model: QualityModel, host: Column, path: Column) -> DataFrame:
    """``doc_id, text_score, host_share, path_share, score, keep`` for every row.

    ``host`` and ``path`` are expressions over ``docs`` that name a document's
    site and the part of it; NULL is a name like any other.  ``host_share`` and
    ``path_share`` are the shrunk shares of good documents there, ``score``
    joins the path's share, without the document's own part in it, with the
    text's evidence, and ``keep`` is 1 from a score of 0.5.  NULL and empty texts
    are rated by their features, which are all zero.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = [batch.column(c) for c in ("doc_id", "host", "path")]
            yield pa.record_batch([*columns, pa.array(model.score(features(batch.column("text"))))], ["doc_id", "host", "path", "p"])

    own = docs.select(F.col("doc_id").cast("long"), "text", host.cast("string").alias("host"), path.cast("string").alias("path"))
    rated = materialize(own.mapInArrow(rate, "doc_id long, host string, path string, p double"))

    sums = [F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("square").alias("square")]
    paths = materialize(
        rated.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") * F.col("p")).alias("square"))
    )
    hosts = materialize(paths.groupBy("host").agg(*sums))
    total = hosts.agg(*sums).first()
    overall = (total["good"] + 0.5) / (total["n"] + 1) if total["n"] else 0.5
    host_weight = _concentration(hosts, F.lit(overall))
    # Paths are compared with their own host's share.
    beside = hosts.select(F.col("host").alias("site"), F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    paths = paths.join(beside, F.col("host").eqNullSafe(F.col("site")))
    path_weight = _concentration(paths, F.col("host_good") / F.col("host_n"))

    def shrunk(good: Column, n: Column, weight: float, towards: Column) -> Column:
        return (good + weight * towards) / (n + weight)

    places = paths.select(F.col("host").alias("site"), F.col("path").alias("part"), "n", "good", "host_n", "host_good")
    joined = rated.join(places, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("part")))
    at_host = shrunk(F.col("host_good"), F.col("host_n"), host_weight, F.lit(overall))
    others_at_host = shrunk(F.col("host_good") - F.col("p"), F.col("host_n") - 1, host_weight, F.lit(overall))
    others = shrunk(F.col("good") - F.col("p"), F.col("n") - 1, path_weight, others_at_host)
    odds = _odds(F.col("p")) + _odds(others) - _odds(F.lit(overall))
    return joined.select(
        "doc_id",
        F.col("p").alias("text_score"),
        at_host.alias("host_share"),
        shrunk(F.col("good"), F.col("n"), path_weight, at_host).alias("path_share"),
        (1 / (1 + F.exp(-odds))).alias("score"),
    ).withColumn("keep", (F.col("score") >= 0.5).cast("int"))
