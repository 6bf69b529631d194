"""Corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the corpus as Parquet tables: ``documents`` (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and
``embeddings`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, language, neighbours, ngram_scores, packing, phrases, quality, repeats, secrets, simhash, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, _table(spark, data_dir, "labels")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, radius=3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the place of the overlap."""
    return decontamination.benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens found in every document."""
    return secrets.scan_documents(_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens laid out in sequences of 1024."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), known_pieces=800_000)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model fitted on those with a known one."""
    docs = _table(spark, data_dir, "documents")
    return language.identify_languages(docs, language.train(docs))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document.  A document's host is its source; sites keep
    their languages apart, so a language is a path of the host."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train(docs, _table(spark, data_dir, "labels"))
    return quality.rate_documents(docs, model, host=F.col("source"), path=F.col("lang"))


def score_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document's words, given the
    two words before each."""
    return ngram_scores.score_documents(_table(spark, data_dir, "documents"), order=3)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes or more
    that start earlier in the corpus, as counts and a digest."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).drop("kept")


def remove_repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without sequences of 13 words that an
    earlier one has, as counts and a digest."""
    found = phrases.remove_repeated_words(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
