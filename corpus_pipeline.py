"""From raw documents to packed training sequences, in five stages.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, data_dir)``
and works on all that the one before it kept; all but the last return the
columns of ``docs``.  :func:`run` applies them to the ``documents`` table and
stores each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import decontamination, packing, secrets, simhash, toxicity
from starmart.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones calls toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, shingle=3, radius=3)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat five words or more of a benchmark item; shorter
    items are phrases that clean documents use as well."""
    leaks = decontamination.benchmark_overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.where("length >= 5").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return secrets.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the tokens of all documents out in sequences of 1024."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
