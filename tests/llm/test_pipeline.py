"""The corpus pipeline over rows with NULLs, repeats and odd texts."""

from __future__ import annotations

import corpus_pipeline
from starmart.llm import decontamination, secrets, simhash


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, odd_dir))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0
    assert secrets.scan_documents(docs).where("spans != ''").count() == 0
    leaks = decontamination.benchmark_overlaps(docs, spark.read.parquet(f"{odd_dir}/benchmark.parquet"))
    assert leaks.count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert simhash.near_duplicates(docs).count() == docs.count()
