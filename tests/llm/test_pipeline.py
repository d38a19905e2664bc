"""The corpus pipeline over a small data folder."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_tokens(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        smaller = stage(spark, kept, sf0001)
        assert smaller.columns == docs.columns and 0 < smaller.count() <= kept.count()
        kept = smaller
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.columns == ["doc_id", "ids"]
    assert tokens.join(kept, "doc_id", "left_anti").count() == 0
