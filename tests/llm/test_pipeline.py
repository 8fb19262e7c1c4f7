"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder).cache()
        assert kept.columns == docs.columns and kept.exceptAll(before).isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.collect()}
    assert 0 < kept.count() < docs.count()
