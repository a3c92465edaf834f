from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_act(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, mid_dir).checkpoint()
        assert out.columns == docs.columns
        left.append(out.count())
        assert set(r.doc_id for r in out.select("doc_id").collect()) <= set(r.doc_id for r in docs.select("doc_id").collect())
        docs = out
    assert left[0] > left[1] > left[2] > left[3] == left[4] > 0.5 * left[0]
    encoded = corpus_pipeline.run(spark, mid_dir)
    assert encoded.select("doc_id").distinct().count() == left[4]


def test_empty_corpus(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, mid_dir).count() == 0
