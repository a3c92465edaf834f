from __future__ import annotations

import pytest
from larkspur.llm.quality import document_quality, fit_quality, keep_good, score_documents
from larkspur.llm.toxicity import document_toxicity, fit_chain, score_toxicity
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_quality_of_held_out_documents(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = (document_quality(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
            .where("held_out AND quality IS NOT NULL").collect())
    good = [r.predicted for r in rows if r.quality == 1]
    bad = [r.predicted for r in rows if r.quality == 0]
    assert sum(good) >= 0.97 * len(good)
    assert sum(bad) <= 0.3 * len(bad)
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_of_documents_not_trained_on(spark, mid_dir):
    large_dir = mid_dir.replace("sf0.01", "sf0.1")
    documents = spark.read.parquet(f"{large_dir}/documents.parquet")
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    test = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    chain = fit_chain(documents, labels.where(~test))
    rows = score_toxicity(documents, chain).withColumnRenamed("toxic", "found").join(labels.where(test), "doc_id").collect()
    toxic = [r for r in rows if r.toxic == 1]
    assert sum(r.found for r in toxic) >= 0.85 * len(toxic)
    clean = [r.found for r in rows if r.toxic == 0]
    assert sum(clean) <= 0.02 * len(clean)
    assert document_toxicity(spark, mid_dir).count() == 1000


def test_odd_and_empty_tables(spark, docs_of):
    docs = docs_of([None, "", " ", "word " * 50_000, "same", "same"]).withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(0, None, None), (1, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    assert fit_quality(docs, labels) is None and fit_chain(docs, labels) is None
    assert score_documents(docs, None).count() == score_toxicity(docs, None).count() == 6
    assert keep_good(docs, None).columns == docs.columns
    assert fit_quality(docs.limit(0), labels.limit(0)) is None
    assert fit_chain(docs.limit(0), labels.limit(0)) is None


def test_missing_texts_get_a_score_from_a_trained_model(spark, small_dir, docs_of):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    docs = docs_of([None, "", "a" * 300_000])
    for row in score_documents(docs, fit_quality(documents, labels)).collect():
        assert 0 <= row.score <= 1
    assert not any(r.toxic for r in score_toxicity(docs, fit_chain(documents, labels)).collect())
