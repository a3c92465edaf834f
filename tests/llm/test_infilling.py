from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from larkspur.llm.infilling import (PLAIN, document_infilling, infilling, rearrange, restore, restored_sha256,
                                    restored_text)
from pyspark.sql import functions as F


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_slices(key, text):
    """The same rules with plain slices of the text."""
    digest = sha256(f"1:{key}")
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if text == "" or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted([h1 % (len(text) + 1), h2 % (len(text) + 1)])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.integers(0, 10 ** 6), st.text(alphabet="<PSM>a é😀", max_size=30))
def test_rearranged_texts_come_back(key, text):
    form, prefix, middle, table = rearrange(str(key), text)
    assert (form, prefix, middle, table.text()) == by_slices(key, text)
    assert table.sha256() == sha256(table.text())
    assert restore(table.text(), form).text() == text


def test_odd_documents(spark):
    texts = [None, "", "x", "<P", "a<S", "has <M> inside", "é😀" * 40, "long text " * 300_000, "same", "same"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(2 ** 60 + 1, "big key", "kept"), (None, "no key", "kept"),
                                                             (3, "repeated key", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").coalesce(1)
    made = docs.withColumn("made", infilling(F.col("doc_id"), F.col("text"))).select(
        "*", restored_text(F.col("made.output"), F.col("made.form")).alias("back"),
        restored_sha256(F.col("made.output"), F.col("made.form")).alias("digest"))
    got = made.collect()
    assert len(got) == len(rows)
    for row in got:
        text = row.text or ""
        key = "" if row.doc_id is None else row.doc_id
        assert (row.made.form, row.made.prefix_chars, row.made.middle_chars, row.made.output) == by_slices(key, text)
        assert (row.made.n, row.back, row.digest, row.output) == (len(text), text, sha256(text), "kept")
    assert made.limit(0).count() == 0


def test_all_documents(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = document_infilling(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        form, prefix, middle, output = by_slices(r.doc_id, texts[r.doc_id])
        assert tuple(r)[1:] == (len(texts[r.doc_id]), form, prefix, middle, sha256(output), sha256(texts[r.doc_id]))
    forms = [r.form for r in rows]
    assert forms.count("psm") > forms.count("spm") > 0 and forms.count(PLAIN) > 0
