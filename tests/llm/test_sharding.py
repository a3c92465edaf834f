from __future__ import annotations

import zlib
from collections import Counter

from larkspur.llm.sharding import Leaf, document_shards, shard_of, shard_rows, standard_tree, write_shards
from pyspark.sql import functions as F


def placed(spark, tree, n=4000):
    return {r.id: r.shard for r in spark.range(n).select("id", shard_of(F.col("id"), tree).alias("shard")).collect()}


def test_every_growth_step_takes_rows_only_into_the_new_shard(spark):
    before = placed(spark, standard_tree(24))
    for n in (25, 26, 27):
        after = placed(spark, standard_tree(n))
        moved = {after[k] for k in after if after[k] != before[k]}
        assert moved == {n - 1}
        before = after


def test_a_changed_weight_moves_rows_only_at_its_subtree(spark):
    tree = standard_tree(24)
    heavier = [leaf._replace(weight=3.0) if leaf.shard == 5 else leaf for leaf in tree]
    before, after = placed(spark, tree), placed(spark, heavier)
    moved = [(before[k], after[k]) for k in after if after[k] != before[k]]
    region, rack = range(12), range(4, 8)
    assert all(new in region for _, new in moved)
    assert all(new in rack for old, new in moved if old in region)
    assert all(new == 5 for old, new in moved if old in rack)
    assert Counter(after.values())[5] > 1.8 * Counter(before.values())[5]


def test_shares_follow_weights(spark):
    got = Counter(placed(spark, [Leaf(0, 0, 0, 1.0), Leaf(0, 1, 1, 2.0), Leaf(1, 2, 2, 5.0)], 16000).values())
    assert abs(got[0] / 16000 - 1 / 8) < 0.02 and abs(got[2] / 16000 - 5 / 8) < 0.02


def test_rows_sizes_checksums_and_gapless_slots(spark, docs_of):
    texts = [None, "", "é" * 5, "same", "same", "x" * 200_000] + [f"t{i}" for i in range(500)]
    docs = docs_of(texts).withColumn("shard", F.lit("clash")).withColumn("slot", F.lit("clash"))
    rows = shard_rows(docs, standard_tree(24), standard_tree(25)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 24)
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_missing_and_repeated_keys_and_empty_table(spark):
    odd = spark.createDataFrame([(None, "a"), (None, "b"), (7, "c"), (7, "c")], "doc_id long, text string")
    rows = shard_rows(odd, standard_tree(24)).collect()
    assert len(rows) == 4 and len({r.shard for r in rows}) <= 2
    assert {r.grown_shard for r in rows} == {None}
    assert shard_rows(odd.limit(0), standard_tree(24)).count() == 0


def test_written_shards_hold_all_rows(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    write_shards(docs, standard_tree(24), f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.count() == docs.count() == document_shards(spark, small_dir).count()
    assert back.where(F.col("shard") != shard_of(F.col("doc_id"), standard_tree(24))).count() == 0
