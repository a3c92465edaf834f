"""Property tests on small generated inputs."""

import collections
import datetime as dt
import hashlib
import hmac

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larkspur.functions.crypto import aes_cbc_decrypt_hex, aes_cbc_hex, hmac_sha512_hex
from larkspur.operators import lookup as lk
from larkspur.operators import sheets as sh
from larkspur.sinks.tables import write_table

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
KEY = "603deb1015ca71be2b73aef0857d77811f352c073b6108d72d9810a30914dff4"
IV = "000102030405060708090a0b0c0d0e0f"
texts = st.text(st.characters(blacklist_categories=["Cs"]), max_size=40)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=6), texts)
def test_decryption_inverts_encryption_and_hmac_matches_stdlib(spark, plains, secret):
    df = spark.createDataFrame([(p,) for p in plains], "p string")
    out = df.select("p", aes_cbc_hex(F.col("p"), KEY, IV).alias("c"))
    back = out.select("p", aes_cbc_decrypt_hex(F.col("c"), KEY, IV).alias("q")).collect()
    assert all(r.p == r.q for r in back)
    if secret:
        sig = df.select("p", hmac_sha512_hex(F.col("p"), secret).alias("s")).collect()
        for r in sig:
            assert r.s == hmac.new(secret.encode(), r.p.encode(), hashlib.sha512).hexdigest()


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["id", "code", None]),
                          st.sampled_from(["k1", "k2", "k3", None, "k 4"])), min_size=1,
                max_size=300), st.integers(1, 7))
def test_chunks_cover_their_input_exactly(spark, rows, size):
    df = spark.createDataFrame([(t, l, k, f"u{i}") for i, (t, l, k) in enumerate(rows)],
                               "tenant_id long, lookup_type string, lookup_key string, "
                               "entity_uuid string")
    chunks = lk.chunk_keys(df, size, salts=5).collect()
    got = collections.Counter((c.tenant_id, c.lookup_type, k) for c in chunks for k in c.ids)
    assert got == collections.Counter(rows)
    groups = collections.defaultdict(list)
    for c in chunks:
        groups[(c.tenant_id, c.lookup_type)].append((c.chunk_no, c.n_keys))
    for g in groups.values():
        g.sort()
        assert [n for n, _ in g] == list(range(1, len(g) + 1))
        assert all(k == size for _, k in g[:-1]) and 0 < g[-1][1] <= size


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a_1", "b_2", None, " a_1 "]), st.integers(0, 3)),
                min_size=1, max_size=40))
def test_one_row_per_key_after_dedup_and_it_is_the_last(spark, rows):
    df = spark.createDataFrame([(k, "n", f, i) for i, (k, f) in enumerate(rows)],
                               "record_id string, record_name string, file_seq int, row_seq int")
    kept = {r.record_id: (r.file_seq, r.row_seq) for r in sh.keep_last(df).collect()}
    assert len(kept) == len({k for k, _ in rows})
    for key in kept:
        assert kept[key] == max((f, i) for i, (k, f) in enumerate(rows) if k == key)


def test_empty_write_leaves_target_untouched(spark, scratch):
    path = f"{scratch}/k1-target"
    spark.createDataFrame([(1,)], "x int").write.mode("overwrite").parquet(path)
    assert write_table(spark.createDataFrame([], "x int"), path) is False
    assert spark.read.parquet(path).count() == 1
    assert write_table(spark.createDataFrame([(2,), (3,)], "x int"), path, batch_size=1)
    assert spark.read.parquet(path).count() == 3
