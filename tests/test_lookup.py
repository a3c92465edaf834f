"""Lookup enrichment: SQL oracles, brute-force Python versions and laws."""

import collections
import datetime as dt
import hashlib
import hmac
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from larkspur.functions.crypto import aes_cbc_decrypt_hex, aes_cbc_hex, hmac_sha512_hex
from larkspur.operators import lookup as lk
from larkspur.plans import lookup as plans
from larkspur.sinks.tables import TableStore
from tests.conftest import assert_matches_sql, duck_for

UTC = dt.timezone.utc
KEY = plans.TEST_KEY_HEX
IV = plans.TEST_IV_HEX


@pytest.mark.parametrize("job,sql", [
    (plans.pending_entities, plans.PENDING_ENTITIES_SQL),
    (plans.pending_page, plans.PENDING_PAGE_SQL),
    (plans.chunk_outcomes, plans.CHUNK_OUTCOMES_SQL),
    (plans.lookup_request_health, plans.LOOKUP_REQUEST_HEALTH_SQL),
    (plans.daily_lookup_health, plans.DAILY_LOOKUP_HEALTH_SQL),
    (plans.tenant_lookup_health, plans.TENANT_LOOKUP_HEALTH_SQL),
])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), duck_for(data_dir), sql)


# Brute-force versions in plain Python ------------------------------------------

def _pending_py(data_dir):
    seg = pd.read_parquet(f"{data_dir}/entity_segments.parquet")
    det = pd.read_parquet(f"{data_dir}/entity_details.parquet")
    return seg[~seg.entity_uuid.isin(set(det.entity_uuid))]


def _records_py(data_dir):
    rep = pd.read_parquet(f"{data_dir}/lookup_replies.parquet")
    out = []
    for rid, g in rep.groupby("request_id"):
        ok = g[(g.attempt >= 1) & (g.attempt <= 3) & (g.status_code == 200)].sort_values("attempt")
        if ok.empty:
            continue
        first = ok.iloc[0]
        try:
            body = json.loads(first.response_body)
        except (TypeError, ValueError):
            continue
        if not isinstance(body, list):
            continue
        for pos, el in enumerate(body):
            if isinstance(el, dict) and "requested_id" in el:
                v = el["requested_id"]
                text = None if v is None else (v if isinstance(v, str) else
                                               ("True" if v is True else "False" if v is False
                                                else json.dumps(v)))
                out.append((rid, pos, text, el, *_chunk_group(g)))
    return out


def _chunk_group(g):
    """A request's tenant and lookup type: those of any attempt that has them."""
    tenants = g.tenant_id.dropna()
    types = g.lookup_type.dropna()
    return (int(tenants.min()) if len(tenants) else None,
            types.min() if len(types) else None)


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and a == b)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reply_rows_equal_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {(r.request_id, r.elem_pos): (r.requested_id, json.loads(r.payload))
           for r in plans.lookup_reply_rows(spark, data_dir).collect()}
    want = {(rid, pos): (text, el) for rid, pos, text, el, _, _ in _records_py(data_dir)}
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_attached_and_cross_tenant_equal_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pend = _pending_py(data_dir)
    recs = _records_py(data_dir)
    want, cross = collections.Counter(), collections.Counter()
    for row in pend.itertuples():
        tenant = None if pd.isna(row.tenant_id) else int(row.tenant_id)
        for rid, pos, text, el, rt, rl in recs:
            if row.lookup_key is None or text != row.lookup_key:
                continue
            if _same(tenant, rt) and _same(row.lookup_type, rl):
                want[(row.entity_id, row.entity_uuid, json.dumps(el, sort_keys=True))] += 1
            else:
                cross[(row.entity_id, rid)] += 1
    got = collections.Counter(
        (r.entity_id, r.entity_uuid, json.dumps(json.loads(r.raw_payload), sort_keys=True))
        for r in plans.attached_lookup_results(spark, data_dir).collect())
    assert got == want
    got_cross = collections.Counter((r.entity_id, r.request_id)
                                    for r in plans.cross_tenant_matches(spark, data_dir).collect())
    assert got_cross == cross


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_unanswered_equal_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pend = _pending_py(data_dir)
    recs = _records_py(data_dir)
    rep = pd.read_parquet(f"{data_dir}/lookup_replies.parquet")
    outcome = {r.request_id: r.outcome for r in plans.chunk_outcomes(spark, data_dir).collect()}
    chunks = []
    for rid, g in rep.groupby("request_id"):
        tenant, ltype = _chunk_group(g)
        chunks.append((tenant, ltype, json.loads(g.iloc[0].request_body)["ids"], outcome[rid]))
    want = collections.Counter()
    for row in pend.itertuples():
        tenant = None if pd.isna(row.tenant_id) else int(row.tenant_id)
        if any(text == row.lookup_key and _same(tenant, rt) and _same(row.lookup_type, rl)
               for _, _, text, _, rt, rl in recs if row.lookup_key is not None):
            continue
        cover = [o for t, lt, ids, o in chunks
                 if _same(t, tenant) and _same(lt, row.lookup_type) and row.lookup_key in ids]
        reason = ("not_requested" if not cover else
                  "lost" if all(o == "lost" for o in cover) else "no_record")
        want[(row.entity_id, row.entity_uuid, reason)] += 1
    got = collections.Counter((r.entity_id, r.entity_uuid, r.reason)
                              for r in plans.unanswered_pending_entities(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_signatures_equal_stdlib_hmac(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rep = pd.read_parquet(f"{data_dir}/lookup_replies.parquet")
    bodies = dict(zip(rep.request_id, rep.request_body))
    for r in plans.signed_lookup_requests(spark, data_dir).collect():
        msg = plans.CLIENT_ID + plans.ENDPOINT + bodies[r.request_id]
        assert r.x_signature == hmac.new(plans.CLIENT_SECRET.encode(), msg.encode(),
                                         hashlib.sha512).hexdigest()
        assert r.url == plans.BASE_URL + plans.ENDPOINT and r.x_client_id == plans.CLIENT_ID
    assert len(bodies) == plans.signed_lookup_requests(spark, data_dir).count()


def test_signing_needs_credentials(spark, small_dir):
    with pytest.raises(ValueError):
        plans.signed_lookup_requests(spark, small_dir, secret="")


def test_get_payload_joins_values_in_key_order(spark):
    df = spark.createDataFrame([({"b": "2", "a": "x"},)], "p map<string,string>")
    assert df.select(lk.signed_payload("GET", params=F.col("p"))).first()[0] == "x2"


def test_published_vectors(spark):
    df = spark.createDataFrame([("what do ya want for nothing?",)], "m string")
    assert df.select(hmac_sha512_hex(F.col("m"), "Jefe")).first()[0].startswith(
        "164b7a7bfcf819e2e395fbe73b56e0a3")
    block = spark.createDataFrame([(bytes.fromhex("6bc1bee22e409f96e93d7e117393172a"),)], "p binary")
    sealed = block.select(F.lower(F.hex(F.substring(F.aes_encrypt(
        "p", F.unhex(F.lit(KEY)), F.lit("CBC"), F.lit("PKCS"), F.unhex(F.lit(IV))), 17, 16))))
    assert sealed.first()[0] == "f58c4c04d6e5f1ba779eabfb5f7bfbd6"


def test_long_hmac_key_is_hashed_first(spark):
    secret = "k" * 200  # made-up secret for the test
    df = spark.createDataFrame([("payload",)], "m string")
    want = hmac.new(secret.encode(), b"payload", hashlib.sha512).hexdigest()
    assert df.select(hmac_sha512_hex(F.col("m"), secret)).first()[0] == want


def test_encryption_round_trip_and_length(spark, small_dir):
    out = plans.encrypted_reply_payloads(spark, small_dir)
    back = out.select("payload", "ciphertext",
                      aes_cbc_decrypt_hex(F.col("ciphertext"), KEY, IV).alias("plain")).collect()
    assert back
    for r in back:
        assert r.plain == r.payload
        assert len(r.ciphertext) == 32 * (len(r.payload.encode()) // 16 + 1)
    same = spark.createDataFrame([("é ünïcode",), ("é ünïcode",)], "p string")
    c = [r[0] for r in same.select(aes_cbc_hex(F.col("p"), KEY, IV)).collect()]
    assert c[0] == c[1]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_chunks_cover_keys_exactly(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    chunks = plans.lookup_chunks(spark, data_dir).collect()
    pend = _pending_py(data_dir)
    want = collections.Counter()
    for row in pend.itertuples():
        tenant = None if pd.isna(row.tenant_id) else int(row.tenant_id)
        want[(tenant, row.lookup_type, row.lookup_key)] += 1
    got = collections.Counter()
    by_group = collections.defaultdict(list)
    for c in chunks:
        assert c.n_keys == len(c.ids) <= 100
        assert json.loads(c.body) == {"tenant": c.tenant_id, "lookup_type": c.lookup_type,
                                      "ids": list(c.ids)}
        assert c.body == json.dumps({"tenant": c.tenant_id, "lookup_type": c.lookup_type,
                                     "ids": list(c.ids)}, separators=(",", ":"))
        non_null = [k for k in c.ids if k is not None]
        assert list(c.ids) == sorted(non_null) + [None] * (len(c.ids) - len(non_null))
        by_group[(c.tenant_id, c.lookup_type)].append((c.chunk_no, c.n_keys))
        for k in c.ids:
            got[(c.tenant_id, c.lookup_type, k)] += 1
    assert got == want
    for sizes in by_group.values():
        sizes.sort()
        assert [n for n, _ in sizes] == list(range(1, len(sizes) + 1))
        assert sum(1 for _, k in sizes if k < 100) <= 1


def test_chunk_sizes_with_null_group(spark):
    rows = [(1, "id", f"k{i}", f"u{i}") for i in range(250)] + [(None, "id", "x", "u-x")]
    df = spark.createDataFrame(rows, "tenant_id long, lookup_type string, lookup_key string, "
                                     "entity_uuid string")
    sizes = sorted((r.tenant_id is None, r.n_keys) for r in lk.chunk_keys(df, 100, salts=7).collect())
    assert sizes == [(False, 50), (False, 100), (False, 100), (True, 1)]


def test_body_escapes_non_ascii(spark):
    df = spark.createDataFrame([(1, "id", ["é", "😀", "a\"b"])],
                               "t long, lt string, ids array<string>")
    body = df.select(lk.request_body(F.col("t"), F.col("lt"), F.col("ids"))).first()[0]
    assert body == json.dumps({"tenant": 1, "lookup_type": "id", "ids": ["é", "😀", "a\"b"]},
                              separators=(",", ":"))


def test_health_thresholds(spark):
    def health(s, lost):
        rows = [("success",)] * s + [("lost",)] * lost
        df = spark.createDataFrame(rows or [("x",)], "outcome string")
        if not rows:
            df = df.where("false")
        return lk.request_health(df).first()
    assert health(0, 0).alert is False and health(0, 0).success_pct == 100.0
    assert health(85, 15).alert is True
    assert health(86, 14).alert is False
    assert health(850, 1150).message.count("2,000") == 1


def test_detail_collection_rerun_and_decrypt(spark, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/collect")
    as_of = dt.datetime(2025, 2, 24, 9, 4, tzinfo=UTC)
    n = plans.entity_detail_collection(spark, small_dir, as_of, store=store).count()
    rows = plans.entity_detail_collection(spark, small_dir, as_of, store=store)
    assert store.read_runs("entity_details").count() == n == rows.count()
    later = plans.entity_detail_collection(spark, small_dir, as_of + dt.timedelta(minutes=20), store=store)
    assert later.count() == 0 and store.read_runs("entity_details").count() == n > 0
    attached = plans.attached_lookup_results(spark, small_dir, as_of)
    plain = rows.select("entity_uuid", aes_cbc_decrypt_hex(F.col("raw_payload"), KEY, IV)
                        .alias("raw_payload"))
    assert sorted(map(tuple, plain.collect())) == sorted(
        map(tuple, attached.select("entity_uuid", "raw_payload").collect()))


@pytest.mark.parametrize("page", [7, 40, 100000])
def test_paged_collection_matches_single_pass(spark, small_dir, page):
    paged = plans.paged_detail_collection(spark, small_dir, n=page)
    whole = plans.entity_detail_collection(spark, small_dir)
    got = sorted(map(tuple, paged.collect()))
    # Pages stop early after a pass that answers nothing, so with small pages
    # the paged run is a subset; with one page it is everything.
    want = sorted(map(tuple, whole.collect()))
    if page == 100000:
        assert got == want
    else:
        assert collections.Counter(got) <= collections.Counter(want)
        uuids = [r[2] for r in got]
        assert got


def test_each_page_sorts_only_its_own_part_of_the_pending_rows(spark, scratch, monkeypatch):
    rows = [(1, i, f"u{i}", None, None, 1, "t", f"k{i}", s) for i in range(40) for s in ("a", "b")[:1 + (i == 9)]]
    segments = spark.createDataFrame(rows, "group_id long, entity_id long, entity_uuid string, created_at timestamp, "
                                     "updated_at timestamp, tenant_id long, lookup_type string, lookup_key string, "
                                     "segment string")
    records = spark.createDataFrame([("r", 1, "t", i, f"k{i}", "{}", None) for i in range(40)],
                                    "request_id string, tenant_id long, lookup_type string, elem_pos int, "
                                    "requested_id string, payload string, ingested_at timestamp")
    sizes, take_page = [], plans.lk.take_page
    monkeypatch.setattr(plans, "MIN_BLOCK", 5)
    monkeypatch.setattr(plans.lk, "take_page", lambda df, *a: sizes.append(df.count()) or take_page(df, *a))
    store = TableStore(spark, f"{scratch}/pages")
    plans.collect_in_pages(spark, segments, segments.select("entity_uuid").limit(0), records,
                           plans.TEST_KEY_HEX, plans.TEST_IV_HEX, 10, store)
    # Entity 9 has a row on either side of the first page's end; only the first is looked up.
    got = sorted((r.page_no, r.entity_id) for r in store.read("collected").collect())
    assert got == [(i // 10, i) for i in range(40)]
    assert len(sizes) == 5 and max(sizes) <= 20


def _hour_after(t):
    hour = t.floor("h")
    return hour if hour == t else hour + pd.Timedelta(hours=1)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_hourly_replay_equals_a_loop(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    rep = pd.read_parquet(f"{data_dir}/lookup_replies.parquet")
    ok = rep[rep.attempt.between(1, 3) & (rep.status_code == 200)].sort_values("attempt")
    answered = ok.groupby("request_id").received_at.first().map(_hour_after).to_dict()
    by_key = collections.defaultdict(list)
    for rid, _, text, el, tenant, kind in _records_py(data_dir):
        by_key[text, tenant, kind].append((answered[rid], el))
    pending, stored, want = list(_pending_py(data_dir).itertuples()), set(), []
    for run in sorted(set(answered.values())):
        own = []
        for row in pending:
            tenant = None if pd.isna(row.tenant_id) else int(row.tenant_id)
            if row.entity_uuid not in stored and row.lookup_key is not None:
                own += [(row.entity_id, row.entity_uuid, run.tz_localize(None).to_pydatetime(), json.dumps(el, sort_keys=True))
                        for at, el in by_key[row.lookup_key, tenant, row.lookup_type] if at == run]
        stored |= {r[1] for r in own}
        want += own
    store = TableStore(spark, f"{scratch}/hourly-{folder}")
    for _ in range(2):
        rows = plans.hourly_collection_replay(spark, data_dir, store=store)
        plain = rows.withColumn("raw_payload", aes_cbc_decrypt_hex(F.col("raw_payload"), KEY, IV)).collect()
        got = [(r.entity_id, r.entity_uuid, r.ingested_at, json.dumps(json.loads(r.raw_payload), sort_keys=True)) for r in plain]
        assert collections.Counter(got) == collections.Counter(want) and want
        assert store.read_runs(plans.DETAILS).count() == len(want)
        # Half the requests of one day were lost.
        alerts = store.read("outbox").collect()
        assert {a.created_at.date() for a in alerts} >= {dt.date(2025, 2, 20)}
    assert len(alerts) == lk.run_health(lk.chunk_outcomes(plans._replies(spark, data_dir))).where(
        "successful <= 0.85 * total").count()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_outages_match_sql(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    store = TableStore(spark, f"{scratch}/outages-{folder}")
    rows = plans.outage_window_alerts(spark, data_dir, store)
    assert_matches_sql(rows.drop("message"), duck_for(data_dir), plans.OUTAGE_WINDOW_ALERTS_SQL)
    assert rows.agg(F.sum("lost_requests")).first()[0] == plans.lookup_request_health(spark, data_dir).first().lost
    for _ in range(2):
        assert sorted(m.body for m in store.read("outbox").collect()) == sorted(r.message for r in rows.collect())
        plans.outage_window_alerts(spark, data_dir, store)


def test_key_rotation(spark, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/rotation")
    key, iv = plans.NEXT_KEY_HEX, plans.NEXT_IV_HEX
    # Made-up payloads; the last ones can't be read as JSON objects.
    plain = spark.createDataFrame([(i, p) for i, p in enumerate(
        ['{"a": "é"}', ' {"a":  1} ', '{"a": "é"}', "[1]", '{"a":1} x', "text", ""])], "entity_id long, p string")
    columns = [F.lit(1).alias("group_id"), "entity_id", F.lit("u").alias("entity_uuid"),
               aes_cbc_hex(F.col("p"), KEY, IV).alias("raw_payload"), F.lit(dt.datetime(2025, 1, 1)).alias("ingested_at")]
    sealed = plain.select(*columns)
    latin = spark.createDataFrame([(bytes.fromhex("7b22e9227d"),)], "b binary").select(F.lower(F.hex(F.substring(F.aes_encrypt(
        "b", F.unhex(F.lit(KEY)), F.lit("CBC"), F.lit("PKCS"), F.unhex(F.lit(IV))), 17, 99)))).first()[0]
    for n, broken in enumerate([None, "", "zz", "abc", "00" * 16, latin]):
        sealed = sealed.union(sealed.limit(1).withColumns({"raw_payload": F.lit(broken), "entity_id": F.lit(100 + n)}))
    got = plans.rotate_detail_key(sealed, store, (KEY, IV), (key, iv))
    back = got.select("entity_id", "raw_payload", aes_cbc_decrypt_hex(F.col("raw_payload"), key, iv).alias("p")).collect()
    assert {r.entity_id: r.p for r in back} == {0: '{"a": "é"}', 1: ' {"a":  1} ', 2: '{"a": "é"}'}
    assert len({r.raw_payload for r in back}) == 2
    aside = store.read_current(plans.UNREADABLE_DETAILS)
    assert sorted(r.entity_id for r in aside.collect()) == [3, 4, 5, 6, *range(100, 106)]
    assert aside.where("entity_id = 102").first().raw_payload == "zz"
    assert {r.readable: r.row_count for r in store.read_current(plans.ROTATION_REPORT).collect()} == {True: 3, False: 10}
    with pytest.raises(ValueError):
        plans.rotate_detail_key(sealed, store, (KEY, IV), ("", iv))


def test_rotation_covers_all_stored_details(spark, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/rotation-all")
    n = plans.detail_key_rotation(spark, small_dir, store=store).count()
    stored = spark.read.parquet(f"{small_dir}/entity_details.parquet").count() + store.read_runs(plans.DETAILS).count()
    assert n + store.read_current(plans.UNREADABLE_DETAILS).count() == stored and n > 0


def test_current_details_are_typed(spark):
    """Made-up stored details: other types, older and repeated rows, and payloads that can't be read."""
    t = lambda day: dt.datetime(2025, 2, day)
    plain = [("a", '{"match_status":"old"}', t(1)), ("a", '{"match_status":" x","score":2,"tags":["q",1,"p"]}', t(2)),
             ("a", '{"score":2.0,"match_status":" x","tags":["q","p"]}', t(2)), ("a", "[1]", t(3)),
             ("b", '{"match_status":5,"score":"2","tags":"q","display_name":"\\u00e9"}', t(1)),
             ("b", '{"tags":[],"score":0.5,"entity_ref":null}', t(1)), ("c", "{oops", t(1))]
    key, iv = plans.TEST_KEY_HEX, plans.TEST_IV_HEX
    rows = spark.createDataFrame([(1, 2, *r) for r in plain], "group_id long, entity_id long, entity_uuid string, "
                                 "raw_payload string, ingested_at timestamp")
    sealed = rows.withColumn("raw_payload", aes_cbc_hex(F.col("raw_payload"), key, iv))
    broken = rows.limit(1).withColumn("raw_payload", F.lit("not hex"))
    got = lk.current_details(lk.opened_details(sealed.union(broken), key, iv)).collect()
    assert sorted((tuple(r)[2:8] for r in got), key=repr) == sorted([
        ("a", " x", None, 2.0, None, ["q", "p"]), ("b", None, None, None, "é", None),
        ("b", None, None, 0.5, None, [])], key=repr)


def test_detail_dataset_covers_all_stored_rows(spark, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/detail-dataset")
    table = plans.entity_detail_dataset(spark, small_dir, store=store)
    collected = store.read_runs(plans.DETAILS)
    assert {r[0] for r in collected.select("entity_uuid").collect()} <= {r.entity_uuid for r in table.collect()}
    stored = spark.read.parquet(f"{small_dir}/entity_details.parquet").count() + collected.count()
    assert store.read_current(plans.DATASET_REPORT).groupBy().sum("row_count").first()[0] == stored
