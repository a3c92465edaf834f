"""Entity detail collection jobs over ``entity_segments``, ``entity_details``
and the landed exchanges with the lookup service (``lookup_replies``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.crypto import aes_cbc_hex
from larkspur.operators import lookup as lk
from larkspur.operators.sequence import number_rows
from larkspur.plans.defaults import DEFAULT_AS_OF
from larkspur.session import new_run_folder, warehouse_root
from larkspur.sinks.outbox import to_outbox, write_outbox
from larkspur.sinks.scratch import computed_once
from larkspur.sinks.tables import TableStore, run_key
from larkspur.sources.tables import read_table

# Connection settings of the lookup service used when none are given.
CLIENT_ID = "client-0001"
CLIENT_SECRET = "test-secret-0001"
BASE_URL = "https://lookup.example.test"
ENDPOINT = "/v1/lookup"

# Spark settings naming the payload key and IV (hex); without them the
# published AES-256 test key and IV of NIST SP 800-38A are used.
KEY_CONF = "larkspur.lookup.aesKeyHex"
IV_CONF = "larkspur.lookup.aesIvHex"
TEST_KEY_HEX = "603deb1015ca71be2b73aef0857d77811f352c073b6108d72d9810a30914dff4"
TEST_IV_HEX = "000102030405060708090a0b0c0d0e0f"

# Published test key and IV that a rotation changes to when none are given.
NEXT_KEY_HEX = "000102030405060708090a0b0c0d0e0f101112131415161718191a1b1c1d1e1f"
NEXT_IV_HEX = "0f0e0d0c0b0a09080706050403020100"
ROTATED_DETAILS, UNREADABLE_DETAILS, ROTATION_REPORT = "rotated_details", "unreadable_details", "rotation_report"

DATASET, DATASET_REPORT = "entity_detail_dataset", "entity_detail_report"

PAGE_SIZE = 100_000
MIN_BLOCK = 10_000
DETAILS = "entity_details"
EXCHANGES = "lookup_exchanges"


def _key_iv(spark: SparkSession, key_hex: str | None, iv_hex: str | None) -> tuple[str, str]:
    return (key_hex or spark.conf.get(KEY_CONF, None) or TEST_KEY_HEX,
            iv_hex or spark.conf.get(IV_CONF, None) or TEST_IV_HEX)


def _pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.pending_entities(read_table(spark, data_dir, "entity_segments"),
                               read_table(spark, data_dir, "entity_details"))


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_replies")


def pending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot entities whose details are not stored yet."""
    return _pending(spark, data_dir)


def lookup_chunks(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Request chunks of pending keys per tenant and lookup type, with bodies."""
    chunks = lk.chunk_keys(_pending(spark, data_dir), size)
    return chunks.withColumn("body", lk.request_body(F.col("tenant_id"), F.col("lookup_type"),
                                                     F.col("ids")))


def signed_lookup_requests(spark: SparkSession, data_dir: str, client_id: str = CLIENT_ID,
                           secret: str = CLIENT_SECRET, base_url: str = BASE_URL,
                           endpoint: str = ENDPOINT, method: str = "POST") -> DataFrame:
    """URL, client header and signature of every landed request."""
    signed = lk.sign_requests(lk.requests_of(_replies(spark, data_dir)), client_id, secret,
                              base_url, endpoint, method)
    return signed.select("request_id", "url", "x_client_id", "x_signature")


def lookup_reply_rows(spark: SparkSession, data_dir: str,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per returned record naming its key."""
    return lk.reply_records(_replies(spark, data_dir), as_of).select(
        "request_id", "elem_pos", "requested_id", "payload", "ingested_at")


def chunk_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success or loss of every request under the retry rule."""
    return lk.chunk_outcomes(_replies(spark, data_dir)).drop("first_received_at", "last_received_at")


def lookup_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.request_health(lk.chunk_outcomes(_replies(spark, data_dir)))


def daily_lookup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.daily_health(lk.chunk_outcomes(_replies(spark, data_dir)))


def tenant_lookup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request health per tenant and UTC day: which tenants an outage hits."""
    replies = _replies(spark, data_dir)
    outcomes = lk.chunk_outcomes(replies).join(
        lk.requests_of(replies).select("request_id", "tenant_id"), "request_id")
    return lk.daily_health(outcomes, by=["tenant_id"])


def attached_lookup_results(spark: SparkSession, data_dir: str,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Returned records attached to the pending entities they answer."""
    return lk.attached_results(_pending(spark, data_dir),
                               lk.reply_records(_replies(spark, data_dir), as_of))


def cross_tenant_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.cross_tenant_matches(_pending(spark, data_dir),
                                   lk.reply_records(_replies(spark, data_dir), DEFAULT_AS_OF))


def pending_page(spark: SparkSession, data_dir: str, n: int = PAGE_SIZE) -> DataFrame:
    """The first ``n`` pending rows by entity and segment."""
    rows = lk.pending_rows(read_table(spark, data_dir, "entity_segments"),
                           read_table(spark, data_dir, "entity_details"))
    return lk.take_page(rows, ["entity_id", "segment"], n).select(*lk.SNAPSHOT_COLUMNS)


def encrypted_reply_payloads(spark: SparkSession, data_dir: str, key_hex: str | None = None,
                             iv_hex: str | None = None) -> DataFrame:
    """Every returned record encrypted for storage."""
    key_hex, iv_hex = _key_iv(spark, key_hex, iv_hex)
    records = lk.reply_records(_replies(spark, data_dir), DEFAULT_AS_OF)
    return lk.encrypt_records(records, key_hex, iv_hex).select(
        "request_id", "elem_pos", "payload", "ciphertext")


def unanswered_pending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    replies = _replies(spark, data_dir)
    return lk.unanswered(_pending(spark, data_dir), lk.reply_records(replies, DEFAULT_AS_OF),
                         replies, lk.chunk_outcomes(replies))


def _still_pending(spark: SparkSession, data_dir: str, store: TableStore, run: str) -> DataFrame:
    """Pending entities without those whose details earlier runs stored."""
    pending, stored = _pending(spark, data_dir), store.read_runs(DETAILS, before=run)
    return pending if stored is None else pending.join(stored.select("entity_uuid"), "entity_uuid", "left_anti")


def _alert_outage(store: TableStore, replies: DataFrame, as_of: dt.datetime) -> None:
    health = lk.request_health(lk.chunk_outcomes(replies))
    write_outbox(store, to_outbox(health.where("alert"), kind="outage_alert",
                                  channel="integrations", as_of=as_of, body="message"))


def entity_detail_collection(spark: SparkSession, data_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF, key_hex: str | None = None,
                             iv_hex: str | None = None,
                             store: TableStore | None = None) -> DataFrame:
    """Store an encrypted payload for every pending entity a record answers,
    and alert when too many requests were lost.

    Rows go to the warehouse's ``entity_details`` under this run (a retry replaces
    them), and later runs leave their entities out. The outage alert goes to the
    outbox once.
    """
    key_hex, iv_hex = _key_iv(spark, key_hex, iv_hex)
    store, run = store or TableStore(spark, warehouse_root(spark)), run_key(as_of)
    replies = _replies(spark, data_dir)
    rows = lk.collect_details(_still_pending(spark, data_dir, store, run),
                              lk.reply_records(replies, as_of), key_hex, iv_hex)
    stored = store.write_run(rows, DETAILS, run)
    _alert_outage(store, replies, as_of)
    return stored


def hourly_collection_replay(spark: SparkSession, data_dir: str, key_hex: str | None = None,
                             iv_hex: str | None = None, store: TableStore | None = None) -> DataFrame:
    """All details that hourly collections store over the landed replies, in one job.

    A run handles the answers of the hour before it and looks up only entities that no
    earlier run stored, so each entity gets all records of the first run that has any. Details
    and outage alerts go to the replay's own warehouse folder; a second replay changes neither.
    """
    key_hex, iv_hex = _key_iv(spark, key_hex, iv_hex)
    store = store or TableStore(spark, f"{warehouse_root(spark)}/collection_replay")
    replies = _replies(spark, data_dir)
    attached = lk.attached_results(_pending(spark, data_dir), lk.reply_records(replies, None))
    rows = lk.encrypt_records(lk.first_answers(attached), key_hex, iv_hex, column="raw_payload", into="raw_payload")
    stored = store.write_run(rows.select(*lk.DETAIL_COLUMNS), DETAILS, "all_hours")
    health = lk.run_health(lk.chunk_outcomes(replies)).where("alert")
    write_outbox(store, to_outbox(health, kind="outage_alert", channel="integrations", as_of=None,
                                  body="message", created_at=F.col("run_at"), about=F.col("run_at").cast("string")))
    return stored


def outage_window_alerts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """When each tenant's lookups began and ceased to get lost, with one outbox message for each outage."""
    store = store or TableStore(spark, warehouse_root(spark))
    replies = _replies(spark, data_dir)
    tenants = replies.groupBy("request_id").agg(F.min_by("tenant_id", "attempt").alias("tenant_id"))
    outages = lk.outages(lk.chunk_outcomes(replies).join(tenants, "request_id"))
    rows = computed_once(outages.withColumn("message", lk.outage_text()), "outages")
    write_outbox(store, to_outbox(rows, kind="tenant_outage", channel="integrations", as_of=None, body="message",
                                  created_at=F.col("outage_end"), about=F.col("first_request_id")))
    return rows


def rotate_detail_key(details: DataFrame, store: TableStore, old: tuple[str, str],
                      new: tuple[str, str]) -> DataFrame:
    """Encrypt stored details anew, from the ``old`` key and IV to the ``new`` ones.

    The result replaces ``rotated_details`` in one step. Payloads that the old key can't read are set
    aside unchanged in ``unreadable_details``; ``rotation_report`` counts both.
    """
    if not all((*old, *new)):
        raise ValueError("rotating the key of stored details needs both keys and IVs")
    opened = computed_once(lk.opened_details(details.select(*lk.DETAIL_COLUMNS), *old).withColumn(
        "sealed", aes_cbc_hex(F.col("plain"), *new)).drop("plain"), "rotated-details")
    readable = F.col("sealed").isNotNull()
    store.publish(opened.where(~readable).drop("sealed"), UNREADABLE_DETAILS)
    counts = opened.groupBy(readable.alias("readable")).agg(F.count(F.lit(1)).alias("row_count"))
    store.publish(counts, ROTATION_REPORT)
    store.publish(opened.where(readable).withColumn("raw_payload", F.col("sealed")).drop("sealed"), ROTATED_DETAILS)
    return store.read_current(ROTATED_DETAILS)


def detail_key_rotation(spark: SparkSession, data_dir: str, new_key_hex: str = NEXT_KEY_HEX,
                        new_iv_hex: str = NEXT_IV_HEX, key_hex: str | None = None, iv_hex: str | None = None,
                        store: TableStore | None = None) -> DataFrame:
    """Rotate the key of all stored details: the landed ones and those of the current collection."""
    store = store or TableStore(spark, f"{warehouse_root(spark)}/key_rotation")
    collected = entity_detail_collection(spark, data_dir, key_hex=key_hex, iv_hex=iv_hex, store=store)
    details = read_table(spark, data_dir, DETAILS).select(*lk.DETAIL_COLUMNS).unionByName(collected)
    return rotate_detail_key(details, store, _key_iv(spark, key_hex, iv_hex), (new_key_hex, new_iv_hex))


def entity_detail_dataset(spark: SparkSession, data_dir: str, key_hex: str | None = None,
                          iv_hex: str | None = None, store: TableStore | None = None) -> DataFrame:
    """A typed table of each entity's current details: the landed ones and those of the current collection.

    Rows that the key can't read are set aside in ``unreadable_details``;
    ``entity_detail_report`` counts both kinds.
    """
    store = store or TableStore(spark, f"{warehouse_root(spark)}/detail_dataset")
    collected = entity_detail_collection(spark, data_dir, key_hex=key_hex, iv_hex=iv_hex, store=store)
    details = read_table(spark, data_dir, DETAILS).select(*lk.DETAIL_COLUMNS).unionByName(collected)
    opened = computed_once(lk.opened_details(details, *_key_iv(spark, key_hex, iv_hex)), "opened-details")
    store.publish(opened.where("plain IS NULL").drop("plain"), UNREADABLE_DETAILS)
    store.publish(opened.groupBy(F.col("plain").isNotNull().alias("readable"))
                  .agg(F.count(F.lit(1)).alias("row_count")), DATASET_REPORT)
    store.publish(lk.current_details(opened), DATASET)
    return store.read_current(DATASET)


def _file_pending(pending: DataFrame, size: int, store: TableStore) -> DataFrame | None:
    """Pending rows in page order, numbered by ``place`` and filed in blocks of ``size`` places.

    ``first`` is what the row's entity is ordered by where it comes up first.
    """
    order = ["entity_id", "segment", "entity_uuid"]
    first = F.min(F.struct(*order)).over(Window.partitionBy("entity_uuid"))
    numbered = number_rows(pending.withColumn("first", first), order, "place")
    store.append(numbered.withColumn("block", F.floor((F.col("place") - 1) / size)), "pending", ["block"])
    return store.read("pending")


def _file_records(records: DataFrame, pending: DataFrame, store: TableStore) -> DataFrame | None:
    """Each record under every block with pending rows that it answers."""
    keys = pending.select("block", *lk.GROUP, "lookup_key").distinct()
    answering = records.join(keys, lk.null_safe_on(records, keys, lk.GROUP)
                             & (records["requested_id"] == keys["lookup_key"]))
    store.append(answering.select("block", *[records[c] for c in records.columns]).repartition("block"),
                 "records", ["block"])
    return store.read("records")


def collect_in_pages(spark: SparkSession, segments: DataFrame, details: DataFrame,
                     records: DataFrame, key_hex: str, iv_hex: str, n: int,
                     store: TableStore) -> None:
    """The collector's loop: page by page, never looking an entity up twice.

    Each pass takes the first ``n`` pending rows not attempted in this run,
    appends their detail rows, then records the page's entities as attempted.
    It stops after a short or empty page, or a pass that stored nothing.

    Pending rows are put in order once, and records are filed with the rows they
    answer, so a pass reads only its own part of both. Pages follow that order: an entity was
    attempted if it came up first no later than the last row of the page before.
    """
    size = max(n // 8, MIN_BLOCK)
    pending = _file_pending(lk.pending_rows(segments, details), size, store)
    if pending is None:
        return
    filed = _file_records(records, pending, store)
    blocks = pending.agg(F.max("block")).first()[0] + 1
    page_no, block, remaining = 0, 0, pending
    while True:
        end = block + n // size + 2
        while end < blocks and remaining.where(F.col("block").between(block, end - 1)).count() < n:
            end += end - block
        near = F.col("block").between(block, end - 1)
        page_name = f"pages/page={page_no:06d}"
        store.append(lk.take_page(remaining.where(near), ["place"], n), page_name)
        page = store.read(page_name)
        size_of_page, last = (0, None) if page is None else page.agg(
            F.count(F.lit(1)), F.max(F.struct("place", "block", "entity_id", "segment", "entity_uuid"))).first()
        if size_of_page == 0:
            break
        found = 0
        if filed is not None:
            rows = lk.collect_details(page, filed.where(near), key_hex, iv_hex, within=["block"])
            store.append(rows.withColumn("page_no", F.lit(page_no)), "collected")
            stored = store.read("collected")
            found = 0 if stored is None else stored.where(F.col("page_no") == page_no).count()
        store.append(page.select("entity_uuid").distinct(), "attempted")
        if found == 0 or size_of_page < n:
            break
        reached = F.struct(*[F.lit(last[c]).alias(c) for c in ("entity_id", "segment", "entity_uuid")])
        page_no, block, remaining = page_no + 1, last["block"], pending.where(F.col("first") > reached)


def paged_detail_collection(spark: SparkSession, data_dir: str,
                            as_of: dt.datetime = DEFAULT_AS_OF, key_hex: str | None = None,
                            iv_hex: str | None = None, n: int = PAGE_SIZE) -> DataFrame:
    """All detail rows the paged collector appends in one run."""
    key_hex, iv_hex = _key_iv(spark, key_hex, iv_hex)
    store = TableStore(spark, new_run_folder(warehouse_root(spark), "paged_collection"))
    records = lk.reply_records(_replies(spark, data_dir), as_of)
    collect_in_pages(spark, read_table(spark, data_dir, "entity_segments"),
                     read_table(spark, data_dir, "entity_details"), records, key_hex, iv_hex,
                     n, store)
    collected = store.read("collected")
    if collected is None:
        return spark.createDataFrame([], "group_id bigint, entity_id bigint, entity_uuid string, "
                                         "raw_payload string, ingested_at timestamp")
    return collected.select(*lk.DETAIL_COLUMNS)


# Reference SQL (DuckDB) -------------------------------------------------------

TENANT_LOOKUP_HEALTH_SQL = """
WITH f AS (SELECT request_id, min(tenant_id) AS tenant_id, CAST(min(received_at) AS DATE) AS request_day,
                  bool_or(status_code = 200 AND attempt BETWEEN 1 AND 3) AS ok
           FROM lookup_replies GROUP BY 1)
SELECT tenant_id, request_day, count(*) FILTER (WHERE ok) AS successful,
       count(*) FILTER (WHERE NOT ok) AS lost, count(*) AS total,
       count(*) FILTER (WHERE ok) / count(*) * 100 AS success_pct,
       100 * count(*) FILTER (WHERE ok) <= 85 * count(*) AS alert
FROM f GROUP BY 1, 2
"""

PENDING_ENTITIES_SQL = """
SELECT group_id, entity_id, entity_uuid, created_at, updated_at, tenant_id, lookup_type, lookup_key
FROM entity_segments s
WHERE NOT EXISTS (SELECT 1 FROM entity_details d WHERE d.entity_uuid = s.entity_uuid)
"""

PENDING_PAGE_SQL = """
SELECT group_id, entity_id, entity_uuid, created_at, updated_at, tenant_id, lookup_type, lookup_key
FROM entity_segments s
WHERE NOT EXISTS (SELECT 1 FROM entity_details d WHERE d.entity_uuid = s.entity_uuid)
ORDER BY entity_id, segment LIMIT 100000
"""

CHUNK_OUTCOMES_SQL = """
WITH f AS (SELECT request_id,
                  min(attempt) FILTER (WHERE status_code = 200 AND attempt BETWEEN 1 AND 3) AS ok
           FROM lookup_replies GROUP BY 1)
SELECT f.request_id,
       CASE WHEN ok IS NULL THEN 'lost' ELSE 'success' END AS outcome,
       CAST(coalesce(ok, count(*) FILTER (WHERE r.attempt BETWEEN 1 AND 3)) AS INTEGER) AS attempts_used,
       coalesce(list(r.status_code ORDER BY r.attempt)
                FILTER (WHERE r.attempt BETWEEN 1 AND coalesce(ok, 3)), []) AS status_codes,
       max(r.received_at) FILTER (WHERE r.attempt = ok) AS answered_at
FROM f JOIN lookup_replies r USING (request_id) GROUP BY f.request_id, ok
"""

OUTAGE_WINDOW_ALERTS_SQL = """
WITH r AS (SELECT request_id, arg_min(coalesce(CAST(tenant_id AS VARCHAR), ''), attempt) AS tenant,
                  min(received_at) AS first_at, max(received_at) AS last_at,
                  count(*) FILTER (WHERE status_code = 200 AND attempt BETWEEN 1 AND 3) = 0 AS lost
           FROM lookup_replies GROUP BY 1),
n AS (SELECT *, sum(CASE WHEN lost THEN 0 ELSE 1 END) OVER (PARTITION BY tenant ORDER BY first_at, request_id)
             AS answered FROM r)
SELECT TRY_CAST(tenant AS BIGINT) AS tenant_id, arg_min(request_id, (first_at, request_id)) AS first_request_id,
       min(first_at) AS outage_start, max(last_at) AS outage_end, count(*) AS lost_requests
FROM n WHERE lost GROUP BY tenant, answered
"""

_HEALTH_COUNTS = f"""
o AS ({CHUNK_OUTCOMES_SQL}),
c AS (SELECT count(*) FILTER (WHERE outcome = 'success') AS successful,
             count(*) FILTER (WHERE outcome = 'lost') AS lost, count(*) AS total FROM o)"""

LOOKUP_REQUEST_HEALTH_SQL = f"""
WITH {_HEALTH_COUNTS}
SELECT successful, lost, total,
       CASE WHEN total = 0 THEN 100.0 ELSE successful / total * 100 END AS success_pct,
       total > 0 AND 100 * successful <= 85 * total AS alert,
       CASE WHEN total > 0 AND 100 * successful <= 85 * total THEN
         '#### External integration partial outage detected:' || chr(10)
         || '- Successful responses: *' || format('{{:,}}', successful) || '*' || chr(10)
         || '- Lost requests: *' || format('{{:,}}', lost) || '*' || chr(10)
         || '- Total requests: *' || format('{{:,}}', total) || '*' || chr(10)
         || '- Loss rate: *' || printf('%.2f', lost / total * 100) || '%*' END AS message
FROM c
"""

DAILY_LOOKUP_HEALTH_SQL = f"""
WITH o AS ({CHUNK_OUTCOMES_SQL}),
d AS (SELECT request_id, CAST(min(received_at) AS DATE) AS request_day FROM lookup_replies GROUP BY 1)
SELECT request_day, count(*) FILTER (WHERE outcome = 'success') AS successful,
       count(*) FILTER (WHERE outcome = 'lost') AS lost, count(*) AS total,
       count(*) FILTER (WHERE outcome = 'success') / count(*) * 100 AS success_pct,
       100 * count(*) FILTER (WHERE outcome = 'success') <= 85 * count(*) AS alert
FROM o JOIN d USING (request_id) GROUP BY request_day
"""


def collect_live(spark: SparkSession, data_dir: str, transport, as_of: dt.datetime = DEFAULT_AS_OF,
                 key_hex: str | None = None, iv_hex: str | None = None,
                 client_id: str = CLIENT_ID, secret: str = CLIENT_SECRET,
                 store: TableStore | None = None, pause: float = 0.5,
                 parallelism: int = 8) -> DataFrame:
    """The collector against the live service: chunk the pending keys, sign and
    send every chunk through ``transport``, store the exchanges (so retried
    tasks do not change what is used), then attach and encrypt the records.

    Returns the detail rows; the exchanges land in ``lookup_exchanges`` under
    this run and the outage alert goes to the outbox.
    """
    from larkspur.operators.transport import api_lookup

    key_hex, iv_hex = _key_iv(spark, key_hex, iv_hex)
    store, run = store or TableStore(spark, warehouse_root(spark)), run_key(as_of)
    pending = _still_pending(spark, data_dir, store, run)
    chunks = lk.chunk_keys(pending)
    requests = chunks.select(
        F.sha2(F.concat_ws("|", F.lit(run), F.coalesce(F.col("tenant_id").cast("string"),
                                                         F.lit("")),
                           F.coalesce("lookup_type", F.lit("")), F.col("chunk_no").cast("string")),
               256).substr(1, 24).alias("request_id"),
        "tenant_id", "lookup_type",
        lk.request_body(F.col("tenant_id"), F.col("lookup_type"), F.col("ids")).alias("request_body"))
    signed = lk.sign_requests(requests, client_id, secret, BASE_URL, ENDPOINT)
    replies = api_lookup(signed, transport, as_of, pause=pause, parallelism=parallelism)
    landed = store.write_run(replies, EXCHANGES, run)
    rows = lk.collect_details(pending, lk.reply_records(landed, as_of), key_hex, iv_hex)
    stored = store.write_run(rows, DETAILS, run)
    _alert_outage(store, landed, as_of)
    return stored
