"""Lookup enrichment of pending entities through a remote keyed service.

Entities of the snapshot whose details are not stored yet are *pending*. Their
lookup keys are grouped by tenant and lookup type and cut into request chunks;
every chunk is one request, retried up to three times. A request is answered
by its first attempt with HTTP 200; an answer that is a JSON array yields one
record per object element naming the key it answers (``requested_id``).
Records are joined back to the pending entities and stored encrypted.

The landed exchanges (``lookup_replies``) hold one row per attempt with the
request's ``request_id``, ``tenant_id``, ``lookup_type`` and body.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.crypto import aes_cbc_hex, hmac_sha512_hex, try_aes_cbc_decrypt_hex
from larkspur.functions.dates import hour_start, ts_literal
from larkspur.functions.json import STRICT, ascii_json, is_json, mark_literals, object_elements, value_text
from larkspur.operators.sequence import number_rows

SNAPSHOT_COLUMNS = ["group_id", "entity_id", "entity_uuid", "created_at", "updated_at",
                    "tenant_id", "lookup_type", "lookup_key"]
DETAIL_COLUMNS = ["group_id", "entity_id", "entity_uuid", "raw_payload", "ingested_at"]
GROUP = ["tenant_id", "lookup_type"]
MAX_ATTEMPTS = 3
OUTAGE_THRESHOLD = 0.85


def pending_rows(segments: DataFrame, details: DataFrame) -> DataFrame:
    """Snapshot rows (segment kept) whose ``entity_uuid`` has no stored details."""
    return segments.join(details.select("entity_uuid"), "entity_uuid", "left_anti")


def pending_entities(segments: DataFrame, details: DataFrame) -> DataFrame:
    return pending_rows(segments, details).select(*SNAPSHOT_COLUMNS)


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def chunk_keys(pending: DataFrame, size: int = 100, salts: int = 256) -> DataFrame:
    """Cut each (tenant_id, lookup_type) group's keys into chunks of ``size``.

    NULL tenants and types form groups of their own; repeated and NULL keys
    each take a place. Chunks are numbered 1, 2, ... without gaps and all but
    the last of a group are full.

    Positions are assigned without sorting a whole group in one task: rows are
    spread over ``salts`` sub-groups by a hash of the row, each sub-group is
    numbered on its own, and a running sum over the small table of sub-group
    sizes turns local numbers into group positions.
    """
    keyed = pending.select(*GROUP, "lookup_key",
                           F.pmod(F.xxhash64(*pending.columns), F.lit(salts)).alias("salt"))
    sizes = keyed.groupBy(*GROUP, "salt").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.withColumn(
        "offset", F.coalesce(F.sum("n").over(
            Window.partitionBy(*GROUP).orderBy("salt")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = keyed.withColumn("rn", F.row_number().over(
        Window.partitionBy(*GROUP, "salt").orderBy(F.col("lookup_key").asc_nulls_last())))
    o = offsets.select(*[F.col(c).alias(f"o_{c}") for c in GROUP + ["salt"]], "offset")
    placed = local.join(o, local["tenant_id"].eqNullSafe(o["o_tenant_id"])
                        & local["lookup_type"].eqNullSafe(o["o_lookup_type"])
                        & (local["salt"] == o["o_salt"]))
    chunk_no = (F.floor((F.col("offset") + F.col("rn") - 1) / size) + 1).cast("int")
    chunks = (placed.withColumn("chunk_no", chunk_no)
              .groupBy(*GROUP, "chunk_no")
              .agg(F.array_sort(F.collect_list("lookup_key"))
                   .alias("collected"), F.count(F.lit(1)).alias("n_keys")))
    # collect_list drops NULL keys; put them back at the end (sorted order
    # has NULLs last).
    ids = F.concat(F.col("collected"),
                   F.array_repeat(F.lit(None).cast("string"),
                                  (F.col("n_keys") - F.size("collected")).cast("int")))
    return chunks.select(*GROUP, "chunk_no", F.col("n_keys").cast("int").alias("n_keys"),
                         ids.alias("ids"))


def request_body(tenant: Column, lookup_type: Column, ids: Column) -> Column:
    """Compact JSON ``{"tenant":..,"lookup_type":..,"ids":[..]}``, NULLs kept,
    non-ASCII escaped."""
    body = F.to_json(F.struct(tenant.alias("tenant"), lookup_type.alias("lookup_type"),
                              ids.alias("ids")), {"ignoreNullFields": "false"})
    return ascii_json(body)


def requests_of(replies: DataFrame) -> DataFrame:
    """One row per request: its tenant, lookup type and body."""
    return (replies.groupBy("request_id")
            .agg(F.min("tenant_id").alias("tenant_id"), F.min("lookup_type").alias("lookup_type"),
                 F.min("request_body").alias("request_body")))


def signed_payload(method: str, body: Column | None = None, params: Column | None = None) -> Column:
    """What is signed after client and endpoint: the POST body, or for a GET
    the parameter values concatenated in key order."""
    if method.upper() == "GET":
        entries = F.array_sort(F.map_entries(params))
        return F.array_join(F.transform(entries, lambda e: e["value"].cast("string")), "")
    return body


def sign_requests(requests: DataFrame, client_id: str | None, secret: str | None,
                  base_url: str, endpoint: str, method: str = "POST",
                  body: str = "request_body", params: str | None = None) -> DataFrame:
    """Add ``url``, ``x_client_id`` and ``x_signature`` (hex HMAC-SHA-512 over
    client id + endpoint + payload). Missing credentials fail the job rather
    than send unsigned requests."""
    if not client_id or not secret:
        raise ValueError("lookup requests need a client id and a secret to be signed")
    payload = signed_payload(method, F.col(body), F.col(params) if params else None)
    message = F.concat(F.lit(client_id), F.lit(endpoint), payload)
    return requests.withColumns({
        "url": F.lit(base_url.rstrip("/") + endpoint),
        "x_client_id": F.lit(client_id),
        "x_signature": hmac_sha512_hex(message, secret),
    })


def chunk_outcomes(replies: DataFrame) -> DataFrame:
    """Outcome of every request: ``success`` on the first 200 among attempts
    1 to 3, else ``lost``; attempts used, status codes up to that 200, the
    answer time, and the times of the first and last attempt."""
    counted = F.col("attempt").between(1, MAX_ATTEMPTS)
    per = (replies.groupBy("request_id")
           .agg(F.array_sort(F.collect_list(F.when(counted, F.struct(
               "attempt", "status_code", "received_at")))).alias("atts"),
               F.min("received_at").alias("first_received_at"),
               F.max("received_at").alias("last_received_at")))
    ok = F.get(F.filter("atts", lambda a: a["status_code"] == 200), 0)
    upto = F.coalesce(ok["attempt"], F.lit(MAX_ATTEMPTS))
    return per.select(
        "request_id",
        F.when(ok.isNotNull(), F.lit("success")).otherwise(F.lit("lost")).alias("outcome"),
        F.coalesce(ok["attempt"], F.size("atts")).cast("int").alias("attempts_used"),
        F.transform(F.filter("atts", lambda a: a["attempt"] <= upto),
                    lambda a: a["status_code"]).alias("status_codes"),
        ok["received_at"].alias("answered_at"),
        "first_received_at", "last_received_at")


def answers(replies: DataFrame) -> DataFrame:
    """The answering attempt of every request that succeeded, with the
    request's tenant and lookup type (taken from any attempt that has them)."""
    ok = F.col("attempt").between(1, MAX_ATTEMPTS) & (F.col("status_code") == 200)
    return (replies.groupBy("request_id")
            .agg(F.min("tenant_id").alias("tenant_id"), F.min("lookup_type").alias("lookup_type"),
                 F.min_by(F.when(ok, F.col("response_body")), F.when(ok, F.col("attempt")))
                 .alias("response_body"),
                 F.min_by(F.when(ok, F.col("received_at")), F.when(ok, F.col("attempt")))
                 .alias("answered_at"),
                 F.max(ok).alias("answered"))
            .where("answered").drop("answered"))


def reply_records(replies: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """One row per record of an answer: every object element of a JSON-array
    body that has a ``requested_id`` key. Carries the request's tenant and
    lookup type, the element position, the key as text and the element as
    compact JSON. Of a key that an element repeats, the last value counts.
    ``ingested_at`` is ``as_of``; without one, the run of the hour in which the answer came."""
    ingested_at = ts_literal(as_of) if as_of else run_of_hour(F.col("answered_at"))
    elements = object_elements(F.from_json(mark_literals(F.col("response_body")), "array<string>",
                                           STRICT))
    records = answers(replies).where(is_json(F.col("response_body"))).select("request_id", "tenant_id", "lookup_type", "answered_at",
                                      F.posexplode(elements).alias("elem_pos", "payload"))
    key = F.from_json(mark_literals(F.col("payload")), "requested_id string")["requested_id"]
    return (records.where(F.array_contains(F.json_object_keys("payload"), "requested_id"))
            .select("request_id", "tenant_id", "lookup_type", "elem_pos",
                    value_text(key).alias("requested_id"), "payload",
                    ingested_at.alias("ingested_at")))


def run_of_hour(received_at: Column) -> Column:
    """The hourly run that handles what was received: the first full hour at or after it."""
    hour = hour_start(received_at)
    return F.when(hour == received_at, hour).otherwise(hour + F.expr("INTERVAL 1 HOUR"))


def attach_records(pending: DataFrame, records: DataFrame, on_key_only: bool = False,
                   within: Sequence[str] = ()) -> DataFrame:
    """Join records to the pending rows they answer: equal key and, unless
    ``on_key_only``, the request's tenant and lookup type equal to the row's
    (NULL equal to NULL). Repeats on either side multiply. Both sides may be
    filed by the columns ``within``, which must be equal too."""
    r = records.select(F.col("requested_id"), F.col("payload").alias("raw_payload"),
                       "ingested_at", F.col("tenant_id").alias("r_tenant_id"),
                       F.col("lookup_type").alias("r_lookup_type"), "request_id",
                       *[F.col(c).alias(f"r_{c}") for c in within])
    cond = pending["lookup_key"] == r["requested_id"]
    for c in within:
        cond = cond & (pending[c] == r[f"r_{c}"])
    if not on_key_only:
        cond = (cond & pending["tenant_id"].eqNullSafe(r["r_tenant_id"])
                & pending["lookup_type"].eqNullSafe(r["r_lookup_type"]))
    return pending.join(r, cond)


def attached_results(pending: DataFrame, records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    return attach_records(pending, records, within=within).select(*DETAIL_COLUMNS)


def first_answers(attached: DataFrame) -> DataFrame:
    """Attached records of each entity's earliest run. What later runs would find is left
    out, since the entity is no longer pending by then."""
    earliest = F.min("ingested_at").over(Window.partitionBy("entity_uuid"))
    return attached.withColumn("earliest", earliest).where("ingested_at = earliest").drop("earliest")


def cross_tenant_matches(pending: DataFrame, records: DataFrame) -> DataFrame:
    """Pending rows a key-only join would attach to another tenant's or
    lookup type's record."""
    j = attach_records(pending, records, on_key_only=True)
    same = (F.col("tenant_id").eqNullSafe(F.col("r_tenant_id"))
            & F.col("lookup_type").eqNullSafe(F.col("r_lookup_type")))
    return (j.where(~same)
            .select("entity_id", "entity_uuid", "tenant_id", "lookup_type", "lookup_key",
                    "request_id", F.col("r_tenant_id").alias("reply_tenant_id"),
                    F.col("r_lookup_type").alias("reply_lookup_type")))


def encrypt_records(records: DataFrame, key_hex: str, iv_hex: str,
                    column: str = "payload", into: str = "ciphertext") -> DataFrame:
    return records.withColumn(into, aes_cbc_hex(F.col(column), key_hex, iv_hex))


def collect_details(pending: DataFrame, records: DataFrame, key_hex: str,
                    iv_hex: str, within: Sequence[str] = ()) -> DataFrame:
    """Detail rows to store: attached records with encrypted payloads."""
    return encrypt_records(attached_results(pending, records, within), key_hex, iv_hex,
                           column="raw_payload", into="raw_payload").select(*DETAIL_COLUMNS)


def opened_details(details: DataFrame, key_hex: str, iv_hex: str) -> DataFrame:
    """Stored details with their ``plain`` JSON object, NULL where the payload can't be read as one."""
    text = details.withColumn("plain", try_aes_cbc_decrypt_hex(F.col("raw_payload"), key_hex, iv_hex))
    readable = is_json(F.col("plain")) & F.json_object_keys("plain").isNotNull()
    return text.withColumn("plain", F.when(readable, F.col("plain")))


def current_details(opened: DataFrame) -> DataFrame:
    """Each entity's latest details as typed columns, from the readable rows of ``opened_details``.

    A field of another type than its column is NULL. Different details stored at the same
    time are all returned, equal ones once.
    """
    record = F.try_parse_json("plain")
    is_text = lambda v: F.schema_of_variant(v) == "STRING"

    def text(name: str) -> Column:
        return F.when(is_text(F.try_variant_get(record, f"$.{name}", "variant")),
                      F.try_variant_get(record, f"$.{name}", "string")).alias(name)

    score = F.try_variant_get(record, "$.score", "variant")
    number = F.schema_of_variant(score).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    tags = F.filter(F.try_variant_get(record, "$.tags", "array<variant>"), is_text)
    typed = opened.where(F.col("plain").isNotNull()).select(
        "group_id", "entity_id", "entity_uuid", text("match_status"), text("entity_ref"),
        F.when(number, F.try_variant_get(record, "$.score", "double")).alias("score"), text("display_name"),
        F.transform(tags, lambda t: F.try_variant_get(t, "$", "string")).alias("tags"), "ingested_at").distinct()
    newest = F.max("ingested_at").over(Window.partitionBy("entity_uuid"))
    return typed.withColumn("newest", newest).where(F.col("ingested_at").eqNullSafe(F.col("newest"))).drop("newest")


def unanswered(pending: DataFrame, records: DataFrame, replies: DataFrame,
               outcomes: DataFrame) -> DataFrame:
    """Pending rows no record answered, with the reason: ``not_requested``
    (no chunk listed the key for the row's tenant and type), ``lost`` (every
    such chunk was lost) or ``no_record`` (answered, but without its key)."""
    answered = records.select(F.col("requested_id").alias("lookup_key"),
                              "tenant_id", "lookup_type").distinct()
    open_rows = pending.join(answered, null_safe_on(pending, answered, GROUP)
                             & (pending["lookup_key"] == answered["lookup_key"]), "left_anti")
    ids_type = "struct<ids:array<string>>"
    listed = (requests_of(replies)
              .join(outcomes.select("request_id", "outcome"), "request_id")
              .select("tenant_id", "lookup_type", "outcome",
                      F.explode(F.from_json("request_body", ids_type)["ids"]).alias("key"))
              .groupBy("tenant_id", "lookup_type", "key")
              .agg(F.max(F.col("outcome") == "success").alias("any_success")))
    c = listed.select(*[F.col(x).alias(f"c_{x}") for x in listed.columns])
    cond = (open_rows["tenant_id"].eqNullSafe(c["c_tenant_id"])
            & open_rows["lookup_type"].eqNullSafe(c["c_lookup_type"])
            & open_rows["lookup_key"].eqNullSafe(c["c_key"]))
    reason = (F.when(F.col("c_any_success").isNull(), F.lit("not_requested"))
              .when(F.col("c_any_success"), F.lit("no_record"))
              .otherwise(F.lit("lost")))
    return open_rows.join(c, cond, "left").select(*SNAPSHOT_COLUMNS, reason.alias("reason"))


def request_health(outcomes: DataFrame, threshold: float = OUTAGE_THRESHOLD) -> DataFrame:
    """One row: successful, lost and total requests, success percentage, and
    the partial-outage alert text when success is at or below the threshold."""
    agg = outcomes.agg(F.count_if(F.col("outcome") == "success").alias("successful"),
                       F.count_if(F.col("outcome") == "lost").alias("lost"),
                       F.count(F.lit(1)).alias("total"))
    return agg.select("successful", "lost", "total", *_health_columns(threshold))


def _health_columns(threshold: float) -> list[Column]:
    k = int(round(threshold * 100))
    pct = F.when(F.col("total") == 0, F.lit(100.0)) \
        .otherwise(F.col("successful") / F.col("total") * 100)
    alert = (F.col("total") > 0) & (F.col("successful") * 100 <= F.col("total") * k)
    loss = F.try_divide(F.col("lost"), F.col("total")) * 100
    message = F.concat(
        F.lit("#### External integration partial outage detected:\n- Successful responses: *"),
        F.format_number("successful", 0), F.lit("*\n- Lost requests: *"),
        F.format_number("lost", 0), F.lit("*\n- Total requests: *"),
        F.format_number("total", 0), F.lit("*\n- Loss rate: *"),
        F.format_number(loss, 2), F.lit("%*"))
    return [pct.alias("success_pct"), alert.alias("alert"),
            F.when(alert, message).alias("message")]


def daily_health(outcomes: DataFrame, threshold: float = OUTAGE_THRESHOLD,
                 by: list[str] | None = None) -> DataFrame:
    """Successful, lost and total requests per UTC day of the first attempt
    (and per the extra ``by`` columns of ``outcomes``)."""
    k = int(round(threshold * 100))
    keys = [*(by or []), F.to_date("first_received_at").alias("request_day")]
    per_day = (outcomes.groupBy(*keys)
               .agg(F.count_if(F.col("outcome") == "success").alias("successful"),
                    F.count_if(F.col("outcome") == "lost").alias("lost"),
                    F.count(F.lit(1)).alias("total")))
    return per_day.select(*(by or []), "request_day", "successful", "lost", "total",
                          (F.col("successful") / F.col("total") * 100).alias("success_pct"),
                          (F.col("successful") * 100 <= F.col("total") * k).alias("alert"))


def run_health(outcomes: DataFrame, threshold: float = OUTAGE_THRESHOLD) -> DataFrame:
    """``request_health`` for each hourly run. A request belongs to the run that learns its
    outcome: when its answer comes or, if it is lost, its last attempt."""
    known = F.coalesce("answered_at", "last_received_at")
    agg = outcomes.groupBy(run_of_hour(known).alias("run_at")).agg(
        F.count_if(F.col("outcome") == "success").alias("successful"),
        F.count_if(F.col("outcome") == "lost").alias("lost"), F.count(F.lit(1)).alias("total"))
    return agg.select("run_at", "successful", "lost", "total", *_health_columns(threshold))


def outages(requests: DataFrame) -> DataFrame:
    """Unbroken runs of lost requests per tenant: ``tenant_id, first_request_id, outage_start,
    outage_end, lost_requests``.

    ``requests`` has ``request_id, tenant_id, outcome`` and the times of the first and last
    attempt. A tenant's requests are ordered by the first attempt, then by id. All requests
    are numbered in one order, and the lost ones once more among themselves: as long as both
    numbers rise together, no answered request lies between. So no tenant is sorted in one task.
    """
    order = [F.col("tenant_id").asc_nulls_first(), "first_received_at", "request_id"]
    lost = number_rows(requests, order, "place").where("outcome = 'lost'")
    numbered = number_rows(lost, ["place"], "lost_place")
    return (numbered.groupBy("tenant_id", (F.col("place") - F.col("lost_place")).alias("answered_before"))
            .agg(F.min_by("request_id", "place").alias("first_request_id"),
                 F.min("first_received_at").alias("outage_start"),
                 F.max("last_received_at").alias("outage_end"),
                 F.count(F.lit(1)).alias("lost_requests"))
            .drop("answered_before"))


def outage_text() -> Column:
    """Chat text of one tenant's outage."""
    time = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    tenant = F.coalesce(F.col("tenant_id").cast("string"), F.lit("unknown"))
    return F.concat(F.lit("#### Lookup outage for tenant "), tenant, F.lit("\n- From: *"), time("outage_start"),
                    F.lit("* to *"), time("outage_end"), F.lit("* (UTC)\n- Lost requests: *"),
                    F.format_number("lost_requests", 0), F.lit("*"))


def take_page(df: DataFrame, order_by: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in the given order.

    Rows are numbered by a range-partitioned sort (``number_rows``) and those
    numbered up to ``n`` are kept. A top-k (``orderBy().limit(n)``) would merge
    up to ``n`` rows from every partition in one task.
    """
    return number_rows(df, order_by, "_page_pos").where(F.col("_page_pos") <= n) \
        .drop("_page_pos")
