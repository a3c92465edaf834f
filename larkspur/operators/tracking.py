"""Work-item status tracking from landed tracker pages.

A page body is a JSON array of items, or an object holding the array under
``items``, ``data`` or ``results``. Items name their fields in more than one
way (``id``/``gid``, ``title``/``name``, ...); custom attributes come as an
object or as a list of named fields. Items are turned into typed history rows,
compared with the latest history row per item, and changes into the statuses
the team follows are announced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.dates import iso_utc_text, to_utc, ts_literal
from larkspur.functions.json import (STRICT, first_with_content, has_content, is_json, mark_literals,
                                     object_elements, value_text)
from larkspur.functions.text import (empty_to_null, normalize_flag, normalize_status,
                                     strip_ws)
from larkspur.operators.sequence import number_rows
from larkspur.operators.warehouse import latest_per_key

HISTORY_COLUMNS = ["item_id", "item_name", "topic", "status", "rollout_flag", "item_url",
                   "updated_at", "captured_at"]
ITEM_COLUMNS = HISTORY_COLUMNS + ["response_id", "item_pos"]
# Arrival order of normalized rows: page fetch time, page number, position.
ARRIVAL = ["captured_at", "page_no", "item_pos", "response_id"]
# Statuses announced, with the phrase each one gets.
ANNOUNCED = {
    "In Progress": "moved to in-progress",
    "Ready": "is ready",
    "Blocked": "is blocked",
    "Rejected": "was rejected",
}
COMPLETED_WITH_ROLLOUT = "completed with rollout enabled"
COMPLETED_WITHOUT_ROLLOUT = "completed without rollout enabled"
FOLLOWED_STATUSES = ["In Progress", "Completed", "Ready", "Blocked", "Rejected"]


ATTRIBUTE_NAMES = {
    "topic_raw": ["topic", "stream", "category", "method"],
    "status_raw": ["status", "workflow_status", "state"],
    "flag_raw": ["rollout_enabled", "feature_flag"],
}
ITEM_ALIASES = ["id", "gid", "updated_at", "modified_at", "title", "name", "url",
                "permalink_url", "attributes", "custom_fields"]
ISO_TIME = (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?([.,]\d+)?"
            r"(Z|[+-]\d{2}(:?\d{2})?)$")


def tracker_items(pages: DataFrame) -> DataFrame:
    """Every work-item object of every page answered with HTTP 200, as JSON text;
    ``item_pos`` is the item's index in the page's list."""
    body = mark_literals(F.col("body"))
    envelope = F.from_json(body, "items array<string>, data array<string>, results array<string>",
                           STRICT)
    lists = F.coalesce(F.from_json(body, "array<string>", STRICT), envelope["items"], envelope["data"],
                       envelope["results"])
    return (pages.where((F.col("http_status") == 200) & is_json(F.col("body")))
            .select("response_id", "fetched_at", "page_no",
                    F.posexplode(object_elements(lists)).alias("item_pos", "item"))
            .where(F.col("item").isNotNull()))


def named_attributes(attributes: Column) -> Column:
    """Custom attributes, an object or a list of named fields, as one array of
    (name, value) with lower-case names."""
    def field(text: Column) -> Column:
        f = F.from_json(text, "name string, display_value string, text_value string, "
                              "enum_value string")
        value = F.coalesce(f["display_value"],
                           F.when(has_content(f["text_value"]), f["text_value"]),
                           F.get_json_object(f["enum_value"], "$.name"))
        return F.struct(F.lower(strip_ws(f["name"])).alias("name"), value.alias("value"))

    pairs = F.transform(F.map_entries(F.from_json(attributes, "map<string,string>")),
                        lambda e: F.struct(F.lower(e["key"]).alias("name"),
                                           e["value"].alias("value")))
    return F.when(attributes.startswith("["),
                  F.transform(F.from_json(attributes, "array<string>"), field)).otherwise(pairs)


def attribute_text(names: list[str]) -> Column:
    """The value that decides an attribute: in a list, that of the first field with
    one of the names; in an object, that of the first name that has a value."""
    def last_named(name: str) -> Column:
        return F.try_element_at(F.filter("named", lambda f: f["name"] == name), F.lit(-1))["value"]

    listed = F.get(F.filter("named", lambda f: f["name"].isin(names)), 0)["value"]
    keyed = F.coalesce(*[last_named(name) for name in names])
    text = strip_ws(value_text(F.when(F.col("attributes").startswith("["), listed)
                               .otherwise(keyed)))
    return empty_to_null(text)


def whole_number(text: Column) -> Column:
    """A number in text, truncated toward zero; NULL for other text and beyond BIGINT."""
    number = strip_ws(text)
    plain = F.regexp_extract(number, r"^([+-]?\d+)(\.\d*)?$", 1).try_cast("bigint")
    other = F.when(number.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"),
                   number.try_cast("double").try_cast("bigint"))
    return F.coalesce(plain, other)


def iso_time(text: Column) -> Column:
    """ISO-8601 text with ``Z`` or an offset as a timestamp; finer fractions than
    microseconds are cut."""
    parts = [F.regexp_extract(text, ISO_TIME, i) for i in range(1, 6)]
    day, minute, second, fraction, zone = parts
    second = F.when(second == "", ":00").otherwise(second)
    fraction = F.rpad(F.substring(fraction, 2, 6), 6, "0")
    zone = F.regexp_replace(zone, r"^([+-]\d{2}):?(\d{2})$", "$1:$2")
    return F.when(text.rlike(ISO_TIME), F.try_to_timestamp(
        F.concat(day, F.lit("T"), minute, second, F.lit("."), fraction, zone)))


def item_fields(items: DataFrame) -> DataFrame:
    """Fields of each item under one name each: key, time, name and link, and the
    texts of its custom attributes."""
    parsed = items.withColumn("f", F.from_json(mark_literals(F.col("item")), ", ".join(
        f"{name} string" for name in ITEM_ALIASES)))
    chosen = parsed.select(
        "response_id", "fetched_at", "page_no", "item_pos",
        *[value_text(first_with_content(F.col(f"f.{a}"), F.col(f"f.{b}"))).alias(name)
          for name, a, b in [("raw_id", "id", "gid"), ("raw_updated", "updated_at", "modified_at"),
                             ("item_name", "title", "name"), ("item_url", "url", "permalink_url")]],
        first_with_content(F.col("f.attributes"), F.col("f.custom_fields")).alias("attributes"))
    named = chosen.withColumn("named", named_attributes(F.col("attributes")))
    fields = F.struct(
        "raw_id", "raw_updated", whole_number(F.col("raw_id")).alias("id_number"),
        iso_time(F.col("raw_updated")).alias("parsed_updated"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("item_name", "item_url")],
        *[attribute_text(names).alias(c) for c, names in ATTRIBUTE_NAMES.items()])
    # Generated rows: later filters on the fields do not repeat the parsing.
    return named.select("response_id", "fetched_at", "page_no", "item_pos",
                        F.inline(F.array(fields)))


def attribute_values(items: DataFrame) -> DataFrame:
    """Topic, status and rollout-flag text of each item's custom attributes."""
    return item_fields(items).select("response_id", "item_pos", *ATTRIBUTE_NAMES)


def normalize_items(items: DataFrame) -> DataFrame:
    """Typed history rows; items without a numeric id or a parsable
    timestamp are dropped (see ``rejected_items``)."""
    return (item_fields(items)
            .where(F.col("id_number").isNotNull() & F.col("parsed_updated").isNotNull())
            .select(F.col("id_number").alias("item_id"), "item_name",
                    F.col("topic_raw").alias("topic"),
                    normalize_status(F.col("status_raw")).alias("status"),
                    normalize_flag(F.col("flag_raw")).alias("rollout_flag"), "item_url",
                    F.col("parsed_updated").alias("updated_at"),
                    F.col("fetched_at").alias("captured_at"), "response_id", "item_pos",
                    "page_no"))


def rejected_items(items: DataFrame) -> DataFrame:
    """Items normalization drops, with the first reason that applies."""
    reason = (F.when(F.col("raw_id").isNull(), F.lit("no_id"))
              .when(F.col("raw_updated").isNull(), F.lit("no_timestamp"))
              .when(F.col("parsed_updated").isNull(), F.lit("bad_timestamp"))
              .when(F.col("id_number").isNull(), F.lit("bad_id")))
    return (item_fields(items).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("response_id", "item_pos", "reason", "raw_id", "raw_updated"))


def poll_cursor(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: one second before the newest history change, or one day
    before ``as_of`` when the history is empty, with its ISO text."""
    fallback = ts_literal(to_utc(as_of) - dt.timedelta(days=1))
    cur = history.agg(F.max("updated_at").alias("m")).select(
        F.coalesce(F.col("m") - F.expr("INTERVAL 1 SECOND"), fallback).alias("cursor_at"))
    return cur.select("cursor_at", iso_utc_text(F.col("cursor_at")).alias("cursor_text"))


def modified_since(normalized: DataFrame, cursor_at: Column, as_of: dt.datetime) -> DataFrame:
    """Rows of pages fetched by ``as_of`` that changed at or after the cursor."""
    return normalized.where((F.col("captured_at") <= ts_literal(as_of))
                            & (F.col("updated_at") >= cursor_at))


def latest_status(history: DataFrame) -> DataFrame:
    """Latest history row per item (by ``updated_at``, then ``captured_at``)."""
    return latest_per_key(history.select(*HISTORY_COLUMNS), ["item_id"],
                          ["updated_at", "captured_at"])


def status_changes(new: DataFrame, latest: DataFrame) -> DataFrame:
    """New rows whose status differs from the item's latest history row, new
    items, and rows where both statuses are NULL (NULL never equals NULL)."""
    old = latest.select(F.col("item_id").alias("old_item_id"),
                        F.col("status").alias("old_status"),
                        F.col("updated_at").alias("old_updated_at"))
    joined = new.join(old, new["item_id"] == old["old_item_id"], "left")
    return (joined.where(F.coalesce(F.col("status") != F.col("old_status"), F.lit(True)))
            .drop("old_item_id"))


def alert_sentence(status: Column, flag: Column) -> Column:
    out = F.when(status == "Completed",
                 F.when(flag == "yes", F.lit(COMPLETED_WITH_ROLLOUT))
                 .otherwise(F.lit(COMPLETED_WITHOUT_ROLLOUT)))
    for s, phrase in ANNOUNCED.items():
        out = out.when(status == s, F.lit(phrase))
    return out


def alert_lines(changes: DataFrame) -> DataFrame:
    """Changes into the followed statuses, numbered in arrival order, with
    their sentence."""
    followed = changes.where(F.col("status").isin(*FOLLOWED_STATUSES))
    numbered = number_rows(followed, ARRIVAL, "line_no")
    return numbered.withColumn("line_no", F.col("line_no").cast("int")).withColumn("line", alert_line())


def alert_line() -> Column:
    """The numbered sentence of a changed row."""
    return F.concat(F.col("line_no").cast("string"), F.lit(". Item <"), F.col("item_url"),
                    F.lit("|"), F.col("item_name"), F.lit("> topic *"),
                    F.coalesce(F.col("topic"), F.lit("None")), F.lit("* "),
                    alert_sentence(F.col("status"), F.col("rollout_flag")))


def alert_message(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One message holding every line in order, or no row without lines."""
    return poll_messages(lines.withColumn("poll_at", ts_literal(as_of))).drop("poll_at")


def poll_messages(lines: DataFrame) -> DataFrame:
    """For each poll with lines, one message that holds them in order."""
    title = F.concat(F.lit("#### Work item status changes as of "),
                     F.date_format("poll_at", "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC:\n"))
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (lines.groupBy("poll_at").agg(ordered.alias("parts"))
            .select("poll_at", F.concat(title, F.array_join(F.transform(
                "parts", lambda p: F.concat(p["line"], F.lit("\n"))), "")).alias("message"),
                    F.size("parts").alias("n_lines")))


def new_history_rows(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """One row per (item_id, updated_at) not in the history yet: the latest
    candidate in arrival order."""
    latest = (candidates.groupBy("item_id", "updated_at")
              .agg(F.max_by(F.struct(*HISTORY_COLUMNS), F.struct(*ARRIVAL)).alias("r"))
              .select("r.*"))
    known = history.select("item_id", "updated_at")
    return latest.join(known, ["item_id", "updated_at"], "left_anti").select(*HISTORY_COLUMNS)


def json_records(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each row as a JSON object: NULLs kept, timestamps as ISO text without
    zone at millisecond precision."""
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false",
                                               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"})
    return df.select(*keys, record.alias("record"))


CLOSED_STATUSES = ["Completed", "Rejected"]


def stale_items(latest: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Items still open (latest status neither Completed nor Rejected, NULL
    included) whose latest change is more than ``days`` days before ``as_of``."""
    bound = ts_literal(to_utc(as_of) - dt.timedelta(days=days))
    still_open = F.col("status").isNull() | ~F.col("status").isin(*CLOSED_STATUSES)
    return (latest.where(still_open & (F.col("updated_at") < bound))
            .select("item_id", "item_name", "status", "item_url", "updated_at",
                    F.datediff(F.lit(to_utc(as_of).date()), F.to_date("updated_at"))
                    .alias("days_since")))


def status_periods(observations: DataFrame) -> DataFrame:
    """How long each item kept each status: ``item_id, period_no, status, started_at,
    ended_at, duration_hours``.

    ``observations`` has ``item_id, updated_at, status`` and ``rank``, which is greatest for
    the row that counts among those of one item and time. An item's last period is open. The
    times of one item are sorted together, after its repeated rows are combined.
    """
    once = observations.groupBy("item_id", "updated_at").agg(F.max_by("status", "rank").alias("status"))
    in_time = Window.partitionBy("item_id").orderBy("updated_at")
    starts = once.withColumn("before", F.lag(F.struct("status")).over(in_time)).where(
        F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")))
    return (starts.select("item_id", F.row_number().over(in_time).alias("period_no"), "status",
                          F.col("updated_at").alias("started_at"),
                          F.lead("updated_at").over(in_time).alias("ended_at"))
            .withColumn("duration_hours", (F.unix_micros("ended_at") - F.unix_micros("started_at"))
                        / F.lit(3_600_000_000)))
