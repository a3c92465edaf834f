"""Work-item status tracking jobs over ``tracker_responses`` and
``work_item_status_history``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import from_collected, ts_literal
from larkspur.operators import polls
from larkspur.operators import tracking as tr
from larkspur.plans.defaults import DEFAULT_AS_OF
from larkspur.session import warehouse_root
from larkspur.sinks.outbox import to_outbox, write_outbox
from larkspur.sinks.scratch import computed_once
from larkspur.sinks.tables import TableStore, run_key, run_time
from larkspur.sources.tables import read_table

HISTORY = "work_item_status_history"
QUARANTINE = "tracker_item_rejects"
REJECT_COUNTS = "tracker_reject_counts"


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.tracker_items(read_table(spark, data_dir, "tracker_responses"))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HISTORY)


def _normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.normalize_items(_items(spark, data_dir))


def cursor_at(history: DataFrame, as_of: dt.datetime) -> dt.datetime:
    """The poll cursor as a value (one small aggregate), so that it can be
    used as a literal bound that reaches the scan."""
    return from_collected(tr.poll_cursor(history, as_of).first()["cursor_at"])


def _new_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    cur = cursor_at(_history(spark, data_dir), as_of)
    return tr.modified_since(_normalized(spark, data_dir), ts_literal(cur), as_of)


def _changes(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    return tr.status_changes(_new_rows(spark, data_dir, as_of),
                             tr.latest_status(_history(spark, data_dir)))


def tracker_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every work-item object of every landed page."""
    return _items(spark, data_dir)


def item_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.attribute_values(_items(spark, data_dir))


def normalized_tracker_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalized(spark, data_dir).select(*tr.ITEM_COLUMNS)


def tracker_item_rejects(spark: SparkSession, data_dir: str,
                         store: TableStore | None = None) -> DataFrame:
    """Items normalization drops, with the reason. They replace the quarantine
    table; their counts per reason replace the table of counts beside it."""
    store = store or TableStore(spark, warehouse_root(spark))
    store.publish(tr.rejected_items(_items(spark, data_dir)), QUARANTINE)
    rejects = store.read_current(QUARANTINE)
    store.publish(reject_counts(rejects), REJECT_COUNTS)
    return rejects


def reject_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n_items"))


def tracker_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined tracker items per rejection reason."""
    return reject_counts(tr.rejected_items(_items(spark, data_dir)))


def poll_cursor(spark: SparkSession, data_dir: str,
                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return tr.poll_cursor(_history(spark, data_dir), as_of)


def items_modified_since(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _new_rows(spark, data_dir, as_of).select(*tr.ITEM_COLUMNS)


def latest_item_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.latest_status(_history(spark, data_dir))


def status_changes(spark: SparkSession, data_dir: str,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return _changes(spark, data_dir, as_of).select(*tr.ITEM_COLUMNS, "old_status",
                                                   "old_updated_at")


def status_alert_lines(spark: SparkSession, data_dir: str,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return tr.alert_lines(_changes(spark, data_dir, as_of)).select(
        "line_no", "item_id", "status", "line")


def _send(store: TableStore, message: DataFrame, as_of: dt.datetime) -> None:
    write_outbox(store, to_outbox(message, kind="status_alert", channel="work_items",
                                  as_of=as_of, body="message"))


def status_alert_message(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         store: TableStore | None = None) -> DataFrame:
    """The message with all numbered changes, also recorded in the outbox."""
    message = computed_once(
        tr.alert_message(tr.alert_lines(_changes(spark, data_dir, as_of)), as_of), "status-message")
    _send(store or TableStore(spark, warehouse_root(spark)), message, as_of)
    return message


def history_new_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     store: TableStore | None = None) -> DataFrame:
    """Rows the poll at ``as_of`` adds to the warehouse's history, under that poll."""
    history = _history(spark, data_dir)
    cur = cursor_at(history, as_of)
    candidates = tr.modified_since(_normalized(spark, data_dir), ts_literal(cur), as_of)
    return _record(store or TableStore(spark, warehouse_root(spark)), candidates, history, cur, as_of)


def _record(store: TableStore, new: DataFrame, history: DataFrame, cursor: dt.datetime,
            as_of: dt.datetime) -> DataFrame:
    """Add a poll's rows to the history. Each changed at or after the cursor, so only history
    rows from there on can hold its key; that bound reaches the history scan."""
    recent = history.where(F.col("updated_at") >= ts_literal(cursor))
    return store.write_run(tr.new_history_rows(new, recent), HISTORY, run_key(as_of))


def status_changes_json_export(spark: SparkSession, data_dir: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    changes = status_changes(spark, data_dir, as_of)
    return tr.json_records(changes, ["response_id", "item_pos"])


POLL_ROWS = "tracker_poll_rows"


def work_item_status_alerts(spark: SparkSession, data_dir: str,
                            as_of: dt.datetime = DEFAULT_AS_OF,
                            store: TableStore | None = None) -> DataFrame:
    """One poll: announce status changes and extend the history.

    The history is the landed one with the rows of earlier polls, and a page belongs to
    the first poll at or after its fetch, so a poll reads only pages fetched since the
    one before. Each row changed since the history cursor is compared with the item's latest
    history row. One outbox message holds all numbered lines (none without lines), and every
    new (item_id, updated_at) pair joins the history. A poll repeated for the same
    ``as_of`` gives the same rows and records nothing new.

    The poll's rows are parsed once and stored under this run; the changes, the
    message and the history rows all read them from there.
    """
    store, run = store or TableStore(spark, warehouse_root(spark)), run_key(as_of)
    history, pages = _history(spark, data_dir), read_table(spark, data_dir, "tracker_responses")
    earlier = store.read_runs(HISTORY, before=run)
    if earlier is not None:
        history = history.select(*tr.HISTORY_COLUMNS).unionByName(earlier.select(*tr.HISTORY_COLUMNS))
        last_poll = run_time(list(store.runs(HISTORY, before=run))[-1])
        pages = pages.where(F.col("fetched_at") > ts_literal(last_poll))
    cur = cursor_at(history, as_of)
    polled = tr.modified_since(tr.normalize_items(tr.tracker_items(pages)), ts_literal(cur), as_of)
    new = store.write_run(polled, POLL_ROWS, run)
    lines = tr.alert_lines(tr.status_changes(new, tr.latest_status(history)))
    _send(store, tr.alert_message(lines, as_of), as_of)
    _record(store, new, history, cur, as_of)
    return lines.select("line_no", "item_id", "item_name", "topic", "status", "rollout_flag",
                        "item_url", "updated_at", "line")


def tracker_poll_replay(spark: SparkSession, data_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Every alert that the scheduled polls of all landed pages send, in one job.

    What the polls add to the history is kept in the replay's own warehouse folder, and each
    poll with alerts leaves one outbox message there; a second replay changes neither.
    """
    store = store or TableStore(spark, f"{warehouse_root(spark)}/poll_replay")
    history = _history(spark, data_dir)
    newest = from_collected(history.agg(F.max("updated_at")).first()[0])
    new = computed_once(polls.new_rows_of_polls(_normalized(spark, data_dir), newest), "polled-rows")
    extended = computed_once(polls.extended_history(new, history), "extended-history")
    store.write_run(extended.where("poll_at IS NOT NULL"), HISTORY, "all_polls")
    lines = polls.alerts_of_polls(polls.changes_of_polls(new, extended))
    write_outbox(store, to_outbox(tr.poll_messages(lines), kind="status_alert", channel="work_items",
                                  as_of=None, body="message", created_at=F.col("poll_at")))
    return lines.select("poll_at", "line_no", "item_id", "item_name", "topic", "status",
                        "rollout_flag", "item_url", "updated_at", "old_status")


def item_observations(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Item, time, status and ``more`` columns of the history and all landed pages.

    Of rows with one item and time, the one greatest in ``rank`` counts: the one captured
    last, and a landed page before the history.
    """
    columns = ["item_id", "updated_at", "status", "captured_at", *more]
    landed = _normalized(spark, data_dir).select(*columns, F.lit(True).alias("landed"), "response_id", "item_pos")
    known = _history(spark, data_dir).select(*columns, F.lit(False).alias("landed"),
                                             F.lit(None).cast("long").alias("response_id"),
                                             F.lit(None).cast("int").alias("item_pos"))
    rank = F.struct("captured_at", "landed", "response_id", "item_pos")
    return landed.unionByName(known).withColumn("rank", rank)


def work_item_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each item stayed in each status, over the history and all landed pages."""
    return tr.status_periods(item_observations(spark, data_dir))


def stale_work_items(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     days: int = 7) -> DataFrame:
    """Open items whose latest history change is older than ``days`` days."""
    return tr.stale_items(tr.latest_status(_history(spark, data_dir)), as_of, days)


# Reference SQL (DuckDB) ---------------------------------------------------------

POLL_CURSOR_SQL = """
WITH c AS (SELECT coalesce(max(updated_at) - INTERVAL 1 SECOND,
                           TIMESTAMPTZ '2025-02-23 09:04:00+00') AS cursor_at
           FROM work_item_status_history)
SELECT cursor_at,
       strftime(cursor_at, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN microsecond(cursor_at) % 1000000 <> 0
               THEN '.' || lpad(CAST(microsecond(cursor_at) % 1000000 AS VARCHAR), 6, '0')
               ELSE '' END || 'Z' AS cursor_text
FROM c
"""

LATEST_ITEM_STATUS_SQL = """
SELECT item_id, item_name, topic, status, rollout_flag, item_url, updated_at, captured_at FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id
                               ORDER BY updated_at DESC NULLS LAST, captured_at DESC NULLS LAST) rn
  FROM work_item_status_history) WHERE rn = 1
"""

STALE_WORK_ITEMS_SQL = f"""
SELECT item_id, item_name, status, item_url, updated_at,
       CAST(DATE '2025-02-24' - CAST(updated_at AS DATE) AS INTEGER) AS days_since
FROM ({LATEST_ITEM_STATUS_SQL})
WHERE (status IS NULL OR status NOT IN ('Completed', 'Rejected'))
  AND updated_at < TIMESTAMPTZ '2025-02-17 09:04:00+00'
"""

# For rows of normalized tracker items registered as ``tracker_rows``.
WORK_ITEM_STATUS_PERIODS_SQL = """
WITH o AS (
  SELECT item_id, updated_at, status, captured_at, 0 AS landed, NULL AS response_id, NULL AS item_pos
  FROM work_item_status_history
  UNION ALL SELECT item_id, updated_at, status, captured_at, 1, response_id, item_pos FROM tracker_rows),
once AS (SELECT * FROM o QUALIFY row_number() OVER (
  PARTITION BY item_id, updated_at ORDER BY captured_at DESC, landed DESC, response_id DESC, item_pos DESC) = 1),
marked AS (SELECT *, row_number() OVER w AS n, lag(status) OVER w AS before FROM once
           WINDOW w AS (PARTITION BY item_id ORDER BY updated_at)),
starts AS (SELECT * FROM marked WHERE n = 1 OR status IS DISTINCT FROM before)
SELECT item_id, CAST(row_number() OVER w AS INTEGER) AS period_no, status, updated_at AS started_at,
       lead(updated_at) OVER w AS ended_at,
       (epoch_us(lead(updated_at) OVER w) - epoch_us(updated_at)) / 3600000000 AS duration_hours
FROM starts WINDOW w AS (PARTITION BY item_id ORDER BY updated_at)
"""
