"""Hourly source monitoring jobs over ``source_events`` and ``source_dictionary``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import monitoring as mon
from larkspur.plans.defaults import DEFAULT_AS_OF
from larkspur.session import warehouse_root
from larkspur.sinks.outbox import to_outbox, write_outbox
from larkspur.sinks.scratch import computed_once
from larkspur.sinks.tables import TableStore, run_key
from larkspur.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_events")


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_dictionary")


def hourly_source_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success and error metrics, label and rate class per source and UTC hour."""
    return mon.hourly_source_metrics(_events(spark, data_dir), _dictionary(spark, data_dir))


def source_hour_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many source-hours fall in each rate class."""
    return mon.class_counts(mon.add_rates(mon.hourly_metrics(_events(spark, data_dir))))


def source_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable label for every source of the event log."""
    return mon.source_labels(_events(spark, data_dir), _dictionary(spark, data_dir))


def silent_source_hours(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                        end: dt.datetime | None = None) -> DataFrame:
    """Hours without events inside each source's active span."""
    return mon.silent_hours(mon.hours_with_events(_events(spark, data_dir)), start, end)


def previous_hour_metrics(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = DEFAULT_AS_OF,
                          source_id: int | None = 1001) -> DataFrame:
    """Metrics of one source for the last complete hour before ``as_of``."""
    return mon.previous_hour_metrics(_events(spark, data_dir), _dictionary(spark, data_dir),
                                     as_of, source_id)


def metric_alert_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor's chat messages for every alerting or silent source-hour."""
    alerts = mon.monitor_alerts(_events(spark, data_dir), _dictionary(spark, data_dir))
    return alerts.select("source_id", "hour_start", "kind", "message")


def hourly_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metrics with an approximate distinct-event count."""
    return mon.approx_hourly_metrics(_events(spark, data_dir))


def source_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success per source and UTC hour of day over the whole log."""
    return mon.hour_of_day_profile(mon.hourly_metrics(_events(spark, data_dir)))


def revised_hour_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose alert class changed once late and updated events had landed."""
    return mon.revised_hours(_events(spark, data_dir), _dictionary(spark, data_dir))


ALERTS = "monitor_alerts"


def hourly_source_monitor(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime | None = None,
                          store: TableStore | None = None,
                          sources: DataFrame | None = None) -> DataFrame:
    """Alert on critical, low and silent source-hours and record the messages.

    With ``as_of`` only the previous hour is checked (the scheduled run);
    without it every hour of the log is. The alerts are written once to the
    warehouse's alert log, under their run; the
    outbox messages and the returned rows are read from there, so the alerts
    are computed once. Rerunning with the same ``as_of`` records nothing new.

    ``sources`` (a ``source_id`` column) is the list of sources a scheduled run
    checks for silence; by default it is every source of the log.
    """
    events, dictionary = _events(spark, data_dir), _dictionary(spark, data_dir)
    if as_of is None:
        metrics = computed_once(mon.hourly_metrics(events), "hourly-metrics")
        alerts = mon.alerts_of_metrics(metrics, dictionary)
    else:
        alerts = mon.monitor_alerts(events, dictionary, as_of, sources=sources)
    store = store or TableStore(spark, warehouse_root(spark))
    written = store.write_run(alerts, ALERTS, run_key(as_of) if as_of else "all_hours")
    hour_end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    outbox_rows = to_outbox(written.withColumn("subject", F.concat_ws(" ", "kind", "source_name")),
                            kind="metric_alert", channel="monitoring", as_of=as_of,
                            body="message", subject="subject",
                            about=F.concat_ws(" ", "kind", "source_id", "hour_start"),
                            created_at=None if as_of is not None else hour_end)
    write_outbox(store, outbox_rows)
    return written


def source_incidents(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Incidents of the whole log: one message when a source turns bad and one when it has recovered.

    The incidents are stored, and the messages name nothing that a longer log would
    change, so that later runs send only what is new.
    """
    metrics = computed_once(mon.hourly_metrics(_events(spark, data_dir)), "hourly-metrics")
    alerts = mon.alerts_of_metrics(metrics, _dictionary(spark, data_dir))
    store = store or TableStore(spark, warehouse_root(spark))
    found = store.write_run(mon.incidents(alerts, metrics), "source_incidents", "all_hours")
    about = F.concat_ws(" ", "source_id", "started_at")
    opened = found.select("*", F.concat(F.lit("Incident opened: "), "source_name").alias("subject"),
                          F.concat(F.col("source_name"), F.lit(" has had bad hours since "),
                                   F.col("started_at").cast("string"), F.lit(" UTC.")).alias("body"))
    closed = found.where("ended_at IS NOT NULL").select(
        "*", F.concat(F.lit("All clear: "), "source_name").alias("subject"),
        F.concat(F.col("source_name"), F.lit(" has been well again since "),
                 F.col("ended_at").cast("string"), F.lit(" UTC.")).alias("body"))
    write_outbox(store, to_outbox(opened, "incident_opened", "monitoring", None, subject="subject",
                                  created_at=F.col("started_at") + F.expr("INTERVAL 1 HOUR"), about=about)
                 .union(to_outbox(closed, "incident_closed", "monitoring", None, subject="subject",
                                  created_at=F.col("ended_at"), about=about)))
    return found


def volume_drop_alerts(spark: SparkSession, data_dir: str, drop_share: float = 0.5,
                       store: TableStore | None = None) -> DataFrame:
    """Hours in which a source sent far fewer events than usual at that time of day, with a message each."""
    metrics = computed_once(mon.hourly_metrics(_events(spark, data_dir)), "hourly-metrics")
    store = store or TableStore(spark, warehouse_root(spark))
    drops = store.write_run(mon.volume_drops(metrics, _dictionary(spark, data_dir), drop_share),
                            "volume_drops", "all_hours")
    write_outbox(store, to_outbox(drops, "volume_drop", "monitoring", None, body="message", subject="source_name",
                                  created_at=F.col("hour_start") + F.expr("INTERVAL 1 HOUR"),
                                  about=F.concat_ws(" ", "source_id", "hour_start")))
    return drops


# Reference SQL (DuckDB) stating what the jobs above return, over the tables
# registered as views under their own names.

_METRICS_CTE = """
m AS (
  SELECT source_id, date_trunc('hour', created_at) AS hour_start,
         count(DISTINCT event_id) AS cnt_total,
         count(*) FILTER (WHERE status_code = 1) AS cnt_success,
         count(*) FILTER (WHERE status_code = 2) AS cnt_errors
  FROM source_events WHERE created_at IS NOT NULL
  GROUP BY 1, 2),
d AS (
  SELECT TRY_CAST(source_id AS BIGINT) AS dict_id, arg_min(source_name, source_id) AS dict_name
  FROM source_dictionary WHERE regexp_full_match(source_id, '[0-9]+')
  GROUP BY 1)"""

_CLASS_CASE = """CASE WHEN 20000 * m.cnt_success <= m.cnt_total THEN 'critical'
       WHEN 20000 * m.cnt_success < 1999 * m.cnt_total THEN 'alert' ELSE 'quiet' END"""

HOURLY_SOURCE_METRICS_SQL = f"""
WITH {_METRICS_CTE}
SELECT m.source_id,
       coalesce(nullif(d.dict_name, ''), 'source_' || CAST(m.source_id AS VARCHAR)) AS source_name,
       m.hour_start, m.cnt_total, m.cnt_success, m.cnt_errors,
       m.cnt_errors / m.cnt_total AS error_share, m.cnt_success / m.cnt_total AS success_rate,
       {_CLASS_CASE} AS rate_class
FROM m LEFT JOIN d ON d.dict_id = m.source_id
"""

SOURCE_HOUR_CLASS_COUNTS_SQL = f"""
WITH {_METRICS_CTE}
SELECT {_CLASS_CASE} AS rate_class, count(*) AS n_source_hours FROM m GROUP BY 1
"""

SOURCE_LABELS_SQL = f"""
WITH {_METRICS_CTE.split('),', 1)[1]}
SELECT s.source_id,
       coalesce(nullif(d.dict_name, ''), 'source_' || CAST(s.source_id AS VARCHAR)) AS source_name,
       d.dict_id IS NOT NULL AS matched
FROM (SELECT DISTINCT source_id FROM source_events) s LEFT JOIN d ON d.dict_id = s.source_id
"""

SILENT_SOURCE_HOURS_SQL = """
WITH a AS (SELECT DISTINCT source_id, date_trunc('hour', created_at) AS hour_start
           FROM source_events WHERE created_at IS NOT NULL),
s AS (SELECT source_id, min(hour_start) AS f, max(hour_start) AS l FROM a GROUP BY 1),
g AS (SELECT source_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour_start FROM s)
SELECT g.source_id, g.hour_start FROM g ANTI JOIN a USING (source_id, hour_start)
"""

PREVIOUS_HOUR_METRICS_SQL = f"""
WITH {_METRICS_CTE}
SELECT coalesce(nullif(d.dict_name, ''), 'source_' || CAST(m.source_id AS VARCHAR)) AS source_name,
       CAST(m.hour_start AS DATE) AS event_date, CAST(hour(m.hour_start) AS INTEGER) AS event_hour,
       m.cnt_total, m.cnt_success, m.cnt_errors,
       m.cnt_errors / m.cnt_total AS error_share, m.cnt_success / m.cnt_total AS success_rate,
       TIMESTAMPTZ '2025-02-24 08:00:00+00' AS previous_hour_start,
       TIMESTAMPTZ '2025-02-24 09:00:00+00' AS current_hour_start
FROM m LEFT JOIN d ON d.dict_id = m.source_id
WHERE m.source_id = 1001 AND m.hour_start = TIMESTAMPTZ '2025-02-24 08:00:00+00'
"""

METRIC_ALERT_TEXTS_SQL = f"""
WITH {_METRICS_CTE},
a AS (SELECT DISTINCT source_id, hour_start FROM m),
s AS (SELECT source_id, min(hour_start) AS f, max(hour_start) AS l FROM a GROUP BY 1),
g AS (SELECT source_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour_start FROM s),
rows AS (
  SELECT m.source_id, m.hour_start, {_CLASS_CASE} AS kind,
         round_even(m.cnt_success / m.cnt_total, 4) AS rate, m.cnt_success, m.cnt_total FROM m
  UNION ALL
  SELECT g.source_id, g.hour_start, 'silent', NULL, 0, 0 FROM g ANTI JOIN a USING (source_id, hour_start)),
named AS (
  SELECT rows.*, coalesce(nullif(d.dict_name, ''), 'source_' || CAST(rows.source_id AS VARCHAR)) AS n,
         'Date: `' || strftime(hour_start, '%d %B %Y') || '`' || chr(10) || 'Hour: `'
           || strftime(hour_start, '%H:%M') || ' - ' || strftime(hour_start + INTERVAL 1 HOUR, '%H:%M')
           || ' (UTC)`' || chr(10) || chr(10) AS when_lines,
         '- Success rate: **' || printf('%.2f', rate * 100) || '%**' || chr(10)
           || '- Successful events: **' || CAST(cnt_success AS VARCHAR) || '**' || chr(10)
           || '- Total events: **' || CAST(cnt_total AS VARCHAR) || '**' || chr(10) AS figures
  FROM rows LEFT JOIN d ON d.dict_id = rows.source_id WHERE kind <> 'quiet')
SELECT source_id, hour_start, kind,
       CASE kind
         WHEN 'critical' THEN '**Critical metric alert for ' || n || '**' || chr(10) || chr(10) || when_lines || figures
         WHEN 'alert' THEN '**Metric alert for ' || n || '**' || chr(10) || chr(10) || when_lines || figures
         ELSE '**Hourly monitor: source_' || CAST(source_id AS VARCHAR) || '**' || chr(10) || chr(10)
              || when_lines || 'No events were registered during the last hour.'
       END AS message
FROM named
"""

SOURCE_HOUR_HEATMAP_SQL = f"""
WITH {_METRICS_CTE}
SELECT source_id, CAST(hour(hour_start) AS INTEGER) AS hour_of_day, count(*) AS n_hours,
       sum(cnt_total) AS cnt_total, sum(cnt_success) AS cnt_success,
       count(*) FILTER (WHERE {_CLASS_CASE} <> 'quiet') AS n_bad_hours,
       sum(cnt_success) / sum(cnt_total) AS success_rate
FROM m GROUP BY 1, 2
"""

REVISED_HOUR_ALERTS_SQL = f"""
WITH e AS (SELECT *, date_trunc('hour', created_at) AS hour_start,
                  coalesce(updated_at <= date_trunc('hour', created_at) + INTERVAL 64 MINUTE, false) AS seen
           FROM source_events WHERE created_at IS NOT NULL),
h AS (SELECT source_id, hour_start, count(DISTINCT event_id) FILTER (WHERE seen) AS total_then,
             count(*) FILTER (WHERE seen AND status_code = 1) AS success_then,
             count(DISTINCT event_id) AS total_now, count(*) FILTER (WHERE status_code = 1) AS success_now
      FROM e GROUP BY 1, 2),
c AS (SELECT *, CASE WHEN total_then = 0 THEN 'silent' WHEN 20000 * success_then <= total_then THEN 'critical'
                     WHEN 20000 * success_then < 1999 * total_then THEN 'alert' ELSE 'quiet' END AS class_then,
             CASE WHEN 20000 * success_now <= total_now THEN 'critical'
                  WHEN 20000 * success_now < 1999 * total_now THEN 'alert' ELSE 'quiet' END AS class_now FROM h)
SELECT c.* EXCLUDE (source_id), c.source_id, l.source_name
FROM c JOIN ({SOURCE_LABELS_SQL}) l USING (source_id) WHERE class_then <> class_now
"""
