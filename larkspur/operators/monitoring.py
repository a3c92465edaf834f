"""Hourly success-rate monitoring of an event log.

The event log has one row per event version (``event_id, source_id,
status_code, created_at, ...``); status 1 is a success and 2 an error. Hours
are the half-open UTC hours of ``created_at``.

All aggregates are two-level: first per (source, hour, event), then per
(source, hour). Both levels aggregate partially before their shuffle, so a hot
source or hour never lands whole in one task, and the distinct-event count
needs no per-group set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.dates import hour_range, hour_start, readable_date, ts_literal, to_utc
from larkspur.functions.rates import classify_rate, percent_text
from larkspur.functions.text import empty_to_null
from larkspur.operators.joins import broadcast_if_small

SUCCESS = 1
ERROR = 2
# An hour is judged four minutes after its end.
MONITOR_DELAY = dt.timedelta(minutes=64)


def hourly_metrics(events: DataFrame) -> DataFrame:
    """Per source and hour with rows: distinct events, success and error rows.

    ``cnt_total`` counts distinct ``event_id``; ``cnt_success`` and
    ``cnt_errors`` count rows, every version and repeat included, so a rate
    can exceed 1. Rows without ``created_at`` are ignored.
    """
    per_event = (events
                 .where(F.col("created_at").isNotNull())
                 .select("source_id", hour_start(F.col("created_at")).alias("hour_start"),
                         "event_id", "status_code")
                 .groupBy("source_id", "hour_start", "event_id")
                 .agg(F.count(F.when(F.col("status_code") == SUCCESS, 1)).alias("n_success"),
                      F.count(F.when(F.col("status_code") == ERROR, 1)).alias("n_errors")))
    return (per_event.groupBy("source_id", "hour_start")
            .agg(F.count(F.lit(1)).alias("cnt_total"),
                 F.sum("n_success").alias("cnt_success"),
                 F.sum("n_errors").alias("cnt_errors")))


def add_rates(metrics: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Add unrounded ``error_share`` and ``success_rate`` and the ``rate_class``."""
    return metrics.withColumns({
        "error_share": F.try_divide(F.col("cnt_errors").cast("double"), F.col("cnt_total")),
        "success_rate": F.try_divide(F.col("cnt_success").cast("double"), F.col("cnt_total")),
        "rate_class": classify_rate(F.col("cnt_success"), F.col("cnt_total"), threshold),
    })


def dictionary_by_id(dictionary: DataFrame) -> DataFrame:
    """The monitor's text-keyed dictionary, keyed by integer source id.

    Keys that are plain digits (leading zeros allowed) are read as integers;
    other keys match nothing. Should two keys read as the same integer, the
    name of the smaller key text is kept, so every id has one name.
    """
    return (dictionary
            .where(F.col("source_id").rlike("^[0-9]+$"))
            .select(F.col("source_id").try_cast("bigint").alias("dict_id"),
                    F.col("source_id").alias("dict_key"), "source_name")
            .where(F.col("dict_id").isNotNull())
            .groupBy("dict_id")
            .agg(F.min_by("source_name", "dict_key").alias("dict_name")))


def fallback_label(source_id: Column) -> Column:
    return F.concat(F.lit("source_"), source_id.cast("string"))


def label_sources(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``source_name`` (and ``matched``) to rows carrying ``source_id``.

    The name is the dictionary's, unchanged; a missing, NULL or empty name
    gives ``source_<id>``.
    """
    names = broadcast_if_small(dictionary_by_id(dictionary).withColumn("matched", F.lit(True)))
    joined = df.join(names, df["source_id"] == names["dict_id"], "left")
    return (joined
            .withColumn("source_name", F.coalesce(empty_to_null(F.col("dict_name")),
                                                  fallback_label(F.col("source_id"))))
            .withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))
            .drop("dict_id", "dict_name"))


def source_labels(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One label per distinct ``source_id`` of the event log."""
    ids = events.select("source_id").distinct()
    return label_sources(ids, dictionary).select("source_id", "source_name", "matched")


def hourly_source_metrics(events: DataFrame, dictionary: DataFrame,
                          threshold: float = 0.1) -> DataFrame:
    """Labelled metrics and rate class for every source-hour with rows."""
    metrics = add_rates(hourly_metrics(events), threshold)
    return (label_sources(metrics, dictionary)
            .select("source_id", "source_name", "hour_start", "cnt_total", "cnt_success",
                    "cnt_errors", "error_share", "success_rate", "rate_class"))


def class_counts(metrics: DataFrame) -> DataFrame:
    """Number of source-hours in each rate class that occurs."""
    return (metrics.groupBy("rate_class")
            .agg(F.count(F.lit(1)).alias("n_source_hours")))


def previous_hour(events: DataFrame, as_of: dt.datetime,
                  source_id: int | None = None) -> DataFrame:
    """Rows of the last complete UTC hour before ``as_of``, optionally for one
    source. The bounds are literals, so the filter reaches the Parquet scan."""
    current = to_utc(as_of).replace(minute=0, second=0, microsecond=0)
    previous = current - dt.timedelta(hours=1)
    cond = (F.col("created_at") >= ts_literal(previous)) & (F.col("created_at") < ts_literal(current))
    if source_id is not None:
        cond = cond & (F.col("source_id") == F.lit(source_id))
    return events.where(cond)


def previous_hour_metrics(events: DataFrame, dictionary: DataFrame, as_of: dt.datetime,
                          source_id: int | None = 1001) -> DataFrame:
    """The monitor's query: metrics of the previous hour, per source present."""
    current = to_utc(as_of).replace(minute=0, second=0, microsecond=0)
    previous = current - dt.timedelta(hours=1)
    metrics = add_rates(hourly_metrics(previous_hour(events, as_of, source_id)))
    return (label_sources(metrics, dictionary)
            .select("source_name",
                    F.to_date("hour_start").alias("event_date"),
                    F.hour("hour_start").alias("event_hour"),
                    "cnt_total", "cnt_success", "cnt_errors", "error_share", "success_rate",
                    ts_literal(previous).alias("previous_hour_start"),
                    ts_literal(current).alias("current_hour_start")))


def active_hours(metrics: DataFrame) -> DataFrame:
    return metrics.select("source_id", "hour_start")


def hours_with_events(events: DataFrame) -> DataFrame:
    """The same pairs as ``active_hours``, without counting events."""
    return (events.where(F.col("created_at").isNotNull())
            .select("source_id", hour_start(F.col("created_at")).alias("hour_start")).distinct())


def silent_hours(active: DataFrame, start: dt.datetime | None = None,
                 end: dt.datetime | None = None) -> DataFrame:
    """Hours without rows between each source's first and last active hour.

    ``active`` holds the (source_id, hour_start) pairs that have rows. Each
    source's hour grid is generated from its span and anti-joined with the
    active pairs; ``start`` (inclusive) and ``end`` (exclusive) bound the grid.
    """
    spans = active.groupBy("source_id").agg(F.min("hour_start").alias("first_hour"),
                                            F.max("hour_start").alias("last_hour"))
    grid = spans.select("source_id", F.explode(F.sequence("first_hour", "last_hour",
                                                          F.expr("INTERVAL 1 HOUR")))
                        .alias("hour_start"))
    if start is not None:
        grid = grid.where(F.col("hour_start") >= ts_literal(start))
    if end is not None:
        grid = grid.where(F.col("hour_start") < ts_literal(end))
    return grid.join(active, ["source_id", "hour_start"], "left_anti")


ALERT_COLUMNS = ["source_id", "source_name", "hour_start", "kind", "success_rate",
                 "cnt_success", "cnt_total", "message"]


def alert_message(kind: Column, source_id: Column, source_name: Column, start: Column,
                  rate: Column, success: Column, total: Column) -> Column:
    """Chat text of one monitor alert (``critical``, ``alert`` or ``silent``)."""
    when_lines = F.concat(F.lit("Date: `"), readable_date(start), F.lit("`\nHour: `"),
                          hour_range(start), F.lit(" (UTC)`\n\n"))
    figures = F.concat(F.lit("- Success rate: **"), percent_text(rate),
                       F.lit("**\n- Successful events: **"), success.cast("string"),
                       F.lit("**\n- Total events: **"), total.cast("string"), F.lit("**\n"))
    return (F.when(kind == "critical",
                   F.concat(F.lit("**Critical metric alert for "), source_name, F.lit("**\n\n"),
                            when_lines, figures))
            .when(kind == "alert",
                  F.concat(F.lit("**Metric alert for "), source_name, F.lit("**\n\n"),
                           when_lines, figures))
            .otherwise(F.concat(F.lit("**Hourly monitor: "), fallback_label(source_id),
                                F.lit("**\n\n"), when_lines,
                                F.lit("No events were registered during the last hour."))))


def monitor_alerts(events: DataFrame, dictionary: DataFrame, as_of: dt.datetime | None = None,
                   threshold: float = 0.1, sources: DataFrame | None = None) -> DataFrame:
    """Critical, alerting and silent source-hours with their chat messages.

    With ``as_of``: the hour before the one holding ``as_of``, for every source
    of the log. Without: every hour between each source's first and last
    active hour. Quiet hours give no row; silent hours have zero counts and no
    rate. ``success_rate`` is rounded half-even to four places.

    ``sources`` (one ``source_id`` column) lists the sources to check in a
    scheduled run; by default every source of the log, which reads the whole
    ``source_id`` column. On a large log pass a maintained source table.
    """
    if as_of is not None:
        current = to_utc(as_of).replace(minute=0, second=0, microsecond=0)
        previous = current - dt.timedelta(hours=1)
        metrics = hourly_metrics(previous_hour(events, as_of))
        if sources is None:
            sources = events.select("source_id").distinct()
        silent = (sources.join(metrics.select("source_id"), "source_id", "left_anti")
                  .withColumn("hour_start", ts_literal(previous)))
        return _alerts(metrics, silent, dictionary, threshold)
    return alerts_of_metrics(hourly_metrics(events), dictionary, threshold)


def alerts_of_metrics(metrics: DataFrame, dictionary: DataFrame, threshold: float = 0.1) -> DataFrame:
    """The alerts of all hours, from the rows of ``hourly_metrics``, which are read three times."""
    return _alerts(metrics, silent_hours(active_hours(metrics)), dictionary, threshold)


def _alerts(metrics: DataFrame, silent: DataFrame, dictionary: DataFrame, threshold: float) -> DataFrame:
    classified = (metrics
                  .withColumn("kind", classify_rate(F.col("cnt_success"), F.col("cnt_total"),
                                                    threshold))
                  .where(F.col("kind") != "quiet")
                  .select("source_id", "hour_start", "kind",
                          F.bround(F.col("cnt_success") / F.col("cnt_total"), 4)
                          .alias("success_rate"),
                          "cnt_success", "cnt_total"))
    silent_rows = silent.select("source_id", "hour_start", F.lit("silent").alias("kind"),
                                F.lit(None).cast("double").alias("success_rate"),
                                F.lit(0).cast("long").alias("cnt_success"),
                                F.lit(0).cast("long").alias("cnt_total"))
    alerts = label_sources(classified.unionByName(silent_rows), dictionary)
    return alerts.withColumn(
        "message",
        alert_message(F.col("kind"), F.col("source_id"), F.col("source_name"),
                      F.col("hour_start"), F.col("success_rate"), F.col("cnt_success"),
                      F.col("cnt_total"))).select(*ALERT_COLUMNS)


def approx_hourly_metrics(events: DataFrame, relative_sd: float = 0.02,
                          exact_up_to: int = 100) -> DataFrame:
    """Hourly metrics with the distinct-event count estimated by HyperLogLog++.

    One shuffle on (source, hour) carrying fixed-size sketches (4096
    registers, about 3 KB, at the default 2% relative standard deviation:
    99% of estimates fall within 5%) instead of a shuffle on every event id.
    Hours whose estimate is small are counted exactly in a second, filtered
    pass, so hours with at most ``exact_up_to`` events carry no error.
    """
    cap = exact_up_to + 1
    agg = (events
           .where(F.col("created_at").isNotNull())
           .select("source_id", hour_start(F.col("created_at")).alias("hour_start"),
                   "event_id", "status_code")
           .groupBy("source_id", "hour_start")
           .agg(F.approx_count_distinct("event_id", relative_sd).alias("estimate"),
                F.count(F.when(F.col("status_code") == SUCCESS, 1)).alias("cnt_success")))
    small = (agg.where(F.col("estimate") <= 2 * cap).select("source_id", "hour_start"))
    exact_small = (events
                   .where(F.col("created_at").isNotNull())
                   .select("source_id", hour_start(F.col("created_at")).alias("hour_start"),
                           "event_id")
                   .join(small, ["source_id", "hour_start"], "left_semi")
                   .groupBy("source_id", "hour_start")
                   .agg(F.count_distinct("event_id").alias("exact")))
    out = agg.join(exact_small, ["source_id", "hour_start"], "left")
    total = F.when(F.col("exact").isNotNull() & (F.col("exact") <= exact_up_to), F.col("exact")) \
        .otherwise(F.col("estimate"))
    return (out.withColumn("approx_total", total.cast("long"))
            .select("source_id", "hour_start", "approx_total", "cnt_success",
                    F.try_divide(F.col("cnt_success").cast("double"), F.col("approx_total"))
                    .alias("approx_success_rate")))


def hour_of_day_profile(metrics: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Per source and UTC hour of day: active hours, events, success rows,
    the pooled success rate and how many of those hours were critical or
    alerting, to tell a chronic bad hour from a one-off."""
    classified = metrics.withColumn("rate_class", classify_rate(F.col("cnt_success"),
                                                                F.col("cnt_total"), threshold))
    return (classified.groupBy("source_id", F.hour("hour_start").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("n_hours"),
                 F.sum("cnt_total").alias("cnt_total"),
                 F.sum("cnt_success").alias("cnt_success"),
                 F.count_if(F.col("rate_class") != "quiet").alias("n_bad_hours"))
            .withColumn("success_rate", F.col("cnt_success") / F.col("cnt_total")))


def revised_hours(events: DataFrame, dictionary: DataFrame, delay: dt.timedelta = MONITOR_DELAY,
                  threshold: float = 0.1) -> DataFrame:
    """Source-hours that the monitor would class differently today than it did then.

    The monitor judged an hour ``delay`` after its start, from the rows changed by then; the hour
    had no rows for it if all came later. Both views are counted in the same aggregation.
    """
    hour = hour_start(F.col("created_at"))
    seen = F.coalesce(F.col("updated_at") <= hour + F.lit(delay), F.lit(False))
    success = F.col("status_code") == SUCCESS
    per_event = (events.where(F.col("created_at").isNotNull())
                 .groupBy("source_id", hour.alias("hour_start"), "event_id")
                 .agg(F.max(seen).alias("seen"), F.count_if(success & seen).alias("success_then"),
                      F.count_if(success).alias("success_now")))
    hours = (per_event.groupBy("source_id", "hour_start")
             .agg(F.count_if("seen").alias("total_then"), F.sum("success_then").alias("success_then"),
                  F.count(F.lit(1)).alias("total_now"), F.sum("success_now").alias("success_now")))
    then = F.when(F.col("total_then") == 0, F.lit("silent")).otherwise(
        classify_rate(F.col("success_then"), F.col("total_then"), threshold))
    now = classify_rate(F.col("success_now"), F.col("total_now"), threshold)
    revised = hours.withColumns({"class_then": then, "class_now": now}).where("class_then <> class_now")
    return label_sources(revised, dictionary).select(
        "source_id", "source_name", "hour_start", "class_then", "class_now", "total_then",
        "success_then", "total_now", "success_now")


def incidents(alerts: DataFrame, active: DataFrame) -> DataFrame:
    """Unbroken runs of bad hours per source, whatever their kinds.

    ``alerts`` holds one row per bad hour and ``active`` the hours with events. A run that
    reaches its source's last active hour has no ``ended_at``: no good hour has followed yet.
    """
    number = F.row_number().over(Window.partitionBy("source_id").orderBy("hour_start"))
    last = active.groupBy("source_id").agg(F.max("hour_start").alias("last_hour"))
    # Consecutive hours rise as fast as their numbers do.
    runs = (alerts.withColumn("run", F.unix_timestamp("hour_start") - 3600 * number)
            .groupBy("source_id", "source_name", "run")
            .agg(F.min("hour_start").alias("started_at"), F.max("hour_start").alias("last_bad_hour"),
                 *[F.count_if(F.col("kind") == kind).alias(f"{kind}_hours")
                   for kind in ("critical", "alert", "silent")],
                 F.sum("cnt_success").alias("cnt_success"), F.sum("cnt_total").alias("cnt_total")))
    ended = F.when(F.col("last_bad_hour") < F.col("last_hour"),
                   F.col("last_bad_hour") + F.expr("INTERVAL 1 HOUR"))
    return runs.join(last, "source_id").select(
        "source_id", "source_name", "started_at", ended.alias("ended_at"), "critical_hours",
        "alert_hours", "silent_hours", "cnt_success", "cnt_total")


def volume_drops(metrics: DataFrame, dictionary: DataFrame, drop_share: float = 0.5) -> DataFrame:
    """Source-hours with less than ``drop_share`` of the usual number of events.

    Usual is the median of the same hour on the seven days before, zeros included. Each hour
    is handed on to the seven days that look back at it, so that one grouping brings
    together what an hour is compared with. Of seven numbers the median is the fourth
    largest; hours without events are zeros, so with fewer than four others it is zero.
    A source is judged from a week after its first hour up to its last.
    """
    spans = metrics.groupBy("source_id").agg(F.min("hour_start").alias("first_hour"),
                                             F.max("hour_start").alias("last_hour"))
    after = F.col("hour_start") + F.make_dt_interval(hours=24 * F.col("days"))
    fourth = F.try_element_at(F.sort_array(F.collect_list(F.when(F.col("days") > 0, F.col("cnt_total"))), False),
                              F.lit(4))
    compared = (metrics.select("source_id", "hour_start", "cnt_total",
                               F.explode(F.sequence(F.lit(0), F.lit(7))).alias("days"))
                .groupBy("source_id", after.alias("hour_start"))
                .agg(F.coalesce(F.max(F.when(F.col("days") == 0, F.col("cnt_total"))), F.lit(0)).alias("volume"),
                     fourth.alias("usual_volume")))
    drops = (compared.where(F.col("volume") < drop_share * F.col("usual_volume")).join(spans, "source_id")
             .where((F.col("hour_start") >= F.col("first_hour") + F.expr("INTERVAL 168 HOURS"))
                    & (F.col("hour_start") <= F.col("last_hour"))))
    message = F.concat(F.lit("**Fewer events than usual from "), F.col("source_name"), F.lit("**\n\nDate: `"),
                       readable_date(F.col("hour_start")), F.lit("`\nHour: `"), hour_range(F.col("hour_start")),
                       F.lit(" (UTC)`\n\n- Events: **"), F.col("volume").cast("string"),
                       F.lit("**\n- Usual at this hour: **"), F.col("usual_volume").cast("string"), F.lit("**\n"))
    return label_sources(drops, dictionary).select("source_id", "source_name", "hour_start", "volume",
                                                   "usual_volume", message.alias("message"))
