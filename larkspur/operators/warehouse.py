"""Staged warehouse load of an append-only event log.

Stage 1 holds the rows changed in a lookback window, stage 2 adds dimension
names, stage 3 accumulates load-stamped stage-2 rows. A load runs only when
the source has advanced past the watermark saved by the previous load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.dates import to_utc, ts_literal
from larkspur.functions.text import empty_to_null, strip_ws
from larkspur.operators.joins import broadcast_if_small

EVENT_COLUMNS = ["event_id", "source_id", "category_id", "actor_id", "metric_value",
                 "metric_unit", "status_code", "created_at", "updated_at"]
STAGE2_COLUMNS = ["event_id", "source_id", "source_name", "category_id", "category_name",
                  "actor_id", "metric_value", "metric_unit", "status_code", "created_at",
                  "updated_at"]
STAGE3_COLUMNS = STAGE2_COLUMNS + ["snapshot_loaded_at"]
WATERMARK_COLUMNS = ["table_name", "row_count", "max_created_at", "max_updated_at", "loaded_at"]
LOOKBACK = dt.timedelta(hours=2)
# Schedules longer than this (about eleven years of hourly runs) are joined
# without broadcasting the run table.
MAX_BROADCAST_RUNS = 100_000


def seen_at(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows visible at ``as_of``: changed at or before it. Replays of a past
    run therefore never see later rows."""
    return events.where(F.col("updated_at") <= ts_literal(as_of))


def recent_changes(events: DataFrame, as_of: dt.datetime,
                   lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Stage 1: rows with ``as_of - lookback <= updated_at <= as_of``, all
    columns, nothing deduplicated. The literal bounds reach the Parquet scan."""
    as_of = to_utc(as_of)
    return (events.where((F.col("updated_at") >= ts_literal(as_of - lookback))
                         & (F.col("updated_at") <= ts_literal(as_of)))
            .select(*EVENT_COLUMNS))


def enrich_dimensions(facts: DataFrame, sources: DataFrame, categories: DataFrame) -> DataFrame:
    """Stage 2: left joins adding ``source_name`` and ``category_name``.

    Dimensions are broadcast after a size check. An id listed twice in a
    dimension yields one row per name; no match or a NULL id gives NULL.
    """
    src = broadcast_if_small(sources.select(F.col("source_id").alias("dim_source_id"),
                                            "source_name"))
    cat = broadcast_if_small(categories.select(F.col("category_id").alias("dim_category_id"),
                                               "category_name"))
    joined = (facts.join(src, facts["source_id"] == src["dim_source_id"], "left")
              .join(cat, facts["category_id"] == cat["dim_category_id"], "left"))
    extra = [c for c in facts.columns if c not in STAGE2_COLUMNS]
    return joined.select(*STAGE2_COLUMNS, *extra)


def stamp_load(df: DataFrame, as_of: dt.datetime, column: str = "snapshot_loaded_at") -> DataFrame:
    """Add the load time as a literal column."""
    return df.withColumn(column, ts_literal(as_of))


def watermark_stats(events: DataFrame, as_of: dt.datetime,
                    table_name: str = "source_events") -> DataFrame:
    """One row: table name, rows seen at ``as_of``, their latest created and
    updated times, and the load time."""
    return (seen_at(events, as_of)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.max("created_at").alias("max_created_at"),
                 F.max("updated_at").alias("max_updated_at"))
            .select(F.lit(table_name).alias("table_name"), "row_count", "max_created_at",
                    "max_updated_at", ts_literal(as_of).alias("loaded_at")))


def gate_ready(source_max: Column, last_watermark: Column) -> Column:
    """Ready when the source has data and either nothing was loaded yet or
    its latest change is strictly later than the watermark."""
    return source_max.isNotNull() & (last_watermark.isNull() | (source_max > last_watermark))


def freshness_gate(events: DataFrame, as_of: dt.datetime,
                   last_watermark: dt.datetime | None) -> DataFrame:
    """One row: the source's latest change seen at ``as_of``, the watermark
    and whether a load should run."""
    wm = ts_literal(last_watermark)
    return (seen_at(events, as_of)
            .agg(F.max("updated_at").alias("source_max_updated_at"))
            .select("source_max_updated_at", wm.alias("last_watermark"),
                    gate_ready(F.col("source_max_updated_at"), wm).alias("ready")))


def latest_per_key(log: DataFrame, key: list[str], order_by: list[str]) -> DataFrame:
    """Current row per key of an append-only log: the one greatest in
    ``order_by`` (NULL ranks lowest).

    A grouped ``max_by`` over a struct of the row, not a window: it aggregates
    partially before the shuffle, so a key with very many rows does not end up
    whole in one task.
    """
    cols = log.columns
    return (log.groupBy(*key)
            .agg(F.max_by(F.struct(*cols), F.struct(*order_by)).alias("latest"))
            .select("latest.*")
            .select(*cols))


def latest_event_versions(events: DataFrame) -> DataFrame:
    return latest_per_key(events, ["event_id"], ["updated_at"])


def daily_totals(latest: DataFrame) -> DataFrame:
    """Events and metric totals per UTC day of creation, source, category and unit.

    ``latest`` has one row per event. Units are compared without outer white space and in
    lower case; values that are missing or NaN don't count.
    """
    value = F.when(~F.isnan("metric_value"), F.col("metric_value"))
    return (latest.where(F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("event_day"), "source_id", "category_id",
                     empty_to_null(F.lower(strip_ws(F.col("metric_unit")))).alias("unit"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("status_code") == 1).alias("successes"),
                 F.count_if(F.col("status_code") == 2).alias("errors"), F.count(value).alias("metric_count"),
                 F.sum(value).alias("metric_sum")))


def days_of_events(events: DataFrame, chosen: DataFrame) -> DataFrame:
    """Days on which any version of the ``chosen`` events was created."""
    return (events.join(chosen.select("event_id").distinct(), "event_id", "left_semi")
            .where(F.col("created_at").isNotNull()).select(F.to_date("created_at").alias("event_day")).distinct())


def union_segments(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Union frames by column position into ``columns``, keeping repeats."""
    out = None
    for f in frames:
        f = f.select(*f.columns[:len(columns)]).toDF(*columns)
        out = f if out is None else out.union(f)
    return out


def replay_runs(spark, first_run: dt.datetime, last_run: dt.datetime,
                every: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """The schedule of runs, one row per run: ``run_no`` and ``run_at``."""
    first_run, last_run = to_utc(first_run), to_utc(last_run)
    n = int((last_run - first_run) / every) + 1
    step = int(every.total_seconds() * 1_000_000)
    return spark.range(n).select(F.col("id").alias("run_no"),
                                 F.timestamp_micros(F.lit(int(first_run.timestamp() * 1_000_000))
                                                    + F.col("id") * step).alias("run_at"))


def replay_staged_refresh(events: DataFrame, sources: DataFrame, categories: DataFrame,
                          first_run: dt.datetime, last_run: dt.datetime,
                          every: dt.timedelta = dt.timedelta(hours=1),
                          lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Everything a series of gated staged loads appends to stage 3, in one job.

    Runs happen every ``every`` from ``first_run`` to ``last_run``. A run
    passes its gate when the source's latest ``updated_at`` seen at the run is
    later than at the previous run: the saved watermark is always the value
    of the last passing run, and the source maximum never decreases, so
    comparing with the previous run is the same test. A passing run at ``t``
    appends the rows with ``t - lookback <= updated_at <= t``, stamped ``t``.

    Instead of one job per run, each row is sent to the runs whose window
    holds it (at most ``lookback / every + 1`` of them), and joined with the
    small table of passing runs.
    """
    spark = events.sparkSession
    first_run, last_run = to_utc(first_run), to_utc(last_run)
    step = int(every.total_seconds() * 1_000_000)
    n_runs = int((last_run - first_run) / every) + 1
    origin = int(first_run.timestamp() * 1_000_000)
    lb = int(lookback.total_seconds() * 1_000_000)
    runs = replay_runs(spark, first_run, last_run, every)

    u = F.unix_micros(F.col("updated_at")) - F.lit(origin)
    first_k = F.greatest(F.ceil(u / F.lit(step)).cast("long"), F.lit(0).cast("long"))
    last_k = F.least(F.floor((u + F.lit(lb)) / F.lit(step)).cast("long"),
                     F.lit(n_runs - 1).cast("long"))
    dated = events.where(F.col("updated_at").isNotNull()
                         & (F.col("updated_at") <= ts_literal(last_run)))

    # Latest change per run bucket, then a running maximum over the runs.
    per_bucket = (dated.select(first_k.alias("run_no"), "updated_at")
                  .groupBy("run_no").agg(F.max("updated_at").alias("bucket_max")))
    order = Window.orderBy("run_no")
    gated = (runs.join(per_bucket, "run_no", "left")
             .withColumn("source_max", F.max("bucket_max").over(
                 order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("previous_max", F.lag("source_max").over(order))
             .where(gate_ready(F.col("source_max"), F.col("previous_max")))
             .select("run_no", F.col("run_at").alias("snapshot_loaded_at")))

    windows = F.when(first_k <= last_k, F.sequence(first_k, last_k))
    candidates = dated.withColumn("run_no", F.explode(windows))
    # One row per scheduled run: the bound is known here, so no size check
    # (which would scan the log once more) is needed before broadcasting.
    runs_side = F.broadcast(gated) if n_runs <= MAX_BROADCAST_RUNS else gated
    appended = candidates.join(runs_side, "run_no")
    return enrich_dimensions(appended, sources, categories).select(*STAGE3_COLUMNS)


def covered_hours(runs: DataFrame, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """``hour_start, covered_from, covered_to``: the times that loads at ``run_at`` brought in,
    both ends included, without overlaps and cut at full hours.

    There is a row for each load, which a single window can order.
    """
    in_time = Window.orderBy("run_at")
    span = runs.select("run_at", (F.col("run_at") - F.lit(lookback)).alias("since")).distinct()
    gap = F.col("since") > F.lag("run_at").over(in_time)
    merged = (span.withColumn("gap", F.coalesce(gap, F.lit(True)).cast("int"))
              .withColumn("stretch", F.sum("gap").over(in_time))
              .groupBy("stretch").agg(F.min("since").alias("since"), F.max("run_at").alias("until")))
    hour = F.expr("INTERVAL 1 HOUR")
    return merged.select("since", "until", F.explode(F.sequence(
        F.date_trunc("hour", "since"), F.date_trunc("hour", "until"), hour)).alias("hour_start")).select(
        "hour_start", F.greatest("since", "hour_start").alias("covered_from"),
        F.least("until", F.col("hour_start") + hour).alias("covered_to"))


def missed_by_loads(events: DataFrame, runs: DataFrame, as_of: dt.datetime,
                    lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Rows seen at ``as_of`` that no load at ``run_at`` brought in, however old they are.

    Loads are known by the stretches of time they cover. A row meets only those of its own hour, so the
    number of loads doesn't matter. Rows without ``updated_at`` are never loaded.
    """
    covered = covered_hours(runs, lookback)
    inside = ((F.date_trunc("hour", events["updated_at"]) == covered["hour_start"])
              & events["updated_at"].between(covered["covered_from"], covered["covered_to"]))
    return seen_at(events, as_of).join(broadcast_if_small(covered), inside, "left_anti")


def replay_repeat_counts(stage3: DataFrame) -> DataFrame:
    """Event versions appended by two or more runs."""
    return (stage3.groupBy("event_id", "updated_at")
            .agg(F.count_distinct("snapshot_loaded_at").alias("n_runs"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min("snapshot_loaded_at").alias("first_loaded_at"),
                 F.max("snapshot_loaded_at").alias("last_loaded_at"))
            .where(F.col("n_runs") >= 2))
