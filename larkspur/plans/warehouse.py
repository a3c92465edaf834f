"""Staged warehouse load and entity snapshot refresh jobs.

The staged load reads ``source_events``, ``dim_source`` and ``dim_category``
and writes ``stage_1`` and ``stage_2`` (replaced on every load), ``stage_3``,
``load_report`` and ``watermark`` (kept for each run), in that order: the watermark
is saved only after the stage writes succeeded. A load continues from the watermark of
the load before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.dates import from_collected, to_utc, ts_literal
from larkspur.operators import warehouse as wh
from larkspur.plans.defaults import DEFAULT_AS_OF
from larkspur.session import new_run_folder, warehouse_root
from larkspur.sinks.scratch import computed_once
from larkspur.sinks.tables import RUN_COLUMN, TableStore, run_key, run_time
from larkspur.sources.tables import read_table

STAGE_1, STAGE_2, STAGE_3, WATERMARK = "stage_1", "stage_2", "stage_3", "watermark"
LOAD_REPORT = "load_report"
SNAPSHOT = "entity_snapshot"
SNAPSHOT_REPORT = "entity_snapshot_report"
SEGMENT_VIEWS = ("a", "b", "c")
SNAPSHOT_COLUMNS = ["group_id", "entity_id", "entity_uuid", "created_at", "updated_at",
                    "tenant_id", "lookup_type", "lookup_key"]
REPLAY_FIRST_RUN = dt.datetime(2025, 2, 3, 0, 25, tzinfo=dt.timezone.utc)
REPLAY_LAST_RUN = dt.datetime(2025, 3, 3, 0, 25, tzinfo=dt.timezone.utc)
# Hourly loads that failed, and when they are made up for.
FIRST_FAILED_RUN = dt.datetime(2025, 2, 20, 3, 25, tzinfo=dt.timezone.utc)
LAST_FAILED_RUN = dt.datetime(2025, 2, 20, 14, 25, tzinfo=dt.timezone.utc)
BACKFILL_AS_OF = dt.datetime(2025, 3, 3, 1, 0, tzinfo=dt.timezone.utc)
BACKFILL_REPORT = "backfill_report"

_SAVED = object()


TOTALS, TOTAL_DAYS = "daily_metric_totals", "daily_metric_days"
TOTALS_AS_OF = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "source_events"),
            read_table(spark, data_dir, "dim_source"),
            read_table(spark, data_dir, "dim_category"))


def saved_watermark(store: TableStore, as_of: dt.datetime) -> dt.datetime | None:
    """``max_updated_at`` of the latest load before ``as_of``; a retried load does not
    see its own."""
    saved = store.read_runs(WATERMARK, before=run_key(as_of))
    if saved is None:
        return None
    return from_collected(saved.agg(F.max_by("max_updated_at", "loaded_at")).first()[0])


def run_staged_refresh(events: DataFrame, sources: DataFrame, categories: DataFrame,
                       store: TableStore, as_of: dt.datetime,
                       last_watermark=_SAVED) -> DataFrame | None:
    """One gated load. Returns this run's stage-3 rows, or None when the gate
    is closed (nothing is written then).

    ``last_watermark`` defaults to the watermark saved in ``store``; pass a
    value (or None) to override it.
    """
    spark = events.sparkSession
    as_of = to_utc(as_of)
    if last_watermark is _SAVED:
        last_watermark = saved_watermark(store, as_of)
    # The watermark row is computed before loading and saved after it.
    stats = wh.watermark_stats(events, as_of)
    mark = stats.withColumn("ready", wh.gate_ready(F.col("max_updated_at"),
                                                   ts_literal(last_watermark))).first()
    if not mark["ready"]:
        return None
    store.publish(wh.recent_changes(events, as_of), STAGE_1)
    store.publish(wh.enrich_dimensions(store.read_current(STAGE_1), sources, categories), STAGE_2)
    run = run_key(as_of)
    rows = store.write_run(wh.stamp_load(store.read_current(STAGE_2), as_of), STAGE_3, run)
    store.write_run(stage_counts(store, rows), LOAD_REPORT, run)
    watermark = spark.createDataFrame([tuple(mark)[:len(wh.WATERMARK_COLUMNS)]], stats.schema)
    store.write_run(watermark, WATERMARK, run)
    return rows


def stage_counts(store: TableStore, stage_3: DataFrame) -> DataFrame:
    """Rows in stage 1, stage 2 and one run's part of stage 3."""
    stages = [(STAGE_1, store.read_current(STAGE_1)), (STAGE_2, store.read_current(STAGE_2)),
              (STAGE_3, stage_3)]
    return store.spark.createDataFrame([(name, rows.count()) for name, rows in stages],
                                       "table_name string, row_count bigint")


def _empty_stage3(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], (
        "event_id bigint, source_id bigint, source_name string, category_id bigint, "
        "category_name string, actor_id bigint, metric_value double, metric_unit string, "
        "status_code int, created_at timestamp, updated_at timestamp, "
        "snapshot_loaded_at timestamp"))


# Jobs -------------------------------------------------------------------------

def recent_changes(spark: SparkSession, data_dir: str,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stage 1: event rows changed in the two hours up to ``as_of``."""
    return wh.recent_changes(read_table(spark, data_dir, "source_events"), as_of)


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2 over the whole event log."""
    return wh.enrich_dimensions(*_inputs(spark, data_dir))


def watermark_stats(spark: SparkSession, data_dir: str,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return wh.watermark_stats(read_table(spark, data_dir, "source_events"), as_of)


def freshness_gate(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   last_watermark: dt.datetime | None =
                   dt.datetime(2025, 2, 24, 8, 0, tzinfo=dt.timezone.utc)) -> DataFrame:
    return wh.freshness_gate(read_table(spark, data_dir, "source_events"), as_of, last_watermark)


def latest_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.latest_event_versions(read_table(spark, data_dir, "source_events"))


def staged_refresh(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   last_watermark=_SAVED, store: TableStore | None = None) -> DataFrame:
    """Gated load into the warehouse's stage tables; returns the stage-3 rows
    appended by this run (none when the gate is closed). The rows in each stage are
    kept in ``load_report``."""
    store = store or TableStore(spark, f"{warehouse_root(spark)}/staged_load")
    rows = run_staged_refresh(*_inputs(spark, data_dir), store, as_of, last_watermark)
    return rows if rows is not None else _empty_stage3(spark)


def stage_row_counts(spark: SparkSession, data_dir: str,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Row counts of the three stage tables after one load into an empty stage 3."""
    store = TableStore(spark, new_run_folder(warehouse_root(spark), "stage_row_counts"))
    if run_staged_refresh(*_inputs(spark, data_dir), store, as_of, None) is None:
        return spark.createDataFrame([(name, 0) for name in (STAGE_1, STAGE_2, STAGE_3)],
                                     "table_name string, row_count bigint")
    return store.read_runs(LOAD_REPORT).select("table_name", "row_count")


def hourly_refresh_replay(spark: SparkSession, data_dir: str,
                          first_run: dt.datetime = REPLAY_FIRST_RUN,
                          last_run: dt.datetime = REPLAY_LAST_RUN) -> DataFrame:
    """Everything the hourly gated load appends to stage 3 over the span."""
    return wh.replay_staged_refresh(*_inputs(spark, data_dir), first_run, last_run)


def replay_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event versions that overlapping load windows appended more than once."""
    return wh.replay_repeat_counts(hourly_refresh_replay(spark, data_dir))


def staged_load_backfill(spark: SparkSession, data_dir: str, as_of: dt.datetime = BACKFILL_AS_OF,
                         runs: DataFrame | None = None, store: TableStore | None = None) -> DataFrame:
    """Append to stage 3 every event version that no hourly load brought there.

    ``runs`` lists the loads that succeeded (``run_at``); by default the hourly schedule without the
    failed ones of 20 February. A backfill covers all changes up to its ``as_of``, so a later
    one starts there. The number of appended rows is kept in ``backfill_report``.
    """
    store = store or TableStore(spark, f"{warehouse_root(spark)}/staged_load")
    if runs is None:
        runs = wh.replay_runs(spark, REPLAY_FIRST_RUN, REPLAY_LAST_RUN).where(
            ~F.col("run_at").between(ts_literal(FIRST_FAILED_RUN), ts_literal(LAST_FAILED_RUN)))
    events, sources, categories = _inputs(spark, data_dir)
    run = run_key(as_of)
    earlier = list(store.runs(BACKFILL_REPORT, before=run))
    if earlier:
        events = events.where(F.col("updated_at") > ts_literal(run_time(earlier[-1])))
    missed = wh.enrich_dimensions(wh.missed_by_loads(events, runs, as_of), sources, categories)
    rows = store.write_run(wh.stamp_load(missed, as_of), STAGE_3, f"{run}-backfill")
    store.write_run(spark.createDataFrame([(rows.count(),)], "row_count bigint"), BACKFILL_REPORT, run)
    return rows


def refresh_daily_totals(events: DataFrame, store: TableStore, as_of: dt.datetime) -> None:
    """Bring the stored daily totals to ``as_of``, writing only days whose events changed.

    A run stores the totals of its days, then records these days. A day's totals are
    those of the last run that recorded it, so a run that fails halfway changes nothing.
    """
    run, seen = run_key(as_of), wh.seen_at(events, as_of)
    earlier = list(store.runs(TOTAL_DAYS, before=run))
    changed = seen.where(F.col("updated_at") > ts_literal(run_time(earlier[-1]))) if earlier else seen
    days = computed_once(wh.days_of_events(seen, changed), "changed-days")
    # An event may have versions on several days; all are needed to find the one that counts.
    touched = seen.withColumn("event_day", F.to_date("created_at")).join(days, "event_day", "left_semi")
    versions = seen.join(touched.select("event_id").distinct(), "event_id", "left_semi")
    totals = wh.daily_totals(wh.latest_event_versions(versions)).join(days, "event_day", "left_semi")
    store.write_run(totals, TOTALS, run)
    store.write_run(days, TOTAL_DAYS, run)


def current_daily_totals(store: TableStore) -> DataFrame:
    """The stored daily totals, each day as last refreshed."""
    newest = store.read_runs(TOTAL_DAYS).groupBy("event_day").agg(F.max(RUN_COLUMN).alias(RUN_COLUMN))
    return store.read_runs(TOTALS).join(newest, ["event_day", RUN_COLUMN], "left_semi").drop(RUN_COLUMN)


def daily_metric_totals(spark: SparkSession, data_dir: str, built_at: dt.datetime = DEFAULT_AS_OF,
                        as_of: dt.datetime = TOTALS_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Daily event and metric totals, built at ``built_at`` and refreshed with what landed until ``as_of``."""
    store = store or TableStore(spark, new_run_folder(warehouse_root(spark), "daily_totals"))
    events = read_table(spark, data_dir, "source_events")
    refresh_daily_totals(events, store, built_at)
    refresh_daily_totals(events, store, as_of)
    return current_daily_totals(store)


def entity_snapshot_refresh(spark: SparkSession, data_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Rebuild the entity snapshot from its segment views in one replace.

    The three views are read in one scan (``segment IN (...)``); the snapshot
    is published as a new version, so readers see the old or the new one,
    never an empty or partial table. How many rows each view gave is counted during
    that write and published beside it. Returns the published snapshot.
    """
    store = store or TableStore(spark, warehouse_root(spark))
    segments = read_table(spark, data_dir, "entity_segments")
    views = segments.where(F.col("segment").isin(*SEGMENT_VIEWS))
    loaded = Observation("loaded rows")
    counted = views.observe(loaded, *[F.count_if(F.col("segment") == s).alias(s) for s in SEGMENT_VIEWS])
    store.publish(counted.select(*SNAPSHOT_COLUMNS), SNAPSHOT)
    store.publish(spark.createDataFrame(list(loaded.get.items()), "segment string, row_count bigint"),
                  SNAPSHOT_REPORT)
    return store.read_current(SNAPSHOT)


def segment_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded into the snapshot from each segment view."""
    segments = read_table(spark, data_dir, "entity_segments")
    return (segments.where(F.col("segment").isin(*SEGMENT_VIEWS))
            .groupBy("segment").agg(F.count(F.lit(1)).alias("row_count")))


# Reference SQL (DuckDB) ---------------------------------------------------------

RECENT_CHANGES_SQL = """
SELECT * FROM source_events
WHERE updated_at BETWEEN TIMESTAMPTZ '2025-02-24 07:04:00+00' AND TIMESTAMPTZ '2025-02-24 09:04:00+00'
"""

_ENRICH = """
SELECT e.event_id, e.source_id, s.source_name, e.category_id, c.category_name, e.actor_id,
       e.metric_value, e.metric_unit, e.status_code, e.created_at, e.updated_at{extra}
FROM {src} e LEFT JOIN dim_source s ON s.source_id = e.source_id
LEFT JOIN dim_category c ON c.category_id = e.category_id
"""

ENRICHED_EVENTS_SQL = _ENRICH.format(extra="", src="source_events")

WATERMARK_STATS_SQL = """
SELECT 'source_events' AS table_name, count(*) AS row_count, max(created_at) AS max_created_at,
       max(updated_at) AS max_updated_at, TIMESTAMPTZ '2025-02-24 09:04:00+00' AS loaded_at
FROM source_events WHERE updated_at <= TIMESTAMPTZ '2025-02-24 09:04:00+00'
"""

FRESHNESS_GATE_SQL = """
SELECT max(updated_at) AS source_max_updated_at,
       TIMESTAMPTZ '2025-02-24 08:00:00+00' AS last_watermark,
       coalesce(max(updated_at) > TIMESTAMPTZ '2025-02-24 08:00:00+00', false) AS ready
FROM source_events WHERE updated_at <= TIMESTAMPTZ '2025-02-24 09:04:00+00'
"""

LATEST_EVENT_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC NULLS LAST) AS rn
  FROM source_events) WHERE rn = 1
"""

STAGED_REFRESH_SQL = _ENRICH.format(
    extra=", TIMESTAMPTZ '2025-02-24 09:04:00+00' AS snapshot_loaded_at",
    src="(" + RECENT_CHANGES_SQL + ")")

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'stage_1' AS table_name, count(*) AS row_count FROM ({RECENT_CHANGES_SQL})
UNION ALL SELECT 'stage_2', count(*) FROM ({STAGED_REFRESH_SQL})
UNION ALL SELECT 'stage_3', count(*) FROM ({STAGED_REFRESH_SQL})
"""

_REPLAY_RUNS = """
runs AS (SELECT unnest(generate_series(TIMESTAMPTZ '2025-02-03 00:25:00+00',
                                       TIMESTAMPTZ '2025-03-03 00:25:00+00', INTERVAL 1 HOUR)) AS run_at),
seen AS (SELECT r.run_at, (SELECT max(updated_at) FROM source_events WHERE updated_at <= r.run_at) AS m
         FROM runs r),
gated AS (SELECT run_at FROM (
            SELECT run_at, m, lag(m) OVER (ORDER BY run_at) AS prev FROM seen)
          WHERE m IS NOT NULL AND (prev IS NULL OR m > prev))"""

HOURLY_REFRESH_REPLAY_SQL = f"""
WITH {_REPLAY_RUNS},
rows AS (SELECT e.*, g.run_at AS snapshot_loaded_at FROM source_events e JOIN gated g
         ON e.updated_at BETWEEN g.run_at - INTERVAL 2 HOUR AND g.run_at)
{_ENRICH.format(extra=", e.snapshot_loaded_at", src="rows")}
"""

STAGED_LOAD_BACKFILL_SQL = _ENRICH.format(extra=", TIMESTAMPTZ '2025-03-03 01:00:00+00' AS snapshot_loaded_at", src="""(
  SELECT * FROM source_events e WHERE updated_at <= TIMESTAMPTZ '2025-03-03 01:00:00+00' AND NOT EXISTS (
    SELECT 1 FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2025-02-03 00:25:00+00',
                                                 TIMESTAMPTZ '2025-03-03 00:25:00+00', INTERVAL 1 HOUR)) AS run_at)
    WHERE run_at NOT BETWEEN TIMESTAMPTZ '2025-02-20 03:25:00+00' AND TIMESTAMPTZ '2025-02-20 14:25:00+00'
      AND e.updated_at BETWEEN run_at - INTERVAL 2 HOUR AND run_at))""")

REPLAY_REPEAT_COUNTS_SQL = f"""
SELECT event_id, updated_at, count(DISTINCT snapshot_loaded_at) AS n_runs, count(*) AS n_rows,
       min(snapshot_loaded_at) AS first_loaded_at, max(snapshot_loaded_at) AS last_loaded_at
FROM ({HOURLY_REFRESH_REPLAY_SQL}) GROUP BY 1, 2 HAVING count(DISTINCT snapshot_loaded_at) >= 2
"""

ENTITY_SNAPSHOT_REFRESH_SQL = """
SELECT group_id, entity_id, entity_uuid, created_at, updated_at, tenant_id, lookup_type, lookup_key
FROM entity_segments WHERE segment = 'a'
UNION ALL
SELECT group_id, entity_id, entity_uuid, created_at, updated_at, tenant_id, lookup_type, lookup_key
FROM entity_segments WHERE segment = 'b'
UNION ALL
SELECT group_id, entity_id, entity_uuid, created_at, updated_at, tenant_id, lookup_type, lookup_key
FROM entity_segments WHERE segment = 'c'
"""

SEGMENT_ROW_COUNTS_SQL = """
SELECT segment, count(*) AS row_count FROM entity_segments WHERE segment IN ('a', 'b', 'c')
GROUP BY segment
"""

DAILY_METRIC_TOTALS_SQL = r"""
WITH latest AS (
  SELECT * FROM source_events WHERE updated_at <= TIMESTAMPTZ '2025-03-10 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1),
clean AS (SELECT *, nullif(lower(regexp_replace(metric_unit, '^\s+|\s+$', '', 'g')), '') AS unit,
                 CASE WHEN NOT isnan(metric_value) THEN metric_value END AS v FROM latest)
SELECT CAST(created_at AS DATE) AS event_day, source_id, category_id, unit, count(*) AS events,
       count(*) FILTER (WHERE status_code = 1) AS successes, count(*) FILTER (WHERE status_code = 2) AS errors,
       count(v) AS metric_count, sum(v) AS metric_sum
FROM clean WHERE created_at IS NOT NULL GROUP BY ALL
"""
