"""Staged load, replay and snapshot refresh against their SQL statements."""

import datetime as dt

import pytest

from larkspur.operators import warehouse as wh
from larkspur.plans import warehouse as plans
from larkspur.sinks.tables import TableStore
from tests.conftest import assert_matches_sql, duck_for, rows_of_spark

UTC = dt.timezone.utc


@pytest.mark.parametrize("job,sql", [
    (plans.recent_changes, plans.RECENT_CHANGES_SQL),
    (plans.enriched_events, plans.ENRICHED_EVENTS_SQL),
    (plans.watermark_stats, plans.WATERMARK_STATS_SQL),
    (plans.freshness_gate, plans.FRESHNESS_GATE_SQL),
    (plans.latest_event_versions, plans.LATEST_EVENT_VERSIONS_SQL),
    (plans.staged_refresh, plans.STAGED_REFRESH_SQL),
    (plans.stage_row_counts, plans.STAGE_ROW_COUNTS_SQL),
    (plans.hourly_refresh_replay, plans.HOURLY_REFRESH_REPLAY_SQL),
    (plans.replay_repeat_counts, plans.REPLAY_REPEAT_COUNTS_SQL),
    (plans.staged_load_backfill, plans.STAGED_LOAD_BACKFILL_SQL),
    (plans.entity_snapshot_refresh, plans.ENTITY_SNAPSHOT_REFRESH_SQL),
])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), duck_for(data_dir), sql)


def test_gate_cases(spark):
    t = dt.datetime(2025, 1, 1, 10, tzinfo=UTC)
    ev = spark.createDataFrame([(t.replace(tzinfo=None),)], "updated_at timestamp")
    empty = ev.where("false")
    cases = [(ev, None, True), (ev, t, False), (ev, t - dt.timedelta(seconds=1), True),
             (empty, None, False)]
    for events, mark, ready in cases:
        row = wh.freshness_gate(events, t, mark).first()
        assert row["ready"] is ready


def test_replay_equals_sequential_loads(spark, small_dir, scratch):
    """The one-job replay equals running the gated load run after run."""
    first = dt.datetime(2025, 2, 10, 6, 25, tzinfo=UTC)
    last = dt.datetime(2025, 2, 10, 12, 25, tzinfo=UTC)
    events, sources, categories = plans._inputs(spark, small_dir)
    store = TableStore(spark, f"{scratch}/replay-seq")
    parts = []
    t = first
    while t <= last:
        rows = plans.run_staged_refresh(events, sources, categories, store, t)
        if rows is not None:
            parts.append(rows_of_spark(rows))
        t += dt.timedelta(hours=1)
    sequential = sorted((r for p in parts for r in p), key=repr)
    # The sequential runs start with no saved watermark, as the replay does.
    replay = wh.replay_staged_refresh(events, sources, categories, first, last)
    assert rows_of_spark(replay) == sequential
    # The last run repeated takes its own place.
    n3 = store.read_runs("stage_3").count()
    plans.run_staged_refresh(events, sources, categories, store, last)
    assert store.read_runs("stage_3").count() == n3


def test_retry_replaces_run_partition(spark, small_dir, scratch):
    events, sources, categories = plans._inputs(spark, small_dir)
    store = TableStore(spark, f"{scratch}/retry")
    as_of = dt.datetime(2025, 2, 24, 9, 4, tzinfo=UTC)
    a = plans.run_staged_refresh(events, sources, categories, store, as_of, None).count()
    b = plans.run_staged_refresh(events, sources, categories, store, as_of, None).count()
    assert a == b == store.read_runs("stage_3").count()
    assert store.read_runs("watermark").count() == 1


def test_loads_continue_from_the_saved_watermark(spark, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/continued")
    as_of = dt.datetime(2025, 4, 1, tzinfo=UTC)
    events = spark.read.parquet(f"{small_dir}/source_events.parquet")
    late = events.agg({"updated_at": "max"}).first()[0].replace(tzinfo=UTC) + dt.timedelta(minutes=1)
    n = plans.staged_refresh(spark, small_dir, late, store=store).count()
    assert n > 0 and plans.staged_refresh(spark, small_dir, late, store=store).count() == n
    assert plans.staged_refresh(spark, small_dir, as_of, store=store).count() == 0
    assert store.read_runs("stage_3").count() == n
    report = {r.table_name: r.row_count for r in store.read_runs("load_report").collect()}
    assert report["stage_3"] == report["stage_2"] == n >= report["stage_1"] > 0


def test_retry_without_rows_replaces_the_earlier_attempt(spark, scratch):
    store = TableStore(spark, f"{scratch}/empty-retry")
    df = spark.createDataFrame([(1,), (2,)], "n long")
    assert store.write_run(df, "t", "a").count() == 2
    store.write_run(df, "t", "b")
    assert store.write_run(df.limit(0), "t", "a").count() == 0
    assert [r.run_at for r in store.read_runs("t").collect()] == ["b", "b"]
    assert store.read_runs("t", before="b").count() == 0 and store.read_runs("t", before="a") is None


def test_snapshot_publish_keeps_old_version_readable(spark, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/snap")
    first = plans.entity_snapshot_refresh(spark, small_dir, store=store).count()
    v1 = store.current_version("entity_snapshot")
    second = plans.entity_snapshot_refresh(spark, small_dir, store=store).count()
    assert first == second
    report = {r.segment: r.row_count for r in store.read_current("entity_snapshot_report").collect()}
    assert report == {r.segment: r.row_count for r in plans.segment_row_counts(spark, small_dir).collect()}
    assert store.current_version("entity_snapshot") > v1
    assert spark.read.parquet(f"{store.path('entity_snapshot')}/version={v1}").count() == first


def test_union_segments_by_position(spark):
    a = spark.createDataFrame([(1, "x")], "p long, q string")
    b = spark.createDataFrame([("y", 2)], "q string, p long").select("p", "q")
    out = wh.union_segments([a, b, a], ["id", "name"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (1, "x"), (2, "y")]


def test_segment_counts_match_sql(spark, odd_dir):
    assert_matches_sql(plans.segment_row_counts(spark, odd_dir), duck_for(odd_dir),
                       plans.SEGMENT_ROW_COUNTS_SQL)


def test_backfill_closes_the_gap_once(spark, small_dir, scratch):
    """Loads, then a backfill: stage 3 has every version, and the next backfill finds nothing."""
    store = TableStore(spark, f"{scratch}/backfill")
    n = plans.staged_load_backfill(spark, small_dir, store=store).count()
    assert n > 0 and plans.staged_load_backfill(spark, small_dir, store=store).count() == n
    later = plans.BACKFILL_AS_OF + dt.timedelta(microseconds=1)
    assert plans.staged_load_backfill(spark, small_dir, later, store=store).count() == 0
    assert store.read_runs("stage_3").count() == n
    assert [r.row_count for r in store.read_runs("backfill_report").orderBy("run_at").collect()] == [n, 0]


def test_covered_hours_merge_loads(spark):
    t = lambda h, m=0: dt.datetime(2025, 2, 3, h, m)
    runs = spark.createDataFrame([(t(5),), (t(6, 30),), (t(10),), (t(12),)], "run_at timestamp")
    got = sorted(tuple(r) for r in wh.covered_hours(runs).collect())
    assert got == [(t(3), t(3), t(4)), (t(4), t(4), t(5)), (t(5), t(5), t(6)), (t(6), t(6), t(6, 30)),
                   *[(t(h), t(h), t(h + 1)) for h in (8, 9, 10, 11)], (t(12), t(12), t(12))]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_daily_totals_follow_late_versions(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    store = TableStore(spark, f"{scratch}/daily-totals-{folder}")
    totals = plans.daily_metric_totals(spark, data_dir, store=store)
    counts = [c for c in totals.columns if c != "metric_sum"]
    con = duck_for(data_dir)
    assert_matches_sql(totals, con, plans.DAILY_METRIC_TOTALS_SQL, counts)
    want = con.execute(f"SELECT sum(metric_sum) FROM ({plans.DAILY_METRIC_TOTALS_SQL})").fetchone()[0]
    assert totals.groupBy().sum("metric_sum").first()[0] == pytest.approx(want)
    written = store.read_runs(plans.TOTALS).count()
    plans.refresh_daily_totals(spark.read.parquet(f"{data_dir}/source_events.parquet"), store,
                               plans.TOTALS_AS_OF + dt.timedelta(hours=1))
    assert store.read_runs(plans.TOTALS).count() == written


def test_event_that_moves_to_another_day_leaves_the_first(spark, scratch):
    t = lambda day, hour=0: dt.datetime(2025, 2, day, hour, tzinfo=dt.timezone.utc)
    rows = [(1, t(3), t(3)), (1, t(4), t(6)), (2, t(3), t(3)), (2, None, t(6)), (3, t(5), t(5))]
    events = spark.createDataFrame([(e, 7, None, 1.0, " MS ", 1, c, u) for e, c, u in rows],
                                   "event_id long, source_id long, category_id long, metric_value double, "
                                   "metric_unit string, status_code int, created_at timestamp, updated_at timestamp")
    store = TableStore(spark, f"{scratch}/moved-events")
    found = lambda: sorted((r.event_day.day, r.unit, r.events) for r in plans.current_daily_totals(store).collect())
    plans.refresh_daily_totals(events, store, t(5, 1))
    assert found() == [(3, "ms", 2), (5, "ms", 1)]
    plans.refresh_daily_totals(events, store, t(7))
    assert found() == [(4, "ms", 1), (5, "ms", 1)]
