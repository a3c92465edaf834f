"""Hourly monitoring jobs against the DuckDB statements of what they return."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from larkspur.functions.rates import classify_rate
from larkspur.operators import monitoring as mon
from larkspur.plans import monitoring as plans
from larkspur.sinks.tables import TableStore
from tests.conftest import assert_matches_sql, duck_for


@pytest.mark.parametrize("job,sql", [
    (plans.hourly_source_metrics, plans.HOURLY_SOURCE_METRICS_SQL),
    (plans.source_hour_class_counts, plans.SOURCE_HOUR_CLASS_COUNTS_SQL),
    (plans.source_labels, plans.SOURCE_LABELS_SQL),
    (plans.silent_source_hours, plans.SILENT_SOURCE_HOURS_SQL),
    (plans.previous_hour_metrics, plans.PREVIOUS_HOUR_METRICS_SQL),
    (plans.metric_alert_texts, plans.METRIC_ALERT_TEXTS_SQL),
    (plans.source_hour_heatmap, plans.SOURCE_HOUR_HEATMAP_SQL),
])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), duck_for(data_dir), sql)


def test_class_counts_cover_every_source_hour(spark, small_dir):
    counts = plans.source_hour_class_counts(spark, small_dir).collect()
    assert sum(r["n_source_hours"] for r in counts) == plans.hourly_source_metrics(
        spark, small_dir).count()


def test_rate_classes_on_rounding_edges(spark):
    # (success, total) pairs around the rounded thresholds 0 and 0.1
    rows = [(0, 10), (4, 100000), (5, 100), (9996, 100000), (1, 10), (1, 20000), (1999, 20000)]
    df = spark.createDataFrame(rows, "s long, t long")
    got = [r[0] for r in df.select(classify_rate(F.col("s"), F.col("t"))).collect()]
    assert got == ["critical", "critical", "alert", "quiet", "quiet", "critical", "quiet"]


def test_distinct_events_and_row_counts(spark):
    ev = spark.createDataFrame(
        [(1, 7, 1, dt.datetime(2025, 1, 1, 10, 5)), (1, 7, 1, dt.datetime(2025, 1, 1, 10, 5)),
         (2, 7, 2, dt.datetime(2025, 1, 1, 10, 50)), (3, 7, None, None)],
        "event_id long, source_id long, status_code int, created_at timestamp")
    r = mon.add_rates(mon.hourly_metrics(ev)).collect()
    assert len(r) == 1
    assert (r[0]["cnt_total"], r[0]["cnt_success"], r[0]["cnt_errors"]) == (2, 2, 1)
    assert r[0]["success_rate"] == 1.0


def test_silent_hours_respect_bounds(spark):
    active = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1, 0)), (1, dt.datetime(2025, 1, 1, 4)),
         (2, dt.datetime(2025, 1, 1, 2))], "source_id long, hour_start timestamp")
    got = sorted(r["hour_start"].hour for r in mon.silent_hours(active).collect())
    assert got == [1, 2, 3]
    bounded = mon.silent_hours(active, start=dt.datetime(2025, 1, 1, 2),
                               end=dt.datetime(2025, 1, 1, 3))
    assert [r["hour_start"].hour for r in bounded.collect()] == [2]


def test_monitor_rerun_adds_no_outbox_rows(spark, small_dir, scratch):
    from larkspur.sinks.tables import TableStore
    store = TableStore(spark, f"{scratch}/monitor-rerun")
    as_of = dt.datetime(2025, 2, 24, 9, 4, tzinfo=dt.timezone.utc)
    first = plans.hourly_source_monitor(spark, small_dir, as_of, store=store).count()
    n1 = store.read("outbox").count()
    plans.hourly_source_monitor(spark, small_dir, as_of, store=store)
    assert store.read("outbox").count() == n1 == first


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_approx_metrics_within_stated_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {(r.source_id, r.hour_start): (r.cnt_total, r.cnt_success)
             for r in plans.hourly_source_metrics(spark, data_dir).collect()}
    approx = {(r.source_id, r.hour_start): r for r in
              plans.hourly_metrics_approx(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    errors = []
    for k, (total, success) in exact.items():
        a = approx[k]
        assert a.cnt_success == success
        if total <= 100:
            assert a.approx_total == total
        err = abs(a.approx_total - total) / total
        assert err <= 0.15
        errors.append(err)
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_approx_metrics_on_large_hours(spark):
    # One made-up hour with 50,000 distinct events (and repeats), one with 80.
    ev = spark.range(0, 120000).select(
        (F.col("id") % 50000).alias("event_id"), F.lit(7).cast("long").alias("source_id"),
        F.lit(1).alias("status_code"), F.lit(dt.datetime(2025, 1, 1, 10, 30)).alias("created_at"))
    small = spark.range(0, 80).select(
        F.col("id").alias("event_id"), F.lit(8).cast("long").alias("source_id"),
        F.lit(2).alias("status_code"), F.lit(dt.datetime(2025, 1, 1, 11, 0)).alias("created_at"))
    got = {r.source_id: r for r in mon.approx_hourly_metrics(ev.unionByName(small)).collect()}
    assert abs(got[7].approx_total - 50000) / 50000 <= 0.05
    assert got[7].cnt_success == 120000
    assert got[8].approx_total == 80


def test_scheduled_monitor_with_given_sources(spark, small_dir, scratch):
    from larkspur.sinks.tables import TableStore
    as_of = dt.datetime(2025, 2, 24, 9, 4, tzinfo=dt.timezone.utc)
    default = plans.hourly_source_monitor(spark, small_dir, as_of,
                                          store=TableStore(spark, f"{scratch}/mon-default"))
    listed = spark.read.parquet(f"{small_dir}/source_events.parquet").select("source_id").distinct()
    given = plans.hourly_source_monitor(spark, small_dir, as_of,
                                        store=TableStore(spark, f"{scratch}/mon-given"),
                                        sources=listed)
    assert sorted(map(tuple, default.collect())) == sorted(map(tuple, given.collect()))


def test_all_hours_alerts_are_stamped_with_their_hour_end(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from larkspur.sinks.tables import TableStore
    store = TableStore(spark, f"{scratch}/mon-all-hours")
    alerts = plans.hourly_source_monitor(spark, small_dir, store=store)
    n = alerts.count()
    outbox = store.read("outbox")
    assert outbox.count() == n
    ends = {r[0] for r in alerts.select(F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).collect()}
    assert {r.created_at for r in outbox.select("created_at").collect()} <= ends


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_revised_hours_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = plans.revised_hour_alerts(spark, data_dir)
    assert_matches_sql(rows, duck_for(data_dir), plans.REVISED_HOUR_ALERTS_SQL)
    assert rows.count() > 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_incidents_equal_a_walk_over_bad_hours(spark, request, scratch, folder):
    data_dir, hour = request.getfixturevalue(folder), dt.timedelta(hours=1)
    last = {r.source_id: r.hour for r in plans.hourly_source_metrics(spark, data_dir).groupBy("source_id").agg(
        F.max("hour_start").alias("hour")).collect()}
    want = []
    bad = mon.monitor_alerts(plans._events(spark, data_dir), plans._dictionary(spark, data_dir)).collect()
    for r in sorted(bad, key=lambda r: (r.source_id, r.hour_start)):
        if not want or want[-1][0] != r.source_id or want[-1][3] != r.hour_start:
            want.append([r.source_id, r.source_name, r.hour_start, None, 0, 0, 0, 0, 0])
        own = want[-1]
        own[3] = r.hour_start + hour
        own[4 + ["critical", "alert", "silent"].index(r.kind)] += 1
        own[7] += r.cnt_success
        own[8] += r.cnt_total
    for own in want:
        own[3] = None if own[3] > last[own[0]] else own[3]
    store = TableStore(spark, f"{scratch}/incidents-{folder}")
    for _ in range(2):
        got = plans.source_incidents(spark, data_dir, store).collect()
        assert sorted(map(list, got), key=lambda r: r[:3:2]) == want
        assert store.read("outbox").count() == len(want) + sum(own[3] is not None for own in want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_volume_drops_equal_medians_of_the_week_before(spark, request, scratch, folder):
    data_dir, hour = request.getfixturevalue(folder), dt.timedelta(hours=1)
    volume = {(r.source_id, r.hour_start): r.cnt_total for r in plans.hourly_source_metrics(spark, data_dir).collect()}
    want = []
    for source in {s for s, _ in volume}:
        hours = [h for s, h in volume if s == source]
        at = min(hours) + 168 * hour
        while at <= max(hours):
            usual = statistics.median(volume.get((source, at - 24 * k * hour), 0) for k in range(1, 8))
            if volume.get((source, at), 0) < 0.5 * usual:
                want.append((source, at, volume.get((source, at), 0), usual))
            at += hour
    store = TableStore(spark, f"{scratch}/drops-{folder}")
    for _ in range(2):
        got = plans.volume_drop_alerts(spark, data_dir, store=store)
        assert sorted((r.source_id, r.hour_start, r.volume, r.usual_volume) for r in got.collect()) == sorted(want)
        assert store.read("outbox").count() == len(want) > 0
