"""Replays of scheduled polls against a plain loop, and status periods."""

import datetime as dt
import itertools

import pytest
from larkspur.operators import polls
from larkspur.operators import tracking as tr
from larkspur.plans import tracking as plans
from larkspur.sinks.tables import TableStore
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, duck_for

FOLLOWED = {"In Progress", "Completed", "Ready", "Blocked", "Rejected"}


def schedule(start, days):
    for day in range(days):
        date = start + dt.timedelta(days=day)
        if date.weekday() < 5:
            for hour, minute in itertools.product(range(8, 21), (10, 30, 50)):
                yield date.replace(hour=hour, minute=minute)


def loop_over_polls(rows, history):
    """One poll after the other, on lists."""
    history = [(r.item_id, r.updated_at, r.captured_at, r.status) for r in history]
    added, alerts = [], []
    rows = sorted(rows, key=lambda r: (r.captured_at, r.page_no, r.item_pos, r.response_id))
    start = min((r.captured_at for r in rows), default=dt.datetime(2025, 1, 1)).replace(
        hour=0, minute=0, second=0, microsecond=0)
    before = dt.datetime.min
    for poll in schedule(start, 40):
        own = [r for r in rows if before < r.captured_at <= poll]
        before = poll
        newest = max((h[1] for h in history), default=None)
        cursor = newest - dt.timedelta(seconds=1) if newest else poll - dt.timedelta(days=1)
        own = [r for r in own if r.updated_at >= cursor]
        latest = {}
        for h in sorted(history, key=lambda h: h[1:3]) if own else []:
            latest[h[0]] = h[3]
        line = 0
        for r in own:
            old = latest.get(r.item_id)
            if (old is None or r.status is None or old != r.status) and r.status in FOLLOWED:
                line += 1
                alerts.append((poll, line, r.item_id, r.item_name, r.topic, r.status, r.rollout_flag,
                               r.item_url, r.updated_at, old))
        known = {h[:2] for h in history}
        fresh = {(r.item_id, r.updated_at): r for r in own if (r.item_id, r.updated_at) not in known}
        history += [(r.item_id, r.updated_at, r.captured_at, r.status) for r in fresh.values()]
        added += [(poll, r.item_id, r.updated_at, r.captured_at, r.status) for r in fresh.values()]
    return alerts, added


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_replay_equals_a_loop(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    store = TableStore(spark, f"{scratch}/replay-{folder}")
    got = sorted(map(tuple, plans.tracker_poll_replay(spark, data_dir, store).collect()))
    alerts, added = loop_over_polls(plans._normalized(spark, data_dir).collect(),
                                    plans._history(spark, data_dir).collect())
    assert got == sorted(alerts) and alerts
    kept = ["poll_at", "item_id", "updated_at", "captured_at", "status"]
    order = lambda r: (r[:4], r[4] or "")
    for _ in range(2):
        stored = store.read_runs(plans.HISTORY).select(*kept).collect()
        assert sorted(map(tuple, stored), key=order) == sorted(added, key=order)
        assert store.read("outbox").count() == len({a[0] for a in alerts})
        plans.tracker_poll_replay(spark, data_dir, store)


def test_replay_without_a_history(spark, small_dir):
    rows = plans._normalized(spark, small_dir)
    history = plans._history(spark, small_dir).limit(0)
    new = polls.new_rows_of_polls(rows, None)
    lines = polls.alerts_of_polls(polls.changes_of_polls(new, polls.extended_history(new, history)))
    alerts = loop_over_polls(rows.collect(), [])[0]
    assert sorted((r.poll_at, r.line_no, r.item_id) for r in lines.collect()) == sorted(a[:3] for a in alerts)


def test_next_poll(spark):
    times = {"2025-02-21 08:10:00": "2025-02-21 08:10:00", "2025-02-21 08:10:00.000001": "2025-02-21 08:30:00",
             "2025-02-21 20:50:00": "2025-02-21 20:50:00", "2025-02-21 20:50:01": "2025-02-24 08:10:00",
             "2025-02-22 00:00:00": "2025-02-24 08:10:00", "2025-02-23 23:00:00": "2025-02-24 08:10:00",
             "2025-02-19 21:00:00": "2025-02-20 08:10:00", "2025-02-19 00:00:00": "2025-02-19 08:10:00"}
    df = spark.createDataFrame(list(times.items()), "t string, want string")
    assert df.where(polls.next_poll(F.col("t").cast("timestamp")) != F.col("want").cast("timestamp")).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_periods_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck_for(data_dir)
    tracker_rows = plans._normalized(spark, data_dir).toPandas()
    for c in ("updated_at", "captured_at"):
        tracker_rows[c] = tracker_rows[c].dt.tz_localize("UTC")
    con.register("tracker_rows", tracker_rows)
    assert_matches_sql(plans.work_item_status_periods(spark, data_dir), con, plans.WORK_ITEM_STATUS_PERIODS_SQL)


def test_periods_of_one_item(spark):
    day = lambda n: dt.datetime(2025, 2, n)
    rows = [(1, day(1), "a", 1), (1, day(2), "a", 1), (1, day(3), None, 1), (1, day(4), None, 1), (1, day(5), "a", 1),
            (1, day(5), "b", 0), (1, day(1), "a", 1)]
    df = spark.createDataFrame(rows, "item_id long, updated_at timestamp, status string, rank int")
    got = [tuple(r)[1:] for r in tr.status_periods(df).orderBy("period_no").collect()]
    assert got == [(1, "a", day(1), day(3), 48.0), (2, None, day(3), day(5), 48.0), (3, "a", day(5), None, None)]
