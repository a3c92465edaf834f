"""Streams against their batch counterparts, including a stop and restart."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from larkspur.operators import monitoring as mon
from larkspur.operators import tracking as tr
from larkspur.operators import warehouse as wh
from larkspur.plans import streams as plans
from larkspur.sources.tables import read_table
from larkspur.streaming import monitor, staged_load
from larkspur.streaming.runner import StreamTarget, read_sink, run_available
from tests.conftest import rows_of_spark


def test_monitor_stream_equals_batch_on_closed_hours(spark, small_dir):
    got = plans.hourly_monitor_stream(spark, small_dir)
    events = read_table(spark, small_dir, "source_events")
    last = events.agg(F.max("created_at")).first()[0]
    batch = (mon.hourly_source_metrics(events, read_table(spark, small_dir, "source_dictionary"))
             .where(F.col("hour_start") + F.expr("INTERVAL 64 MINUTES") <= F.lit(last)))
    assert rows_of_spark(got) == rows_of_spark(batch)


def test_staged_stream_equals_distinct_versions(spark, odd_dir):
    got = plans.staged_load_stream(spark, odd_dir)
    events, sources, cats = (read_table(spark, odd_dir, t)
                             for t in ("source_events", "dim_source", "dim_category"))
    versions = (events.where(F.col("updated_at").isNotNull())
                .dropDuplicates(["event_id", "updated_at"]))
    assert rows_of_spark(got) == rows_of_spark(wh.enrich_dimensions(versions, sources, cats))


def python_changes(obs: pd.DataFrame, latest: pd.DataFrame):
    seeds = {r.item_id: (None if pd.isna(r.status) else r.status, r.updated_at)
             for r in latest.itertuples()}
    state, out = {}, []
    obs = obs.sort_values(["item_id", "updated_at", "captured_at", "page_no", "item_pos"])
    for r in obs.itertuples():
        has = r.item_id in state or r.item_id in seeds
        st, since = state.get(r.item_id, seeds.get(r.item_id, (None, None)))
        if has and r.updated_at < since:
            continue
        new = None if pd.isna(r.status) else r.status
        if not (has and new is not None and new == st):
            out.append((r.item_id, r.updated_at.to_pydatetime(), new, st if has else None))
        state[r.item_id] = (new, r.updated_at)
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_status_stream_equals_sequential_rule(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = rows_of_spark(plans.status_change_stream(spark, data_dir),
                        ["item_id", "updated_at", "status", "previous_status"])
    pages = read_table(spark, data_dir, "tracker_responses")
    obs = tr.normalize_items(tr.tracker_items(pages)).toPandas()
    latest = tr.latest_status(read_table(spark, data_dir, "work_item_status_history")).toPandas()
    assert got == python_changes(obs, latest)


def _split_table(spark, data_dir, name, parts, folder, time_column):
    """Write the table as ``parts`` single-file folders in ``time_column``
    order, as rows would arrive, so that no row is late for the stream."""
    df = read_table(spark, data_dir, name).where(F.col(time_column).isNotNull())
    bounds = df.select(F.percentile_approx(F.unix_micros(time_column),
                                           [i / parts for i in range(1, parts)], 10000)).first()[0]
    chunks, lo = [], None
    for i in range(parts):
        hi = bounds[i] if i < parts - 1 else None
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros(time_column) > lo)
        if hi is not None:
            cond = cond & (F.unix_micros(time_column) <= hi)
        path = f"{folder}/tmp-{i}"
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(path)
        chunks.append(path)
        lo = hi
    return df.schema, chunks


def _stream_of(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _publish(spark, src, folder, i):
    # Move one prepared part into the watched folder as a new file.
    files = [f for f in os.listdir(src) if f.endswith(".parquet")]
    os.replace(f"{src}/{files[0]}", f"{folder}/part-{i:03d}.parquet")


@pytest.mark.parametrize("kind", ["staged", "monitor"])
def test_restart_neither_loses_nor_repeats(spark, small_dir, kind):
    work = tempfile.mkdtemp(prefix="larkspur-restart-")
    time_column = "updated_at" if kind == "staged" else "created_at"
    schema, parts = _split_table(spark, small_dir, "source_events", 3, f"{work}/parts",
                                 time_column)
    sources = read_table(spark, small_dir, "dim_source")
    cats = read_table(spark, small_dir, "dim_category")
    dictionary = read_table(spark, small_dir, "source_dictionary")

    def build(folder):
        s = _stream_of(spark, schema, folder)
        if kind == "staged":
            return staged_load.staged_load_stream(s, sources, cats)
        return monitor.hourly_monitor_stream(s, dictionary)

    # One continuous run over all three files, one file per micro-batch.
    whole_in = f"{work}/whole"
    os.makedirs(whole_in)
    for i, p in enumerate(parts):
        files = [f for f in os.listdir(p) if f.endswith(".parquet")]
        os.link(f"{p}/{files[0]}", f"{whole_in}/part-{i:03d}.parquet")
    whole = StreamTarget(f"{work}/whole-sink", f"{work}/whole-ck")
    query = (build(whole_in).writeStream.format("parquet").outputMode("append")
             .option("path", whole.sink).option("checkpointLocation", whole.checkpoint)
             .trigger(processingTime="0 seconds").start())
    query.processAllAvailable()
    query.stop()

    # The same files arriving over three runs that stop and restart.
    restart_in = f"{work}/restart"
    os.makedirs(restart_in)
    target = StreamTarget(f"{work}/restart-sink", f"{work}/restart-ck")
    for i, p in enumerate(parts):
        _publish(spark, p, restart_in, i)
        run_available(build(restart_in), target)
    schema_out = staged_load.OUTPUT_SCHEMA if kind == "staged" else monitor.OUTPUT_SCHEMA
    a = rows_of_spark(read_sink(spark, whole, schema_out))
    b = rows_of_spark(read_sink(spark, target, schema_out))
    assert a == b and len(a) > 0


def test_late_version_is_dropped_after_restart(spark, small_dir):
    import datetime as dt

    work = tempfile.mkdtemp(prefix="larkspur-late-")
    schema = read_table(spark, small_dir, "source_events").schema
    t = dt.datetime(2025, 2, 20, 12, 0)

    def event(eid, updated):
        return (eid, 1001, 1, 7, 1.0, "ms", 1, updated - dt.timedelta(minutes=5), updated)

    batches = [[event(1, t), event(2, t + dt.timedelta(minutes=30))],
               [event(3, t - dt.timedelta(hours=3)), event(4, t + dt.timedelta(hours=1)),
                event(2, t + dt.timedelta(minutes=30))]]
    watched = f"{work}/in"
    os.makedirs(watched)
    target = StreamTarget(f"{work}/sink", f"{work}/ck")
    sources = read_table(spark, small_dir, "dim_source")
    cats = read_table(spark, small_dir, "dim_category")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{work}/tmp-{i}")
        part = [f for f in os.listdir(f"{work}/tmp-{i}") if f.endswith(".parquet")][0]
        os.replace(f"{work}/tmp-{i}/{part}", f"{watched}/part-{i:03d}.parquet")
        stream = staged_load.staged_load_stream(_stream_of(spark, schema, watched), sources, cats)
        run_available(stream, target)
    got = sorted(r.event_id for r in read_sink(spark, target, staged_load.OUTPUT_SCHEMA).collect())
    # Event 3 is three hours behind the newest change of the first batch and
    # is dropped; the repeat of event 2 is kept once.
    assert got == [1, 2, 4]


def _feed(spark, schema, work, batches, build):
    """Write each batch as a new file of a watched folder and run the stream
    after each one, restarting from the same checkpoint."""
    watched = f"{work}/in"
    os.makedirs(watched)
    target = StreamTarget(f"{work}/sink", f"{work}/ck")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{work}/tmp-{i}")
        part = [f for f in os.listdir(f"{work}/tmp-{i}") if f.endswith(".parquet")][0]
        os.replace(f"{work}/tmp-{i}/{part}", f"{watched}/part-{i:03d}.parquet")
        run_available(build(_stream_of(spark, schema, watched)), target)
    return target


def test_monitor_ignores_rows_for_emitted_hours(spark, small_dir):
    import datetime as dt

    schema = read_table(spark, small_dir, "source_events").schema
    day = dt.datetime(2025, 2, 20)

    def event(eid, hh, mm, status=1):
        t = day.replace(hour=hh, minute=mm)
        return (eid, 1001, 1, 7, 1.0, "ms", status, t, t)

    batches = [[event(1, 10, 10), event(2, 11, 30)],
               [event(3, 10, 20), event(4, 12, 10, status=2)]]
    dictionary = read_table(spark, small_dir, "source_dictionary")
    target = _feed(spark, schema, tempfile.mkdtemp(prefix="larkspur-mon-"), batches,
                   lambda s: monitor.hourly_monitor_stream(s, dictionary))
    got = {r.hour_start.hour: (r.cnt_total, r.cnt_success)
           for r in read_sink(spark, target, monitor.OUTPUT_SCHEMA).collect()}
    # Hour 10 closed with the first batch (watermark 11:26), so event 3 is
    # ignored; hour 11 closes once the second batch moves the watermark to 12:06.
    assert got == {10: (1, 1), 11: (1, 1)}


def test_status_state_survives_restart(spark, small_dir):
    import datetime as dt

    from larkspur.streaming import status

    obs_schema = ("item_id bigint, updated_at timestamp, status string, captured_at timestamp, "
                  "page_no int, item_pos int")
    t = dt.datetime(2025, 2, 20, 9)
    h = dt.timedelta(hours=1)
    latest = spark.createDataFrame([(1, "Ready", t - 5 * h)],
                                   "item_id bigint, status string, updated_at timestamp")
    batches = [[(1, t, "Ready", t, 1, 0), (2, t, "Blocked", t, 1, 1)],
               [(1, t + h, "In Progress", t + h, 1, 0), (1, t - h, "Blocked", t + h, 1, 1),
                (2, t + h, "Blocked", t + h, 1, 2), (2, t + 2 * h, None, t + h, 1, 3)]]
    target = _feed(spark, obs_schema, tempfile.mkdtemp(prefix="larkspur-state-"), batches,
                   lambda s: status.status_change_stream(s, latest))
    got = sorted((r.item_id, r.updated_at, r.status, r.previous_status)
                 for r in read_sink(spark, target, status.OUTPUT_SCHEMA).collect())
    assert got == [(1, t + h, "In Progress", "Ready"),
                   (2, t, "Blocked", None),
                   (2, t + 2 * h, None, "Blocked")]


def test_late_pages_count_and_states_last(spark):
    import datetime as dt

    from larkspur.streaming import status

    schema = ("item_id bigint, updated_at timestamp, status string, captured_at timestamp, "
              "page_no int, item_pos int")
    t, h = dt.datetime(2025, 2, 20, 9), dt.timedelta(hours=1)
    seed = spark.createDataFrame([(1, "Ready", t - 5 * h)], "item_id bigint, status string, updated_at timestamp")
    batches = [[(1, t, "Blocked", t, 1, 0)],
               # Two hours behind the newest page, of another item.
               [(2, t - 3 * h, "Ready", t - 2 * h, 1, 0)],
               [(3, t, "Ready", t + 31 * 24 * h, 1, 0)],
               # Seen again after 31 days: the state counts, not the seed.
               [(1, t + 24 * h, "Blocked", t + 31 * 24 * h, 1, 0)]]
    target = _feed(spark, schema, tempfile.mkdtemp(prefix="larkspur-late-"), batches,
                   lambda s: status.status_change_stream(s, seed))
    got = sorted((r.item_id, r.status, r.previous_status) for r in read_sink(spark, target, status.OUTPUT_SCHEMA).collect())
    assert got == [(1, "Blocked", "Ready"), (2, "Ready", None), (3, "Ready", None)]
