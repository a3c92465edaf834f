"""Tracker jobs: item parsing case by case, the poll against pandas, reports against DuckDB."""

import datetime as dt
import json

import pandas as pd
import pytest

from larkspur.operators import tracking as tr
from larkspur.plans import tracking as plans
from larkspur.sinks.tables import TableStore
from larkspur.sources import read_table
from tests.conftest import assert_matches_sql, duck_for

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 2, 24, 9, 4, tzinfo=UTC)


@pytest.mark.parametrize("job,sql", [
    (plans.poll_cursor, plans.POLL_CURSOR_SQL),
    (plans.latest_item_status, plans.LATEST_ITEM_STATUS_SQL),
    (plans.stale_work_items, plans.STALE_WORK_ITEMS_SQL),
])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), duck_for(data_dir), sql)


def _history(data_dir):
    h = pd.read_parquet(f"{data_dir}/work_item_status_history.parquet")
    for c in ("updated_at", "captured_at"):
        h[c] = h[c].dt.tz_convert(None)
    return h


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "mid_dir"])
def test_items_are_kept_or_rejected(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pages = pd.read_parquet(f"{data_dir}/tracker_responses.parquet")
    bodies = {p.response_id: p.body for p in pages.itertuples() if p.http_status == 200}
    items = plans.tracker_items(spark, data_dir)
    assert items.columns == ["response_id", "fetched_at", "page_no", "item_pos", "item"]
    found = {(r.response_id, r.item_pos): json.loads(r.item) for r in items.collect()}
    for (response_id, pos), item in found.items():
        page = json.loads(bodies[response_id])
        lists = [page] if isinstance(page, list) else page.values()
        assert any(item == x[pos] for x in lists if isinstance(x, list) and len(x) > pos)
    kept = [(r.response_id, r.item_pos)
            for r in plans.normalized_tracker_items(spark, data_dir).collect()]
    rejected = [(r.response_id, r.item_pos)
                for r in plans.tracker_item_rejects(spark, data_dir).collect()]
    assert sorted(kept + rejected) == sorted(found)


def _python_poll(spark, data_dir, as_of):
    kept = [r.asDict() for r in tr.normalize_items(tr.tracker_items(
        read_table(spark, data_dir, "tracker_responses"))).collect()]
    hist = _history(data_dir)
    cursor = (hist.updated_at.max() - pd.Timedelta(seconds=1)).to_pydatetime()
    new = [k for k in kept if k["captured_at"] <= as_of.replace(tzinfo=None)
           and k["updated_at"] >= cursor]
    latest = (hist.sort_values(["updated_at", "captured_at"]).groupby("item_id").tail(1)
              .set_index("item_id"))
    changes = []
    for k in new:
        old = latest.loc[k["item_id"]] if k["item_id"] in latest.index else None
        old_status = None if old is None or pd.isna(old.status) else old.status
        if old is not None and k["status"] is not None and k["status"] == old_status:
            continue
        changes.append(dict(k, old_status=old_status,
                            old_updated_at=None if old is None else old.updated_at.to_pydatetime()))
    return new, changes, hist


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "mid_dir"])
def test_poll_equal_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    new, changes, hist = _python_poll(spark, data_dir, AS_OF)
    got_new = {(r.response_id, r.item_pos) for r in
               plans.items_modified_since(spark, data_dir).collect()}
    assert got_new == {(k["response_id"], k["item_pos"]) for k in new}
    got = {(r.response_id, r.item_pos): (r.status, r.old_status, r.old_updated_at)
           for r in plans.status_changes(spark, data_dir).collect()}
    assert got == {(c["response_id"], c["item_pos"]): (c["status"], c["old_status"],
                                                       c["old_updated_at"]) for c in changes}
    followed = sorted((c for c in changes if c["status"] in tr.FOLLOWED_STATUSES),
                      key=lambda c: (c["captured_at"], c["page_no"], c["item_pos"]))
    lines = plans.status_alert_lines(spark, data_dir).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(followed) + 1))
    phrases = {"In Progress": "moved to in-progress", "Ready": "is ready",
               "Blocked": "is blocked", "Rejected": "was rejected"}
    for r, c in zip(lines, followed):
        end = (("completed with rollout enabled" if c["rollout_flag"] == "yes" else
                "completed without rollout enabled") if c["status"] == "Completed"
               else phrases[c["status"]])
        assert r.line == (f"{r.line_no}. Item <{c['item_url']}|{c['item_name']}> topic "
                          f"*{c['topic']}* {end}")
    msg = plans.status_alert_message(spark, data_dir).collect()
    if followed:
        assert msg[0].n_lines == len(followed)
        assert msg[0].message == ("#### Work item status changes as of 2025-02-24 09:04:00 UTC:\n"
                                  + "".join(r.line + "\n" for r in lines))
    else:
        assert msg == []
    known = set(zip(hist.item_id, hist.updated_at))
    by_pair = {}
    for k in sorted(new, key=lambda k: (k["captured_at"], k["page_no"], k["item_pos"])):
        if (k["item_id"], pd.Timestamp(k["updated_at"])) not in known:
            by_pair[(k["item_id"], k["updated_at"])] = k
    got_hist = {(r.item_id, r.updated_at): r.captured_at
                for r in plans.history_new_rows(spark, data_dir).collect()}
    assert got_hist == {p: k["captured_at"] for p, k in by_pair.items()}


def test_attribute_shapes(spark):
    # Made-up item bodies covering the attribute shapes.
    bodies = [
        '[{"id":1,"updated_at":"2025-02-20T10:00:00Z","attributes":{"State":"A","STATUS":"B"}}]',
        '[{"id":2,"updated_at":"2025-02-20T10:00:00Z","attributes":{"status":" ","state":"A"}}]',
        '[{"id":3,"updated_at":"2025-02-20T10:00:00Z","custom_fields":[{"name":"state",'
        '"text_value":"A"},{"name":"status","display_value":"B"}]}]',
        '{"items":3,"data":[{"id":0,"gid":"5","updated_at":"2025-02-20T10:00:00+00:00",'
        '"attributes":{"rollout_enabled":true}},7]}',
        '{"items":[],"data":[{"id":1}]}',
        '[{"id":"12.7","modified_at":"2025-02-20T10:00:00.123Z","attributes":[{"name":" Topic ",'
        '"enum_value":{"name":" x "}}]}]',
        '[{"id":"abc","updated_at":"2025-02-20T10:00:00Z"},{"gid":"4","updated_at":"bad"}]',
    ]
    pages = spark.createDataFrame(
        [(i, dt.datetime(2025, 2, 21), "", 1, 200, b) for i, b in enumerate(bodies)],
        "response_id long, fetched_at timestamp, modified_since string, page_no int, "
        "http_status int, body string")
    items = tr.tracker_items(pages)
    attrs = {r.response_id: (r.topic_raw, r.status_raw, r.flag_raw)
             for r in tr.attribute_values(items).collect()}
    assert attrs[0][1] == "B"
    assert attrs[1][1] is None
    assert attrs[2][1] == "A"
    assert attrs[3][2] == "True"
    assert attrs[5][0] == "x"
    assert 4 not in attrs
    norm = {r.response_id: r for r in tr.normalize_items(items).collect()}
    assert norm[3].item_id == 5 and norm[3].rollout_flag == "true"
    assert norm[5].item_id == 12
    rej = {(r.response_id, r.item_pos): r.reason for r in tr.rejected_items(items).collect()}
    assert rej == {(6, 0): "bad_id", (6, 1): "bad_timestamp"}


def _parse(spark, *items):
    """Items of one made-up page."""
    page = [(1, dt.datetime(2025, 2, 21), 1, 200, "[" + ",".join(items) + "]")]
    return tr.tracker_items(spark.createDataFrame(
        page, "response_id long, fetched_at timestamp, page_no int, http_status int, body string"))


@pytest.mark.parametrize("attributes,topic,status,flag", [
    ('{"Category":"c","stream":"s"}', "s", None, None),
    ('{"STATUS":"old","status":"new"}', None, "new", None),
    ('{"status":null,"state":1.50}', None, "1.50", None),
    ('{"status":"\u00a0Done\u3000","feature_flag":false}', None, "Done", "False"),
    ('[3,{"name":"Status ","display_value":""},{"name":"state","display_value":"x"}]',
     None, None, None),
    ('[{"name":"method","text_value":0,"enum_value":{"name":"e"}}]', "e", None, None),
    ('[{"name":"method","text_value":"t","enum_value":{"name":"e"}}]', "t", None, None),
    ('"text"', None, None, None),
])
def test_attribute_values(spark, attributes, topic, status, flag):
    items = _parse(spark, '{"attributes":{},"custom_fields":%s}' % attributes)
    assert [tuple(r)[2:] for r in tr.attribute_values(items).collect()] == [(topic, status, flag)]


def test_ids_and_times(spark):
    time = '"updated_at":"2025-02-20T10:00:00Z"'
    ids = {'"12"': 12, '-7.9': -7, '1e3': 1000, '" 5 "': 5, '".5"': 0, '9007199254740993':
           9007199254740993, '"1_000"': None, '"abc"': None, 'true': None, '"1e30"': None, '"0"': 0}
    items = _parse(spark, *['{"id":%s,%s}' % (i, time) for i in ids])
    got = {r.item_pos: r.item_id for r in tr.normalize_items(items).collect()}
    assert got == {n: v for n, v in enumerate(ids.values()) if v is not None}
    assert {r.reason for r in tr.rejected_items(items).collect()} == {"bad_id"}

    day = dt.datetime(2025, 2, 20)
    times = {"2025-02-20T10:00:00.1234567Z": day.replace(hour=10, microsecond=123456),
             "2025-02-20T10:00:00+05": day.replace(hour=5),
             "2025-02-20 10:00-0230": day.replace(hour=12, minute=30),
             "2025-02-20T10:00:00.5+01:00": day.replace(hour=9, microsecond=500000),
             "9999-12-31T00:00:00Z": dt.datetime(9999, 12, 31),
             "2025-02-20T10:00:00": None, "2025-02-30T10:00:00Z": None, "soon": None}
    items = _parse(spark, *['{"gid":1,"id":0,"modified_at":"%s"}' % t for t in times])
    got = {r.item_pos: r.updated_at for r in tr.normalize_items(items).collect()}
    assert got == {n: v for n, v in enumerate(times.values()) if v is not None}
    assert {r.reason for r in tr.rejected_items(items).collect()} == {"bad_timestamp"}


@pytest.mark.parametrize("body,positions", [
    (r'["{\"id\":1}", "{oops", {"id":2}, "\u007b\"id\":3}", 7, null, [{"id":4}]]', [2]),
    ('[{"id":3}] trailing', []), ('[{"id":3}]] [', []), ('[{"id":3}]} {', []), ('[{"id":3}], "x": 1', []),
    ("[{'id':3}]", []), ("", []), ("<html>", []), (' [ {"id":3} ] ', [0]),
    ('{"items":"[{}]","data":[],"results":[{"id":1}]}', []), ('{"items":3,"data":[{"id":1}]}', [0]),
])
def test_only_objects_of_whole_json_bodies_are_items(spark, body, positions):
    # Made-up pages, most of them deliberately broken.
    page = [(1, dt.datetime(2025, 2, 21), 1, 200, body)]
    items = tr.tracker_items(spark.createDataFrame(
        page, "response_id long, fetched_at timestamp, page_no int, http_status int, body string")).collect()
    assert [i.item_pos for i in items] == positions
    assert all(json.loads(i.item)["id"] in (1, 2, 3) for i in items)


def test_item_with_half_a_surrogate_pair(spark):
    # Made-up corrupted title.
    items = _parse(spark, '{"id":1,"updated_at":"2025-02-20T10:00:00Z","title":"a\\ud800"}')
    assert tr.normalize_items(items).count() == 1


def _counts(store):
    return [0 if df is None else df.count() for df in (store.read_runs(plans.HISTORY), store.read("outbox"))]


def test_polls_continue_from_each_other(spark, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/tracker")
    lines = sorted(plans.work_item_status_alerts(spark, small_dir, AS_OF, store=store).collect())
    after = _counts(store)
    assert lines and after[0] > 0 and after[1] == 1
    again = plans.work_item_status_alerts(spark, small_dir, AS_OF, store=store)
    assert sorted(again.collect()) == lines and _counts(store) == after
    later = AS_OF + dt.timedelta(minutes=1)
    assert plans.work_item_status_alerts(spark, small_dir, later, store=store).count() == 0
    assert _counts(store) == after
    # An earlier poll repeated now still sees only what came before it.
    again = plans.work_item_status_alerts(spark, small_dir, AS_OF, store=store)
    assert sorted(again.collect()) == lines and _counts(store) == after


def test_single_steps_leave_what_they_report(spark, small_dir, scratch):
    store = TableStore(spark, f"{scratch}/tracker-steps")
    message = plans.status_alert_message(spark, small_dir, AS_OF, store).collect()
    assert [r.body for r in store.read("outbox").collect()] == [r.message for r in message]
    rows = plans.history_new_rows(spark, small_dir, AS_OF, store).collect()
    assert sorted(store.read_runs(plans.HISTORY).drop("run_at").collect()) == sorted(rows) and rows
    plans.work_item_status_alerts(spark, small_dir, AS_OF, store)
    assert _counts(store) == [len(rows), 1]


def test_json_export_round_trip(spark, small_dir):
    changes = {(r.response_id, r.item_pos): r for r in plans.status_changes(spark, small_dir).collect()}
    for r in plans.status_changes_json_export(spark, small_dir).collect():
        rec = json.loads(r.record)
        row = changes[(r.response_id, r.item_pos)]
        assert set(rec) == set(row.asDict())
        assert rec["item_id"] == row.item_id and rec["status"] == row.status
        assert rec["updated_at"] == row.updated_at.strftime("%Y-%m-%dT%H:%M:%S.") + \
            f"{row.updated_at.microsecond // 1000:03d}"


def test_rejects_are_quarantined_and_counted(spark, odd_dir, scratch):
    store = TableStore(spark, f"{scratch}/quarantine")
    rejects = plans.tracker_item_rejects(spark, odd_dir, store).collect()
    assert sorted(store.read_current(plans.QUARANTINE).collect()) == sorted(rejects)
    counts = {r.reason: r.n_items for r in plans.tracker_reject_counts(spark, odd_dir).collect()}
    assert {r.reason: r.n_items for r in store.read_current(plans.REJECT_COUNTS).collect()} == counts
    assert sum(counts.values()) == len(rejects)
    assert set(counts) <= {"no_id", "no_timestamp", "bad_timestamp", "bad_id"}


def test_json_records_file_export(spark, small_dir, scratch):
    import glob

    from larkspur.sinks.exports import export_json_records
    changes = plans.status_changes(spark, small_dir)
    folder = f"{scratch}/changes-json"
    export_json_records(changes, folder)
    lines = [json.loads(line) for f in glob.glob(f"{folder}/part-*") for line in open(f)]
    assert len(lines) == changes.count()
    assert all(set(rec) == set(changes.columns) for rec in lines)
    stamped = [rec["updated_at"] for rec in lines if rec["updated_at"]]
    assert all(len(t) == 23 and t[10] == "T" for t in stamped)
